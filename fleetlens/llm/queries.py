"""Queries that run each operator on a directory's full ``documents`` table and return a summary per document."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    split,
    transform,
    unhex,
)

from fleetlens.functions.arrays import count_where
from fleetlens.functions.scalars import or_default
from fleetlens.llm import bpe
from fleetlens.llm.decontamination import decontaminate
from fleetlens.llm.licenses import scan_licenses
from fleetlens.llm.line_dedup import remove_repeated_lines
from fleetlens.llm.merge_replay import Vocabulary
from fleetlens.llm.near_dedup import find_near_duplicates
from fleetlens.llm.personal_data import DISCOVERED_KIND, PII_FORMATS, find_personal_data
from fleetlens.llm.quality import fit_quality_model, score_quality
from fleetlens.llm.sharding import assign_shards
from fleetlens.llm.substring_dedup import remove_repeated_substrings
from fleetlens.llm.token_files import read_documents, write_token_files
from fleetlens.sources.staging import resolve_output_dir, stage

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram or by an entire benchmark item."""
    return decontaminate(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses whose text or notice appears in each document, along with the best match."""
    license_names = sort_array(array_distinct("license_matches.license"))
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "license",
        "dice",
        get("license_matches", 0)["first_line"].alias("first_line"),
        size("license_matches").cast("bigint").alias("n_matches"),
        array_join(license_names, ",").alias("licenses"),
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Export all documents to Arrow token files, then read them back and summarize each document."""
    output_dir = resolve_output_dir(spark, out_dir)
    tokenizer_file = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir), output_dir, tokenizer_file, end_id=2, by_word=True
    )
    exported_df = read_documents(spark, output_dir)
    return exported_df.select(
        "doc_id", "start", "n_tokens", crc32("token_bytes").alias("ids_crc32")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once, and summarize what remains of each document."""
    return remove_repeated_substrings(read_table(spark, data_dir)).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts. Null text is treated as empty."""
    text = or_default("text", "")
    derived_columns = {
        "size": _n_bytes() + 1,
        "text_crc32": crc32(text),
        "digest": unhex(sha2(text, 256)),
    }
    stats_df = stage(
        read_table(spark, data_dir)
        .withColumns(derived_columns)
        .select("doc_id", *derived_columns)
    )
    return assign_shards(stats_df, shards, size="size", group="digest").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using the base rules and a tree model trained on the ``labels`` table."""
    docs = read_table(spark, data_dir)
    scored_df = score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_score"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every three-line sequence that occurred earlier in the corpus, and return the remaining text."""
    return remove_repeated_lines(read_table(spark, data_dir)).select(
        "doc_id",
        or_default(array_size(split("text", "\n")), 0).cast("bigint").alias("n_lines"),
        size("removed_lines").cast("bigint").alias("n_removed"),
        col("clean_text").alias("text"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded text."""
    vocabulary = Vocabulary.from_file(tokenizer_path(RANKS_FILE, tokenizer_dir))
    return bpe.encode(read_table(spark, data_dir), vocabulary, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document: addresses, card and phone numbers, and identifiers detected by context."""
    base_spans = F.filter("pii_spans", lambda span: span["kind"] != DISCOVERED_KIND)

    def count_spans(kind: str) -> Column:
        return (
            count_where("pii_spans", lambda span: span["kind"] == kind)
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(labels, ",")

    return find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PII_FORMATS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have Jaccard similarity of at least 0.75, and keep one per cluster."""
    return find_near_duplicates(read_table(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def _n_bytes() -> Column:
    return or_default(octet_length("text"), 0).cast("bigint")
