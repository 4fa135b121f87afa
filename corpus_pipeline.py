"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the output of the previous stage and the input data directory. Every stage except
the last preserves its input columns.
"""

import argparse
import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from fleetlens.llm import bpe
from fleetlens.llm.decontamination import decontaminate
from fleetlens.llm.line_dedup import remove_repeated_lines
from fleetlens.llm.merge_replay import Vocabulary
from fleetlens.llm.near_dedup import deduplicate_documents
from fleetlens.llm.quality import fit_quality_model, score_quality
from fleetlens.llm.queries import RANKS_FILE, read_table, tokenizer_path
from fleetlens.session import build_session
from fleetlens.sources.staging import stage_with_cleanup


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and a tree model trained on ``labels``. Null or empty text fails."""
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return _restore_columns(
        docs, score_quality(_pack_passthrough_columns(docs), model).where("kept")
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence. Drop documents that lose all their words."""
    return _apply_clean_text(
        docs, remove_repeated_lines(_pack_passthrough_columns(docs))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and deduplicate rows with the same id and text."""
    return deduplicate_documents(docs)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that match ``benchmark`` items. Drop documents that lose all their words."""
    return _apply_clean_text(
        docs,
        decontaminate(
            _pack_passthrough_columns(docs), read_table(spark, data_dir, "benchmark")
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to its text. Null text is treated as empty."""
    vocabulary = Vocabulary.from_file(tokenizer_path(RANKS_FILE))
    return bpe.encode(
        docs.select("doc_id", "text"), vocabulary, round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("quality_rules", drop_junk),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, data_dir)
    for _, apply_stage in STAGES:
        docs = stage_with_cleanup(
            spark, functools.partial(apply_stage, spark, docs, data_dir)
        )
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack passthrough columns into the ``aside`` struct so that operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("aside"))


def _restore_columns(
    docs: DataFrame, result: DataFrame, **overrides: Column
) -> DataFrame:
    """Project an operator's result back to the columns of ``docs``, applying any ``overrides``."""
    columns = (
        {name: col("aside")[name] for name in docs.columns}
        | {"text": col("text")}
        | overrides
    )
    return result.select(*(columns[name].alias(name) for name in docs.columns))


def _apply_clean_text(docs: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Replace ``text`` with ``clean_text``. If they differ, update ``n_chars`` or drop the row if no words remain."""
    text = col("clean_text")
    is_unchanged = col("clean_text").eqNullSafe(col("text"))
    n_chars = when(is_unchanged, col("aside.n_chars")).otherwise(length(text))
    return _restore_columns(
        docs,
        cleaned.where(is_unchanged | text.rlike(r"[\p{L}\p{N}]")),
        text=text,
        n_chars=n_chars,
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--save",
        required=True,
        metavar="PATH",
        help="write the token ids to this new Parquet folder",
    )
    options = parser.parse_args(argv)
    run(build_session(), options.data).write.parquet(options.save)


if __name__ == "__main__":
    main()
