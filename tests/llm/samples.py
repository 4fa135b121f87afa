"""Synthetic documents and shared test helpers."""

import hashlib
import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n\n",
    "one",
    "ÉCOLE École école İstanbul ΟΔΟΣ",
    "no break wide\x85next\x1cfile 　 ",
    "nul\x00byte 😀😀 é ́ 漢字かな",
    "it's  they'RE ''ll 1234567 <|endoftext|>x \r\n y\n",
    "a" * 3000,
    "ab " * 1500,
]


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "an", "el"]
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))


def read_document_texts(corpus_dir: str) -> list[str | None]:
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
