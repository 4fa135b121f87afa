"""Contract tests for all operators: edge-case rows, empty tables, conflicting or special column names, and query plans."""

from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, octet_length

from fleetlens.llm import bpe, queries, sql
from fleetlens.llm.boosting import fit_forest
from fleetlens.llm.decontamination import decontaminate
from fleetlens.llm.licenses import scan_licenses
from fleetlens.llm.line_dedup import remove_repeated_lines
from fleetlens.llm.merge_replay import Vocabulary
from fleetlens.llm.near_dedup import find_near_duplicates
from fleetlens.llm.personal_data import find_personal_data
from fleetlens.llm.quality import FEATURES, score_quality
from fleetlens.llm.sharding import assign_shards
from fleetlens.llm.substring_dedup import remove_repeated_substrings
from tests.llm.samples import EDGE_CASE_TEXTS, by_id, table

UNTRAINED_FOREST = fit_forest(
    np.zeros((0, len(FEATURES))), np.zeros(0), [0] * len(FEATURES)
)
OPERATORS = {
    "decontamination": lambda docs: decontaminate(
        docs, docs.select(col("doc_id").alias("item_id"), "text")
    ),
    "licenses": scan_licenses,
    "substrings": remove_repeated_substrings,
    "sharding": lambda docs: assign_shards(docs, 3, octet_length("text"), md5("text")),
    "quality": lambda docs: score_quality(docs, UNTRAINED_FOREST),
    "lines": remove_repeated_lines,
    "bpe": lambda docs: bpe.encode(
        docs, Vocabulary({bytes([byte]): byte for byte in range(256)})
    ),
    "personal data": find_personal_data,
    "near duplicates": find_near_duplicates,
}
INTERNAL_COLUMN_NAMES = [
    "key",
    "start",
    "end",
    "first",
    "size",
    "count",
    "value",
    "content",
    "tokens",
    "row",
    "a.b",
    "c d`",
]
OUTPUT_COLUMN_NAMES = [
    "KEPT",
    "n_words",
    "clean_text",
    "hit_spans",
    "license",
    "shard",
    "token_ids",
    "pii_spans",
]


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_rows_and_passthrough_columns(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
        (4, "one"),
        (4, "other"),
        (20, "a line\n" * 50_000),
    ]
    # Synthetic text with deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 21L, cast(X'61FF20C3' AS string)")
    docs = (
        table(spark, rows)
        .union(invalid_utf8_df)
        .select(
            "*", *(lit(c).alias(c) for c in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES)
        )
    )
    result = OPERATORS[name](docs)
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    result_rows = result.collect()
    assert Counter(
        (row.doc_id, row.text) for row in result_rows if row.doc_id != 21
    ) == Counter(rows)
    assert len(result_rows) == len(rows) + 1 and all(
        row[c] == c for row in result_rows for c in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name](table(spark, [])).collect() == []


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "repeated_lines", "near_duplicates"]
)
def test_query_matches_reference_sql(spark, sample_corpus, name):
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM read_parquet('{sample_corpus}/{view}.parquet')"
            )
        cursor = connection.execute(getattr(sql, name.upper()))
        columns = [column[0] for column in cursor.description]
        expected = sorted(cursor.fetchall())
    result = getattr(queries, name)(spark, sample_corpus)
    assert result.columns == columns and by_id(result) == expected


@pytest.mark.parametrize("name", ["decontamination", "licenses", "quality", "bpe"])
def test_scan_plan_has_one_python_eval_and_no_shuffle(spark, name):
    result = OPERATORS[name](table(spark, enumerate(EDGE_CASE_TEXTS)))
    plan = (
        result.where(F.hash(result.columns[-1]) != 0)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
