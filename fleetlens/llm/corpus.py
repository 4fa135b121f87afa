"""Helpers for adding annotations to a document table, regardless of its other columns."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from fleetlens.operators.rows import prepare_skew_join


def document_key() -> Column:
    """Return a composite key that sorts by id and distinguishes documents even when ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def unpack_struct(docs: DataFrame, struct_col: str) -> DataFrame:
    """Flatten a struct column into top-level columns, overwriting any with the same names."""
    fields = docs.schema[struct_col].dataType.names
    return docs.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``annotations``, which must have at most one row per ``document_key`` in its ``key`` column."""
    key = temp_column_name()
    struct_col = temp_column_name()
    lookup = annotations.select(
        col("key").alias(key),
        struct(*annotations.drop("key").columns).alias(struct_col),
    )
    # Avoid a broadcast: annotations grow with the corpus, and Spark's file-based estimate understates in-memory arrays.
    lookup = prepare_skew_join(lookup, key).hint("merge")
    return unpack_struct(
        docs.withColumn(key, document_key()).join(lookup, key, "left").drop(key),
        struct_col,
    )


def select_distinct_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate documents by ``document_key`` and keep those listed in the single-column ``keys`` table."""
    key = temp_column_name()
    return (
        docs.withColumn(key, document_key())
        .dropDuplicates([key])
        .join(keys.toDF(key), key, "left_semi")
        .drop(key)
    )
