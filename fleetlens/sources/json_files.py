"""Read and write JSON Lines files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    expr,
    from_json,
    get_json_object,
    inline,
    left,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

# Spark's default format would truncate timestamps to milliseconds.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# One partition per cluster would create millions of small files, so consecutive cluster ids share a partition.
CLUSTERS_PER_FOLDER = 1_024


def write_json(rows: DataFrame, path: str) -> None:
    """Write one JSON object per row, omitting null fields."""
    rows.write.options(**TIMESTAMP_OPTIONS).json(path)


def read_json(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType | str
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**TIMESTAMP_OPTIONS, mode="FAILFAST")
        .json(paths)
    )


def write_by_cluster(rows: DataFrame, path: str, document: str) -> None:
    """Write JSON Lines partitioned by cluster id range so that ``read_cluster`` can prune partitions.

    Each line is an object holding the row's other columns plus the JSON string in the ``document`` column,
    embedded verbatim under that column's name.
    """
    prefix = to_json(
        struct(*(name for name in rows.columns if name != document)),
        {"ignoreNullFields": "false"},
    )
    line = concat(
        regexp_replace(prefix, r"\}\z", f',"{document}":'), document, lit("}")
    )
    lines_df = rows.select(
        line, expr(f"cluster_id div {CLUSTERS_PER_FOLDER} AS cluster_block")
    )
    lines_df.hint("rebalance", "cluster_block").write.partitionBy("cluster_block").text(
        path
    )


def read_all_clusters(
    spark: SparkSession, path: str, metadata_schema: StructType, document: str
) -> DataFrame:
    """Read all rows written by ``write_by_cluster``. ``metadata_schema`` covers every column except ``document``."""
    prefix, payload = (split("value", f',"{document}":', 2)[n] for n in (0, 1))
    metadata_cols = inline(array(from_json(concat(prefix, lit("}")), metadata_schema)))
    return _read_lines(spark, path).select(
        metadata_cols, left(payload, length(payload) - 1).alias(document)
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("value string, cluster_block bigint").text(path)


def read_cluster(spark: SparkSession, path: str, cluster_id: int | None) -> DataFrame:
    """Read one cluster's lines from ``write_by_cluster`` output as ``value``. None selects rows with no cluster."""
    target_id = lit(cluster_id).cast("bigint")
    return (
        _read_lines(spark, path)
        .where(
            col("cluster_block").eqNullSafe(
                call_function("div", target_id, lit(CLUSTERS_PER_FOLDER))
            )
        )
        .where(
            get_json_object("value", "$.cluster_id")
            .cast("bigint")
            .eqNullSafe(target_id)
        )
        .select("value")
    )
