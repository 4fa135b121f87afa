"""Read and write raw log files. Readers return ``(folder, source, block, line_no, line)``.

Line order is defined by ``(block, line_no)``. Spark splits a large file across tasks and provides no line numbers,
so a block is one input split and ``line_no`` orders lines only within that block.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    timestamp_micros,
    url_decode,
    url_encode,
    when,
)

from fleetlens.session import with_setting
from fleetlens.sources import files, mounted_logs

_FILE_KEYS = ("folder", "source")
# Spark's reader strips a byte order mark (BOM) at the start of a file.
_BYTE_ORDER_MARK = "\ufeff"
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.log"}
_ARCHIVE_OPTIONS = {"lineSep": "\n", "maxRecordsPerFile": 0, **files.NO_CHECKSUM_FILES}


def write_log_archive(logs_df: DataFrame, path: str) -> None:
    """Deduplicate and sort shipped log lines, then write them as text under ``folder=<name>/source=<name>``.

    A large log is written by several tasks as numbered part files. BOMs at the start of a line are doubled so that
    their count can be recovered if the reader strips one. On a mounted file system a file index is also written,
    which lets readers skip directory listing.
    """
    lines_df = logs_df.select(
        *_FILE_KEYS,
        "line_no",
        _replace_leading_marks(_BYTE_ORDER_MARK, _BYTE_ORDER_MARK * 2).alias("line"),
    )
    if files.mounted_path(logs_df.sparkSession, path):
        mounted_logs.write_logs(lines_df, path)
        return
    encoded_df = lines_df.withColumns({name: url_encode(name) for name in _FILE_KEYS})
    sorted_df = (
        encoded_df.repartitionByRange(*_FILE_KEYS, "line_no")
        .distinct()
        .sortWithinPartitions(*_FILE_KEYS, "line_no")
    )
    sorted_df.drop("line_no").write.partitionBy(*_FILE_KEYS).options(
        **_ARCHIVE_OPTIONS
    ).text(path)


def read_log_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive written by ``write_log_archive``."""
    read_fn = (
        mounted_logs.read_logs
        if mounted_logs.is_indexed(spark, path)
        else _read_listed_archive
    )
    return read_fn(spark, path).withColumn(
        "line",
        _replace_leading_marks(
            f"{_BYTE_ORDER_MARK}{_BYTE_ORDER_MARK}?", _BYTE_ORDER_MARK
        ),
    )


def _read_listed_archive(spark: SparkSession, path: str) -> DataFrame:
    with with_setting(
        spark, "spark.sql.sources.partitionColumnTypeInference.enabled", "false"
    ):
        lines_df = _load(spark, _text_reader(spark), path)
    # An empty partition value is stored as null, and an empty archive has no partition columns to discover.
    key_cols = (
        url_decode(coalesce(name, lit(""))) if name in lines_df.columns else lit("")
        for name in _FILE_KEYS
    )
    return _select_lines_with_block(
        lines_df,
        *key_cols,
        part=regexp_extract("_metadata.file_name", r"\d+", 0).cast("int"),
    )


def _replace_leading_marks(pattern: str, replacement: str) -> Column:
    line = col("line")
    return when(
        line.startswith(_BYTE_ORDER_MARK),
        regexp_replace(line, rf"\G{pattern}", replacement),
    ).otherwise(line)


def list_syslog_tree(spark: SparkSession, root: str) -> DataFrame:
    """List the logs in a log server's directory with their ``size`` and ``modified`` time, without opening them."""
    files_df = _load(
        spark, spark.read.format("binaryFile").options(**_RECURSIVE_READ_OPTIONS), root
    )
    is_log, folder, source = _parse_log_path(spark, root)
    return (
        files_df.where(is_log)
        .select(folder, source, "length", "modificationTime")
        .toDF(*_FILE_KEYS, "size", "modified")
    )


def read_syslog_tree(
    spark: SparkSession, root: str, since_micros: int = 0
) -> DataFrame:
    """Read a log server's directory, where ``<root>/<host>/os/compute.log`` maps to the source ``os/compute``.

    Files last modified before ``since_micros`` are not opened. A BOM at the start of a file is stripped from the
    first line and emitted as three empty lines before it, so that byte offsets still match the file.
    """
    is_log, *key_cols = _parse_log_path(spark, root)
    is_recent = col("_metadata.file_modification_time") >= timestamp_micros(
        lit(since_micros)
    )
    lines_df = (
        _load(spark, _text_reader(spark).options(**_RECURSIVE_READ_OPTIONS), root)
        .where(is_log)
        .where(is_recent)
    )
    line_sizes_df = lines_df.select(
        *key_cols, "_metadata.file_size", octet_length("value") + 1
    ).toDF(*_FILE_KEYS, "size", "width")
    bom_files_df = (
        line_sizes_df.groupBy(*_FILE_KEYS, "size")
        .agg(F.sum("width").alias("read"))
        .where("read < size")
    )
    padding_df = bom_files_df.selectExpr(
        *_FILE_KEYS,
        "struct(-1 AS part, 0L AS start)",
        "explode(sequence(-3L, -1L))",
        "''",
    )
    return _select_lines_with_block(lines_df, *key_cols, part=lit(0)).union(padding_df)


def _parse_log_path(spark: SparkSession, root: str) -> tuple[Column, Column, Column]:
    """Return ``(is_log, folder, source)`` columns by matching file paths against ``<root>/<folder>/<source>.log``."""
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    pattern = rf"\A[^:]+:/*{re.escape(files.qualify_path(spark, root).partition(':')[2].strip('/'))}/([^/]+)/(.+)\.log\z"
    return path.rlike(pattern), *(
        regexp_extract(path, pattern, group) for group in (1, 2)
    )


def _text_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.format("text").option("lineSep", "\n")


def _load(spark: SparkSession, reader: DataFrameReader, path: str) -> DataFrame:
    # Cap listing parallelism; by default Spark launches one task for each of thousands of small directories.
    parallelism = str(2 * spark.sparkContext.defaultParallelism)
    with with_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    ):
        return reader.load(path)


def _select_lines_with_block(
    lines_df: DataFrame, folder: Column, source: Column, part: Column
) -> DataFrame:
    return lines_df.select(
        folder.alias("folder"),
        source.alias("source"),
        struct(
            part.alias("part"), col("_metadata.file_block_start").alias("start")
        ).alias("block"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("line"),
    )
