"""Batch lookups of log entries by byte offset or timestamp.

Joining lookups to entries by file would pair each lookup with every entry of a potentially large file.
Instead, lookups and entries are unioned and sorted, and each lookup reads running aggregates of the preceding rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from fleetlens.functions import json_values
from fleetlens.functions.scalars import is_true, or_default
from fleetlens.operators.feedback import node_messages
from fleetlens.operators.logs import FILE_KEYS, get_node_log_folders
from fleetlens.operators.lookups import filter_accepted_requests
from fleetlens.operators.ordering import (
    with_running_aggregates,
    running_last,
    running_sum,
)
from fleetlens.operators.rows import prepare_skew_join, union_all, with_computed
from fleetlens.sources.staging import stage

PAGE_SIZE = 100


def parse_page_requests(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Parse log viewer requests into ``(request_seq, folder, source, older, cursor)``."""
    body = json_values.decode(
        "body", "struct<node: bigint, source: string, older: boolean, cursor: bigint>"
    )
    parsed = with_computed(
        filter_accepted_requests(requests, "GET", "/api/logs"), asked=body
    )
    with_folders = parsed.join(
        get_node_log_folders(nodes), expr("asked.node = node_id")
    )
    return with_folders.select(
        col("seq").alias("request_seq"),
        "folder",
        "asked.source",
        is_true("asked.older").alias("older"),
        "asked.cursor",
    )


def get_log_pages(
    entries: DataFrame, page_requests: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return a page per request: its file's latest entries before the cursor if ``older``, else at or after it."""
    # Paginate on offsets alone; only the entries that end up on a page are joined back to their text.
    offsets = entries.select(*FILE_KEYS, "byte_offset", lit(1).alias("is_entry"))
    combined = union_all(
        [
            offsets,
            page_requests.selectExpr("*", "cursor AS byte_offset", "0 AS is_entry"),
        ]
    )
    # An entry's index counts the preceding entries; a request gets the index of the first entry at or after its cursor.
    indexed = stage(
        with_running_aggregates(
            combined,
            FILE_KEYS,
            ["byte_offset", "is_entry"],
            index=running_sum("is_entry"),
        )
    )
    indexed_entries = indexed.where("is_entry = 1").select(
        *FILE_KEYS, "index", "byte_offset"
    )
    is_backward = col("older") & isnotnull("cursor")
    pages = (
        indexed.where("is_entry = 0")
        .join(
            prepare_skew_join(indexed_entries.groupBy(*FILE_KEYS).count(), *FILE_KEYS),
            FILE_KEYS,
        )
        .withColumn("start", when(is_backward, 0).otherwise(col("index")))
        .withColumn("end", when(is_backward, col("index")).otherwise(col("count")))
        .where("start < end")
        .withColumn(
            "index",
            expr(f"explode(sequence(greatest(start, end - {page_size}), end - 1))"),
        )
        .selectExpr(
            "request_seq",
            *FILE_KEYS,
            "index",
            "int(end - index) AS entry_no",
            f"end - start > {page_size} AS has_more",
        )
    )
    return (
        pages.join(indexed_entries, [*FILE_KEYS, "index"])
        .withColumn(
            "next_cursor", F.min("byte_offset").over(Window.partitionBy("request_seq"))
        )
        .join(entries, [*FILE_KEYS, "byte_offset"])
        .select(
            "request_seq",
            "entry_no",
            "byte_offset",
            "ts",
            "level",
            "text",
            "next_cursor",
            "has_more",
        )
    )


def extract_node_failures(messages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(seq, node_id, failed_at, folder)`` for each message that reports a known node as failed."""
    failures = (
        node_messages(messages)
        .where("said.status = 'error'")
        .selectExpr("seq", "node_id", "ts AS failed_at")
    )
    return (
        failures.distinct()
        .join(get_node_log_folders(nodes), "node_id")
        .drop("cluster_id")
    )


def add_failure_context(failures: DataFrame, error_entries: DataFrame) -> DataFrame:
    """Enrich each failure with the node's last logged error and its error count over the preceding 24 hours."""
    errors = error_entries.select(
        *FILE_KEYS,
        "byte_offset",
        "ts",
        struct(
            "source", col("ts").alias("error_ts"), col("text").alias("error_text")
        ).alias("error"),
    )
    # The 24-hour count is the running count at the window end minus the running count at the window start.
    window_bounds = failures.selectExpr(
        "*",
        "stack(2, 1, failed_at, -1, timestamp_micros(unix_micros(failed_at) - 86400000000)) AS (sign, ts)",
    )
    timeline = with_running_aggregates(
        union_all([errors, window_bounds]),
        ["folder"],
        ["ts", isnull("error"), desc("source"), "byte_offset", "seq"],
        errors_before=running_sum(isnotnull("error").cast("int")),
        last_error=running_last("error"),
    )
    return (
        timeline.where("error IS NULL")
        .groupBy("seq", "node_id", "failed_at")
        .agg(
            or_default(expr("sum(sign * errors_before)"), 0).alias("errors_last_day"),
            max_by("last_error", "sign").alias("last_error"),
        )
        .select("seq", "node_id", "failed_at", "errors_last_day", "last_error.*")
    )
