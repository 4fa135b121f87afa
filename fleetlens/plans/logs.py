"""Batch jobs over the fleet's logs.

When run against the output of ``log_ingest``, jobs that need log entries read the ingested table and parse
only the files that have changed since the last ingestion.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    posexplode,
    split,
    unix_micros,
)

from fleetlens.functions.scalars import utc_date
from fleetlens.operators import log_lookups, logs
from fleetlens.operators.logs import FILE_KEYS
from fleetlens.operators.rows import union_all
from fleetlens.sources.log_files import (
    list_syslog_tree,
    read_log_archive,
    read_syslog_tree,
    write_log_archive,
)
from fleetlens.sources.snapshots import Draft
from fleetlens.sources.staging import stage
from fleetlens.sources.tables import Fleet

SEARCH_START = datetime(2024, 3, 5, tzinfo=UTC)
SEARCH_END = datetime(2024, 3, 9, tzinfo=UTC)


def _load_log_entries(
    fleet: Fleet,
    predicate: Column,
    files: DataFrame | None = None,
    days: Column | None = None,
) -> DataFrame:
    """Load entries matching ``predicate``, optionally limited to ``files``. ``days`` prunes ``date`` partitions."""

    def apply_file_filter(df: DataFrame) -> DataFrame:
        return df if files is None else logs.filter_by_files(df, files)

    raw_lines = apply_file_filter(fleet.log_lines)
    if not (ingested := fleet.find_all("log_entries")):
        return logs.log_entries(raw_lines, predicate)
    changed_files = stage(
        logs.compute_file_revisions(raw_lines).join(
            fleet.table("log_files"), [*FILE_KEYS, "revision"], "left_anti"
        )
    )
    stored_entries = apply_file_filter(
        ingested[0].where(predicate if days is None else predicate & days)
    ).join(changed_files, FILE_KEYS, "left_anti")
    return union_all(
        [
            stored_entries.drop("node_id"),
            logs.log_entries(logs.filter_by_files(raw_lines, changed_files), predicate),
        ]
    )


def log_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    syslog_dir: str | None = None,
) -> DataFrame:
    """Parse raw log files into multi-line entries and join them to their nodes.

    ``syslog_dir`` contains files named ``<folder>/<source>.log``. If omitted, ``log_lines`` is first exported
    as text files to ``log_archive``. Writes ``log_entries``, partitioned by date and source, and the non-empty lines
    that belong to no entry to ``dropped_log_lines``. ``log_files`` tracks the ingested files. Later runs parse only
    changed files and replace all of their entries, because a late-arriving line shifts every subsequent offset.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    with fleet.commit("log_ingest") as draft:
        if syslog_dir is None:
            changed_files = _detect_changed_files(
                fleet, draft, logs.compute_file_revisions(fleet.log_lines)
            )
            archive_path = draft.export_path("log_archive", "append")
            write_log_archive(
                fleet.log_lines.join(changed_files, FILE_KEYS, "left_semi"),
                archive_path,
            )
            lines = read_log_archive(spark, archive_path)
        else:
            revision = concat_ws(" ", "size", unix_micros("modified"))
            file_revisions = stage(
                list_syslog_tree(spark, syslog_dir).withColumn("revision", revision)
            )
            changed_files = _detect_changed_files(fleet, draft, file_revisions)
            (min_modified_micros,) = (
                file_revisions.join(changed_files, FILE_KEYS)
                .select(F.min(unix_micros("modified")))
                .first()
            )
            lines = read_syslog_tree(spark, syslog_dir, min_modified_micros or 0).join(
                changed_files, FILE_KEYS, "left_semi"
            )
        records = logs.parse_log_records(lines)
        files = changed_files.select(*FILE_KEYS)
        entries = (
            records.where("ts IS NOT NULL")
            .join(changed_files, FILE_KEYS)
            .withColumn("date", utc_date("ts"))
        )
        columns = (
            *FILE_KEYS,
            "byte_offset",
            "node_id",
            "ts",
            "level",
            "text",
            "line_count",
            "date",
        )
        draft.replace_groups(
            "log_entries",
            entries.select(*columns),
            files,
            partition_by=["date", "source"],
        )
        exploded_lines = posexplode(split("text", "\n")).alias("position", "line")
        dropped_lines = records.where("ts IS NULL").select(
            *FILE_KEYS, "byte_offset", exploded_lines
        )
        draft.replace_groups("dropped_log_lines", dropped_lines, files)
    return fleet.table("log_entries").drop("date")


def _detect_changed_files(
    fleet: Fleet, draft: Draft, file_revisions: DataFrame
) -> DataFrame:
    """Upsert files with a new or changed ``revision`` or ``node_id`` into ``log_files`` and return them."""
    current_files = logs.join_nodes_by_folder(file_revisions, fleet.nodes).select(
        *FILE_KEYS, "revision", "node_id"
    )
    draft.upsert_changed("log_files", current_files, FILE_KEYS)
    return draft.written("log_files")


def log_search(
    spark: SparkSession,
    data_dir: str,
    threshold: str | None = "WARNING",
    after: datetime | None = SEARCH_START,
    before: datetime | None = SEARCH_END,
) -> DataFrame:
    """Find log entries across the fleet at or above a severity level within a time range."""
    fleet = Fleet(spark, data_dir)
    start_date, end_date = (
        coalesce(utc_date(lit(bound).cast("timestamp")), "date")
        for bound in (after, before)
    )
    entries = _load_log_entries(
        fleet,
        logs.build_entry_filter(threshold, after, before),
        days=col("date").between(start_date, end_date),
    )
    return logs.join_nodes_by_folder(entries, fleet.nodes).select(
        *FILE_KEYS, "byte_offset", "node_id", "cluster_id", "ts", "level", "text"
    )


def log_page_requests(
    spark: SparkSession, data_dir: str, page_size: int = log_lookups.PAGE_SIZE
) -> DataFrame:
    """Return a page of the latest entries before or after the cursor of each log-viewer request."""
    fleet = Fleet(spark, data_dir)
    page_requests = stage(
        log_lookups.parse_page_requests(fleet.api_requests, fleet.nodes)
    )
    return log_lookups.get_log_pages(
        _load_log_entries(fleet, lit(True), files=page_requests),
        page_requests,
        page_size,
    )


def log_sources_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each node's log sources and their file sizes."""
    fleet = Fleet(spark, data_dir)
    return logs.summarize_sources_by_node(fleet.log_lines, fleet.nodes)


def failure_log_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reported node failure with the node's last logged error and its errors from the preceding day."""
    fleet = Fleet(spark, data_dir)
    failures = stage(
        log_lookups.extract_node_failures(fleet.task_messages, fleet.nodes)
    )
    return log_lookups.add_failure_context(
        failures, _load_log_entries(fleet, logs.is_error(), files=failures)
    )


def frequent_error_messages(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the most frequent error messages in the logs and estimate how many machines logged each one."""
    return logs.find_frequent_errors(Fleet(spark, data_dir).log_lines, min_share)
