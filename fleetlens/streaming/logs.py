"""Streaming jobs for shipped log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlens.operators import logs
from fleetlens.operators.logs import FILE_KEYS
from fleetlens.sources.snapshots import Draft
from fleetlens.sources.staging import stage
from fleetlens.streaming.runner import FILES_PER_BATCH, Once, StreamJob

_LINE_KEYS = [*FILE_KEYS, "line_no"]


def log_error_rate_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally count log entries and errors per cluster, source and hour in ``hourly_log_counts``."""
    job = StreamJob(spark, "log_error_rate_stream", data_dir, out_dir, files_per_batch)

    def process_batch(headers_df: DataFrame, draft: Draft) -> None:
        job.fold(
            draft,
            "hourly_log_counts",
            logs.LOG_RATE_AGGREGATION,
            logs.count_hourly_entries(headers_df, job.fleet.nodes),
        )

    job.run(
        logs.extract_header_metrics(job.source("log_lines")),
        process_batch,
        Once(_LINE_KEYS, "hour_start"),
    )
    return job.stored.read("hourly_log_counts").withColumn(
        "error_share", col("errors") / col("entries")
    )


def log_follow_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    entries: int = 100,
) -> DataFrame:
    """Tail all log files and maintain the latest entries of each in ``newest_log_entries``.

    A late-arriving line can split or extend an entry, so ``tail_lines`` retains the raw lines of those entries,
    and the files affected by a batch are parsed into entries again.
    """
    job = StreamJob(spark, "log_follow_stream", data_dir, out_dir, files_per_batch)

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        existing_df = job.stored.read("tail_lines")
        if existing_df is None or job.stored.is_fragmented("tail_lines"):
            lines_df = batch_df if existing_df is None else batch_df.union(existing_df)
            draft.replace(
                "tail_lines", logs.tail_lines(lines_df, entries, stage_starts=True)
            )
            tails_df = draft.read("tail_lines")
        else:
            affected_df = stage(logs.filter_by_files(existing_df, batch_df))
            tails_df = stage(
                logs.tail_lines(batch_df.union(affected_df), entries, stage_starts=True)
            )
            draft.append(
                "tail_lines", tails_df.join(affected_df, _LINE_KEYS, "left_anti")
            )
        draft.upsert(
            "newest_log_entries",
            logs.get_latest_entries(tails_df),
            [*FILE_KEYS, "entry_no"],
        )

    job.run(
        job.source("log_lines").select(*_LINE_KEYS, "line"), process_batch, staged=False
    )
    return job.stored.read("newest_log_entries")
