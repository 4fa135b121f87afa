"""Streaming jobs for hardware reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from fleetlens.operators import liveness, reports
from fleetlens.operators.rows import union_all, where_in
from fleetlens.sources.snapshots import Draft
from fleetlens.sources.staging import stage, stage_partitioned
from fleetlens.streaming.runner import FILES_PER_BATCH, Once, StreamJob


def agent_report_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate incoming hardware reports, match them to nodes and apply them as conditional updates.

    Upserts ``nodes`` and ``hardware_changes``, which flags nodes that need replanning because their disks or NICs
    changed. Other reports go to ``rejected_reports`` or ``unmatched_reports``. Returns every node's state.
    """
    job = StreamJob(spark, "agent_report_ingest", data_dir, out_dir, files_per_batch)
    stream_df = job.source("agent_reports").drop("facts")

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        candidates_df = stage_partitioned(
            reports.select_candidate_reports(
                reports.validate_reports(batch_df), job.fleet.nodes
            ),
            "doubtful",
        )
        flagged_df = candidates_df.where("doubtful")
        applicable_df = flagged_df.where(reports.is_applicable()).select(
            stream_df.columns
        )
        draft.append(
            "rejected_reports",
            flagged_df.where(~reports.is_applicable()).select(
                *stream_df.columns, "reasons"
            ),
        )
        draft.append(
            "unmatched_reports",
            reports.filter_unmatched_reports(applicable_df, job.fleet.nodes),
        )
        writes_df = reports.report_writes(
            candidates_df, job.fleet.nodes, job.fleet.networks
        )
        aggregated_df = job.fold(
            draft, "report_writes", reports.REPORT_AGGREGATION, writes_df
        )
        base_nodes_df = job.to_refresh("nodes", aggregated_df)
        draft.upsert(
            "nodes", reports.apply_reports(base_nodes_df, aggregated_df), ["id"]
        )
        draft.upsert(
            "hardware_changes",
            reports.hardware_changes(base_nodes_df, draft.written("nodes")),
            ["node_id"],
        )

    job.run(stream_df, process_batch, Once(["seq"], "ts"))
    return job.stored.read("hardware_changes").drop("nics_changed", "needs_replanning")


def changed_reports_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit only the hardware reports that differ from the same machine's previous report.

    Upserts ``changed_reports``. ``report_contents`` stores content deduplicated by fingerprint, and
    ``report_fingerprints`` stores the history needed to handle late-arriving reports.
    """
    job = StreamJob(spark, "changed_reports_stream", data_dir, out_dir, files_per_batch)

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        draft.append(
            "report_fingerprints",
            reports.with_fingerprints(batch_df).select(
                "seq", "mac", "ts", "fingerprint"
            ),
        )
        fingerprints_df = draft.written("report_fingerprints")
        draft.append_new(
            "report_contents",
            reports.get_contents_by_fingerprint(batch_df, fingerprints_df),
            ["fingerprint"],
        )
        if (existing_df := job.stored.read("changed_reports")) is None:
            changes_df = reports.changed_reports(fingerprints_df)
        else:
            # The lower bound lets Parquet predicate pushdown skip history older than this batch.
            min_ts = timestamp_micros(
                lit(fingerprints_df.select(F.min(unix_micros("ts"))).first()[0])
            )
            recent_df = draft.read("report_fingerprints").where(col("ts") >= min_ts)
            changes_df = reports.compute_change_upserts(
                existing_df, recent_df, fingerprints_df
            )
        draft.upsert("changed_reports", changes_df, ["seq"])

    job.run(
        job.source("agent_reports").drop("facts"), process_batch, Once(["seq"], "ts")
    )
    return job.stored.read("changed_reports").where("change_no IS NOT NULL")


def node_liveness_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    timeout: int = liveness.TIMEOUT_SECONDS,
) -> DataFrame:
    """Detect when nodes exceed the heartbeat timeout and when they come back online.

    The current time is the latest event time across all reports. Each state change is appended once to
    ``liveness_feed`` with ``delta`` 1, and retracted with -1 if a late report invalidates it. ``node_online`` stores
    each node's online flag and ``expires_at``, so a batch only processes nodes that have new heartbeats or have
    expired. Returns the state changes that have not been retracted.
    """
    job = StreamJob(spark, "node_liveness_stream", data_dir, out_dir, files_per_batch)

    def compute_net_changes(deltas_df: DataFrame) -> DataFrame:
        return (
            deltas_df.groupBy("node_id", "changed_at", "state")
            .agg(F.sum("delta").alias("delta"))
            .where("delta != 0")
        )

    def process_batch(heartbeats_df: DataFrame, draft: Draft) -> None:
        nodes_df = job.fleet.nodes
        read_state = job.stored.read
        has_state = job.stored.version > 0
        timestamps_df = (
            heartbeats_df.select("ts").union(read_state("clock"))
            if has_state
            else heartbeats_df
        )
        draft.replace("clock", timestamps_df.select(F.max("ts").alias("ts")))
        runs_df = stage(liveness.heartbeat_runs(heartbeats_df, nodes_df, timeout))
        now = draft.read("clock").scalar()
        affected_ids_df = nodes_df.selectExpr("id AS node_id")
        if has_state:
            expired_df = read_state("node_online").where(col("expires_at") < now)
            affected_ids_df = stage(
                runs_df.select("node_id").union(expired_df.select("node_id")).distinct()
            )
            nodes_df = where_in(nodes_df, "id", affected_ids_df)
            runs_df = runs_df.unionByName(
                where_in(read_state("heartbeat_runs"), "node_id", affected_ids_df)
            )
        runs_df = stage(liveness.merge_heartbeat_runs(runs_df, timeout))
        draft.replace_groups("heartbeat_runs", runs_df, affected_ids_df)
        outages_df = stage(liveness.outages(runs_df, nodes_df, now, timeout))
        draft.upsert(
            "node_online",
            liveness.compute_online_flags(outages_df, runs_df, nodes_df, timeout),
            ["node_id"],
        )
        changes_df = liveness.get_state_changes(outages_df).withColumn(
            "delta", lit(1).cast("bigint")
        )
        if has_state:
            emitted_df = where_in(
                read_state("liveness_feed"), "node_id", affected_ids_df
            )
            changes_df = compute_net_changes(
                union_all([changes_df, emitted_df.withColumn("delta", -col("delta"))])
            )
        draft.append("liveness_feed", changes_df)

    job.run(job.source("agent_reports").select("ts", "ip", "mac"), process_batch)
    return compute_net_changes(job.stored.read("liveness_feed")).drop("delta")
