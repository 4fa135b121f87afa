"""Detect node outages and recoveries from heartbeats, and compute availability per cluster.

A *run* is a session of a node's heartbeats, from ``first_beat`` to ``last_beat``, with no gap longer than the
timeout. Runs are the only state that has to be kept: a late-arriving heartbeat can only extend or merge them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lead,
    least,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from fleetlens.functions.fleet import is_offline
from fleetlens.functions.scalars import BIG_INTEGER, divide_floor, is_true, or_default
from fleetlens.operators.lookups import select_with_key
from fleetlens.operators.reports import match_to_nodes
from fleetlens.operators.rows import union_all

TIMEOUT_SECONDS = 180


def _compute_expiry(heartbeat_ts: Column, timeout: int) -> Column:
    return timestamp_micros(unix_micros(heartbeat_ts) + timeout * 1_000_000)


def heartbeat_runs(
    reports: DataFrame, nodes: DataFrame, timeout: int = TIMEOUT_SECONDS
) -> DataFrame:
    """Aggregate reports newer than a node's ``last_seen`` into one run per timeout-sized time bucket.

    This bounds the rows per node per day in downstream steps, regardless of how often a node reports.
    """
    return (
        match_to_nodes(reports.select("ts", "ip", "mac"), nodes, "last_seen")
        .where("ts > node.last_seen")
        .groupBy("node_id", divide_floor(unix_micros("ts"), timeout * 1_000_000 + 1))
        .agg(F.min("ts").alias("first_beat"), F.max("ts").alias("last_beat"))
        .select("node_id", "first_beat", "last_beat")
    )


def merge_heartbeat_runs(runs: DataFrame, timeout: int = TIMEOUT_SECONDS) -> DataFrame:
    """Merge each node's runs that overlap or are separated by at most the timeout."""
    node_window = Window.partitionBy("node_id").orderBy("first_beat", "last_beat")
    previous_max_beat = F.max("last_beat").over(
        node_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "after_silence",
            col("first_beat") > _compute_expiry(previous_max_beat, timeout),
        )
        .withColumn("run", count_if("after_silence").over(node_window))
        .groupBy("node_id", "run")
        .agg(
            F.min("first_beat").alias("first_beat"),
            F.max("last_beat").alias("last_beat"),
        )
        .drop("run")
    )


def outages(
    runs: DataFrame, nodes: DataFrame, now: Column, timeout: int = TIMEOUT_SECONDS
) -> DataFrame:
    """Return each node's outage intervals, from ``offline_at`` to ``online_at``; the last may be open-ended.

    ``stored`` flags the outage of a node that is already offline in the node table. Provisioning nodes send
    no heartbeats while they reboot, so they never time out.
    """
    last_seen = col("last_seen")
    initial_runs = select_with_key(
        nodes,
        "node_id",
        last_seen.alias("first_beat"),
        last_seen.alias("last_beat"),
        is_offline().alias("stored"),
    )
    already_offline = is_true("stored")
    expiry = _compute_expiry(col("last_beat"), timeout)
    return (
        union_all([initial_runs, runs])
        .withColumn(
            "online_at",
            lead("first_beat").over(
                Window.partitionBy("node_id").orderBy("first_beat")
            ),
        )
        .where(already_offline | (coalesce("online_at", now) > expiry))
        .join(select_with_key(nodes, "node_id", "cluster_id", "status"), "node_id")
        .where(already_offline | (col("status") != "provisioning"))
        .select(
            "node_id",
            "cluster_id",
            when(already_offline, col("last_beat"))
            .otherwise(expiry)
            .alias("offline_at"),
            "online_at",
            already_offline.alias("stored"),
        )
    )


def get_state_changes(outage_rows: DataFrame) -> DataFrame:
    """Return ``(node_id, changed_at, state)`` for every offline or online transition."""
    boundaries = outage_rows.selectExpr(
        "node_id", "if(stored, NULL, offline_at) AS offline", "online_at AS online"
    )
    changes = boundaries.unpivot(
        "node_id", ["offline", "online"], "state", "changed_at"
    )
    return changes.where("changed_at IS NOT NULL").select(
        "node_id", "changed_at", "state"
    )


def compute_online_flags(
    outage_rows: DataFrame, runs: DataFrame, nodes: DataFrame, timeout: int
) -> DataFrame:
    """Return ``(node_id, online, expires_at)``. A node is online unless it has an open-ended outage.

    ``expires_at`` is when the node times out without another heartbeat, or null if it cannot time out.
    """
    offline_nodes = outage_rows.where("online_at IS NULL").select(
        "node_id", lit(False).alias("online")
    )
    latest_beats = runs.groupBy("node_id").agg(F.max("last_beat").alias("last_beat"))
    can_expire = expr("online AND status != 'provisioning'")
    expiry = when(
        can_expire, _compute_expiry(greatest("last_seen", "last_beat"), timeout)
    )
    node_states = (
        select_with_key(nodes, "node_id", "status", "last_seen")
        .join(offline_nodes, "node_id", "left")
        .join(latest_beats, "node_id", "left")
    )
    return node_states.fillna({"online": True}).select(
        "node_id", "online", expiry.alias("expires_at")
    )


def cluster_availability(
    reports: DataFrame, nodes: DataFrame, timeout: int = TIMEOUT_SECONDS
) -> DataFrame:
    """Compute outage count, downtime and uptime ratio per cluster over the time range of the reports."""
    period = reports.select(
        struct(F.min("ts").alias("start"), F.max("ts").alias("end"))
    ).scalar()
    start, end = period["start"], period["end"]
    duration_micros = unix_micros(least("online_at", end)) - unix_micros(
        greatest("offline_at", start)
    )
    downtime = (
        outages(heartbeat_runs(reports, nodes, timeout), nodes, end, timeout)
        .withColumn("micros", duration_micros.cast(BIG_INTEGER))
        .where("micros > 0")
        .groupBy("node_id", "cluster_id")
        .agg(count("*").alias("outages"), F.sum("micros").alias("micros"))
    )
    node_seconds = col("nodes") * ((unix_micros(end) - unix_micros(start)) / 1e6)
    return (
        union_all([nodes.select("id", "cluster_id"), downtime])
        .groupBy("cluster_id")
        .agg(
            count("id").alias("nodes"),
            or_default(F.sum("outages"), 0).alias("outages"),
            count("node_id").alias("nodes_affected"),
            (or_default(F.sum("micros"), 0).cast("double") / 1e6).alias(
                "downtime_seconds"
            ),
        )
        .withColumn("availability", 1 - try_divide("downtime_seconds", node_seconds))
    )
