"""Aggregate messages from running tasks into node, task and service state.

Each entity has a function that converts events to writes, and a ``Fold`` that aggregates them for
``apply_writes``. Batch jobs chain the three steps; streaming jobs persist the intermediate aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from fleetlens.functions import json_values
from fleetlens.functions.scalars import is_true, lookup, null_if_empty, format_utc
from fleetlens.operators.folds import (
    Fold,
    apply_writes,
    is_written_not_before,
    write_if,
    last_write_or_stored,
)
from fleetlens.operators.lookups import filter_accepted_requests, select_with_key
from fleetlens.operators.rows import get_latest_per_key, with_computed

OFFLINE_MESSAGE = "Node is offline"
UNKNOWN_ERROR = "Unknown error"
TASK_STATUSES = ("ready", "running", "error")
# Values of a service's role_status.
NOT_STARTED, RUNNING, STOPPED = 1, 2, 3
# The status a service rolls back to when an action fails; "started" means a restart.
SERVICE_ROLLBACKS = {"start": NOT_STARTED, "started": STOPPED, "stop": RUNNING}
# The only cluster type that distinguishes a stopped service from one that never started.
RESTARTABLE_CLUSTER_TYPE = 5

_NODE_FIELDS = {
    "status": "string",
    "progress": "int",
    "online": "boolean",
    "error_type": "string",
    "error_msg": "string",
}
_TASK_FIELDS = {"status": "string", "progress": "int", "error": "string"}

NODE_FOLD = Fold(
    ["node_id"],
    {
        **{f"{name}_write": F.max for name in (*_NODE_FIELDS, "offline")},
        "applied": F.sum,
    },
)
TASK_FOLD = Fold(
    ["task_id"], {**{f"{name}_write": F.max for name in _TASK_FIELDS}, "applied": F.sum}
)
NOTIFICATION_FOLD = Fold(
    ["task_id", "node_id", "message"], {"cluster_id": F.max, "raised_at": F.min}
)
SERVICE_FOLD = Fold(["cluster_id", "role"], {"last_event": F.max, "events": F.sum})


def _decode_messages(messages: DataFrame, field_types: dict[str, str]) -> DataFrame:
    """Add ``said``, the typed payload (null if malformed), and ``has``, which distinguishes missing keys from nulls."""
    raw = json_values.parse(
        "payload", f"struct<{', '.join(f'{name}: variant' for name in field_types)}>"
    )
    typed_payload = struct(
        *(
            json_values.scalar(f"raw.{name}", dtype).alias(name)
            for name, dtype in field_types.items()
        )
    )
    presence_flags = struct(
        *(isnotnull(f"raw.{name}").alias(name) for name in field_types)
    )
    parsed = with_computed(messages, raw=raw)
    return with_computed(
        parsed, said=when(isnotnull("raw"), typed_payload), has=presence_flags
    ).drop("raw")


def node_messages(messages: DataFrame) -> DataFrame:
    """Decode node-level deployment and provisioning messages."""
    return _decode_messages(
        messages.where(
            "method IN ('deploy_resp', 'provision_resp') AND node_id IS NOT NULL"
        ),
        _NODE_FIELDS,
    )


def task_messages(messages: DataFrame) -> DataFrame:
    """Decode task-level messages."""
    return _decode_messages(messages.where("node_id IS NULL"), _TASK_FIELDS)


def rejected_messages(decoded: DataFrame, entities: DataFrame, key: str) -> DataFrame:
    """Return messages that are ``unreadable`` or whose ``key`` has no match in ``entities``, with the ``reason``."""
    reason = when(isnull("said"), "unreadable").when(
        isnull("known"), f"unknown_{key.removesuffix('_id')}"
    )
    classified = decoded.join(
        select_with_key(entities, key, lit(True).alias("known")), key, "left"
    ).withColumn("reason", reason)
    return classified.where("reason IS NOT NULL").select(
        "seq", "ts", "task_id", "method", "node_id", "payload", "reason"
    )


def _reports_offline() -> Column:
    return expr("method = 'deploy_resp' AND said.online <=> false")


def _reports_failure() -> Column:
    """Check for a terminal deployment failure: the node is offline, or reports an error with a progress field."""
    return _reports_offline() | expr(
        "method = 'deploy_resp' AND said.status <=> 'error' AND has.progress"
    )


def node_writes(decoded: DataFrame) -> DataFrame:
    """Convert node messages to field writes.

    Deployment messages write the fields they contain; provisioning messages always write status and progress.
    """
    is_deployment = col("method") == "deploy_resp"
    provision_failed = ~is_deployment & is_true(col("said.status") == "error")
    has_failed = provision_failed | _reports_failure()
    provision_error = when(col("has.error_msg"), col("said.error_msg")).otherwise(
        UNKNOWN_ERROR
    )

    def build_error_write(field: str, provision_failure_value: Column) -> Column:
        value = when(provision_failed, provision_failure_value).otherwise(
            col(f"said.{field}")
        )
        return write_if(provision_failed | (is_deployment & col(f"has.{field}")), value)

    progress = when(has_failed, 100).otherwise(col("said.progress"))
    return decoded.where("said IS NOT NULL").select(
        "node_id",
        write_if(~is_deployment | col("has.status"), "said.status").alias(
            "status_write"
        ),
        write_if(~is_deployment | col("has.progress") | has_failed, progress).alias(
            "progress_write"
        ),
        write_if(is_deployment & col("has.online"), "said.online").alias(
            "online_write"
        ),
        build_error_write("error_type", lit("provision")).alias("error_type_write"),
        build_error_write("error_msg", provision_error).alias("error_msg_write"),
        write_if(_reports_offline(), lit(True)).alias("offline_write"),
        lit(1).cast("bigint").alias("applied"),
    )


def apply_node_writes(nodes: DataFrame, aggregated_writes: DataFrame) -> DataFrame:
    """Update nodes with their aggregated writes."""
    message = last_write_or_stored("error_msg_write", "error_msg")
    needs_offline_message = (
        is_written_not_before("offline_write", "error_msg_write")
        & null_if_empty(message).isNull()
    )
    return apply_writes(
        nodes,
        aggregated_writes,
        "node_id",
        error_msg=when(needs_offline_message, OFFLINE_MESSAGE).otherwise(message),
    )


def task_writes(decoded: DataFrame) -> DataFrame:
    """Convert task messages to field writes. Only valid, non-null values are written, so a field is never cleared."""
    return decoded.where("said IS NOT NULL").select(
        "task_id",
        write_if(col("said.status").isin(*TASK_STATUSES), "said.status").alias(
            "status_write"
        ),
        write_if(isnotnull("said.progress"), "said.progress").alias("progress_write"),
        write_if(isnotnull("said.error"), "said.error").alias("error_write"),
        lit(1).cast("bigint").alias("applied"),
    )


def failure_notifications(decoded: DataFrame) -> DataFrame:
    """Return ``(task_id, node_id, message, ts)`` for each node failure that triggers a user notification."""
    fallback = when(_reports_offline(), OFFLINE_MESSAGE).otherwise(UNKNOWN_ERROR)
    message = coalesce(null_if_empty("said.error_msg"), fallback)
    return decoded.where(_reports_failure()).select(
        "task_id", "node_id", message.alias("message"), "ts"
    )


def known_failures(
    notifications: DataFrame, tasks: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return deduplicated notifications for known tasks and nodes, as input for ``NOTIFICATION_FOLD``."""
    return (
        notifications.groupBy(*NOTIFICATION_FOLD.keys)
        .agg(F.min("ts").alias("raised_at"))
        .join(select_with_key(nodes, "node_id"), "node_id", "left_semi")
        .join(select_with_key(tasks, "task_id", "cluster_id"), "task_id")
    )


def notification_feed(notifications: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the user-facing notification feed with date, time, read status and per-cluster unread count."""
    join_keys = ["task_id", "node_id"]
    body = json_values.decode(
        "body", "array<struct<task_id: bigint, node_id: bigint, status: string>>"
    )
    status_updates = (
        filter_accepted_requests(requests, "PUT", "/api/notifications")
        .select("ts", "seq", posexplode(body).alias("position", "item"))
        .select("ts", "seq", "position", "item.*")
    )
    feed = notifications.join(
        get_latest_per_key(status_updates, join_keys, ["ts", "seq", "position"]),
        join_keys,
        "left",
    ).select(
        *join_keys,
        "message",
        "cluster_id",
        "raised_at",
        format_utc("raised_at", "dd-MM-yyyy").alias("date_text"),
        format_utc("raised_at", "HH:mm:ss").alias("time_text"),
        expr("if(status = 'read', 'read', 'unread') AS status"),
    )
    unread_counts = feed.groupBy(col("cluster_id").alias("counted")).agg(
        expr("count_if(status = 'unread') AS unread_in_cluster")
    )
    return feed.join(unread_counts, expr("cluster_id <=> counted")).drop("counted")


def service_events(tasks: DataFrame) -> DataFrame:
    """Extract single-role service start and stop events from tasks, as input for ``SERVICE_FOLD``."""
    commands = with_computed(
        tasks,
        order=json_values.decode("payload", "struct<role: string, action: string>"),
    )
    return commands.where(
        (col("order.role") != "all") & col("order.action").isin(*SERVICE_ROLLBACKS)
    ).selectExpr(
        "id",
        "ts",
        "cluster_id",
        "order.role",
        "struct(ts, id, order.action, status = 'error' AS failed) AS last_event",
        "1L AS events",
    )


def service_states(aggregated_events: DataFrame, clusters: DataFrame) -> DataFrame:
    """Derive ``role_status`` from the latest event for each service in a known cluster."""
    action = col("last_event.action")
    is_restartable = (col("cluster_type") == RESTARTABLE_CLUSTER_TYPE) & (
        col("events") > 1
    )
    status = (
        when(col("last_event.failed"), lookup(SERVICE_ROLLBACKS, action))
        .when(action != "stop", RUNNING)
        .when(is_restartable, STOPPED)
        .otherwise(NOT_STARTED)
    )
    return aggregated_events.join(
        select_with_key(clusters, "cluster_id", "cluster_type"), "cluster_id"
    ).select(
        "cluster_id",
        "role",
        status.alias("role_status"),
        col("last_event.id").alias("last_task_id"),
        "events",
    )
