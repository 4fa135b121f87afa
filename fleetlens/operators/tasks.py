"""Task hierarchies: rolling up status and progress, and applying task outcomes to clusters and nodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    expr,
    format_string,
    isnotnull,
    lit,
    min_by,
    nullifzero,
    size,
    sort_array,
    struct,
    when,
)

from fleetlens.functions.arrays import collect_sorted, sorted_set
from fleetlens.functions.fleet import is_offline
from fleetlens.functions.scalars import (
    divide_floor,
    divide_truncate,
    is_true,
    lookup,
    or_default,
)
from fleetlens.operators.graphs import connected_components, rollup_hierarchy
from fleetlens.operators.inventory import compute_cluster_flags
from fleetlens.operators.lookups import select_with_key
from fleetlens.operators.ordering import with_row_numbers
from fleetlens.operators.rows import get_latest_per_key, overwrite_columns, update_rows
from fleetlens.sources.staging import stage

ABORTED_MESSAGE = "Task aborted"
# Network verification derives its outcome from probe results; completed subtasks do not make it ready.
ROLLUP_EXEMPT_TASK = "verify_networks"
PRE_CHECKS = ("check_before_deployment", "check_networks")

# Cluster status after a task finishes, keyed by "<task name> <task status>".
CLUSTER_OUTCOMES = {
    "deploy ready": "operational",
    "deploy error": "error",
    "deployment error": "error",
    "provision error": "error",
    "stop_deployment ready": "stopped",
    "stop_deployment error": "error",
    "update ready": "operational",
    "update error": "update_error",
}
# Error type of a failed node, keyed by "<task name> <task status> <node status>".
NODE_FAILURES = {
    "deployment error deploying": "deploy",
    "provision error provisioning": "provision",
    "update error deploying": "deploy",
}


def _aggregate_child_status() -> Column:
    """Aggregate child statuses: ``ready`` if all are ready, ``error`` if any failed, otherwise null."""
    return expr(
        "CASE WHEN bool_and(status = 'ready') THEN 'ready' WHEN bool_or(status = 'error') THEN 'error' END"
    )


def task_trees(tasks: DataFrame) -> DataFrame:
    """Return ``(id, tree)``, where ``tree`` identifies the task's connected component in the parent-child graph."""
    components = connected_components(
        tasks.selectExpr("id AS a", "parent_id AS b")
    ).withColumnRenamed("vertex", "id")
    return tasks.join(components, "id", "left").selectExpr(
        "id", "coalesce(component, id) AS tree"
    )


def propagate_statuses(tasks: DataFrame) -> DataFrame:
    """Propagate completion and failure from subtasks to their ancestors."""
    is_finished = expr(
        f"verdict = 'error' OR (verdict = 'ready' AND name != '{ROLLUP_EXEMPT_TASK}')"
    )
    updates = {
        "status": when(is_finished, col("verdict")).otherwise(col("status")),
        "progress": when(is_finished, 100).otherwise(col("progress")),
    }
    projected_tasks = tasks.select("id", "parent_id", "name", "status", "progress")
    return overwrite_columns(
        tasks,
        rollup_hierarchy(
            projected_tasks, [_aggregate_child_status().alias("verdict")], updates
        ),
        "id",
        list(updates),
    )


def _aggregate_weighted_progress() -> Column:
    """Aggregate progress as a weighted mean, rounded half up. Weights are scaled by 10^6 for exact arithmetic."""
    scaled_weight = (
        or_default(col("weight").try_cast("decimal(20,6)"), 1) * 1_000_000
    ).cast("decimal(20,0)")
    total_weight = F.sum(when(isnotnull("progress"), scaled_weight))
    weighted_sum = F.sum(scaled_weight * col("progress"))
    doubled_sum = 2 * when(total_weight < 0, -weighted_sum).otherwise(weighted_sum)
    return when(
        total_weight != 0,
        divide_floor(
            doubled_sum + F.abs(total_weight), 2 * F.abs(total_weight)
        ).try_cast("int"),
    ).otherwise(0)


def rollup_tasks(tasks: DataFrame) -> DataFrame:
    """Derive each parent task's status, progress and message from its children.

    If the rollup fails a parent, its running children are marked as aborted.
    """
    success_message = expr(
        "if(verdict = 'ready' AND message IS NOT NULL, struct(ts, id, message), NULL)"
    )
    error_message = when(
        (col("status") == "error") & ~col("message").isin("", ABORTED_MESSAGE),
        col("message"),
    )
    summary_aggs = [
        _aggregate_child_status().alias("verdict"),
        _aggregate_weighted_progress().alias("mean_progress"),
    ]
    message_aggs = [
        collect_sorted(success_message)["message"].alias("reports"),
        sort_array(collect_set(error_message)).alias("complaints"),
    ]
    derived_columns = {
        "status": coalesce("verdict", "status"),
        "progress": expr("if(verdict IS NULL, mean_progress, 100)"),
        "message": expr(
            r"if(verdict IS NULL, message, array_join(if(verdict = 'ready', reports, complaints), '\n'))"
        ),
        "aborts": expr("verdict <=> 'error'"),
    }
    is_exempt = col("name") == ROLLUP_EXEMPT_TASK
    updates = {
        name: when(is_exempt, col(name)).otherwise(value)
        for name, value in derived_columns.items()
    }
    projected_tasks = tasks.selectExpr(
        "id",
        "parent_id",
        "name",
        "status",
        "progress",
        "weight",
        "message",
        "ts",
        "false AS aborts",
    )
    parents = rollup_hierarchy(projected_tasks, summary_aggs, updates, message_aggs)
    is_aborted = is_true("aborts") & (col("status") == "running")
    abort_values = {"status": "error", "progress": 100, "message": ABORTED_MESSAGE}
    return (
        overwrite_columns(tasks, parents, "id", list(abort_values))
        .join(
            select_with_key(parents.where("aborts"), "parent_id", "aborts"),
            "parent_id",
            "left",
        )
        .withColumns(
            {
                name: when(is_aborted, value).otherwise(col(name))
                for name, value in abort_values.items()
            }
        )
        .select(tasks.columns)
    )


def get_latest_outcomes(
    tasks: DataFrame, clusters: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return ``(cluster_id, outcome)`` for the latest task that affects each cluster's status.

    A deployment that failed a pre-check before modifying a new cluster leaves that cluster unchanged.
    """
    task_outcomes = tasks.select(
        "id", "cluster_id", "ts", concat_ws(" ", "name", "status").alias("outcome")
    )
    latest_outcomes = get_latest_per_key(
        task_outcomes.where(col("outcome").isin(*CLUSTER_OUTCOMES)),
        ["cluster_id"],
        ["ts", "id"],
    )
    failed_checks = tasks.where(
        col("name").isin(*PRE_CHECKS) & (col("status") == "error")
    )
    return (
        latest_outcomes.join(
            failed_checks.selectExpr(
                "parent_id AS id", "true AS stopped_early"
            ).distinct(),
            "id",
            "left",
        )
        .join(compute_cluster_flags(clusters, nodes), "cluster_id")
        .where("outcome != 'deploy error' OR stopped_early IS NULL OR is_locked")
        .select("cluster_id", "outcome")
    )


def apply_cluster_outcomes(clusters: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply the latest outcome to each cluster. A successful update makes the pending release the current one."""
    updates = {
        "status": lookup(CLUSTER_OUTCOMES, "change.outcome"),
        "release_id": expr(
            "if(change.outcome = 'update ready', coalesce(pending_release_id, release_id), release_id)"
        ),
        "pending_release_id": expr(
            "if(change.outcome = 'update ready', NULL, pending_release_id)"
        ),
    }
    return update_rows(clusters, outcomes, "cluster_id", updates)


def apply_node_outcomes(nodes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Mark in-progress nodes as ready or failed based on their cluster's latest outcome."""
    transition_key = concat_ws(" ", "outcome", "status")
    is_deployed = transition_key == "deploy ready deploying"
    error_type = lookup(NODE_FAILURES, transition_key)
    updates = {
        "status": when(is_deployed, "ready")
        .when(error_type.isNotNull(), "error")
        .otherwise(col("status")),
        "progress": when(is_deployed, 100)
        .when(error_type.isNotNull(), 0)
        .otherwise(col("progress")),
        "error_type": coalesce(error_type, "error_type"),
    }
    return (
        nodes.join(outcomes, "cluster_id", "left")
        .withColumns(updates)
        .select(nodes.columns)
    )


def lookup_task_nodes(tasks: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each task that references nodes, report the node IDs that are unknown or outside the task's cluster."""
    foreign_node_id = expr(
        "if(found AND node_cluster IS DISTINCT FROM cluster_id, node_id, NULL)"
    )
    return (
        select_with_key(
            tasks,
            "task_id",
            "cluster_id",
            explode(sorted_set("node_ids")).alias("node_id"),
        )
        .join(
            nodes.selectExpr(
                "id AS node_id", "cluster_id AS node_cluster", "true AS found"
            ),
            "node_id",
            "left",
        )
        .groupBy("task_id")
        .agg(
            F.count("*").cast("int").alias("requested"),
            F.count("found").cast("int").alias("found"),
            collect_sorted(expr("if(found, NULL, node_id)")).alias("missing_ids"),
            collect_sorted(foreign_node_id).alias("foreign_ids"),
        )
    )


def compute_rollout_progress(clusters: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each cluster's mean deployment and provisioning progress.

    Offline nodes do not block a deployment, so each also counts as an extra finished node in the deployment mean.
    """
    status = col("status")
    progress = or_default("progress", 0)
    deployment_progress = when(status.isin("discover", "provisioned"), 0).when(
        status.isin("deploying", "ready"), progress
    )
    provisioning_progress = when(status.isin("provisioning", "provisioned"), progress)

    def average_progress(node_progress: Column, extra_finished: Column) -> Column:
        total = or_default(F.sum(node_progress), 0) + 100 * extra_finished
        count = F.count(node_progress) + extra_finished
        return divide_truncate(total, nullifzero(count)).cast("int")

    cluster_progress = nodes.groupBy("cluster_id").agg(
        average_progress(deployment_progress, count_if(is_offline())).alias(
            "deployment_progress"
        ),
        average_progress(provisioning_progress, lit(0)).alias("provisioning_progress"),
    )
    return select_with_key(clusters, "cluster_id").join(
        cluster_progress, "cluster_id", "left"
    )


def summarize_failures(
    clusters: DataFrame,
    nodes: DataFrame,
    error_types: tuple[str, ...] = ("deploy", "provision"),
) -> DataFrame:
    """List the names and error messages of each cluster's failed or offline nodes with the given error types."""
    failed_nodes = nodes.where(
        col("error_type").isin(*error_types)
        & ((col("status") == "error") | is_offline())
    )
    name = format_string("'%s'", or_default("name", ""))
    detail = concat_ws(": ", name, or_default("error_msg", "Unknown error"))
    return (
        failed_nodes.groupBy("cluster_id")
        .agg(
            collect_sorted(
                struct("id", name.alias("name"), detail.alias("detail"))
            ).alias("failures")
        )
        .join(select_with_key(clusters, "cluster_id"), "cluster_id")
        .select(
            "cluster_id",
            size("failures").cast("bigint").alias("failed_nodes"),
            array_join("failures.name", ", ").alias("names"),
            array_join("failures.detail", "\n").alias("details"),
        )
    )


def compute_rollout_durations(
    decoded_messages: DataFrame, tasks: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Compute run counts by outcome and duration statistics of successful runs, per cluster and method.

    A run is the set of messages for one task, node and method. It lasts from its first message to the first with a
    terminal status. Percentiles are exact: runs are ranked by a range-partitioned sort, regardless of cluster size.
    """
    group_keys = ["cluster_id", "method"]
    terminal_event = when(
        col("said.status").isin("error", "ready", "provisioned"),
        struct("ts", "seq", "said.status"),
    )
    runs = stage(
        decoded_messages.groupBy("task_id", "node_id", "method")
        .agg(F.min("ts").alias("began"), F.min(terminal_event).alias("ended"))
        .join(select_with_key(tasks, "task_id", "cluster_id"), "task_id")
        .join(select_with_key(nodes, "node_id"), "node_id")
        .selectExpr(
            *group_keys,
            "node_id",
            "ended.status",
            "unix_micros(ended.ts) - unix_micros(began) AS micros",
        )
    )
    counts = runs.groupBy(*group_keys).agg(
        expr("count_if(status != 'error') AS succeeded"),
        expr("count_if(status = 'error') AS failed"),
        expr("count_if(status IS NULL) AS unfinished"),
    )
    counts = stage(counts.withColumn("group", struct(*group_keys)))

    def compute_percentile(percent: int) -> Column:
        return (
            F.min(when(100 * col("rank") >= percent * col("succeeded"), col("micros")))
            / 1e6
        )

    ranked_runs = with_row_numbers(
        runs.where("status != 'error'"), group_keys, ["micros"], "rank"
    )
    # A struct join key makes the join null-safe, so rows with a null cluster_id still match.
    durations = counts.join(
        ranked_runs.select(
            struct(*group_keys).alias("group"), "node_id", "micros", "rank"
        ),
        "group",
        "left",
    )
    return durations.groupBy(counts.drop("group").columns).agg(
        (avg("micros") / 1e6).alias("mean_seconds"),
        compute_percentile(50).alias("median_seconds"),
        compute_percentile(95).alias("p95_seconds"),
        min_by("node_id", struct(-col("micros"), "node_id")).alias("slowest_node_id"),
    )
