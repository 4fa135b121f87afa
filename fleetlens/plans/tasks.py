"""Jobs that track task state and rollout progress."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import tasks
from fleetlens.operators.feedback import node_messages
from fleetlens.operators.lookups import cluster_nodes, select_with_key
from fleetlens.operators.rows import union_all
from fleetlens.sources.staging import stage
from fleetlens.sources.tables import Fleet


def task_tree_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll up status, progress and messages through each task tree and update ``tasks``."""
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    return select_with_key(
        fleet.publish("tasks", tasks.rollup_tasks(fleet.tasks)),
        "task_id",
        "status",
        "progress",
        "message",
    )


def task_outcome_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update ``clusters`` and ``nodes`` with the outcome of each cluster's latest finished task."""
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    outcomes = stage(
        tasks.get_latest_outcomes(fleet.tasks, fleet.clusters, fleet.nodes)
    )
    with fleet.commit("task_outcome_apply") as draft:
        draft.replace(
            "clusters", tasks.apply_cluster_outcomes(fleet.clusters, outcomes)
        )
        draft.replace("nodes", tasks.apply_node_outcomes(fleet.nodes, outcomes))
    nodes = cluster_nodes(fleet.nodes, fleet.clusters).selectExpr(
        "'node' AS kind", "id", "status", "progress", "error_type"
    )
    return union_all(
        [
            nodes,
            fleet.clusters.selectExpr(
                "'cluster' AS kind", "id", "status", "release_id"
            ),
        ]
    )


def task_node_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the nodes referenced by each task and report ids that are missing or outside the task's cluster."""
    fleet = Fleet(spark, data_dir)
    return tasks.lookup_task_nodes(fleet.tasks, fleet.nodes)


def rollout_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's deployment and provisioning progress from its nodes."""
    fleet = Fleet(spark, data_dir)
    return tasks.compute_rollout_progress(fleet.clusters, fleet.nodes)


def failure_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize node deployment and provisioning failures and their causes per cluster."""
    fleet = Fleet(spark, data_dir)
    return tasks.summarize_failures(fleet.clusters, fleet.nodes)


def rollout_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute node provisioning and deployment durations, failure frequency and the slowest node per cluster."""
    fleet = Fleet(spark, data_dir)
    return tasks.compute_rollout_durations(
        node_messages(fleet.task_messages), fleet.tasks, fleet.nodes
    )
