"""Bulk maintenance jobs for the fleet tables. Each job publishes all of its tables in a single commit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import lifecycle
from fleetlens.operators.lookups import select_with_key
from fleetlens.operators.rows import where_in, where_not_in
from fleetlens.sources.snapshots import Draft
from fleetlens.sources.staging import stage
from fleetlens.sources.tables import Fleet

STUCK_STATUSES = ("deployment", "error")


def cluster_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    names: Sequence[str] | DataFrame | None = None,
) -> DataFrame:
    """Mark stuck clusters as operational and delete their tasks.

    ``names`` is a list or single-column DataFrame of cluster names. If omitted, all clusters with status
    ``deployment`` or ``error`` are repaired. Updates ``clusters`` and ``tasks`` and writes ``unmatched_cluster_names``.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    if names is None:
        names = where_in(fleet.clusters, "status", STUCK_STATUSES).select("name")
    elif not isinstance(names, DataFrame):
        names = spark.createDataFrame(list(names), "string")
    cluster_ids = select_with_key(where_in(fleet.clusters, "name", names), "cluster_id")
    summary = lifecycle.summarize_repairs(fleet.clusters, fleet.tasks, cluster_ids)
    with fleet.commit("cluster_repair") as draft:
        draft.replace(
            "clusters",
            lifecycle.set_cluster_status(fleet.clusters, cluster_ids, "operational"),
        )
        draft.replace("tasks", where_not_in(fleet.tasks, "cluster_id", cluster_ids))
        draft.replace(
            "unmatched_cluster_names",
            names.toDF("name").subtract(fleet.clusters.select("name")),
        )
    return summary


def _reset_to_discovery(
    fleet: Fleet, draft: Draft, tasks: DataFrame, cluster_status: str
) -> DataFrame:
    """Update the nodes and clusters affected by the given successful tasks and return the reset nodes."""
    nodes_to_reset = lifecycle.find_nodes_to_reset(tasks, fleet.clusters, fleet.nodes)
    draft.replace("nodes", lifecycle.reset_nodes(fleet.nodes, nodes_to_reset))
    cluster_ids = lifecycle.get_task_cluster_ids(tasks, fleet.clusters)
    draft.replace(
        "clusters",
        lifecycle.set_cluster_status(fleet.clusters, cluster_ids, cluster_status),
    )
    state_columns = (
        "cluster_id",
        "status",
        "online",
        "pending_addition",
        "pending_deletion",
        "roles",
        "pending_roles",
    )
    return select_with_key(draft.read("nodes"), "node_id", *state_columns).join(
        nodes_to_reset, "node_id"
    )


def cluster_reset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move the nodes of reset clusters back to discovery, making their roles pending and releasing their addresses.

    Updates ``nodes`` and sets the reset clusters to status ``new`` in ``clusters``. Returns the reset nodes.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    with fleet.commit("cluster_reset") as draft:
        return _reset_to_discovery(
            fleet,
            draft,
            lifecycle.filter_successful_tasks(fleet.tasks, "reset_environment"),
            "new",
        )


def deployment_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean up stopped deployments by resetting their nodes to discovery and deleting their rollout tasks.

    Only each cluster's latest stop task applies, and it is ignored if a rollout started after it.
    Updates ``nodes``, ``clusters`` and ``tasks``. Returns the reset nodes with the same schema as ``cluster_reset``.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    stop_tasks = stage(lifecycle.get_active_stop_tasks(fleet.tasks))
    with fleet.commit("deployment_stop") as draft:
        draft.replace(
            "tasks",
            lifecycle.remove_rollout_tasks(
                fleet.tasks, lifecycle.get_task_cluster_ids(stop_tasks, fleet.clusters)
            ),
        )
        return _reset_to_discovery(fleet, draft, stop_tasks, "stopped")


def removal_cascade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cascade cluster and node deletions to dependent rows and list each deleted or detached row."""
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    table_names = (
        "clusters",
        "nodes",
        "networks",
        "tasks",
        "deploy_steps",
        "task_messages",
    )
    tables = {name: fleet.table(name) for name in table_names}
    updated_tables, changes = lifecycle.cascade_deletes(
        tables, stage(lifecycle.find_deletions(tables))
    )
    with fleet.commit("removal_cascade") as draft:
        for name, df in updated_tables.items():
            draft.replace(name, df)
        draft.replace("removals", changes)
    return fleet.table("removals")


def schema_upgrade_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate nodes and clusters to the schema in which each node has a group, disk settings and its own override.

    Returns each node's migrated fields and its cluster's remaining overrides.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    with fleet.commit("schema_upgrade_backfill") as draft:
        draft.replace("clusters", lifecycle.migrate_clusters(fleet.clusters))
        draft.replace(
            "moved_overrides",
            lifecycle.extract_node_overrides(fleet.nodes, fleet.clusters),
        )
        draft.replace(
            "nodes",
            lifecycle.migrate_nodes(
                fleet.nodes, fleet.clusters, draft.read("moved_overrides")
            ),
        )
    return (
        select_with_key(
            fleet.nodes,
            "node_id",
            "cluster_id",
            "group_id",
            "user_set",
            "replaced_info",
        )
        .join(
            fleet.table("moved_overrides").selectExpr("node_id", "true AS moved"),
            "node_id",
            "left",
        )
        .join(
            fleet.clusters.selectExpr(
                "id AS cluster_id", "replaced_info AS cluster_info"
            ),
            "cluster_id",
            "left",
        )
        .fillna({"moved": False})
        .drop("cluster_id")
    )
