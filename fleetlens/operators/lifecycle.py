"""Bulk operations on the fleet tables: inserts, resets, repairs, deletes and migrations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
)

from fleetlens.functions import documents, json_values
from fleetlens.functions.arrays import has_item, items, sorted_set
from fleetlens.functions.fleet import held_roles
from fleetlens.functions.scalars import or_default
from fleetlens.operators.graphs import with_descendants
from fleetlens.operators.lookups import (
    get_assigned_network_ids,
    cluster_nodes,
    select_with_key,
)
from fleetlens.operators.rows import (
    get_latest_per_key,
    union_all,
    update_rows,
    where_in,
    where_not_in,
    with_computed,
)
from fleetlens.sources.json_files import TIMESTAMP_OPTIONS
from fleetlens.sources.staging import stage

ROLLOUT_TASKS = ("deploy", "deployment", "provision")
# Default values for the missing fields of a new node.
NEW_NODE_DEFAULTS = {
    "status": "discover",
    "online": True,
    "progress": 0,
    "pending_addition": False,
    "pending_deletion": False,
    "replaced_info": "{}",
}
# Default for the per-node disk settings column added by the schema migration.
DEFAULT_USER_SET = '{"mysql_disk":"","var_dir_disk":""}'


def insert_nodes(nodes: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append rows to the node table. ``new_rows`` may omit columns that it has no values for."""
    aligned_rows = union_all([nodes.limit(0), new_rows]).select(nodes.columns)
    return nodes.unionByName(aligned_rows.fillna(NEW_NODE_DEFAULTS))


def filter_successful_tasks(tasks: DataFrame, name: str) -> DataFrame:
    """Return the successful tasks with the given name."""
    return tasks.where((col("name") == name) & (col("status") == "ready"))


def get_task_cluster_ids(tasks: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the ``cluster_id`` of each existing cluster referenced by ``tasks``."""
    return select_with_key(clusters, "cluster_id").join(
        tasks.select("cluster_id").distinct(), "cluster_id", "left_semi"
    )


def get_active_stop_tasks(tasks: DataFrame) -> DataFrame:
    """Return each cluster's latest successful stop task, unless a rollout followed it. Null timestamps sort first."""
    events = filter_successful_tasks(tasks, "stop_deployment").union(
        where_in(tasks, "name", ROLLOUT_TASKS)
    )
    latest = get_latest_per_key(
        events.select("cluster_id", "ts", "id", "name", "node_ids"),
        ["cluster_id"],
        ["ts", "id"],
    )
    return latest.where("name = 'stop_deployment'")


def remove_rollout_tasks(tasks: DataFrame, cluster_ids: DataFrame) -> DataFrame:
    """Remove the given clusters' rollout tasks and all their subtasks."""
    rollouts = where_in(
        where_in(tasks, "name", ROLLOUT_TASKS), "cluster_id", cluster_ids
    )
    return where_not_in(tasks, "id", with_descendants(tasks, rollouts.select("id")))


def find_nodes_to_reset(
    reset_tasks: DataFrame, clusters: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the cluster nodes listed in one of their own cluster's ``reset_tasks``, with their leased IPs."""
    targets = reset_tasks.select(
        "cluster_id", explode("node_ids").alias("id")
    ).distinct()
    matched_nodes = cluster_nodes(nodes, clusters).join(
        targets, ["cluster_id", "id"], "left_semi"
    )
    return select_with_key(
        matched_nodes, "node_id", sorted_set("leases.ip").alias("freed_ips")
    )


def reset_nodes(nodes: DataFrame, resets: DataFrame) -> DataFrame:
    """Return the node table with the given nodes reset to discovery and their roles moved back to pending."""
    updates = {
        "status": lit("discover"),
        "online": lit(False),
        "pending_addition": lit(True),
        "pending_deletion": lit(False),
        "roles": array(),
        "pending_roles": held_roles(),
        "primary_roles": array(),
        "leases": array(),
    }
    return update_rows(nodes, resets.select("node_id"), "node_id", updates)


def set_cluster_status(
    clusters: DataFrame, cluster_ids: DataFrame, status: str
) -> DataFrame:
    return update_rows(clusters, cluster_ids, "cluster_id", {"status": lit(status)})


def summarize_repairs(
    clusters: DataFrame, tasks: DataFrame, repaired_ids: DataFrame
) -> DataFrame:
    """Report whether each cluster was repaired, its resulting status, and its dropped and remaining task counts."""
    return (
        select_with_key(clusters, "cluster_id", "status")
        .join(repaired_ids.withColumn("repaired", lit(True)), "cluster_id", "left")
        .join(tasks.groupBy("cluster_id").count(), "cluster_id", "left")
        .fillna({"repaired": False, "count": 0})
        .selectExpr(
            "cluster_id",
            "repaired",
            "if(repaired, 'operational', status) AS status",
            "if(repaired, count, 0) AS tasks_dropped",
            "if(repaired, 0, count) AS tasks_left",
        )
    )


def find_deletions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, row_id)`` for deleted clusters, their dependent rows, and nodes reported as removed."""
    deleted_cluster_ids = get_task_cluster_ids(
        filter_successful_tasks(tables["tasks"], "cluster_deletion"), tables["clusters"]
    )
    responses = tables["task_messages"].where(
        "method IN ('remove_nodes_resp', 'remove_cluster_resp')"
    )
    responses = with_computed(
        responses, said=json_values.decode("payload", "struct<result: string>")
    )
    removed_node_ids = (
        responses.where("said.result IN ('removed', 'inaccessible')")
        .select("node_id")
        .distinct()
    )
    rows_to_delete = [
        ("clusters", deleted_cluster_ids.toDF("id")),
        *(
            (name, where_in(tables[name], "cluster_id", deleted_cluster_ids))
            for name in ("networks", "tasks", "nodes")
        ),
        ("nodes", where_in(tables["nodes"], "id", removed_node_ids)),
    ]
    ids = (
        select_with_key(rows, "row_id", lit(name).alias("table_name"))
        for name, rows in rows_to_delete
    )
    return union_all(ids).distinct()


def _find_deleted_network_refs(nodes: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Return ``(node_id, lost)`` for nodes whose leases or interfaces reference deleted networks."""
    referenced_id = explode(
        array_union(get_assigned_network_ids(), items("leases.network_id"))
    ).alias("network_id")
    dangling_refs = where_in(
        select_with_key(nodes, "node_id", referenced_id), "network_id", deleted_ids
    )
    return dangling_refs.groupBy("node_id").agg(
        collect_list("network_id").alias("lost")
    )


def _detach_networks(nodes: DataFrame, dangling_refs: DataFrame) -> DataFrame:
    def is_retained(network_id: Column) -> Column:
        return ~has_item("change.lost", network_id)

    def drop_deleted_networks(interface: Column) -> Column:
        return interface.withField(
            "network_ids", F.filter(interface["network_ids"], is_retained)
        )

    leases = F.filter("leases", lambda lease: is_retained(lease["network_id"]))
    return update_rows(
        nodes,
        dangling_refs,
        "node_id",
        {
            "leases": leases,
            "interfaces": transform("interfaces", drop_deleted_networks),
        },
    )


def cascade_deletes(
    tables: Mapping[str, DataFrame], deletions: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the updated tables, and ``(table_name, row_id, action)`` for each deleted or detached row.

    Nodes are detached from deleted networks. Messages are kept as history, with references to deleted rows nulled.
    """

    def select_deleted(table_name: str, *columns: str) -> DataFrame:
        return deletions.where(col("table_name") == table_name).selectExpr(
            *(columns or ["row_id"])
        )

    entity_tables = ("clusters", "networks", "tasks", "nodes")
    remaining = {
        name: where_not_in(tables[name], "id", select_deleted(name))
        for name in entity_tables
    }
    dangling_refs = stage(
        _find_deleted_network_refs(remaining["nodes"], select_deleted("networks"))
    )
    messages = (
        tables["task_messages"]
        .join(
            select_deleted("tasks", "row_id AS task_id", "true AS task_gone"),
            "task_id",
            "left",
        )
        .join(
            select_deleted("nodes", "row_id AS node_id", "true AS node_gone"),
            "node_id",
            "left",
        )
    )
    foreign_key_updates = {
        "task_id": expr("if(task_gone, NULL, task_id)"),
        "node_id": expr("if(node_gone, NULL, node_id)"),
    }
    updated_tables = remaining | {
        "nodes": _detach_networks(remaining["nodes"], dangling_refs),
        "deploy_steps": where_not_in(
            tables["deploy_steps"], "cluster_id", select_deleted("clusters")
        ),
        "task_messages": messages.withColumns(foreign_key_updates).select(
            tables["task_messages"].columns
        ),
    }
    changes = (
        deletions.selectExpr("table_name", "row_id", "'deleted' AS action")
        .union(dangling_refs.selectExpr("'nodes'", "node_id", "'detached'"))
        .union(
            messages.where("task_gone OR node_gone")
            .selectExpr("'task_messages'", "seq", "'detached'")
            .distinct()
        )
    )
    return updated_tables, changes


def migrate_clusters(clusters: DataFrame) -> DataFrame:
    """Migrate clusters to the new schema by removing the per-node entries from their overrides."""
    return clusters.withColumn(
        "replaced_info",
        or_default(documents.canonical("replaced_info", without=["nodes"]), "{}"),
    )


def extract_node_overrides(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``(node_id, override)`` with each node's first override from its own cluster in the legacy schema."""
    exploded_overrides = posexplode(
        documents.list_items("replaced_info", "nodes")
    ).alias("position", "item")
    return (
        select_with_key(clusters, "cluster_id", exploded_overrides)
        .groupBy(
            "cluster_id",
            json_values.decode("item", "struct<uid: string>")["uid"].alias("uid"),
        )
        .agg(min_by("item", "position").alias("override"))
        .join(
            nodes.selectExpr("id AS node_id", "cluster_id", "string(id) AS uid"),
            ["cluster_id", "uid"],
        )
        .select("node_id", "override")
    )


def migrate_nodes(
    nodes: DataFrame, clusters: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Migrate nodes to the new schema: add ``user_set``, backfill ``group_id`` and store overrides on each node."""
    if "user_set" not in nodes.columns:
        nodes = nodes.withColumn("user_set", lit(DEFAULT_USER_SET))
    return (
        nodes.withColumn("own_info", documents.canonical("replaced_info"))
        .join(
            select_with_key(clusters, "cluster_id", "default_group_id"),
            "cluster_id",
            "left",
        )
        .join(overrides, expr("id = node_id"), "left")
        .withColumn("group_id", coalesce("group_id", "default_group_id"))
        .withColumn("replaced_info", coalesce("override", "own_info", lit("{}")))
        .select(nodes.columns)
    )


def compare_tables(
    sources: Mapping[str, DataFrame], copies: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``(table_name, rows_copied, rows_differing)`` for each table that has rows on either side.

    Rows differ if they appear on only one side, counting duplicates. They are compared by SHA-256 digest, so the
    shuffle carries 32 bytes per row regardless of row width.
    """
    digest = unhex(sha2(to_json(struct("*"), TIMESTAMP_OPTIONS), 256)).alias("digest")
    digests = union_all(
        rows.select(lit(name).alias("table_name"), digest, lit(sign).alias("sign"))
        for sign, tables in ((-1, sources), (1, copies))
        for name, rows in tables.items()
    )
    return (
        digests.groupBy("table_name", "digest")
        .agg(expr("count_if(sign > 0) AS copied"), F.sum("sign").alias("surplus"))
        .groupBy("table_name")
        .agg(
            F.sum("copied").alias("rows_copied"),
            F.sum(F.abs("surplus")).alias("rows_differing"),
        )
    )
