"""Views of the node table: searches, flags, nested records and duplicate keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    lower,
    map_from_entries,
    nullif,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from fleetlens.functions.arrays import (
    has_item,
    items,
    sort_by_fields,
    collect_sorted,
    sorted_set,
)
from fleetlens.functions.fleet import (
    bonds,
    failed_with,
    has_pending_roles,
    held_roles,
    is_not_pending_deletion,
    nics,
    node_macs,
    ranked_role,
)
from fleetlens.functions.scalars import is_true, natural_sort_key, or_default
from fleetlens.operators.graphs import connected_components
from fleetlens.operators.hardware import UNSET_FIRMWARE_TEXT
from fleetlens.operators.lookups import get_assigned_network_ids, select_with_key
from fleetlens.operators.ordering import with_row_numbers
from fleetlens.operators.rows import prepare_skew_join, union_all


def search_nodes(nodes: DataFrame, query: str) -> DataFrame:
    """Find nodes whose ``name mac`` contains ``query`` (case-insensitive), numbered in natural sort order by name."""
    name = lower(or_default("name", ""))
    matches = nodes.where(
        concat_ws(" ", name, lower("mac")).contains(lower(lit(query)))
    )
    matches = select_with_key(
        matches, "node_id", "name", "mac", natural_sort_key(name).alias("sort_key")
    )
    return with_row_numbers(matches, [], ["sort_key", "node_id"], "row_no").select(
        "node_id", "row_no", "name", "mac"
    )


def build_action_flags() -> dict[str, Column]:
    """Build flags for the actions that a node needs or is eligible for. Flags are never null."""
    status = col("status")
    return {
        "needs_delete": ~is_not_pending_deletion() | failed_with("deletion"),
        "needs_provision": is_true("pending_addition")
        | (is_not_pending_deletion() & failed_with("provision")),
        "needs_redeploy": is_not_pending_deletion()
        & (status.isin("error", "provisioned") | has_pending_roles()),
        "can_upgrade": status.isin("ready", "provisioned") | failed_with("deploy"),
        "can_start_stop": status == "ready",
    }


def compute_node_action_flags(nodes: DataFrame) -> DataFrame:
    return select_with_key(
        nodes,
        "node_id",
        *(flag.alias(name) for name, flag in build_action_flags().items())
    )


def compute_cluster_flags(clusters: DataFrame, nodes: DataFrame) -> DataFrame:
    """Flag whether each cluster has locked settings, uses bonds or has pending node changes."""
    node_summary = nodes.groupBy("cluster_id").agg(
        bool_or(col("status") == "ready").alias("has_ready_nodes"),
        bool_or(has_item("interfaces.type", "bond")).alias("has_bonds"),
        bool_or(
            is_true("pending_addition")
            | ~is_not_pending_deletion()
            | has_pending_roles()
        ).alias("has_changes"),
    )
    return (
        select_with_key(clusters, "cluster_id", "status")
        .join(node_summary, "cluster_id", "left")
        .select(
            "cluster_id",
            (~col("status").isin("new", "stopped") | is_true("has_ready_nodes")).alias(
                "is_locked"
            ),
            is_true("has_bonds").alias("has_bonds"),
            is_true("has_changes").alias("has_changes"),
        )
    )


def build_node_details(
    nodes: DataFrame, clusters: DataFrame, networks: DataFrame
) -> DataFrame:
    """Build one nested record per node, resolving network IDs to names and dropping unknown networks."""
    referenced_ids = array_union(get_assigned_network_ids(), items("leases.network_id"))
    network_names = (
        nodes.select("id", explode(referenced_ids).alias("network_id"))
        .join(select_with_key(networks, "network_id", "name"), "network_id")
        .groupBy("id")
        .agg(
            map_from_entries(collect_list(struct("network_id", "name"))).alias(
                "network_names"
            )
        )
    )

    def get_network_name(network_id: Column) -> Column:
        return try_element_at("network_names", network_id)

    def get_interface_networks(interface: Column) -> Column:
        return items(
            transform(sorted_set(interface["network_ids"]), get_network_name)
        ).alias("networks")

    def describe_bond(bond: Column) -> Column:
        members = sort_array(
            F.filter(
                "interfaces", lambda interface: interface["bond_id"] == bond["id"]
            )["name"]
        )
        return struct(
            bond["name"],
            bond["bond_mode"].alias("mode"),
            members.alias("members"),
            get_interface_networks(bond),
        )

    def describe_nic(nic: Column) -> Column:
        return struct(nic["name"], nic["mac"], get_interface_networks(nic))

    def describe_lease(lease: Column) -> Column:
        network = get_network_name(lease["network_id"])
        return when(network.isNotNull(), struct(network.alias("network"), lease["ip"]))

    leases = sort_by_fields(array_distinct("leases"), "network_id", "ip")
    return select_with_key(
        nodes.join(
            clusters.selectExpr("id AS cluster_id", "name AS cluster_name"),
            "cluster_id",
            "left",
        ).join(network_names, "id", "left"),
        "node_id",
        "cluster_name",
        sort_array(transform(held_roles(), ranked_role)).alias("roles"),
        transform(sort_by_fields(nics(), "name", "id"), describe_nic).alias("nics"),
        transform(sort_by_fields(bonds(), "name", "id"), describe_bond).alias("bonds"),
        items(transform(leases, describe_lease)).alias("addresses"),
    )


def build_role_directory(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the node count and IP addresses, ordered by node ID, for each cluster and deployed role."""
    address = when(col("ip").isNotNull(), struct("id", "ip"))
    return (
        nodes.select(
            "id", "cluster_id", "ip", explode(sorted_set("roles")).alias("role")
        )
        .groupBy("cluster_id", "role")
        .agg(count("*").alias("nodes"), collect_sorted(address)["ip"].alias("ips"))
        .join(select_with_key(clusters, "cluster_id"), "cluster_id")
    )


def unpivot_fields(table: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Unpivot array fields into ``(id, field, value)`` rows, dropping empty values. Arrays must have no duplicates."""
    field_arrays = array(
        *(
            struct(lit(name).alias("field"), values.alias("values"))
            for name, values in fields.items()
        )
    )
    exploded = table.select("id", inline(field_arrays)).select(
        "id", "field", explode("values").alias("value")
    )
    return exploded.where("value != ''")


def get_roster_unique_keys(roster: DataFrame) -> DataFrame:
    """Return the field values that must be unique across roster rows."""
    exact_match_fields = {name: array(name) for name in ("name", "ip", "mp_ip")}
    return unpivot_fields(roster, {**exact_match_fields, "mac": array(lower("mac"))})


def find_key_conflicts(nodes: DataFrame, roster: DataFrame) -> DataFrame:
    """Find duplicate names and addresses within the nodes or the roster, with the IDs of the conflicting rows."""
    keys_by_table = {
        "nodes": unpivot_fields(
            nodes, {"name": array("name"), "ip": array("ip"), "mac": node_macs()}
        ),
        "roster": get_roster_unique_keys(roster),
    }
    return (
        union_all(
            values.withColumn("table_name", lit(name))
            for name, values in keys_by_table.items()
        )
        .groupBy("table_name", "field", "value")
        .agg(count("*").alias("holders"), collect_sorted("id").alias("ids"))
        .where("holders > 1")
    )


def group_duplicate_machines(nodes: DataFrame) -> DataFrame:
    """Group node records linked, directly or transitively, by shared MACs or serial numbers."""
    serial = array(nullif("meta.system.serial", lit(UNSET_FIRMWARE_TEXT)))
    identifiers = unpivot_fields(nodes, {"mac": node_macs(), "serial": serial})
    # Link each node to the lowest ID with the same identifier to connect the group without generating every pair.
    identifier_counts = identifiers.groupBy("field", "value").agg(
        F.min("id").alias("a"), count("*").alias("holders")
    )
    edges = identifiers.join(
        prepare_skew_join(identifier_counts.where("holders > 1"), "field", "value"),
        ["field", "value"],
    )
    components = connected_components(
        edges.selectExpr("a", "id AS b")
    ).withColumnRenamed("vertex", "id")
    return select_with_key(
        nodes.join(components, "id", "left"),
        "node_id",
        coalesce("component", "id").alias("machine_id"),
        or_default("size", 1).alias("group_size"),
    )
