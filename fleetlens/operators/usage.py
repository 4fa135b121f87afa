"""Anonymous usage statistics. This module does not read names, IP addresses or MAC addresses."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    size,
    struct,
    transform,
)

from fleetlens.functions import documents, json_values
from fleetlens.functions.arrays import or_empty, collect_sorted, sorted_set
from fleetlens.functions.fleet import bonds, is_offline, nics
from fleetlens.functions.scalars import or_default
from fleetlens.operators.capacity import allocation_totals
from fleetlens.operators.lookups import select_with_key
from fleetlens.operators.rows import split_into_parts

# Allowlist of settings that may be exported off-site, mapped to their paths in a cluster's editable settings.
FEATURES = {
    "libvirt_type": "common.libvirt_type.value",
    "debug_mode": "common.debug.value",
    "use_cow_images": "common.use_cow_images.value",
    "syslog_transport": "syslog.syslog_transport.value",
    "provision_method": "provision.method.value",
    "volumes_lvm": "storage.volumes_lvm.value",
    "volumes_ceph": "storage.volumes_ceph.value",
    "images_ceph": "storage.images_ceph.value",
    "osd_pool_size": "storage.osd_pool_size.value",
}
SUMMARY_FEATURES = (
    "libvirt_type",
    "debug_mode",
    "provision_method",
    "volumes_ceph",
    "osd_pool_size",
)
NODES_PER_DOCUMENT = 1_000


def extract_features(
    clusters: DataFrame, features: Mapping[str, str] = FEATURES
) -> DataFrame:
    """Return one row per cluster and feature present in its settings; JSON null counts as a value."""
    feature_values = inline(documents.values_at("editable_attrs", features)).alias(
        "feature", "value_json"
    )
    return select_with_key(clusters, "cluster_id", "release_id", feature_values)


def count_feature_usage(
    clusters: DataFrame, nodes: DataFrame, features: Mapping[str, str] = FEATURES
) -> DataFrame:
    """Count clusters and nodes by release, feature and value."""
    return (
        extract_features(clusters, features)
        .join(nodes.groupBy("cluster_id").count(), "cluster_id", "left")
        .groupBy("release_id", "feature", "value_json")
        .agg(count("*").alias("clusters"), F.sum(or_default("count", 0)).alias("nodes"))
    )


def installation_summary(
    clusters: DataFrame, releases: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return one row per cluster with its release, node and interface counts, node groups and features."""
    count_aggs = {
        "nodes_num": count("*"),
        "offline_num": count_if(is_offline()),
        "nics_num": F.sum(size(nics())),
        "bonds_num": F.sum(size(bonds())),
    }
    node_group = expr(
        "if(group_id IS NULL, NULL, struct(group_id AS id, nodes_num AS nodes))"
    )
    cluster_counts = (
        nodes.groupBy("cluster_id", "group_id")
        .agg(*(agg.alias(name) for name, agg in count_aggs.items()))
        .groupBy("cluster_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_aggs),
            collect_sorted(node_group).alias("node_groups"),
        )
    )
    feature_values = documents.values_at(
        "editable_attrs", {name: FEATURES[name] for name in SUMMARY_FEATURES}
    )
    json_entries = transform(
        "found",
        lambda f: concat_ws(
            ":", json_values.to_json_string(f["name"]), f["value_json"]
        ),
    )
    versions = releases.selectExpr(
        "id AS release_id",
        "version AS release_version",
        "operating_system AS release_os",
    )
    return (
        select_with_key(
            clusters,
            "cluster_id",
            "mode",
            "status",
            "net_provider",
            "release_id",
            feature_values.alias("found"),
        )
        .join(versions, "release_id", "left")
        .join(cluster_counts, "cluster_id", "left")
        .select(
            "cluster_id",
            "mode",
            "status",
            "net_provider",
            "release_version",
            "release_os",
            *(or_default(name, 0).alias(name) for name in count_aggs),
            or_empty("node_groups").alias("node_groups"),
            concat(lit("{"), array_join(json_entries, ","), lit("}")).alias("features"),
        )
    )


def build_installation_documents(clusters: DataFrame, nodes: DataFrame) -> DataFrame:
    """Group nodes into ``(cluster_id, part, nodes)`` rows, splitting large clusters into multiple parts."""

    def summarize_bond(bond: Column) -> Column:
        member_ids = F.filter(
            "interfaces", lambda interface: interface["bond_id"] == bond["id"]
        )["id"]
        return struct(
            bond["id"].alias("id"),
            bond["bond_mode"].alias("mode"),
            member_ids.alias("members"),
        )

    node_struct = struct(
        "id",
        "group_id",
        "status",
        "error_type",
        "online",
        "pending_addition",
        "pending_deletion",
        sorted_set("roles").alias("roles"),
        sorted_set("pending_roles").alias("pending_roles"),
        transform(
            nics(), lambda nic: struct(nic["id"], nic["current_speed"], nic["mtu"])
        ).alias("nics"),
        transform(bonds(), summarize_bond).alias("bonds"),
    )
    nodes_by_part = split_into_parts(
        nodes, ["cluster_id"], "id", NODES_PER_DOCUMENT
    ).groupBy("cluster_id", "part")
    cluster_parts = select_with_key(clusters, "cluster_id").join(
        nodes_by_part.agg(collect_sorted(node_struct).alias("nodes")),
        "cluster_id",
        "left",
    )
    return cluster_parts.fillna({"part": 0}).withColumn("nodes", or_empty("nodes"))


def compute_fleet_totals(clusters: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return a single row with the counts of clusters, allocated nodes and unallocated nodes."""
    cluster_count = clusters.select(count("*")).scalar()
    return allocation_totals(nodes).select(
        cluster_count.alias("clusters"), "allocated", "unallocated"
    )
