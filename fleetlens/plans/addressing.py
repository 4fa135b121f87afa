"""Address management jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetlens.functions.addresses import span_size
from fleetlens.operators import addressing
from fleetlens.operators.rows import overwrite_columns, union_all
from fleetlens.sources.staging import stage
from fleetlens.sources.tables import Fleet


def address_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize node IPs, network CIDRs and roster MACs, with a rejection reason for each invalid value."""
    fleet = Fleet(spark, data_dir)
    normalized_by_kind = {
        "cidr": addressing.normalize_cidrs(fleet.networks, "cidr"),
        "ip": addressing.normalize_ips(fleet.nodes, "ip"),
        "mac": addressing.normalize_macs(fleet.roster, "mac"),
    }
    return union_all(
        df.select(lit(kind).alias("kind"), "*")
        for kind, df in normalized_by_kind.items()
    )


def derived_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each network's default address pool and gateway from its notation."""
    return addressing.derive_pools(Fleet(spark, data_dir).networks)


def free_address_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unallocated IP ranges in each network's address pool."""
    fleet = Fleet(spark, data_dir)
    free_ranges = addressing.free_spans(fleet.networks, fleet.nodes)
    return free_ranges.select(
        "network_id",
        *addressing.span_to_ip_columns("span"),
        span_size("span").alias("size")
    )


def vip_allocation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Allocate a virtual IP per HA cluster in each network that needs one, and write the updated ``networks``."""
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    vips = stage(addressing.allocate_vips(fleet.clusters, fleet.nodes, fleet.networks))
    fleet.publish("networks", addressing.apply_vips(fleet.networks, vips))
    return vips


def address_allocation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Allocate management, public, storage and admin addresses to cluster nodes, preserving existing leases.

    Virtual IPs are allocated first. Writes the updated ``networks`` and ``nodes``, plus ``exhausted_networks``
    with the address shortfall per network.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    vips, addresses = addressing.allocate_addresses(
        fleet.clusters, fleet.nodes, fleet.networks
    )
    with fleet.commit("address_allocation") as draft:
        draft.replace("networks", addressing.apply_vips(fleet.networks, vips))
        draft.replace("nodes", addressing.apply_leases(fleet.nodes, addresses))
        draft.replace(
            "exhausted_networks", addressing.count_address_shortfalls(vips, addresses)
        )
    return addresses.drop("cluster_id")


def mirrored_address_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run allocating addresses with the same suffix as each node's admin address, and flag unusable ones."""
    fleet = Fleet(spark, data_dir)
    vips, addresses = addressing.allocate_addresses(
        fleet.clusters, fleet.nodes, fleet.networks
    )
    return addressing.mirrored_addresses(fleet.nodes, fleet.networks, vips, addresses)


def node_group_assignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign ungrouped nodes to the group whose admin subnet contains their IP, and write the updated ``nodes``."""
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    groups = stage(
        addressing.assign_groups(fleet.nodes, fleet.clusters, fleet.networks)
    )
    fleet.publish(
        "nodes",
        overwrite_columns(
            fleet.nodes, groups.where("reason != 'kept'"), "node_id", ["group_id"]
        ),
    )
    return groups


def cluster_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's public address and service URLs."""
    fleet = Fleet(spark, data_dir)
    return addressing.cluster_endpoints(fleet.clusters, fleet.networks, fleet.nodes)
