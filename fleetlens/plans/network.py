"""Jobs that report on, audit and verify cluster network configuration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import network_audit, probes, reconcile, wiring
from fleetlens.sources.staging import stage
from fleetlens.sources.tables import Fleet, ensure_parallelism

TRUSTED_DHCP_SERVERS = ("02:ff:00:00:0a:01",)


def address_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping address spaces within each cluster."""
    fleet = Fleet(spark, data_dir)
    return network_audit.address_overlaps(fleet.clusters, fleet.networks)


def vlan_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find VLAN tags and tag ranges that conflict or are out of bounds."""
    fleet = Fleet(spark, data_dir)
    return network_audit.vlan_conflicts(fleet.clusters, fleet.networks)


def address_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each network plan for misplaced gateways and ranges, and for reserved or malformed addresses."""
    fleet = Fleet(spark, data_dir)
    return network_audit.audit_addresses(fleet.clusters, fleet.networks)


def interface_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each node's interfaces for conflicting, missing or unexpected networks and invalid bonds or MTUs."""
    fleet = Fleet(spark, data_dir)
    return network_audit.audit_interfaces(fleet.nodes, fleet.clusters, fleet.networks)


def network_plan_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all network checks, write the findings to ``network_violations`` and return a summary per cluster."""
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    violations = network_audit.network_violations(
        fleet.clusters, fleet.networks, fleet.nodes
    )
    return network_audit.summarize_network_violations(
        fleet.clusters, fleet.publish("network_violations", violations)
    )


def default_nic_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default network-to-NIC mapping for each node."""
    fleet = Fleet(spark, data_dir)
    return wiring.default_nic_mapping(
        ensure_parallelism(fleet.nodes), fleet.clusters, fleet.networks
    )


def admin_interfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each node's admin interface and its underlying physical port."""
    fleet = Fleet(spark, data_dir)
    return wiring.find_admin_interfaces(fleet.nodes, fleet.networks)


def node_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device, VLAN, address, netmask, broadcast and gateway for each node and network."""
    fleet = Fleet(spark, data_dir)
    return wiring.node_networks(fleet.nodes, fleet.clusters, fleet.networks)


def remote_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the remote subnets that each node needs a route to."""
    fleet = Fleet(spark, data_dir)
    return wiring.remote_networks(fleet.nodes, fleet.clusters, fleet.networks)


def interfaces_on_network(
    spark: SparkSession, data_dir: str, network: str = "management"
) -> DataFrame:
    """List the NICs and bonds attached to the given network in each cluster."""
    fleet = Fleet(spark, data_dir)
    return wiring.find_interfaces_on_network(
        fleet.nodes, fleet.clusters, fleet.networks, network
    )


def interface_reconcile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile each node's configured NICs with its reported hardware and update ``nodes``."""
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    actions = stage(
        reconcile.reconcile_interfaces(ensure_parallelism(fleet.nodes), fleet.networks)
    )
    fleet.publish(
        "nodes",
        reconcile.apply_interface_actions(fleet.nodes, actions, fleet.history("nodes")),
    )
    return actions


def expected_vlans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the VLAN tags expected on each physical port, as input for a network probe."""
    fleet = Fleet(spark, data_dir)
    return wiring.compute_expected_vlans(
        fleet.nodes, fleet.clusters, fleet.networks
    ).drop("mac")


def network_verification(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the VLANs observed by probes with those expected on each NIC, and report unresponsive nodes.

    Writes ``verification_problems``, and ``verification_verdicts`` with the status of each finished task.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    expected = wiring.compute_expected_vlans(
        fleet.nodes, fleet.clusters, fleet.networks
    )
    with fleet.commit("network_verification") as draft:
        draft.replace(
            "verification_problems",
            probes.missing_vlans(fleet.tasks, fleet.task_messages, expected),
        )
        problems = draft.read("verification_problems")
        draft.replace(
            "verification_verdicts", probes.verification_verdicts(fleet.tasks, problems)
        )
    return problems


def unreachable_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each node's unreachable peers in a multicast probe, and the nodes that did not respond."""
    fleet = Fleet(spark, data_dir)
    return probes.unreachable_peers(fleet.tasks, fleet.task_messages)


def rogue_dhcp(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trusted: Sequence[str] = TRUSTED_DHCP_SERVERS,
) -> DataFrame:
    """Find untrusted DHCP servers in received offers. Writes offers without a server MAC to ``unreadable_offers``."""
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    offers = probes.extract_dhcp_offers(fleet.task_messages, fleet.nodes)
    fleet.publish(
        "unreadable_offers", offers.where("server_mac IS NULL").drop("server_mac")
    )
    return probes.find_rogue_dhcp_servers(offers, trusted)
