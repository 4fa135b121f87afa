"""Domain-specific column expressions for the node, cluster, network and request tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    col,
    concat,
    lit,
    lower,
    size,
    transform,
    when,
)

from fleetlens.functions.addresses import ip_number, merge_spans, range_spans
from fleetlens.functions.arrays import (
    ColumnOrName,
    built_once,
    to_column,
    has_item,
    items,
    or_empty,
    sorted_set,
)
from fleetlens.functions.scalars import is_true

NODE_STATUSES = (
    "ready",
    "discover",
    "provisioning",
    "provisioned",
    "deploying",
    "error",
    "removing",
)
HA_MODES = ("ha_full", "ha_compact")
CONTROLLER = "controller"
ADMIN_NETWORK = "admin"
# Sentinel node_type for machines missing from the asset roster.
NOT_IN_ROSTER = -1


def is_not_pending_deletion() -> Column:
    return ~is_true("pending_deletion")


def is_offline() -> Column:
    """Check whether a node is explicitly offline. A null ``online`` flag does not count."""
    return col("online").eqNullSafe(False)


@built_once
def failed_with(error_type: str) -> Column:
    return (col("status") == "error") & col("error_type").eqNullSafe(error_type)


@built_once
def held_roles() -> Column:
    """Return a node's deployed and pending roles, deduplicated and sorted."""
    return sorted_set(concat(or_empty("roles"), or_empty("pending_roles")))


@built_once
def holds_role(role: str) -> Column:
    return has_item("roles", role) | has_item("pending_roles", role)


def primary_role_name(role: Column) -> Column:
    return concat(lit("primary-"), role)


def ranked_role(role: Column) -> Column:
    """Return ``primary-<role>`` if the node is the primary for that role, otherwise the role name."""
    return when(has_item("primary_roles", role), primary_role_name(role)).otherwise(
        role
    )


def has_pending_roles() -> Column:
    return size(items("pending_roles")) > 0


@built_once
def nics() -> Column:
    """Return a node's physical interfaces."""
    return or_empty(
        F.filter("interfaces", lambda interface: interface["type"] == "ether")
    )


@built_once
def bonds() -> Column:
    return or_empty(
        F.filter("interfaces", lambda interface: interface["type"] == "bond")
    )


def node_macs() -> Column:
    """Return the MAC addresses of a node and its NICs, lowercased and deduplicated."""
    return array_distinct(
        transform(array_prepend(nics()["mac"], col("mac")), lambda mac: lower(mac))
    )


@built_once
def leased_on(network_id: ColumnOrName) -> Column:
    """Return a node's valid leased IP addresses on a network, as integers."""
    leases = F.filter(
        "leases", lambda lease: lease["network_id"] == to_column(network_id)
    )
    return items(transform(leases, lambda lease: ip_number(lease["ip"])))


def is_ha() -> Column:
    return col("mode").isin(*HA_MODES)


def is_untagged() -> Column:
    """Check whether a network has no VLAN tag or range. An interface can carry only one untagged network."""
    return (
        col("vlan_start").isNull()
        & ~is_true("uses_vlan_range")
        & (col("name") != "fixed")
    )


@built_once
def pool() -> Column:
    """Return a network's address pool: the union of its valid IP ranges."""
    return merge_spans(range_spans("ip_ranges"))


def is_accepted() -> Column:
    """Check whether a request returned a 20x status."""
    return col("status").startswith("20")
