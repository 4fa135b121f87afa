"""Mappings between node interfaces and networks.

Each node row holds a small array of interfaces, so interface selection uses array expressions and needs no
shuffle. Only network and cluster attributes are joined in.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from fleetlens.functions.addresses import (
    cidr_span,
    ip_number,
    ip_text,
    netmask,
    prefix_length,
    in_span,
)
from fleetlens.functions.arrays import (
    first_where,
    has_item,
    items,
    let,
    or_empty,
    sort_by_fields,
    sorted_set,
)
from fleetlens.functions.fleet import ADMIN_NETWORK, bonds, is_untagged, leased_on, nics
from fleetlens.functions.scalars import is_true
from fleetlens.operators.lookups import (
    get_assigned_network_ids,
    cluster_nodes,
    select_with_key,
    get_shared_admin_network,
    with_admin_network,
    with_assigned_networks,
    with_group_networks,
)
from fleetlens.operators.rows import union_all, with_computed

_PLACEMENTS_SCHEMA = "array<struct<network_id: bigint, interface_id: bigint, iface: string, leftover: boolean>>"


def get_parent_bond(interface: Column) -> Column:
    """Return the bond on the same node that the interface belongs to, or null if there is none."""
    return first_where(bonds(), lambda bond: bond["id"] == interface["bond_id"])


def has_assigned_networks(interface: Column) -> Column:
    return size(items(interface["network_ids"])) > 0


def find_admin_interfaces(nodes: DataFrame, networks: DataFrame) -> DataFrame:
    """Return each node's admin interface and its underlying physical port.

    Selects the first interface ``assigned`` an admin network, falling back to the first NIC in the shared admin
    ``subnet``, then to the ``first`` interface. A bond boots through its PXE member or the member with the node's MAC.
    """
    admin_networks = networks.where(col("name") == ADMIN_NETWORK)
    node_ports = with_assigned_networks(
        nodes.select("id", "mac", "interfaces"), admin_networks, "admin_ids"
    )
    node_ports = with_computed(
        node_ports.withColumn(
            "shared",
            get_shared_admin_network(networks, cidr_span("cidr").alias("subnet")),
        ),
        ports=concat(
            sort_by_fields(nics(), "name", "id"), sort_by_fields(bonds(), "name", "id")
        ),
    ).where("size(ports) > 0")
    node_ports = with_computed(
        node_ports,
        assigned=first_where(
            "ports", lambda port: arrays_overlap(port["network_ids"], "admin_ids")
        ),
        in_subnet=first_where(
            "ports",
            lambda port: (port["type"] == "ether")
            & in_span(ip_number(port["ip"]), "shared.subnet"),
        ),
    ).withColumn("chosen", expr("coalesce(assigned, in_subnet, ports[0])"))
    members = F.filter("ports", lambda port: port["bond_id"] == col("chosen.id"))
    boot_port = first_where(
        members, lambda port: port["pxe"] | (port["mac"] == col("mac"))
    )
    physical_port = when(
        col("chosen.type") == "bond",
        coalesce(boot_port, try_element_at(members, lit(-1))),
    )
    return node_ports.withColumn(
        "physical", physical_port.otherwise(col("chosen"))
    ).selectExpr(
        "id AS node_id",
        "chosen.id AS interface_id",
        "chosen.name AS iface",
        "if(assigned IS NOT NULL, 'assigned', if(in_subnet IS NOT NULL, 'subnet', 'first')) AS reason",
        "physical.id AS physical_id",
        "physical.mac AS physical_mac",
    )


def find_interfaces_on_network(
    nodes: DataFrame, clusters: DataFrame, networks: DataFrame, name: str
) -> DataFrame:
    """Return the NICs and bonds of cluster nodes that are directly assigned a network with the given name."""
    return (
        select_with_key(
            cluster_nodes(nodes, clusters),
            "node_id",
            "cluster_id",
            inline("interfaces"),
        )
        .withColumn("network_id", explode("network_ids"))
        .join(
            select_with_key(networks.where(col("name") == name), "network_id"),
            "network_id",
            "left_semi",
        )
        .selectExpr(
            "id AS interface_id", "node_id", "cluster_id", "name AS iface", "type"
        )
        .distinct()
    )


def compute_expected_vlans(
    nodes: DataFrame, clusters: DataFrame, networks: DataFrame
) -> DataFrame:
    """Return the expected VLAN tags for each NIC of a cluster node, where 0 means untagged.

    Bond members inherit the bond's networks. Tag ranges are expanded only after the last shuffle.
    """

    def build_port_struct(nic: Column) -> Column:
        network_ids = coalesce(get_parent_bond(nic), nic)["network_ids"]
        return struct(
            nic["id"].alias("interface_id"),
            nic["name"].alias("iface"),
            nic["mac"],
            network_ids.alias("carried"),
        )

    network_tags = networks.selectExpr(
        "id AS network_id",
        "if(group_id IS NOT NULL AND name IN ('private', 'fixed'), name, NULL) AS tag_range",
        "if(group_id IS NULL, 0, coalesce(vlan_start, 0)) AS tag",
    )
    private_vlans = expr("if(vlan_lo <= vlan_hi, sequence(vlan_lo, vlan_hi), array(0))")
    fixed_vlans = expr(
        "if(fixed_amount > 0, sequence(fixed_vlan_start, try_add(fixed_vlan_start, fixed_amount - 1)), NULL)"
    )
    vlans = concat(
        "tags",
        or_empty(when(has_item("tag_ranges", "private"), private_vlans)),
        or_empty(
            when(has_item("tag_ranges", "fixed"), coalesce(fixed_vlans, lit([0])))
        ),
    )
    return (
        select_with_key(
            nodes, "node_id", "cluster_id", inline(transform(nics(), build_port_struct))
        )
        .withColumn("network_id", explode("carried"))
        .join(network_tags, "network_id")
        .groupBy("interface_id", "node_id", "cluster_id", "iface", "mac")
        .agg(
            expr("collect_set(if(tag_range IS NULL, tag, NULL)) AS tags"),
            collect_set("tag_range").alias("tag_ranges"),
        )
        .join(select_with_key(clusters, "cluster_id", "net_config.*"), "cluster_id")
        .select(
            "interface_id", "node_id", "iface", sorted_set(vlans).alias("vlans"), "mac"
        )
    )


def node_networks(
    nodes: DataFrame, clusters: DataFrame, networks: DataFrame
) -> DataFrame:
    """Return each cluster node's device, VLAN and address on its assigned networks and its admin network."""
    fixed_vlan = col("net_config.fixed_vlan_start").alias("fixed_vlan")
    members = select_with_key(
        cluster_nodes(nodes, clusters, fixed_vlan), "node_id", "*"
    )
    assignments = (
        members.select("node_id", "leases", "fixed_vlan", inline("interfaces"))
        .withColumnsRenamed({"id": "interface_id", "name": "dev"})
        .withColumn("network_id", explode(array_distinct("network_ids")))
    )
    admin_assignments = (
        with_admin_network(members, networks)
        .join(find_admin_interfaces(nodes, networks), "node_id", "left")
        .selectExpr(
            "node_id",
            "leases",
            "interface_id",
            "iface AS dev",
            "admin.id AS network_id",
            "true AS is_admin",
        )
    )
    subnets = select_with_key(
        with_computed(networks, subnet=cidr_span("cidr")),
        "network_id",
        col("name").alias("network"),
        "vlan_start",
        prefix_length("cidr").alias("prefix"),
        netmask("subnet").alias("netmask"),
        ip_text("subnet.hi").alias("broadcast"),
        "gateway",
    )
    is_configured = is_true("is_admin") | col("address").isNotNull()
    return (
        with_computed(
            union_all([assignments, admin_assignments]),
            lease=array_min(leased_on("network_id")),
        )
        .join(subnets, "network_id")
        .where(is_true("is_admin") | (col("network") != ADMIN_NETWORK))
        .withColumn("address", concat(ip_text("lease"), lit("/"), "prefix"))
        .select(
            "node_id",
            "network_id",
            "interface_id",
            "dev",
            "network",
            expr("if(network = 'fixed', fixed_vlan, vlan_start) AS vlan"),
            "address",
            *(
                when(is_configured, col(name)).alias(name)
                for name in ("netmask", "broadcast", "gateway")
            ),
        )
    )


def remote_networks(
    nodes: DataFrame, clusters: DataFrame, networks: DataFrame
) -> DataFrame:
    """Return the subnets a node reaches only by routing: the symmetric difference of node and cluster subnets."""
    subnets = networks.where("cidr != ''").selectExpr(
        "id AS network_id", "cluster_id", "name AS network", "cidr"
    )
    members = select_with_key(
        cluster_nodes(nodes, clusters, "default_group_id"), "node_id", "*"
    )
    admin_name = lit(ADMIN_NETWORK).alias("network")
    assignments = members.select(
        "node_id", explode(get_assigned_network_ids()).alias("network_id")
    )
    node_subnet_dfs = [
        assignments.join(subnets.where(col("network") != ADMIN_NETWORK), "network_id"),
        with_admin_network(members, networks, "cidr").select(
            "node_id", admin_name, "admin.cidr"
        ),
    ]
    non_default_nodes = members.where(
        "group_id IS NULL OR group_id IS DISTINCT FROM default_group_id"
    )
    cluster_subnet_dfs = [
        members.join(subnets.drop("network_id").distinct(), "cluster_id"),
        non_default_nodes.select(
            "node_id",
            admin_name,
            get_shared_admin_network(networks, "cidr")["cidr"].alias("cidr"),
        ),
    ]
    labeled_dfs = [
        df.select("node_id", "network", "cidr", lit(side).alias("side"))
        for side, dfs in enumerate([node_subnet_dfs, cluster_subnet_dfs])
        for df in dfs
    ]
    node_cidrs, cluster_cidrs = (
        collect_set(when(col("side") == side, col("cidr"))) for side in (0, 1)
    )
    diff = sort_array(
        concat(
            array_except(node_cidrs, cluster_cidrs),
            array_except(cluster_cidrs, node_cidrs),
        )
    )
    subnet_diffs = (
        union_all(labeled_dfs)
        .where("cidr != ''")
        .groupBy("node_id", "network")
        .agg(diff.alias("cidrs"))
    )
    return subnet_diffs.where("size(cidrs) > 0")


def _select_networks_for_nic(offered: Column) -> Column:
    """Return the network IDs to assign to an unused NIC, given candidate networks in priority order.

    If the first candidate needs a dedicated NIC, only that network is selected. Otherwise, dedicated networks
    are skipped and all tagged networks plus the first untagged one are selected.
    """
    shareable = F.filter(offered, lambda network: ~network["dedicated"])
    first_untagged_id = first_where(shareable, lambda network: network["untagged"])[
        "id"
    ]
    compatible = F.filter(
        shareable,
        lambda network: ~network["untagged"] | (network["id"] == first_untagged_id),
    )
    return when(get(offered, 0)["dedicated"], F.slice(offered, 1, 1)).otherwise(
        compatible
    )["id"]


def _build_placements(port: Column, network_ids: Column, leftover: bool) -> Column:
    placements = transform(
        network_ids,
        lambda net_id: struct(net_id, port["id"], port["name"], lit(leftover)),
    )
    return placements.cast(_PLACEMENTS_SCHEMA)


def default_nic_mapping(
    nodes: DataFrame, clusters: DataFrame, networks: DataFrame
) -> DataFrame:
    """Compute each cluster node's default network-to-NIC mapping, ignoring its current assignments.

    Networks are assigned greedily to NICs in name order, and only the NIC with the node's MAC is eligible for
    the admin network. Any remaining networks are flagged ``leftover`` and assigned to the first NIC.
    """
    net_cols = [
        "map_priority",
        is_true("dedicated_nic").alias("dedicated"),
        is_untagged().alias("untagged"),
    ]
    members = with_admin_network(
        cluster_nodes(nodes, clusters, "default_group_id"), networks, *net_cols
    )
    members = with_group_networks(
        members, networks.where(col("name") != ADMIN_NETWORK), struct("id", *net_cols)
    )
    members = with_computed(
        members,
        ports=sort_by_fields(nics(), "name", "id"),
        wanted=sort_by_fields(
            array_append("group_networks", col("admin")), "map_priority", "id"
        ),
    ).where("size(ports) > 0")
    first_port = col("ports")[0]
    admin_port = coalesce(
        first_where("ports", lambda port: port["mac"] == col("mac")), first_port
    )

    def assign_networks(acc: Column, port: Column) -> Column:
        excluded_ids = array_append(
            acc["network_id"], when(port["id"] != admin_port["id"], col("admin.id"))
        )
        candidates = F.filter(
            "wanted", lambda network: ~has_item(excluded_ids, network["id"])
        )
        return concat(
            acc,
            _build_placements(
                port, let(candidates, _select_networks_for_nic), leftover=False
            ),
        )

    members = with_computed(
        members,
        placed=aggregate("ports", array().cast(_PLACEMENTS_SCHEMA), assign_networks),
    )
    fallback_placements = _build_placements(
        first_port, array_except("wanted.id", "placed.network_id"), leftover=True
    )
    return select_with_key(
        members, "node_id", inline(concat("placed", fallback_placements))
    )
