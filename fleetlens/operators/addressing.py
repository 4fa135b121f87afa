"""IP address management: address pools, free ranges and allocation.

Pools are represented as intervals and never expanded into individual addresses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from fleetlens.functions.addresses import (
    MAX_IPV4_ADDRESS,
    address_at_index,
    count_addresses_below,
    canonical_mac,
    cidr_span,
    ip_number,
    ip_text,
    netmask,
    complement_spans,
    prefix_length,
    range_spans,
    span,
    span_size,
    in_any_span,
)
from fleetlens.functions.arrays import (
    ColumnOrName,
    has_item,
    items,
    or_empty,
    collect_sorted,
)
from fleetlens.functions.fleet import (
    ADMIN_NETWORK,
    CONTROLLER,
    holds_role,
    is_ha,
    is_not_pending_deletion,
    leased_on,
    pool,
)
from fleetlens.functions.scalars import is_true, null_if_empty, or_default
from fleetlens.operators.intervals import find_gaps, join_points_to_intervals
from fleetlens.operators.lookups import (
    cluster_nodes,
    select_with_key,
    with_admin_network,
)
from fleetlens.operators.ordering import (
    with_row_numbers,
    with_running_aggregates,
    running_max,
    running_sum,
)
from fleetlens.operators.rows import (
    get_first_per_key,
    prepare_skew_join,
    union_all,
    update_rows,
    with_computed,
)
from fleetlens.sources.staging import run_concurrently, stage

# The networks in which every node of a group has an address.
NODE_NETWORKS = ("management", "public", "storage")
IDENTITY_PORT = 5000
# Large free ranges are expanded in blocks of this size to keep rows small.
_ADDRESS_BLOCK_SIZE = 4_096


def _reject_reason(raw_col: str, parsed_col: str) -> Column:
    return (
        when(null_if_empty(raw_col).isNull(), "missing")
        .when(col(parsed_col).isNull(), "invalid")
        .alias("reason")
    )


def normalize_ips(df: DataFrame, col_name: str) -> DataFrame:
    """Normalize an IP column into ``(id, canonical, lo, hi, size, reason)``."""
    return with_computed(df.select("id", col_name), lo=ip_number(col_name)).select(
        "id",
        ip_text("lo").alias("canonical"),
        "lo",
        col("lo").alias("hi"),
        expr("if(lo IS NULL, NULL, 1L) AS size"),
        _reject_reason(col_name, "lo"),
    )


def normalize_cidrs(df: DataFrame, col_name: str) -> DataFrame:
    """Normalize a CIDR column into ``(id, canonical, lo, hi, size, netmask, reason)``."""
    return with_computed(df.select("id", col_name), subnet=cidr_span(col_name)).select(
        "id",
        concat(ip_text("subnet.lo"), lit("/"), prefix_length(col_name)).alias(
            "canonical"
        ),
        "subnet.*",
        span_size("subnet").alias("size"),
        netmask("subnet").alias("netmask"),
        _reject_reason(col_name, "subnet"),
    )


def normalize_macs(df: DataFrame, col_name: str) -> DataFrame:
    """Normalize a MAC column into ``(id, canonical, reason)``."""
    normalized = df.withColumn("canonical", canonical_mac(col_name))
    return normalized.select("id", "canonical", _reject_reason(col_name, "canonical"))


def span_to_ip_columns(span_col: str) -> list[Column]:
    """Convert a span to ``first_ip`` and ``last_ip`` columns."""
    return [
        ip_text(f"{span_col}.lo").alias("first_ip"),
        ip_text(f"{span_col}.hi").alias("last_ip"),
    ]


def derive_pools(networks: DataFrame) -> DataFrame:
    """Derive each network's default pool and gateway from its CIDR and notation."""
    networks = with_computed(
        networks.where("notation IN ('cidr', 'ip_ranges')"), subnet=cidr_span("cidr")
    )
    is_cidr = col("notation") == "cidr"
    first_host = col("subnet.lo") + 1
    host_span = span(
        first_host + is_true("use_gateway").cast("int"), col("subnet.hi") - 1
    )
    first_range = get(items(range_spans("ip_ranges")), 0)
    gateway = coalesce(when(~is_cidr, ip_number("gateway")), first_host)
    pools = with_computed(
        networks.where("subnet IS NOT NULL"),
        pool=when(is_cidr, when(span_size(host_span) > 0, host_span)).otherwise(
            first_range
        ),
        gateway=when(col("use_gateway") & (first_host <= col("subnet.hi")), gateway),
    )
    size = or_default(span_size("pool"), 0).alias("size")
    return select_with_key(
        pools,
        "network_id",
        *span_to_ip_columns("pool"),
        size,
        ip_text("gateway").alias("gateway"),
    )


def _reserved_addresses(networks: DataFrame) -> DataFrame:
    """Return ``(network_id, ip)`` for gateways and virtual IPs (VIPs)."""
    return select_with_key(
        networks,
        "network_id",
        explode(array_append(or_empty("vips"), col("gateway"))).alias("ip"),
    )


def free_spans(networks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(network_id, span)`` for each maximal range of pool addresses not used by a gateway, VIP or lease.

    Addresses outside the pool are also treated as used, so the free ranges are the gaps between used spans.
    """
    pools = with_computed(
        select_with_key(networks, "network_id", "ip_ranges"), pool=pool()
    )
    leases = nodes.select(inline("leases")).join(
        select_with_key(networks, "network_id"), "network_id", "left_semi"
    )
    used_ips = with_computed(
        _reserved_addresses(networks).unionByName(leases), number=ip_number("ip")
    ).where("number IS NOT NULL")
    used_spans = used_ips.select(
        "network_id", span(col("number"), col("number")).alias("span")
    )
    return find_gaps(
        used_spans.union(pools.select("network_id", explode(complement_spans("pool")))),
        ["network_id"],
    )


def _lowest_in_pool(addresses: ColumnOrName) -> Column:
    return array_min(F.filter(addresses, lambda address: in_any_span(address, "pool")))


def _with_stored_vip(networks: DataFrame) -> DataFrame:
    pools = with_computed(networks, pool=pool())
    return with_computed(
        pools, vip=_lowest_in_pool(transform("vips", lambda vip: ip_number(vip)))
    )


def _vip_requests(
    clusters: DataFrame, nodes: DataFrame, networks: DataFrame
) -> DataFrame:
    """Return the networks that need a VIP in each HA cluster's controller group, with any reusable VIP as ``kept``."""
    controllers = nodes.where(
        is_not_pending_deletion() & holds_role(CONTROLLER) & col("group_id").isNotNull()
    )
    deployed_first = struct(~has_item("roles", CONTROLLER), "id")
    controller_groups = controllers.groupBy("cluster_id").agg(
        min_by("group_id", deployed_first).alias("home")
    )
    vip_groups = (
        select_with_key(clusters.where(is_ha()), "cluster_id", "default_group_id")
        .join(controller_groups, "cluster_id", "left")
        .select("cluster_id", coalesce("home", "default_group_id").alias("group_id"))
    )
    vip_networks = _with_stored_vip(networks.where("assign_vip")).join(
        vip_groups, ["cluster_id", "group_id"]
    )
    return vip_networks.selectExpr(
        "bigint(NULL) AS node_id",
        "cluster_id",
        "id AS network_id",
        "pool",
        "vip AS kept",
    )


def _node_address_requests(members: DataFrame, networks: DataFrame) -> DataFrame:
    """Return one request per member node and node network in its group, with any reusable lease as ``kept``."""
    pools = select_with_key(
        networks.where(col("name").isin(*NODE_NETWORKS)),
        "network_id",
        "group_id",
        pool().alias("pool"),
    )
    return (
        members.withColumn("group_id", coalesce("group_id", "default_group_id"))
        .join(pools, "group_id")
        .select(
            "node_id",
            "cluster_id",
            "network_id",
            "pool",
            _lowest_in_pool(leased_on("network_id")).alias("kept"),
        )
    )


def _union_allocations(*dfs: DataFrame) -> DataFrame:
    outcome = "CASE WHEN kept IS NOT NULL THEN 'kept' WHEN new IS NOT NULL THEN 'new' ELSE 'exhausted' END AS outcome"
    address = ip_text(coalesce("kept", "new")).alias("ip")
    return union_all(dfs).select(
        "node_id", "network_id", address, expr(outcome), "cluster_id"
    )


def _select_vips(allocations: DataFrame) -> DataFrame:
    return allocations.where("node_id IS NULL").select(
        "network_id", "cluster_id", "ip", "outcome"
    )


def allocate_vips(
    clusters: DataFrame, nodes: DataFrame, networks: DataFrame
) -> DataFrame:
    """Allocate a VIP to each network that needs one: an existing VIP in the pool, or else the lowest free address."""
    requests = stage(_vip_requests(clusters, nodes, networks))
    return _select_vips(
        _union_allocations(
            requests.where("kept IS NOT NULL"),
            _allocate_in_order(requests, networks, nodes),
        )
    )


def allocate_addresses(
    clusters: DataFrame, nodes: DataFrame, networks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Allocate VIPs, and an address for every cluster node in its group's node networks and its admin network.

    Existing leases inside the pool are ``kept``. The remaining requests are ordered VIP first, then by node ID, and
    the n-th request gets the n-th free address as ``new`` until the pool is ``exhausted``. In the admin network, a
    node keeps the address it booted with.
    """
    members = cluster_nodes(
        select_with_key(nodes, "node_id", "*"), clusters, "default_group_id"
    )
    requests = stage(
        _vip_requests(clusters, nodes, networks).unionByName(
            _node_address_requests(members, networks)
        )
    )
    admin_ips = with_admin_network(members, networks).where("admin IS NOT NULL")
    admin_ips = with_computed(
        admin_ips,
        network_id=col("admin.id"),
        kept=array_min(leased_on("admin.id")),
        new=ip_number("ip"),
    )
    allocations = stage(
        _union_allocations(
            requests.where("kept IS NOT NULL"),
            _allocate_in_order(requests, networks, nodes),
            admin_ips,
        )
    )
    return _select_vips(allocations), allocations.where("node_id IS NOT NULL")


def _allocate_in_order(
    requests: DataFrame, networks: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Allocate ``new`` addresses to requests with no ``kept`` address. Only their networks are processed.

    Addresses are indexed by their position in the pool. The n-th free position is n plus the number of used positions
    before it, so a single sort of the used positions determines which requests each gap serves.
    """
    pending = requests.where("kept IS NULL")
    pools = pending.groupBy("network_id", "pool").agg(count("*").alias("demand"))
    used_ips = _reserved_addresses(networks).unionByName(nodes.select(inline("leases")))
    used_ips = with_computed(
        used_ips.join(prepare_skew_join(pools, "network_id"), "network_id"),
        number=ip_number("ip"),
    )
    bounds = union_all(
        [
            used_ips.where(in_any_span("number", "pool")),
            pools.withColumn("number", lit(MAX_IPV4_ADDRESS + 1)),
        ]
    )
    used_positions = bounds.select(
        "network_id",
        "demand",
        count_addresses_below(col("number"), "pool").alias("place"),
    ).distinct()
    running_aggs = {"last": running_max("place"), "taken": running_sum(lit(1))}
    ranked_requests, gaps = run_concurrently(
        requests.sparkSession,
        lambda: with_row_numbers(pending, ["network_id"], ["node_id"], "turn"),
        lambda: with_running_aggregates(
            used_positions, ["network_id"], ["place"], **running_aggs
        ),
    )
    free_slots = (
        gaps.withColumn("first_turn", expr("coalesce(last, -1) + 2 - taken"))
        .withColumn("last_turn", expr("least(place - taken, demand)"))
        .where("first_turn <= last_turn")
        .withColumn(
            "block",
            expr(f"explode(sequence(first_turn, last_turn, {_ADDRESS_BLOCK_SIZE}L))"),
        )
        .selectExpr(
            "network_id",
            "taken",
            f"explode(sequence(block, least(block + {_ADDRESS_BLOCK_SIZE - 1}, last_turn))) AS turn",
        )
    )
    allocations = ranked_requests.join(free_slots, ["network_id", "turn"], "left")
    return allocations.withColumn(
        "new", address_at_index(expr("turn - 1 + taken"), "pool")
    )


def mirrored_addresses(
    nodes: DataFrame, networks: DataFrame, vips: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Give new node addresses the last octet of the node's admin address, so that machines are easy to identify.

    The resulting address is not guaranteed to be usable, so each has a nullable ``violation``: ``no_admin_address``,
    ``outside_pool``, ``in_use`` or ``collision`` with another node's mirrored address.
    """
    with_network = addresses.join(
        select_with_key(networks, "network_id", "name", pool().alias("pool")),
        "network_id",
    )
    admin_octets = with_network.where(col("name") == ADMIN_NETWORK).selectExpr(
        "node_id", "substring_index(ip, '.', -1) AS octet"
    )
    mirrored = (
        with_network.where((col("name") != ADMIN_NETWORK) & (col("outcome") == "new"))
        .join(admin_octets, "node_id", "left")
        .selectExpr(
            "node_id",
            "network_id",
            "substring_index(ip, '.', 3) || '.' || octet AS ip",
            "pool",
        )
    )
    used_ip_dfs = [
        _reserved_addresses(networks),
        nodes.select(inline("leases")),
        vips.select("network_id", "ip"),
    ]
    ip_usage = (
        union_all([*used_ip_dfs, mirrored.select("network_id", "ip", "node_id")])
        .groupBy("network_id", "ip")
        .agg(
            count("node_id").alias("claims"), expr("bool_or(node_id IS NULL) AS in_use")
        )
    )
    violation = (
        when(isnull("ip"), "no_admin_address")
        .when(~in_any_span(ip_number("ip"), "pool"), "outside_pool")
        .when(col("in_use"), "in_use")
        .when(col("claims") > 1, "collision")
    )
    with_usage = mirrored.join(
        prepare_skew_join(ip_usage, "network_id", "ip"), ["network_id", "ip"], "left"
    )
    return with_usage.select(
        "node_id", "network_id", "ip", violation.alias("violation")
    )


def count_address_shortfalls(vips: DataFrame, addresses: DataFrame) -> DataFrame:
    """Count the additional addresses that each exhausted network needs."""
    unallocated = union_all([vips, addresses]).where("outcome = 'exhausted'")
    return unallocated.groupBy("network_id").agg(count("*").alias("shortfall"))


def apply_vips(networks: DataFrame, vips: DataFrame) -> DataFrame:
    """Append newly allocated VIPs to each network's ``vips``."""
    updated_vips = array_append(or_empty("vips"), col("change.ip"))
    return update_rows(
        networks, vips.where("outcome = 'new'"), "network_id", {"vips": updated_vips}
    )


def apply_leases(nodes: DataFrame, addresses: DataFrame) -> DataFrame:
    """Append newly allocated addresses to each node's ``leases``."""
    lease = struct("network_id", "ip")
    new_leases = (
        addresses.where("outcome = 'new'")
        .groupBy("node_id")
        .agg(collect_sorted(lease).alias("leases"))
    )
    return update_rows(
        nodes,
        new_leases,
        "node_id",
        {"leases": concat(or_empty("leases"), "change.leases")},
    )


def assign_groups(
    nodes: DataFrame, clusters: DataFrame, networks: DataFrame
) -> DataFrame:
    """Assign each cluster node its existing group, falling back to its admin subnet's group and then the default."""
    members = cluster_nodes(
        select_with_key(nodes, "node_id", "cluster_id", "group_id", "ip"),
        clusters,
        "default_group_id",
    )
    admin_networks = networks.where(
        (col("name") == ADMIN_NETWORK) & col("group_id").isNotNull()
    )
    subnets = (
        with_computed(admin_networks, span=cidr_span("cidr"))
        .where("span IS NOT NULL")
        .select("span", "id", "group_id")
    )
    ungrouped = with_computed(
        nodes.where("cluster_id IS NOT NULL AND group_id IS NULL"),
        point=ip_number("ip"),
    )
    # Clusters reuse private subnets. Deduplicate them so that an address matches at most 32 rows.
    subnet_groups = (
        join_points_to_intervals(
            select_with_key(ungrouped, "node_id", "point"),
            get_first_per_key(subnets, ["span"], ["id"]),
        )
        .groupBy("node_id")
        .agg(min_by("group_id", "id").alias("subnet_group"))
    )
    assignments = members.join(subnet_groups, "node_id", "left").selectExpr(
        "node_id",
        "coalesce(group_id, subnet_group, default_group_id) AS group_id",
        "if(group_id IS NOT NULL, 'kept', if(subnet_group IS NOT NULL, 'subnet', 'default')) AS reason",
    )
    return with_admin_network(assignments, networks).selectExpr(
        "node_id", "group_id", "reason", "admin.id AS admin_network_id"
    )


def cluster_endpoints(
    clusters: DataFrame, networks: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return each cluster's public IP and URLs, using the VIP if it is HA and its first controller's IP otherwise."""
    public_networks = networks.where("name = 'public'")
    public_vips = (
        _with_stored_vip(public_networks)
        .where("vip IS NOT NULL")
        .groupBy("cluster_id")
        .agg(min_by("vip", "id").alias("vip"))
    )
    controllers = nodes.where(has_item("roles", CONTROLLER)).select(
        "cluster_id", "id", "leases"
    )
    controller_leases = (
        get_first_per_key(controllers, ["cluster_id"], ["id"])
        .select("cluster_id", inline("leases"))
        .join(select_with_key(public_networks, "network_id"), "network_id", "left_semi")
        .groupBy("cluster_id")
        .agg(F.min(ip_number("ip")).alias("lease"))
    )
    return (
        select_with_key(clusters, "cluster_id", "mode")
        .join(public_vips, "cluster_id", "left")
        .join(controller_leases, "cluster_id", "left")
        .select(
            "cluster_id",
            ip_text(when(is_ha(), col("vip")).otherwise(col("lease"))).alias("ip"),
        )
        .withColumn("dashboard_url", concat(lit("http://"), "ip", lit("/")))
        .withColumn(
            "identity_url", concat(lit("http://"), "ip", lit(f":{IDENTITY_PORT}/"))
        )
    )
