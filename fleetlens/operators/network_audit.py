"""Validate each cluster's network plan and interface configuration. Each check returns all findings, not just the first."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    col,
    concat,
    concat_ws,
    count_if,
    exists,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from fleetlens.functions.addresses import (
    IP_PATTERN,
    cidr_span,
    ip_number,
    range_spans,
    span_size,
    in_span,
    in_any_span,
)
from fleetlens.functions.arrays import (
    count_where,
    has_item,
    items,
    let,
    true_condition_names,
    or_empty,
)
from fleetlens.functions.fleet import is_untagged
from fleetlens.functions.scalars import is_true
from fleetlens.operators.addressing import span_to_ip_columns
from fleetlens.operators.intervals import find_overlapping_pairs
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
from fleetlens.operators.wiring import get_parent_bond, has_assigned_networks
from fleetlens.sources.staging import run_concurrently, submit_in_background, stage

# The kinds of address space that must not overlap under each network provider. Each pair is in alphabetical order.
OVERLAP_CHECK_PAIRS = {
    "neutron": (
        "network/network",
        "network/public",
        "public/public",
        "floating/internal",
    ),
    "nova_network": (
        "network/network",
        "network/public",
        "public/public",
        "fixed/network",
        "fixed/public",
        "floating/network",
        "floating/floating",
        "floating/range",
        "range/range",
    ),
}
# Valid modes for Open vSwitch and Linux bonds.
BOND_MODES = (
    "active-backup",
    "balance-slb",
    "lacp-balance-tcp",
    "balance-rr",
    "balance-xor",
    "broadcast",
    "802.3ad",
    "balance-tlb",
    "balance-alb",
)
MIN_TAG = 2
MAX_VLAN_TAG = 4094
MAX_GRE_TAG = 65535
MIN_MTU, MAX_MTU = 42, 65536
# First octets of loopback (127.0.0.0/8) and of multicast and reserved space (224.0.0.0/3).
LOOPBACK_OCTET, FIRST_RESERVED_OCTET = 127, 224

VIOLATION_CATEGORIES = (
    "overlaps",
    "vlan_findings",
    "address_findings",
    "interface_findings",
    "warnings",
)


class _RuleSet(NamedTuple):
    """Violation conditions by rule name, for rows from ``_join_networks_to_plans`` and ``_parse_network_plans``."""

    of_network: Mapping[str, Column]
    of_plan: Mapping[str, Column]


def _explode_violations(**rules_by_category: Mapping[str, Column]) -> Column:
    """Generate one row with ``category`` and ``rule`` columns for each rule whose violation condition is true."""

    def build_violations(category: str) -> Column:
        violated_rules = true_condition_names(rules_by_category[category])
        return transform(
            violated_rules,
            lambda rule: struct(lit(category).alias("category"), rule.alias("rule")),
        )

    return inline(concat(*map(build_violations, rules_by_category)))


def _parse_network_plans(clusters: DataFrame) -> DataFrame:
    """Return each cluster's network settings with parsed addresses."""
    return with_computed(
        select_with_key(clusters, "cluster_id", "net_provider", "net_config.*"),
        internal=cidr_span("internal_cidr"),
        internal_router=ip_number("internal_gateway"),
        fixed=cidr_span("fixed_cidr"),
        floating=or_empty(range_spans("floating_ranges")),
        fixed_lo=expr("bigint(fixed_vlan_start)"),
        fixed_hi=expr("bigint(fixed_vlan_start) + fixed_amount - 1"),
    )


def _join_networks_to_plans(plans: DataFrame, networks: DataFrame) -> DataFrame:
    """Join networks to the relevant cluster settings in ``plans`` and parse their addresses."""
    network_configs = select_with_key(
        networks,
        "network_id",
        "cluster_id",
        "group_id",
        "name",
        "cidr",
        "gateway",
        "vlan_start",
        "ip_ranges",
    )
    plan_columns = (
        "net_provider",
        "segmentation_type",
        "vlan_lo",
        "vlan_hi",
        "fixed_lo",
        "fixed_hi",
        "floating",
    )
    return with_computed(
        network_configs.join(plans.select("cluster_id", *plan_columns), "cluster_id"),
        subnet=cidr_span("cidr"),
        router=ip_number("gateway"),
        ranges=or_empty(range_spans("ip_ranges")),
    )


def address_overlaps(clusters: DataFrame, networks: DataFrame) -> DataFrame:
    """Return pairs of address spaces within a cluster whose overlap is forbidden by its network provider."""
    plans = _parse_network_plans(clusters)
    return _find_overlaps(plans, _join_networks_to_plans(plans, networks), networks)


def _find_overlaps(
    plans: DataFrame, cluster_networks: DataFrame, networks: DataFrame
) -> DataFrame:
    def build_space(kind: Column, label: Column, span: Column) -> Column:
        return struct(kind.alias("kind"), label.alias("label"), span.alias("span"))

    def build_range_spaces(kind: str, spans_column: str, *label_columns: str) -> Column:
        kind_literal = lit(kind)
        return transform(
            spans_column,
            lambda span, i: build_space(
                kind_literal, concat_ws(":", kind_literal, *label_columns, i + 1), span
            ),
        )

    is_public = col("name") == "public"
    subnet_kind = when(is_public, "public").otherwise("network")
    subnet_space = build_space(
        subnet_kind, expr("'network:' || network_id"), col("subnet")
    )
    admin_space = build_space(
        lit("network"), expr("'network:' || id"), cidr_span("cidr")
    ).alias("space")
    network_spaces = array_append(
        F.filter(
            build_range_spaces("range", "ranges", "network_id"), lambda _: is_public
        ),
        subnet_space,
    )
    plan_spaces = concat(
        array(
            *(
                build_space(lit(kind), lit(kind), col(kind))
                for kind in ("fixed", "internal")
            )
        ),
        array(expr("if(shared.cluster_id <=> cluster_id, NULL, shared.space)")),
        build_range_spaces("floating", "floating"),
    )
    plans = plans.withColumn(
        "shared", get_shared_admin_network(networks, "cluster_id", admin_space)
    )
    cluster_columns = ("cluster_id", "net_provider")
    spaces = union_all(
        [
            cluster_networks.select(*cluster_columns, inline(network_spaces)),
            plans.select(*cluster_columns, inline(plan_spaces)),
        ]
    )
    checked_pairs = [
        f"{provider}/{pair}"
        for provider, kind_pairs in OVERLAP_CHECK_PAIRS.items()
        for pair in kind_pairs
    ]
    checked_kinds = {
        f"{provider}/{kind}"
        for provider, *kinds in (pair.split("/") for pair in checked_pairs)
        for kind in kinds
    }
    spaces = spaces.where(
        col("span").isNotNull()
        & concat_ws("/", "net_provider", "kind").isin(sorted(checked_kinds))
    )
    pair_key = concat_ws(
        "/", "a.net_provider", least("a.kind", "b.kind"), greatest("a.kind", "b.kind")
    )
    return (
        find_overlapping_pairs(spaces, ["cluster_id"], "label")
        .where(pair_key.isin(checked_pairs))
        .select(
            "cluster_id",
            least("a.label", "b.label").alias("space_a"),
            greatest("a.label", "b.label").alias("space_b"),
            *span_to_ip_columns("shared"),
        )
    )


def vlan_conflicts(clusters: DataFrame, networks: DataFrame) -> DataFrame:
    """Find VLAN tags that are duplicated within a group, out of bounds or inside a tenant range."""
    plans = _parse_network_plans(clusters)
    cluster_networks = _join_networks_to_plans(plans, networks)
    violations = _find_rule_violations(
        plans, cluster_networks, vlan_findings=_build_vlan_rules()
    )
    return union_all([_find_duplicate_vlan_tags(cluster_networks), violations]).drop(
        "category"
    )


def audit_addresses(clusters: DataFrame, networks: DataFrame) -> DataFrame:
    """Find malformed, reserved and misplaced addresses. Cluster-level findings have a null ``network_id``."""
    plans = _parse_network_plans(clusters)
    cluster_networks = _join_networks_to_plans(plans, networks)
    return _find_rule_violations(
        plans, cluster_networks, address_findings=_build_address_rules()
    ).drop("category")


def _find_rule_violations(
    plans: DataFrame, cluster_networks: DataFrame, **rules_by_category: _RuleSet
) -> DataFrame:
    """Return rule violations for all categories, using one pass over the networks and one over the plans."""
    network_violations = _explode_violations(
        **{category: rules.of_network for category, rules in rules_by_category.items()}
    )
    plan_violations = _explode_violations(
        **{category: rules.of_plan for category, rules in rules_by_category.items()}
    )
    return union_all(
        [
            cluster_networks.select("cluster_id", network_violations, "network_id"),
            plans.select("cluster_id", plan_violations),
        ]
    )


def _find_duplicate_vlan_tags(cluster_networks: DataFrame) -> DataFrame:
    join_keys = ["cluster_id", "group_id", "vlan_start"]
    network_tags = cluster_networks.select(*join_keys, "network_id")
    pairs = network_tags.join(
        network_tags.withColumnRenamed("network_id", "other_id"), join_keys
    ).where("network_id < other_id")
    return pairs.selectExpr(
        "cluster_id",
        "'vlan_findings' AS category",
        "'same_tag' AS rule",
        "network_id",
        "other_id",
    )


def _build_vlan_rules() -> _RuleSet:
    is_nova = col("net_provider") == "nova_network"
    is_neutron = col("net_provider") == "neutron"
    tag = col("vlan_start")
    segmentation = col("segmentation_type")
    fixed_lo = col("fixed_lo")
    fixed_hi = col("fixed_hi")

    def is_out_of_bounds(lo: Column, hi: Column, max_tag: int) -> Column:
        return lo.isNotNull() & hi.isNotNull() & ((lo < MIN_TAG) | (hi > max_tag))

    def has_invalid_segment_range(segmentation_type: str, max_tag: int) -> Column:
        lo = col(f"{segmentation_type}_lo")
        hi = col(f"{segmentation_type}_hi")
        return (segmentation == segmentation_type) & (
            (lo > hi) | is_out_of_bounds(lo, hi, max_tag)
        )

    network_rules = {
        "tag_out_of_range": is_nova & ~tag.between(MIN_TAG, MAX_VLAN_TAG),
        "tag_in_fixed_range": is_nova & tag.between(fixed_lo, fixed_hi),
        "tag_in_private_range": is_neutron
        & (segmentation == "vlan")
        & tag.between(col("vlan_lo"), col("vlan_hi")),
    }
    cluster_rules = {
        "fixed_out_of_range": is_nova
        & is_out_of_bounds(fixed_lo, fixed_hi, MAX_VLAN_TAG),
        "bad_segment_range": is_neutron
        & (
            has_invalid_segment_range("vlan", MAX_VLAN_TAG)
            | has_invalid_segment_range("gre", MAX_GRE_TAG)
        ),
    }
    return _RuleSet(network_rules, cluster_rules)


def _build_address_rules() -> _RuleSet:
    lo = col("subnet.lo")
    hi = col("subnet.hi")
    gateway = col("router")
    lo_first_octet = shiftright(lo, 24)
    hi_first_octet = shiftright(hi, 24)
    is_loopback = (lo_first_octet == LOOPBACK_OCTET) & (
        hi_first_octet == LOOPBACK_OCTET
    )
    network_rules = {
        "bad_cidr": expr("cidr IS NOT NULL AND subnet IS NULL"),
        "bad_gateway": expr("gateway IS NOT NULL AND router IS NULL"),
        "bad_range": size(items("ranges")) < size(items("ip_ranges")),
        "reserved_cidr": is_loopback | (lo_first_octet >= FIRST_RESERVED_OCTET),
        "gateway_on_edge": (gateway == lo) | (gateway == hi),
        "gateway_outside": ~in_span(gateway, "subnet"),
        "gateway_in_pool": in_any_span(gateway, "ranges"),
        "range_on_edge": in_any_span(lo, "ranges") | in_any_span(hi, "ranges"),
        "range_outside": exists(
            "ranges", lambda span: (span["lo"] < lo) | (span["hi"] > hi)
        ),
        "floating_on_edge": (col("name") == "public")
        & (in_any_span(lo, "floating") | in_any_span(hi, "floating")),
    }
    is_gateway_misplaced = expr(
        "internal_router <= internal.lo OR internal_router >= internal.hi"
    )
    uses_fixed_vlans = expr(
        "net_provider = 'nova_network' AND net_manager = 'VlanManager'"
    )
    cluster_rules = {
        "internal_gateway_misplaced": (col("net_provider") == "neutron")
        & is_gateway_misplaced,
        "fixed_too_large": uses_fixed_vlans
        & (expr("bigint(fixed_size) * fixed_amount") > span_size("fixed")),
        "bad_nameserver": exists(
            "dns_nameservers", lambda server: ~server.rlike(IP_PATTERN)
        ),
    }
    return _RuleSet(network_rules, cluster_rules)


def _build_finding(rule: Column, subject_id: Column) -> Column:
    return struct(rule.alias("rule"), subject_id.alias("subject_id"))


def _build_network_findings(rule: str, network_ids: Column) -> Column:
    return transform(
        network_ids, lambda network_id: _build_finding(lit(rule), network_id)
    )


def _has_duplicate_assignment(network_id: Column) -> Column:
    return (
        count_where(
            "interfaces",
            lambda interface: has_item(interface["network_ids"], network_id),
        )
        > 1
    )


def _build_interface_findings(interface: Column) -> Column:
    is_bond = interface["type"] == "bond"
    is_bond_member = get_parent_bond(interface).isNotNull()
    member_speeds = F.filter(
        "interfaces", lambda other: other["bond_id"] == interface["id"]
    )["current_speed"]
    has_uniform_speed = let(
        array_distinct(member_speeds),
        lambda speeds: (size(speeds) == 1) & get(speeds, 0).isNotNull(),
    )
    rules = {
        "two_untagged": size(
            array_intersect(items(interface["network_ids"]), "untagged")
        )
        > 1,
        "bad_mtu": ~interface["mtu"].between(MIN_MTU, MAX_MTU),
        "unknown_bond": interface["bond_id"].isNotNull() & ~is_bond_member,
        "busy_member": is_bond_member & has_assigned_networks(interface),
        "few_members": is_bond & (size(member_speeds) < 2),
        "bond_speeds": is_bond & ~has_uniform_speed,
        "bad_mode": is_bond & ~is_true(interface["bond_mode"].isin(*BOND_MODES)),
    }
    return transform(
        true_condition_names(rules), lambda rule: _build_finding(rule, interface["id"])
    )


def audit_interfaces(
    nodes: DataFrame, clusters: DataFrame, networks: DataFrame
) -> DataFrame:
    """Find interface misconfigurations on cluster nodes. ``subject_id`` is the affected network, interface or bond."""
    nodes_with_untagged = with_assigned_networks(
        nodes, networks.where(is_untagged()), "untagged"
    )
    member_nodes = with_admin_network(
        cluster_nodes(nodes_with_untagged, clusters, "default_group_id"), networks
    )
    member_nodes = with_computed(
        with_group_networks(member_nodes, networks, "id"),
        wanted=items(array_append("group_networks", col("admin.id"))),
        carried=get_assigned_network_ids(),
    )
    findings = concat(
        _build_network_findings(
            "assigned_twice", F.filter("carried", _has_duplicate_assignment)
        ),
        _build_network_findings("unknown_network", array_except("carried", "wanted")),
        _build_network_findings("unassigned", array_except("wanted", "carried")),
        flatten(transform(items("interfaces"), _build_interface_findings)),
    )
    return select_with_key(member_nodes, "node_id", inline(findings), "cluster_id")


def network_violations(
    clusters: DataFrame, networks: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the findings of all four checks. Mixed bond speeds are categorized as ``warnings``.

    Addresses are parsed once for the overlap, VLAN and address checks. The interface check runs concurrently.
    """
    spark = clusters.sparkSession
    category = when(col("rule") == "bond_speeds", "warnings").otherwise(
        "interface_findings"
    )

    def stage_interface_findings() -> DataFrame:
        return stage(
            audit_interfaces(nodes, clusters, networks).withColumn("category", category)
        )

    def stage_overlaps() -> DataFrame:
        return stage(
            _find_overlaps(plans, cluster_networks, networks).selectExpr(
                "*", "'overlap' AS rule", "'overlaps' AS category"
            )
        )

    def stage_rule_violations() -> DataFrame:
        violations = _find_rule_violations(
            plans,
            cluster_networks,
            vlan_findings=_build_vlan_rules(),
            address_findings=_build_address_rules(),
        )
        return stage(
            union_all([_find_duplicate_vlan_tags(cluster_networks), violations])
        )

    interface_future = submit_in_background(spark, stage_interface_findings)
    plans = stage(_parse_network_plans(clusters))
    cluster_networks = stage(_join_networks_to_plans(plans, networks))
    return union_all(
        [
            *run_concurrently(spark, stage_overlaps, stage_rule_violations),
            interface_future.result(),
        ]
    )


def summarize_network_violations(
    clusters: DataFrame, violations: DataFrame
) -> DataFrame:
    """Count each cluster's violations by category. Any violation other than a warning sets its status to ``error``."""
    counts = violations.groupBy("cluster_id").agg(
        *(
            count_if(col("category") == category).alias(category)
            for category in VIOLATION_CATEGORIES
        )
    )
    error_count = sum(
        col(category) for category in VIOLATION_CATEGORIES if category != "warnings"
    )
    summary = (
        select_with_key(clusters, "cluster_id")
        .join(counts, "cluster_id", "left")
        .fillna(0, VIOLATION_CATEGORIES)
    )
    return summary.withColumn(
        "status", when(error_count > 0, "error").otherwise("ready")
    )
