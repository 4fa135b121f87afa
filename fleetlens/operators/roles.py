"""Audit role assignments and role limits against each cluster's release, and elect primary nodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_remove,
    array_union,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from fleetlens.functions import conditions, json_values
from fleetlens.functions.arrays import has_item, items, or_empty, collect_sorted
from fleetlens.functions.fleet import (
    held_roles,
    is_ha,
    is_not_pending_deletion,
    primary_role_name,
)
from fleetlens.functions.scalars import or_default
from fleetlens.operators.lookups import (
    cluster_nodes,
    select_with_key,
    explode_release_roles,
)
from fleetlens.operators.rows import update_rows, with_computed

# Reasons a node is elected primary, highest priority first.
ELECTION_REASONS = ["kept", "ready", "first"]


def get_cluster_roles(clusters: DataFrame, releases: DataFrame) -> DataFrame:
    """Return one row per cluster and release role, with the role's rules and the cluster's parsed ``settings``."""
    settings = json_values.parse("editable_attrs").alias("settings")
    return select_with_key(clusters, "cluster_id", "release_id", settings).join(
        explode_release_roles(releases), "release_id"
    )


def audit_roles(
    nodes: DataFrame, clusters: DataFrame, releases: DataFrame
) -> DataFrame:
    """Find assigned roles that are undefined in the release, conflict on a node or require a disabled setting."""
    # Evaluate conditions once per cluster to avoid joining its settings onto every node.
    has_unmet_condition = col("depends").isNotNull() & ~conditions.holds(
        "depends", "settings"
    )
    rules = get_cluster_roles(clusters, releases).select(
        "cluster_id", "role", "conflicts", has_unmet_condition.alias("unmet")
    )

    def build_finding(rule: str, other_role: Column) -> Column:
        return struct(lit(rule).alias("rule"), "role", other_role.alias("other_role"))

    conflicting_roles = array_remove(
        array_intersect("held", items("conflicts")), col("role")
    )
    role_finding = when(isnull("unmet"), build_finding("unknown_role", lit(""))).when(
        col("unmet"), build_finding("unmet_condition", lit(""))
    )
    findings = array_append(
        transform(
            conflicting_roles, lambda other_role: build_finding("conflict", other_role)
        ),
        role_finding,
    )
    return (
        select_with_key(
            cluster_nodes(nodes, clusters),
            "node_id",
            "cluster_id",
            held_roles().alias("held"),
        )
        .withColumn("role", explode("held"))
        .join(rules, ["cluster_id", "role"], "left")
        .select("node_id", inline(items(findings)), "cluster_id")
    )


def audit_role_limits(
    nodes: DataFrame, clusters: DataFrame, releases: DataFrame
) -> DataFrame:
    """Find roles whose node count, excluding pending deletions, violates a minimum, maximum or recommended limit.

    Limits whose condition is met override unconditional limits, and the strictest one applies.
    """

    def resolve_limit(limit_type: str) -> Column:
        get_strictest = array_min if limit_type == "max" else array_max
        value = coalesce(
            get_strictest(f"overrides.{limit_type}"),
            get_strictest(f"defaults.{limit_type}"),
        )
        return struct(lit(limit_type).alias("limit_type"), value.alias("limit_value"))

    counts = (
        nodes.where(is_not_pending_deletion())
        .select("cluster_id", explode(held_roles()).alias("role"))
        .groupBy("cluster_id", "role")
        .count()
    )
    rules = with_computed(
        get_cluster_roles(clusters, releases),
        overrides=F.filter(
            "limits", lambda limit: conditions.holds(limit["condition"], "settings")
        ),
        defaults=F.filter("limits", lambda limit: limit["condition"].isNull()),
    )
    limits = inline(
        array(resolve_limit("min"), resolve_limit("max"), resolve_limit("recommended"))
    )
    return (
        rules.join(counts, ["cluster_id", "role"], "left")
        .select("cluster_id", "role", limits, or_default("count", 0).alias("nodes"))
        .where("if(limit_type = 'max', nodes > limit_value, nodes < limit_value)")
    )


def compute_role_usage(
    nodes: DataFrame, clusters: DataFrame, releases: DataFrame
) -> DataFrame:
    """Count clusters and nodes per release for each listed or assigned role. Unused roles are ``removable``."""
    usage_counts = (
        nodes.select("cluster_id", explode(held_roles()).alias("role"))
        .groupBy("cluster_id", "role")
        .count()
        .join(select_with_key(clusters, "cluster_id", "release_id"), "cluster_id")
        .groupBy("release_id", "role")
        .agg(count("*").alias("clusters"), F.sum("count").alias("nodes"))
    )
    release_roles = explode_release_roles(releases).selectExpr(
        "release_id", "role", "true AS listed"
    )
    role_usage = release_roles.join(
        usage_counts, ["release_id", "role"], "full"
    ).fillna({"listed": False, "clusters": 0, "nodes": 0})
    return role_usage.withColumn("removable", col("nodes") == 0)


def elect_primaries(
    nodes: DataFrame, clusters: DataFrame, releases: DataFrame
) -> DataFrame:
    """Elect a primary for each HA cluster role that needs one: the current primary, else a ready node, else any."""
    roles_with_primary = (
        explode_release_roles(releases)
        .where("has_primary")
        .select("release_id", "role")
    )
    ha_cluster_roles = select_with_key(
        clusters.where(is_ha()), "cluster_id", "release_id"
    ).join(roles_with_primary, "release_id")
    priority = (
        when(has_item("primary_roles", col("role")), 0)
        .when(col("status") == "ready", 1)
        .otherwise(2)
    )
    return (
        nodes.where(is_not_pending_deletion())
        .withColumn("role", explode(held_roles()))
        .groupBy("cluster_id", "role")
        .agg(F.min(struct(priority.alias("merit"), "id")).alias("winner"))
        .join(ha_cluster_roles, ["cluster_id", "role"])
        .select(
            "cluster_id",
            "role",
            col("winner.id").alias("node_id"),
            get(lit(ELECTION_REASONS), "winner.merit").alias("reason"),
            primary_role_name(col("role")).alias("primary_role"),
        )
    )


def update_primaries(nodes: DataFrame, elected_primaries: DataFrame) -> DataFrame:
    """Update ``primary_roles`` to promote the elected nodes and demote the primaries they replace."""
    demoted = (
        nodes.select("id", "cluster_id", explode("primary_roles").alias("role"))
        .join(elected_primaries, ["cluster_id", "role"])
        .where("id != node_id")
        .selectExpr("id AS node_id", "role", "false AS won")
    )
    changes = (
        demoted.union(elected_primaries.selectExpr("node_id", "role", "true AS won"))
        .groupBy("node_id")
        .agg(
            collect_sorted(expr("if(won, role, NULL)")).alias("won"),
            collect_sorted(expr("if(won, NULL, role)")).alias("lost"),
        )
    )
    primary_roles = array_union(
        array_except(or_empty("primary_roles"), "change.lost"), "change.won"
    )
    return update_rows(nodes, changes, "node_id", {"primary_roles": primary_roles})
