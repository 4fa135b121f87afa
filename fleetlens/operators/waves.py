"""Rollout scheduling: batching (node, role) assignments into numbered waves that run sequentially."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from fleetlens.functions.arrays import sorted_set
from fleetlens.functions.fleet import (
    CONTROLLER,
    held_roles,
    is_ha,
    is_not_pending_deletion,
)
from fleetlens.functions.scalars import divide_truncate, lookup, matches, or_default
from fleetlens.operators.catalog import environment_version
from fleetlens.operators.graphs import BLOCK_ROWS, longest_paths
from fleetlens.operators.lookups import cluster_nodes, select_with_key
from fleetlens.operators.ordering import with_row_numbers
from fleetlens.operators.roles import elect_primaries
from fleetlens.operators.rows import union_all
from fleetlens.operators.steps import (
    STEP_KEYS,
    get_latest_definitions,
    extract_edges,
    flag_cyclic_graphs,
)
from fleetlens.sources.staging import stage

WAVE_SPACING = 100
UNLIMITED_CONCURRENCY = 2**31 - 1
# Used when there is no step graph: the roles that deploy first, in order, mapped to their node concurrency limits.
MULTINODE_ROLE_ORDER = {
    "zabbix-server": 1,
    "mongo": 1,
    "primary-mongo": 1,
    "controller": 1,
}
HA_ROLE_ORDER = {
    "zabbix-server": UNLIMITED_CONCURRENCY,
    "primary-swift-proxy": UNLIMITED_CONCURRENCY,
    "swift-proxy": UNLIMITED_CONCURRENCY,
    "storage": UNLIMITED_CONCURRENCY,
    "mongo": 1,
    "primary-mongo": 1,
    "primary-controller": 1,
    "controller": 6,
}
# Installer versions that deploy controllers serially, even in an HA cluster.
SERIAL_INSTALLER_VERSION_PATTERN = r"\A5\.0(\.|\z)"


def rollout_waves(
    steps: DataFrame, nodes: DataFrame, block_rows: int = BLOCK_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Return the wave of each (node, role) assignment, and the clusters whose groups form a cycle.

    Nodes pending deletion are excluded. Groups run in phases, in dependency order; a group without nodes adds no
    phase. Within a phase, serial groups run first, then those with batch size ``amount``, then the rest in parallel.
    """
    groups = stage(
        get_latest_definitions(steps, "type", "roles", "strategy", "amount").where(
            "type = 'group'"
        )
    )
    node_roles = select_with_key(
        nodes.where(is_not_pending_deletion()),
        "node_id",
        "cluster_id",
        explode(held_roles()).alias("role"),
    )
    group_roles = groups.withColumn("role", explode(sorted_set("roles")))
    groups_with_nodes = group_roles.join(
        node_roles.select("cluster_id", "role").distinct(),
        ["cluster_id", "role"],
        "left_semi",
    )
    weights = union_all(
        [
            groups.selectExpr(*STEP_KEYS, "0 AS weight"),
            groups_with_nodes.selectExpr(*STEP_KEYS, "1 AS weight"),
        ]
    )
    group_edges = extract_edges(steps)
    for endpoint in ("from_step", "to_step"):
        group_edges = group_edges.join(
            groups.select(*STEP_KEYS).toDF("cluster_id", endpoint),
            ["cluster_id", endpoint],
            "left_semi",
        )
    depths = longest_paths(
        weights.toDF("graph", "vertex", "weight"),
        group_edges.selectExpr(
            "cluster_id AS graph", "from_step AS src", "to_step AS dst"
        ),
        block_rows,
    )
    phases = flag_cyclic_graphs(stage(depths)).selectExpr(
        "graph AS cluster_id", "vertex AS step", "depth AS phase", "cyclic"
    )
    assignments = group_roles.join(phases.where("NOT cyclic"), STEP_KEYS).join(
        node_roles, ["cluster_id", "role"]
    )
    strategy_rank = (
        when(col("strategy") == "one_by_one", 1).when(col("amount") > 0, 2).otherwise(3)
    )
    # A serial or batched group gets its own slot with one queue. The other groups share a slot with a queue per node.
    slotted_assignments = assignments.select(
        "cluster_id",
        col("step").alias("group_name"),
        "node_id",
        "role",
        struct(
            "phase",
            strategy_rank.alias("pace"),
            when(strategy_rank < 3, col("step")).alias("step"),
        ).alias("slot"),
        when(strategy_rank == 3, col("node_id")).alias("queue"),
        when(strategy_rank == 2, col("amount")).otherwise(1).alias("at_once"),
    )
    return (
        _number_waves(slotted_assignments, ["group_name", "role", "node_id"]),
        phases.where("cyclic").select("cluster_id").distinct(),
    )


def assign_waves_by_role_order(
    nodes: DataFrame, clusters: DataFrame, releases: DataFrame, one_by_one: bool = False
) -> DataFrame:
    """Assign a wave to each (node, role) pair using a fixed role order instead of a dependency graph.

    Primaries are elected among the given nodes first. Unlisted roles share the last wave. Set ``one_by_one`` to
    patch a live cluster serially.
    """

    def select_by_mode(build_expr: Callable[[Mapping[str, int]], Column]) -> Column:
        return when(is_ha(), build_expr(HA_ROLE_ORDER)).otherwise(
            build_expr(MULTINODE_ROLE_ORDER)
        )

    role_rank = select_by_mode(
        lambda role_order: lookup(
            {role: rank for rank, role in enumerate(role_order)}, "role"
        )
    )
    is_serial = lit(one_by_one) | (
        matches("env_version", SERIAL_INSTALLER_VERSION_PATTERN)
        & (col("role") == CONTROLLER)
    )
    concurrency = when(is_serial, 1).otherwise(
        or_default(
            select_by_mode(lambda role_order: lookup(role_order, "role")),
            UNLIMITED_CONCURRENCY,
        )
    )
    clusters_with_version = clusters.join(
        select_with_key(releases, "release_id", environment_version()),
        "release_id",
        "left",
    )
    node_roles = select_with_key(
        nodes, "node_id", "cluster_id", explode(held_roles()).alias("role")
    )
    assignments = (
        cluster_nodes(node_roles, clusters_with_version, "mode", "env_version")
        .join(
            elect_primaries(nodes, clusters, releases),
            ["cluster_id", "node_id", "role"],
            "left",
        )
        .withColumn("role", coalesce("primary_role", "role"))
        .withColumns(
            {
                "slot": or_default(role_rank, UNLIMITED_CONCURRENCY),
                "queue": lit(0),
                "at_once": concurrency,
            }
        )
    )
    return _number_waves(
        assignments.select("cluster_id", "node_id", "role", "slot", "queue", "at_once"),
        ["node_id", "role"],
    )


def _number_waves(assignments: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a ``wave`` column. Slots run sequentially; a slot's queues run in parallel, in batches of ``at_once``."""
    queued = with_row_numbers(
        assignments, ["cluster_id", "slot", "queue"], order_by, "position"
    )
    batched = queued.withColumn(
        "turn", divide_truncate(col("position") - 1, col("at_once")) + 1
    )
    preceding_slots = (
        Window.partitionBy("cluster_id")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slot_offsets = batched.groupBy("cluster_id", "slot").agg(
        or_default(F.sum(F.max("turn")).over(preceding_slots), 0).alias("before")
    )
    wave = ((col("before") + col("turn")) * WAVE_SPACING).alias("wave")
    return (
        batched.join(slot_offsets, ["cluster_id", "slot"])
        .select(*assignments.columns, wave)
        .drop("slot", "queue", "at_once")
    )
