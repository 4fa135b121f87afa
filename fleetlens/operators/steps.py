"""Per-cluster dependency graphs of deployment steps: topological ordering, slicing and target nodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    asc_nulls_last,
    col,
    concat,
    explode,
    inline,
    lit,
    struct,
    transform,
    when,
)

from fleetlens.functions.arrays import has_item, items, or_empty, sorted_set
from fleetlens.functions.fleet import held_roles
from fleetlens.functions.scalars import is_true
from fleetlens.operators.graphs import BLOCK_ROWS, longest_paths, reachable
from fleetlens.operators.lookups import select_with_key
from fleetlens.operators.ordering import with_row_numbers
from fleetlens.operators.rows import (
    get_latest_per_key,
    prepare_skew_join,
    union_all,
    where_in,
)
from fleetlens.sources.staging import stage

STEP_KEYS = ["cluster_id", "step"]
# Step types that only structure the graph and are not executable.
CONTAINER_TYPES = ("group", "stage")
# Stages that run before and after the roles are deployed.
OUTER_STAGES = ("pre_deployment", "post_deployment")


def get_latest_definitions(steps: DataFrame, *columns: str) -> DataFrame:
    """Return the step keys and the given columns from the latest definition of each step."""
    return get_latest_per_key(
        steps.select(*STEP_KEYS, "step_no", *columns), STEP_KEYS, ["step_no"]
    ).drop("step_no")


def _get_predecessors() -> Column:
    return items(concat(or_empty("requires"), or_empty("member_steps")))


def _get_successors() -> Column:
    return items(
        concat(or_empty("required_for"), or_empty("in_groups"), array("stage"))
    )


def _get_referenced_steps() -> Column:
    return concat(_get_predecessors(), array("step"), _get_successors())


def extract_edges(steps: DataFrame) -> DataFrame:
    """Extract ``(cluster_id, from_step, to_step)`` edges from the step definitions, without deduplicating."""
    edges = concat(
        transform(
            _get_predecessors(),
            lambda src: struct(src.alias("from_step"), col("step").alias("to_step")),
        ),
        transform(
            _get_successors(),
            lambda dst: struct(col("step").alias("from_step"), dst.alias("to_step")),
        ),
    )
    return steps.select("cluster_id", inline(edges))


def build_dependency_edges(steps: DataFrame) -> DataFrame:
    """Return the distinct edges, flagged as ``dangling`` if either endpoint is undefined in the cluster."""
    defined_steps = prepare_skew_join(
        steps.select(*STEP_KEYS).distinct(), *STEP_KEYS
    ).select(*STEP_KEYS, lit(True))
    edges = extract_edges(steps).distinct()
    for endpoint in ("from_step", "to_step"):
        edges = edges.join(
            defined_steps.toDF("cluster_id", endpoint, f"{endpoint}_defined"),
            ["cluster_id", endpoint],
            "left",
        )
    return edges.selectExpr(
        "cluster_id",
        "from_step",
        "to_step",
        "from_step_defined IS NULL OR to_step_defined IS NULL AS dangling",
    )


def flag_cyclic_graphs(depths: DataFrame) -> DataFrame:
    """Flag all rows of each cyclic graph. Uses a join because a window would put a large graph in one partition."""
    cyclic_graphs = (
        depths.where("depth IS NULL").selectExpr("graph", "true AS cyclic").distinct()
    )
    return depths.join(
        prepare_skew_join(cyclic_graphs, "graph"), "graph", "left"
    ).fillna({"cyclic": False})


def compute_dependency_levels(
    steps: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute each vertex's topological level: 0 if it has no predecessors, null if on or downstream of a cycle."""
    vertices = steps.select("cluster_id", explode(_get_referenced_steps()), lit(1))
    depths = longest_paths(
        vertices.toDF("graph", "vertex", "weight"),
        extract_edges(steps).toDF("graph", "src", "dst"),
        block_rows,
    )
    return (
        flag_cyclic_graphs(stage(depths))
        .selectExpr(
            "graph AS cluster_id", "vertex AS step", "int(depth - 1) AS level", "cyclic"
        )
        .join(
            steps.selectExpr(*STEP_KEYS, "true AS defined").distinct(),
            STEP_KEYS,
            "left",
        )
        .select(*STEP_KEYS, "level", is_true("defined").alias("defined"), "cyclic")
    )


def slice_dependency_graph(
    steps: DataFrame,
    start: str | None,
    end: str | None,
    should_run: Column,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each graph's steps on a path from ``start`` to ``end``; one bound may be None for an open-ended slice.

    Executable steps for which ``should_run`` is not true are kept to preserve ordering, but flagged as ``skipped``.
    """
    # Prefix each vertex with a direction so the forward (from start) and backward (from end) searches run as one.
    directions = {
        ">": (start, "from_step", "to_step"),
        "<": (end, "to_step", "from_step"),
    }
    seeds, edges = [], []
    for prefix, (origin, src, dst) in directions.items():
        if origin is not None:
            seeds.append(
                steps.where(has_item(_get_referenced_steps(), origin)).select(
                    "cluster_id", lit(prefix + origin).alias("seed")
                )
            )
            edges.append(
                extract_edges(steps).selectExpr(
                    "cluster_id AS graph",
                    f"'{prefix}' || {src} AS src",
                    f"'{prefix}' || {dst} AS dst",
                )
            )
    if not seeds:
        raise ValueError("a slice needs a start or an end")
    return (
        reachable(
            union_all(seeds).toDF("graph", "vertex"), union_all(edges), block_rows
        )
        .selectExpr("graph AS cluster_id", "substring(vertex, 2) AS step")
        .groupBy(*STEP_KEYS)
        .count()
        .where(col("count") == len(seeds))
        .join(get_latest_definitions(steps, "type"), STEP_KEYS, "left")
        .select(
            *STEP_KEYS,
            "type",
            (~is_true(col("type").isin(*CONTAINER_TYPES) | should_run)).alias(
                "skipped"
            ),
        )
    )


def order_steps_by_group(steps: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Number the executable steps that directly precede each group or stage in topological order.

    Steps are sorted by their ``level`` in the whole graph, so transitive dependencies through other groups are
    respected. Steps on or downstream of a cycle have a null level and sort last.
    """
    step_types = get_latest_definitions(steps, "type").withColumn(
        "is_container", is_true(col("type").isin(*CONTAINER_TYPES))
    )
    containers = step_types.where("is_container").selectExpr(
        "cluster_id", "step AS group_name"
    )
    members = (
        extract_edges(steps)
        .selectExpr("cluster_id", "to_step AS group_name", "from_step AS step")
        .distinct()
        .join(
            prepare_skew_join(containers, "cluster_id", "group_name"),
            ["cluster_id", "group_name"],
        )
        .join(
            step_types.where("NOT is_container").join(
                compute_dependency_levels(steps, block_rows), STEP_KEYS
            ),
            STEP_KEYS,
        )
        .select("cluster_id", "group_name", "step", "type", "level")
    )
    return with_row_numbers(
        members,
        ["cluster_id", "group_name"],
        [asc_nulls_last("level"), "step"],
        "position",
    )


def step_targets(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Resolve each step's targets: ``all`` nodes in its cluster, the ``master``, or nodes with a matching ``role``."""
    matched_by = (
        when(has_item("roles", "*"), "all")
        .when(has_item("roles", "master"), "master")
        .otherwise("role")
    )
    definitions = get_latest_definitions(steps, "roles").withColumn(
        "matched_by", matched_by
    )
    # Give every node the role "*" so that the join on role also handles the wildcard.
    step_roles = definitions.where("matched_by != 'master'").withColumn(
        "wanted",
        when(col("matched_by") == "all", lit(["*"])).otherwise(sorted_set("roles")),
    )
    node_roles = select_with_key(
        nodes,
        "node_id",
        "cluster_id",
        array_union(held_roles(), lit(["*"])).alias("held"),
    )
    node_targets = (
        step_roles.withColumn("role", explode("wanted"))
        .join(node_roles.withColumn("role", explode("held")), ["cluster_id", "role"])
        # Keep only the first shared role to deduplicate (step, node) pairs without another shuffle.
        .where("role = array_min(array_intersect(wanted, held))")
        .select(*STEP_KEYS, "node_id", "matched_by")
    )
    return union_all(
        [
            node_targets,
            definitions.where("matched_by = 'master'").select(*STEP_KEYS, "matched_by"),
        ]
    )


def stage_plan(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Plan the ``OUTER_STAGES`` for the given nodes' clusters, with one row per executable step and target.

    A null ``node_id`` denotes the master. Steps without a target are dropped, and the rest are assigned a ``position``
    by level and name. A cluster with a cycle anywhere in its graph gets a single ``cyclic`` row instead.
    """
    steps = stage(where_in(steps, "cluster_id", nodes.select("cluster_id").distinct()))
    levels = stage(compute_dependency_levels(steps))
    executable_steps = get_latest_definitions(steps, "type").where(
        ~is_true(col("type").isin(*CONTAINER_TYPES))
    )
    members = stage(
        where_in(extract_edges(steps), "to_step", OUTER_STAGES)
        .toDF(*STEP_KEYS, "stage")
        .distinct()
        .join(executable_steps, STEP_KEYS)
        .join(levels.where("NOT cyclic"), STEP_KEYS)
    )
    targets = stage(step_targets(steps.join(members, STEP_KEYS, "left_semi"), nodes))
    steps_with_targets = members.join(targets.select(*STEP_KEYS).distinct(), STEP_KEYS)
    plan = with_row_numbers(
        steps_with_targets, ["cluster_id", "stage"], ["level", "step"], "position"
    ).join(targets, STEP_KEYS)
    columns = (
        "cluster_id",
        "stage",
        "step",
        "node_id",
        "type",
        "int(position) AS position",
        "cyclic",
    )
    return union_all(
        [
            plan.selectExpr(*columns),
            levels.where("cyclic").select("cluster_id", "cyclic").distinct(),
        ]
    )
