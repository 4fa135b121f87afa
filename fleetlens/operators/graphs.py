"""Graph algorithms on edge DataFrames. None of them limits the depth or size of a graph."""

import contextlib
import graphlib
import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from fleetlens.functions.scalars import is_true
from fleetlens.operators.rows import prepare_skew_join, union_all
from fleetlens.sources.staging import stage, stage_with_count, stage_with_metric

# Approximate number of vertices and edges that a task processes at a time.
BLOCK_ROWS = 200_000

_VERTEX_KEY = ["graph", "vertex"]


def longest_paths(
    vertices: DataFrame, edges: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute the maximum weight of a path ending at each vertex; null on or downstream of a cycle.

    Takes vertices ``(graph, vertex, weight)`` and the edges ``(graph, src, dst)`` between them, and returns
    ``(graph, vertex, depth)``. Duplicates are allowed: a vertex uses its maximum weight, which must be non-negative.
    """
    return _solve_in_blocks(vertices, edges, _compute_block_longest_paths, block_rows)


def reachable(
    seeds: DataFrame, edges: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the ``(graph, vertex)`` rows reachable from the seeds via zero or more edges ``(graph, src, dst)``."""
    return _solve_in_blocks(
        seeds.withColumn("weight", lit(0)), edges, _find_reachable_in_block, block_rows
    ).drop("depth")


def _solve_in_blocks(
    vertices: DataFrame,
    edges: DataFrame,
    solver: Callable[[pa.Table], dict],
    block_rows: int,
) -> DataFrame:
    """Hash-partition each graph into blocks of about ``block_rows`` rows and run ``solver`` until convergence.

    A block holds its vertices and internal edges. Incoming cross-block edges are aggregated to one row per vertex:
    the maximum resolved source depth (``arrived``) and whether any source is unresolved (``awaited``). Only graphs
    with such edges take part in further iterations, which stop when no new vertices are resolved.
    """

    def block_id(vertex_col: str) -> Column:
        return pmod(xxhash64(vertex_col), col("blocks"))

    def solve_batch(rows: pa.Table) -> pa.Table:
        depths = solver(rows)
        block_counts = dict(_iter_non_null_rows(rows, "graph", "blocks"))
        results = [
            (graph, vertex, block_counts[graph], depth)
            for (graph, vertex), depth in depths.items()
        ]
        types = rows.select([*_VERTEX_KEY, "blocks", "arrived"]).schema.types
        return pa.table(
            [
                pa.array([row[i] for row in results], dtype)
                for i, dtype in enumerate(types)
            ],
            output_columns,
        )

    output_columns = [*_VERTEX_KEY, "blocks", "depth"]
    rows = union_all([vertices, edges.withColumnRenamed("dst", "vertex")])
    graph_sizes, total_rows = stage_with_metric(
        rows.groupBy("graph").count(), F.sum("count")
    )
    rows = rows.join(
        graph_sizes.select("graph", ceil(col("count") / block_rows).alias("blocks")),
        "graph",
    )
    # Python call overhead exceeds the cost of solving a small graph, so batch several blocks per call.
    num_batches = max(
        total_rows // block_rows, rows.sparkSession.sparkContext.defaultParallelism
    )
    batch_id = pmod(xxhash64("graph", block_id("vertex")), lit(num_batches))
    is_cross_block = isnotnull("src") & (block_id("src") != block_id("vertex"))
    incoming_aggs = [
        F.max("depth").alias("arrived"),
        bool_or(isnull("depth")).alias("awaited"),
    ]

    cross_block_edges = rows.where(is_cross_block).withColumn(
        "depth", lit(None).cast("bigint")
    )
    completed = []
    resolved_count = 0
    while True:
        incoming = cross_block_edges.groupBy(*_VERTEX_KEY, "blocks").agg(*incoming_aggs)
        batches = (
            union_all([rows.where(~is_cross_block), incoming])
            .withColumn("bundle", batch_id)
            .groupBy("bundle")
        )
        solved = batches.applyInArrow(
            solve_batch, cross_block_edges.select(output_columns).schema.toNullable()
        )
        previous_count, (depths, resolved_count) = resolved_count, stage_with_count(
            solved, expr("blocks > 1 AND depth IS NOT NULL")
        )
        if resolved_count == previous_count:
            return union_all([*completed, depths]).drop("blocks")
        completed, rows = completed or [depths.where("blocks = 1")], rows.where(
            "blocks > 1"
        )
        source_depths = depths.selectExpr("graph", "vertex AS src", "depth")
        cross_block_edges = rows.where(is_cross_block).join(
            source_depths, ["graph", "src"], "left"
        )


def _iter_non_null_rows(rows: pa.Table, *columns: str) -> Iterator[tuple]:
    """Iterate over null-free tuples of ``columns``, selecting a batch's vertices, edges or cross-block inputs."""
    return zip(
        *(column.to_numpy().tolist() for column in rows.select(columns).drop_null())
    )


def _compute_block_longest_paths(rows: pa.Table) -> dict:
    weights = defaultdict(int)
    predecessors = defaultdict(list)
    depths = {}
    for graph, vertex, weight in _iter_non_null_rows(rows, *_VERTEX_KEY, "weight"):
        weights[graph, vertex] = max(weights[graph, vertex], weight)
    for graph, vertex, src in _iter_non_null_rows(rows, *_VERTEX_KEY, "src"):
        predecessors[graph, vertex].append((graph, src))
    incoming_depths = {
        (graph, vertex): depth
        for graph, vertex, depth in _iter_non_null_rows(rows, *_VERTEX_KEY, "arrived")
    }
    waiting = {
        (graph, vertex)
        for graph, vertex, is_waiting in _iter_non_null_rows(
            rows, *_VERTEX_KEY, "awaited"
        )
        if is_waiting
    }
    sorter = graphlib.TopologicalSorter(
        {vertex: predecessors[vertex] for vertex in weights}
    )
    with contextlib.suppress(graphlib.CycleError):
        sorter.prepare()
    while ready := set(sorter.get_ready()) - waiting:
        for vertex in ready:
            depths[vertex] = weights[vertex] + max(
                [incoming_depths.get(vertex, 0), *map(depths.get, predecessors[vertex])]
            )
        sorter.done(*ready)
    return {vertex: depths.get(vertex) for vertex in weights}


def _find_reachable_in_block(rows: pa.Table) -> dict:
    successors = defaultdict(list)
    for graph, vertex, src in _iter_non_null_rows(rows, *_VERTEX_KEY, "src"):
        successors[graph, src].append((graph, vertex))
    visited, frontier = set(), {
        row[:2]
        for seed_col in ("weight", "arrived")
        for row in _iter_non_null_rows(rows, *_VERTEX_KEY, seed_col)
    }
    while frontier:
        visited |= frontier
        frontier = {
            successor for vertex in frontier for successor in successors[vertex]
        } - visited
    return dict.fromkeys(visited, 0)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, component, size)`` for each vertex connected to another by an edge ``(a, b)``.

    A component's ID is its minimum vertex. Each iteration contracts every vertex into its first neighbour under a
    new pseudo-random order, which shrinks any graph geometrically (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    edges, edge_count = stage_with_count(edges.where("a != b"))
    contractions = []
    for iteration in itertools.count():
        rank = (
            struct(xxhash64("other", lit(iteration)), "other")
            if iteration
            else col("other")
        )
        endpoints = edges.select(
            explode(array("a", "b")).alias("vertex"), array("a", "b").alias("pair")
        )
        neighbours = endpoints.select("vertex", explode("pair").alias("other"))
        contractions.append(
            stage(
                neighbours.groupBy("vertex").agg(min_by("other", rank).alias("leader"))
            )
        )
        for endpoint in ("a", "b"):
            edges = edges.join(
                contractions[-1].toDF(endpoint, f"new_{endpoint}"), endpoint
            )
        contracted = edges.select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        edges, edge_count = stage_with_count(contracted.where("a != b").distinct())
        if not edge_count:
            break
    labels = contractions.pop()
    for contraction in reversed(contractions):
        joined = contraction.join(labels.toDF("leader", "final"), "leader", "left")
        labels = joined.select("vertex", coalesce("final", "leader").alias("leader"))
    components = labels.groupBy("leader").agg(
        F.min("vertex").alias("component"), count("*").alias("size")
    )
    return labels.join(prepare_skew_join(components, "leader"), "leader").drop("leader")


def with_descendants(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the given IDs and all their descendants' IDs from ``(id, parent_id)`` rows, one pass per level."""
    # Each row has one parent, so a cycle can only lead back to a starting ID. Excluding those ensures termination.
    candidates = rows.select("id", "parent_id").join(ids, "id", "left_anti")
    levels, (frontier, frontier_size) = [], stage_with_count(ids)
    while frontier_size:
        levels.append(frontier)
        frontier, frontier_size = stage_with_count(
            candidates.join(frontier.toDF("parent_id"), "parent_id").select("id")
        )
    return union_all([*levels, frontier])


def rollup_hierarchy(
    rows: DataFrame,
    summary_aggs: Sequence[Column],
    updates: Mapping[str, Column],
    detail_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Recompute the parent rows in a forest of ``(id, parent_id, ...)`` bottom-up.

    ``summary_aggs`` aggregate a row's resolved children. ``detail_aggs`` are further aggregates that can reference
    the summary, so they collect only what is needed. ``updates`` computes the row's new values from its own columns
    and both sets of aggregates. Only recomputed rows are returned, which excludes leaves and rows on a cycle.
    """
    parents = rows.select(
        col("parent_id").alias("id"), lit(True).alias("_waiting")
    ).distinct()
    pending = rows.join(parents, "id", "left").fillna({"_waiting": False})
    is_ready = is_true("_due")
    output_columns = [
        (
            when(is_ready, updates[name]).otherwise(col(name)).alias(name)
            if name in updates
            else name
        )
        for name in rows.columns
    ]
    levels, rows_to_propagate = [], True
    while rows_to_propagate:
        summaries = (
            pending.groupBy("parent_id")
            .agg((~bool_or("_waiting")).alias("_due"), *summary_aggs)
            .where("_due")
        )
        ready_parents = prepare_skew_join(summaries, "parent_id")
        with_details = (
            pending.join(ready_parents, "parent_id")
            .groupBy(summaries.columns)
            .agg(*detail_aggs)
            if detail_aggs
            else ready_parents
        )
        updated = (
            pending.where("_waiting OR parent_id IS NOT NULL")
            .join(ready_parents, "parent_id", "left_anti")
            .join(with_details.withColumnRenamed("parent_id", "id"), "id", "left")
            .select(
                *output_columns,
                (col("_waiting") & ~is_ready).alias("_waiting"),
                is_ready.alias("_settled"),
            )
        )
        updated, rows_to_propagate = stage_with_count(
            updated, expr("_settled AND parent_id IS NOT NULL")
        )
        levels.append(updated.where("_settled").select(rows.columns))
        pending = updated.drop("_settled")
    return union_all(levels)


def traverse_linked_lists(links: DataFrame) -> DataFrame:
    """Return the ``(chain, item)`` rows reached by following ``next`` from the rows marked ``visited``.

    Takes acyclic ``(chain, item, next, visited)`` rows. Pointer jumping doubles the distance covered in each
    iteration, so a list of a billion items takes thirty iterations.
    """
    key_columns = ["chain", "item"]
    is_active = expr("visited AND next IS NOT NULL")
    links, active_count = stage_with_count(links, is_active)
    while active_count:
        reached = links.where(is_active).select(
            "chain", col("next").alias("item"), lit(True).alias("hit")
        )
        next_pointers = links.select(
            "chain", col("item").alias("next"), col("next").alias("further")
        )
        joined = links.join(next_pointers, ["chain", "next"], "left").join(
            reached.distinct(), key_columns, "left"
        )
        visited = (col("visited") | is_true("hit")).alias("visited")
        links, active_count = stage_with_count(
            joined.select(*key_columns, col("further").alias("next"), visited),
            is_active,
        )
    return links.where("visited").select(*key_columns)
