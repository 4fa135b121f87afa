"""Range joins on closed integer intervals, stored in a ``span`` column of ``(lo, hi)`` structs.

Catalyst evaluates a range condition on every pair of rows that share the equi-join keys. These operators add a grid
cell to the join keys, so their cost scales with the number of matches even when the keys are heavily skewed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr, least, struct

from fleetlens.functions.addresses import span
from fleetlens.operators.ordering import with_running_aggregates, running_max
from fleetlens.operators.rows import prepare_skew_join


def join_points_to_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each ``point`` to every interval with the same keys whose ``span`` contains it.

    Each interval is binned into the grid whose cell width is the next power of two above its length, so it
    overlaps at most two cells. Each point probes its own cell in every grid that is in use.
    """
    with_grid = intervals.withColumn("_grid", expr("length(bin(span.hi - span.lo))"))
    cells = with_grid.withColumn(
        "_cell", expr("explode(sequence(span.lo >> _grid, span.hi >> _grid))")
    )
    grids = with_grid.groupBy(*keys).agg(collect_set("_grid").alias("_grids"))
    points = (
        points.join(prepare_skew_join(grids, *keys), list(keys))
        if keys
        else points.withColumn("_grids", grids.scalar())
    )
    probes = points.withColumn("_grid", explode("_grids")).withColumn(
        "_cell", expr("point >> _grid")
    )
    candidates = probes.join(cells, [*keys, "_grid", "_cell"])
    return candidates.where("point BETWEEN span.lo AND span.hi").drop(
        "_grids", "_grid", "_cell"
    )


def find_overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return each pair of overlapping intervals once, as rows ``a`` and ``b`` and their intersection ``shared``.

    ``id_col`` uniquely identifies an interval within a key. Two intervals overlap if one contains the other's start.
    """
    starts = intervals.select(
        *keys, col("span.lo").alias("point"), struct("*").alias("b")
    )
    pairs = join_points_to_intervals(
        starts, intervals.select(*keys, "span", struct("*").alias("a")), keys
    )
    unique_pairs = pairs.where(f"a.span.lo < b.span.lo OR a.{id_col} < b.{id_col}")
    return unique_pairs.select(
        *keys,
        "a",
        "b",
        span(col("point"), least("a.span.hi", "b.span.hi")).alias("shared"),
    )


def find_gaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximal gaps between each key's intervals. Intervals may overlap or be duplicated."""
    with_max_end = with_running_aggregates(
        intervals.select(*keys, "span.*"), keys, ["lo", "hi"], reach=running_max("hi")
    )
    return with_max_end.where("lo > reach + 1").select(
        *keys, span(col("reach") + 1, col("lo") - 1).alias("span")
    )
