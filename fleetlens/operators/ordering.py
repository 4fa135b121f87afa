"""Row numbers and running aggregates that stay parallel under heavy key skew.

A window sends all rows of a key to one task. Here rows are range-partitioned by key *and* sort order, which splits a
hot key across evenly sized partitions. Each partition is aggregated independently and then combined with an offset:
the aggregate of the preceding partitions for the same key.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from fleetlens.functions.arrays import ColumnOrName, to_column
from fleetlens.functions.scalars import or_default
from fleetlens.sources.staging import stage_with_metric

# Number of low bits in which monotonically_increasing_id stores a row's position within its partition.
_ROW_POSITION_BITS = 33


class RunningAggregate(NamedTuple):
    """An aggregate that can be computed per partition. ``combine`` merges two consecutive partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the sum of the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        to_column(value),
        F.sum,
        lambda earlier, later: or_default(earlier, 0) + or_default(later, 0),
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the maximum value in the preceding rows."""
    return RunningAggregate(to_column(value), F.max, greatest)


def running_last(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the last non-null value in the preceding rows."""
    indexed_value = when(
        to_column(value).isNotNull(), struct("_place", to_column(value).alias("value"))
    )
    return RunningAggregate(
        indexed_value, F.max, lambda earlier, later: coalesce(later, earlier)["value"]
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows of the same key, excluding the current row."""
    partitioned, num_partitions = _sort_into_partitions(rows, keys, order)
    window = (
        Window.partitionBy("_chunk", *keys)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_aggregates = {
        f"_local_{name}": agg.aggregate(agg.value).over(window)
        for name, agg in aggregates.items()
    }
    # Hash partitioning would send several range partitions to some tasks and none to others.
    partial_results = partitioned.repartitionById(num_partitions, "_chunk").withColumns(
        local_aggregates
    )
    combined_columns = (
        agg.combine(col(f"_carry_{name}"), col(f"_local_{name}")).alias(name)
        for name, agg in aggregates.items()
    )
    return _with_partition_offsets(
        partial_results, partitioned, num_partitions, keys, aggregates
    ).select(*rows.columns, *combined_columns)


def with_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    output_column: str,
) -> DataFrame:
    """Add 1-based row numbers per key, or across the whole table if ``keys`` is empty."""
    aggregates = {output_column: running_sum(lit(1))}
    if keys:
        return with_running_aggregates(rows, keys, order, **aggregates).withColumn(
            output_column, col(output_column) + 1
        )
    partitioned, num_partitions = _sort_into_partitions(rows, keys, order)
    row_number = (
        or_default(f"_carry_{output_column}", 0)
        + col("_place").bitwiseAND(2**_ROW_POSITION_BITS - 1)
        + 1
    )
    return _with_partition_offsets(
        partitioned, partitioned, num_partitions, keys, aggregates
    ).select(*rows.columns, row_number.alias(output_column))


def _sort_into_partitions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Return the rows with a partition id (``_chunk``) and a global sort key (``_place``), plus the partition count."""
    sorted_rows = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    indexed_rows = sorted_rows.withColumns(
        {"_chunk": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    # Range boundaries are sampled. Stage the result so that every consumer sees the same partitions.
    partitioned, max_partition_id = stage_with_metric(indexed_rows, F.max("_chunk"))
    return partitioned, max_partition_id + 1


def _with_partition_offsets(
    rows: DataFrame,
    partitioned: DataFrame,
    num_partitions: int,
    keys: Sequence[str],
    aggregates: dict,
) -> DataFrame:
    """Join each row to the aggregates of the preceding partitions for its key."""
    if num_partitions == 1:
        # One partition needs no offsets. An empty table lets Catalyst eliminate the join while preserving the schema.
        partitioned = partitioned.limit(0)
    join_key = struct("_chunk", *keys)
    window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_chunk", *keys)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(
            join_key.alias("_key"),
            count("*").over(window).alias("_earlier_chunks"),
            *(
                agg.aggregate(col(name)).over(window).alias(f"_carry_{name}")
                for name, agg in aggregates.items()
            ),
        )
        .where("_earlier_chunks > 0")
    )
    # Only a partition's first key can continue from an earlier one, so the broadcast has at most one row per partition.
    return rows.join(broadcast(offsets), join_key == col("_key"), "left")
