"""Partition an ordered table into shards, minimizing the size of the largest shard."""

import bisect
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    exists,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from fleetlens.functions.arrays import ColumnOrName, to_column
from fleetlens.functions.scalars import divide_truncate, or_default
from fleetlens.operators.ordering import (
    with_row_numbers,
    with_running_aggregates,
    running_sum,
)
from fleetlens.sources.staging import stage, stage_with_cleanup


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: ColumnOrName,
    group: ColumnOrName,
    order: ColumnOrName = "doc_id",
    page_groups: int = 1024,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` (its position within the shard), both zero-based and contiguous.

    Rows with the same ``group`` stay together, and groups are sorted by the ``order`` of their first row. A binary
    search finds the minimum capacity at which greedy packing needs at most ``n_shards`` shards. If that capacity
    allows a choice of split points, they are spaced evenly to avoid an undersized last shard.

    The cumulative group sizes stay in Spark. The search collects only the pages (of ``page_groups`` groups each)
    that contain its split points, which is a few pages per shard.

    Null or negative sizes count as 0, null group keys form one group, null ``order`` values sort first, and duplicate
    rows each get their own slot. If there are fewer groups than shards, the trailing shards are empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")

    def compute_assignments() -> DataFrame:
        keyed_df = df.select(
            struct("*").alias("row"),
            greatest(to_column(size).cast("bigint"), lit(0)).alias("size"),
            struct(group).alias("group"),
            to_column(order).alias("order"),
        )
        sizes_df = keyed_df.groupBy("group").agg(
            F.sum("size").alias("size"), F.min("order").alias("first")
        )
        offsets = {"start": running_sum("size"), "number": running_sum(lit(1))}
        groups_df = stage(
            with_running_aggregates(sizes_df, [], ["first", "group"], **offsets)
        )
        splits = _minimax_cuts(_GroupBoundaries(groups_df, page_groups), n_shards)
        assigned_df = keyed_df.join(
            groups_df.select(
                "group", "number", _shard_at(col("start"), splits).alias("shard")
            ),
            "group",
        )
        return with_row_numbers(
            assigned_df, ["shard"], ["number", "order"], "slot"
        ).select("row", "shard", "slot")

    input_columns = [
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return stage_with_cleanup(df.sparkSession, compute_assignments).select(
        *input_columns, "shard", (col("slot") - 1).alias("slot")
    )


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, with each shard's files in slot order."""
    assigned_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


class _GroupBoundaries:
    """Boundary offsets between consecutive groups, loaded lazily in pages.

    An offset in a page that has not been loaded is assumed to be a boundary and recorded as a guess.
    """

    def __init__(self, groups_df: DataFrame, page_groups: int):
        end = col("start") + col("size")
        self.total = groups_df.select(or_default(F.max(end), 0)).first()[0]
        offsets = array_append(sort_array(collect_list("start")), F.max(end)).alias(
            "offsets"
        )
        pages = groups_df.groupBy(divide_truncate("number", page_groups).alias("page"))
        self._pages = stage(
            pages.agg(offsets, F.min("start").alias("start"), F.max(end).alias("end"))
        )
        self._read: list[Sequence[int]] = []
        self._guesses: set[int] = set()

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest boundaries at or below and at or above ``offset``."""
        offset = min(max(offset, 0), self.total)
        page_index = bisect.bisect_left(self._read, offset, key=lambda page: page[-1])
        if (
            page_index < len(self._read)
            and (page := self._read[page_index])[0] <= offset
        ):
            return (
                page[bisect.bisect_right(page, offset) - 1],
                page[bisect.bisect_left(page, offset)],
            )
        if 0 < offset < self.total:
            self._guesses.add(offset)
        return offset, offset

    def forget_guesses(self) -> None:
        self._guesses = set()

    def without_guessing[T](self, solve: Callable[[], T]) -> T:
        """Rerun ``solve``, loading the pages that contain guessed boundaries, until it completes without guesses."""
        while True:
            self.forget_guesses()
            solution = solve()
            if not self._guesses:
                return solution
            self._read = sorted(self._read + self._pages_at(self._guesses))

    def _pages_at(self, offsets: Collection[int]) -> list[Sequence[int]]:
        contains_offset = exists(
            lit(sorted(offsets)),
            lambda offset: (col("start") <= offset) & (offset < col("end")),
        )
        return [
            row.offsets
            for row in self._pages.where(contains_offset).select("offsets").collect()
        ]


def _minimax_cuts(boundaries: _GroupBoundaries, n_shards: int) -> list[int]:
    """Return the split points: the start offset of each non-empty shard after the first."""
    total = boundaries.total

    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(n_shards):
            offset = boundaries.around(offset + capacity)[0]
        return offset == total

    def find_min_capacity() -> int:
        capacity = bisect.bisect_left(range(total + 1), True, key=is_feasible)
        # Guessed boundaries only make packing easier, so no smaller capacity is feasible. Verify just this one.
        boundaries.forget_guesses()
        is_feasible(capacity)
        return capacity

    def find_balanced_splits() -> list[int]:
        earliest_splits = [total]
        for _ in range(n_shards - 1):
            earliest_splits.append(boundaries.around(earliest_splits[-1] - capacity)[1])
        splits = [0]
        for remaining_shards in range(n_shards - 1, 0, -1):
            target = splits[-1] + (total - splits[-1]) // (remaining_shards + 1)
            nearest = min(
                boundaries.around(target), key=lambda split: abs(split - target)
            )
            lower_bound = max(
                earliest_splits[remaining_shards], boundaries.around(splits[-1] + 1)[1]
            )
            splits.append(
                min(
                    max(nearest, lower_bound),
                    boundaries.around(splits[-1] + capacity)[0],
                )
            )
        return [split for split in splits[1:] if split < total]

    capacity = boundaries.without_guessing(find_min_capacity)
    return boundaries.without_guessing(find_balanced_splits)


def _shard_at(offset: Column, splits: Sequence[int], first_shard: int = 0) -> Column:
    """Build a binary search expression that counts the split points at or before ``offset``."""
    if not splits:
        return lit(first_shard)
    mid = len(splits) // 2
    left = _shard_at(offset, splits[:mid], first_shard)
    right = _shard_at(offset, splits[mid + 1 :], first_shard + mid + 1)
    return when(offset < splits[mid], left).otherwise(right)
