"""Order-independent aggregation of events into state.

Instead of applying messages sequentially, keep the write with the greatest ``(ts, seq)`` for each field. This is
a plain aggregate: it supports partial aggregation before the shuffle, and its results merge with later batches.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from fleetlens.functions.arrays import ColumnOrName, to_column


@dataclass(frozen=True)
class Fold:
    """Aggregates to one row per key, preserving column names so that the output can be re-aggregated."""

    keys: Sequence[str]
    aggregates: Mapping[str, Callable[[str], Column]]

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in self.aggregates.items())
        )


def write_if(condition: Column, value: ColumnOrName) -> Column:
    """Build a timestamped write of a nullable value where ``condition`` holds. ``max`` selects the latest write."""
    return when(
        condition,
        struct(struct("ts", "seq").alias("at"), to_column(value).alias("value")),
    )


def last_write_or_stored(write: ColumnOrName, stored: ColumnOrName) -> Column:
    """Return the value of the last write, or the stored value if there was no write."""
    return when(to_column(write).isNotNull(), to_column(write)["value"]).otherwise(
        to_column(stored)
    )


def is_written_not_before(write: ColumnOrName, other: ColumnOrName) -> Column:
    """Return whether ``write`` is non-null and ``other`` is either null or no later than ``write``."""
    write, other = to_column(write), to_column(other)
    return write.isNotNull() & (other.isNull() | (write["at"] >= other["at"]))


def apply_writes(
    table: DataFrame, writes: DataFrame, key: str, **overrides: Column
) -> DataFrame:
    """Apply a partial update to ``table``: each ``<field>_write`` column of ``writes`` overwrites that field.

    Joins ``id`` to the ``key`` column of ``writes``. ``overrides`` supplies expressions for fields with custom rules.
    """
    updates = {
        name: last_write_or_stored(f"{name}_write", name)
        for name in table.columns
        if f"{name}_write" in writes.columns
    }
    return (
        table.join(writes, col("id") == col(key), "left")
        .withColumns(updates | overrides)
        .select(table.columns)
    )
