"""Null-safe array expressions. By convention, null arrays are treated as empty and null elements are skipped."""

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder when all arguments are strings, since each subexpression costs a JVM call."""
    cached_build = functools.cache(build)

    @functools.wraps(build)
    def wrapper(*args: ColumnOrName) -> Column:
        return (cached_build if all(isinstance(arg, str) for arg in args) else build)(
            *args
        )

    return wrapper


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often the body references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def or_empty(array: ColumnOrName) -> Column:
    return coalesce(array, F.array())


@built_once
def items(array: ColumnOrName) -> Column:
    """Return the non-null elements, preserving order."""
    return or_empty(array_compact(array))


@built_once
def sorted_set(array: ColumnOrName) -> Column:
    return sort_array(array_distinct(items(array)))


def has_item(array: ColumnOrName, value) -> Column:
    """Check whether the array contains ``value``. Never returns null."""
    return array_contains(array, value).eqNullSafe(True)


def first_where(array: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    return get(F.filter(array, predicate), 0)


def count_where(array: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    return size(or_empty(F.filter(array, predicate)))


def total(numbers: ColumnOrName, data_type: str = "bigint") -> Column:
    """Sum an array, treating nulls as 0."""
    return aggregate(
        items(numbers), lit(0).cast(data_type), lambda acc, x: (acc + x).cast(data_type)
    )


def running(array: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array with the associative function ``combine``.

    The stride doubles on each pass. Appending to an accumulator instead would copy the array once per element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda item, i: when(i < stride, item).otherwise(
                combine(get(acc, i - stride), item)
            ),
        )

    def stride_exponents(values: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))

    # The accumulator's element type must be nullable because ``get`` can return null.
    nullable_array = transform(array, lambda item: when(item.isNotNull(), item))
    return let(
        nullable_array,
        lambda values: aggregate(stride_exponents(values), values, scan_step),
    )


def sort_by_fields(structs: ColumnOrName, *fields: str) -> Column:
    """Stable-sort the non-null structs of an array by ``fields``, with null field values last."""

    def with_sort_key(item: Column, position: Column) -> Column:
        keys = [key for field in fields for key in (item[field].isNull(), item[field])]
        return struct(struct(*keys, position).alias("key"), item.alias("item"))

    return sort_array(transform(items(structs), with_sort_key))["item"]


def collect_sorted(value: ColumnOrName) -> Column:
    """Aggregate a group's non-null values into an array in ascending order."""
    return sort_array(collect_list(value))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted names of the conditions that are true."""
    return array_compact(
        F.array(*(when(conditions[name], name) for name in sorted(conditions)))
    )
