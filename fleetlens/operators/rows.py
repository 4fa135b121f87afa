"""Generic DataFrame operators for filtering, sorting, paginating, validating and updating rows."""

import functools
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    inline,
    lower,
    max_by,
    min_by,
    pmod,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from fleetlens.functions.arrays import true_condition_names, sorted_set
from fleetlens.functions.scalars import divide_truncate, natural_sort_key, or_default
from fleetlens.operators.ordering import with_row_numbers
from fleetlens.sources.staging import stage


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate expensive expressions exactly once per row.

    Catalyst inlines a projected expression into every filter and join key that uses it, so JSON would be
    parsed repeatedly. Wrapping the expressions in a generator acts as an optimization barrier.
    """
    computed = struct(*(expression.alias(name) for name, expression in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns), inline(array(computed))
    )


def prepare_skew_join(lookup: DataFrame, *join_keys: str) -> DataFrame:
    """Prepare the result of an aggregation or join for a many-to-one join on potentially skewed keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A side already
    partitioned by the join keys is not reshuffled, so this hides its partitioning. Broadcast joins are unaffected.
    """
    return with_computed(
        lookup.dropna(subset=list(join_keys)), **{key: col(key) for key in join_keys}
    )


def map_distinct_text(
    rows: DataFrame, text_column: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add the columns that ``transform`` derives from ``text_column``, processing each distinct value only once.

    Useful for long, mostly duplicate strings that are expensive to parse. Results are joined back on a SHA-256 hash.
    """
    digest = unhex(sha2(text_column, 256))
    transformed = stage(
        transform(rows.select(text_column).distinct())
        .withColumn("_digest", digest)
        .drop(text_column)
    )
    return (
        rows.withColumn("_digest", digest)
        .join(transformed, "_digest", "left")
        .drop("_digest")
    )


def _require_fields(rows: DataFrame, fields: Iterable[str]) -> None:
    if missing_fields := [field for field in fields if field not in rows.columns]:
        raise ValueError(f"no such field: {', '.join(missing_fields)}")


def project(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select ``fields``, replacing a struct that has an id with that id, and an array of them with their ids."""
    _require_fields(rows, fields)

    def project_field(field: str) -> Column:
        data_type = rows.schema[field].dataType
        is_array = isinstance(data_type, ArrayType)
        element_type = data_type.elementType if is_array else data_type
        if not isinstance(element_type, StructType) or "id" not in element_type.names:
            return col(field)
        return (sorted_set(f"{field}.id") if is_array else col(f"{field}.id")).alias(
            field
        )

    return rows.select(*map(project_field, fields))


def where_equal(
    rows: DataFrame, filters: Mapping[str, object], negate: bool = False
) -> DataFrame:
    """Keep rows that match all equality filters (None matches null). ``negate`` applies SQL NOT to the predicate."""
    _require_fields(rows, filters)
    if not filters:
        return rows
    predicates = (
        col(name).isNull() if value is None else col(name) == value
        for name, value in filters.items()
    )
    all_equal = functools.reduce(operator.and_, predicates)
    return rows.where(~all_equal if negate else all_equal)


def where_in(rows: DataFrame, field: str, keys: DataFrame | Sequence) -> DataFrame:
    """Keep rows whose ``field`` is in ``keys``, either a short sequence or a single-column DataFrame of any size."""
    _require_fields(rows, [field])
    if isinstance(keys, DataFrame):
        return rows.join(
            prepare_skew_join(keys.toDF(field), field), field, "left_semi"
        ).select(rows.columns)
    return rows.where(col(field).isin(list(keys)))


def where_not_in(rows: DataFrame, field: str, keys: DataFrame) -> DataFrame:
    """Keep rows whose ``field`` is null or has no match in the single-column DataFrame ``keys``."""
    _require_fields(rows, [field])
    return rows.join(
        prepare_skew_join(keys.toDF(field), field), field, "left_anti"
    ).select(rows.columns)


def build_sort_columns(
    rows: DataFrame, sort_keys: Sequence[str], natural: bool = False
) -> list[Column]:
    """Build sort columns from keys such as ``["-cluster_id", "name"]``: ``-`` means descending; nulls sort highest.

    With ``natural``, strings sort case-insensitively and digit sequences are compared numerically.
    """
    _require_fields(rows, [key.removeprefix("-") for key in sort_keys])
    string_fields = {name for name, data_type in rows.dtypes if data_type == "string"}

    def to_sort_column(key: str) -> Column:
        field = key.removeprefix("-")
        value = (
            natural_sort_key(lower(field))
            if natural and field in string_fields
            else col(field)
        )
        return (
            value.desc_nulls_first() if key.startswith("-") else value.asc_nulls_last()
        )

    return [to_sort_column(key) for key in sort_keys]


def sort_by(
    rows: DataFrame, sort_keys: Sequence[str], natural: bool = False
) -> DataFrame:
    return rows.orderBy(*build_sort_columns(rows, sort_keys, natural))


def paginate(
    rows: DataFrame,
    sort_keys: Sequence[str],
    page_size: int,
    page: int = 0,
    natural: bool = False,
) -> DataFrame:
    """Add 1-based ``page_no`` and ``row_no`` and return the requested page, or all pages if ``page`` is 0."""
    if page < 0 or page_size < 1:
        raise ValueError("the page may not be negative and must hold at least one row")
    row_index = col("row_no") - 1
    # Using an offset would pull all rows of the preceding pages into a single task.
    pages = with_row_numbers(
        rows, [], build_sort_columns(rows, sort_keys, natural), "row_no"
    ).withColumns(
        {
            "page_no": divide_truncate(row_index, page_size) + 1,
            "row_no": (row_index % page_size + 1).cast("int"),
        }
    )
    return pages.where(col("page_no") == page) if page else pages


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key (nulls sort first), plus any ``extra_aggs`` computed over the whole group."""
    return _deduplicate_by_key(max_by, rows, keys, order_by, extra_aggs)


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key (nulls sort first)."""
    return _deduplicate_by_key(min_by, rows, keys, order_by, ())


def _deduplicate_by_key(
    agg_func,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence,
    extra_aggs: Sequence,
) -> DataFrame:
    # Unlike a ranking window, an aggregate reduces a hot key before the shuffle.
    values = struct(*(name for name in rows.columns if name not in keys))
    aggregated = rows.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("picked"), *extra_aggs
    )
    return aggregated.select(*keys, "picked.*", *aggregated.columns[len(keys) + 1 :])


def split_into_parts(
    rows: DataFrame, keys: Sequence[str], id_column: str, part_size: int
) -> DataFrame:
    """Add each key's row ``count`` and a hash bucket ``part``, for collecting about ``part_size`` rows per bucket."""
    with_counts = rows.join(
        prepare_skew_join(rows.groupBy(*keys).count(), *keys), list(keys)
    )
    return with_counts.withColumn(
        "part", pmod(xxhash64(id_column), ceil(col("count") / part_size))
    )


def validate(rows: DataFrame, error_conditions: Mapping[str, Column]) -> DataFrame:
    """Add ``reasons`` (the sorted names of the error conditions a row meets) and ``valid`` (true if it meets none)."""
    return rows.withColumn(
        "reasons", true_condition_names(error_conditions)
    ).withColumn("valid", size("reasons") == 0)


def update_rows(
    target: DataFrame,
    changes: DataFrame,
    join_key: str,
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Update the ``target`` rows whose ``id`` matches ``join_key`` in ``changes``, like SQL ``UPDATE ... FROM``.

    ``changes`` must be unique on ``join_key``. Assignments can reference the matching row as the struct ``change``.
    """
    changes_by_id = changes.select(
        col(join_key).alias("id"), struct("*").alias("change")
    )
    is_matched = col("change").isNotNull()
    updates = {
        name: when(is_matched, value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return (
        target.join(changes_by_id, "id", "left")
        .withColumns(updates)
        .select(target.columns)
    )


def overwrite_columns(
    target: DataFrame, changes: DataFrame, join_key: str, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` in the matching ``target`` rows with the values from ``changes``."""
    assignments = {name: col(f"change.{name}") for name in columns}
    return update_rows(
        target, changes.select(join_key, *columns), join_key, assignments
    )


def get_max_id(table: DataFrame) -> Column:
    """Return the table's maximum ``id`` as a scalar subquery, defaulting to 0."""
    return table.select(or_default(F.max("id"), 0)).scalar()


def assign_new_ids(
    new_rows: DataFrame, table: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Assign sequential ids to new rows in the given order, starting after the table's maximum ``id``."""
    return with_row_numbers(new_rows, [], order_by, "id").withColumn(
        "id", col("id") + get_max_id(table)
    )
