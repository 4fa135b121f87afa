"""String, numeric and timestamp expressions. Timestamps use UTC regardless of the session time zone."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    create_map,
    date_from_unix_date,
    get,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract_all,
    regexp_replace,
    struct,
    timestamp_seconds,
    to_csv,
    transform,
    try_element_at,
    unix_seconds,
    when,
)

from fleetlens.functions.arrays import ColumnOrName, to_column

BIG_INTEGER = "decimal(38,0)"
SIZE_UNITS = ("B", "KB", "MB", "GB", "TB")


def is_true(flag: ColumnOrName) -> Column:
    """Check whether a flag is true, treating null as false."""
    return to_column(flag).eqNullSafe(True)


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether ``text`` matches a regex. Return false for null input."""
    return is_true(to_column(text).rlike(pattern))


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def or_default(value: ColumnOrName, default) -> Column:
    return coalesce(value, lit(default))


def lookup(mapping: Mapping, key: ColumnOrName) -> Column:
    """Look up ``key`` in a small constant mapping. Return null if it is missing."""
    return try_element_at(
        create_map(*(lit(part) for entry in mapping.items() for part in entry)), key
    )


def divide_truncate(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", to_column(dividend), lit(divisor))


def divide_floor(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact floor division by a positive divisor."""
    return divide_truncate(to_column(dividend) - pmod(dividend, lit(divisor)), divisor)


def format_one_decimal(amount: ColumnOrName, unit: Column | int) -> Column:
    """Format ``amount / unit`` with one decimal place, using integer arithmetic for exact half-up rounding."""
    tenths = divide_floor(to_column(amount).cast("decimal(30,0)") * 20 + unit, 2 * unit)
    return (tenths.cast("decimal(20,0)") / 10).cast("decimal(20,1)").cast("string")


def format_size(size_bytes: ColumnOrName, threshold: int) -> Column:
    """Format a byte count, e.g. ``0.5 TB``, in the smallest binary unit that brings it below ``threshold``."""
    size = to_column(size_bytes)
    exponent = sum(
        (size >= threshold * 1024**n).cast("int") for n in range(len(SIZE_UNITS) - 1)
    )
    unit = get(lit(list(SIZE_UNITS)), exponent)
    return concat_ws(
        " ", format_one_decimal(size, F.pow(1024, exponent).cast("bigint")), unit
    )


def natural_sort_key(text: ColumnOrName, separators: str = "") -> Column:
    """Build a natural sort key, so that ``n2`` sorts before ``n10``.

    Numeric tokens of any length compare by value and sort before text tokens. Characters in ``separators``
    delimit tokens and are otherwise ignored.
    """

    def build_token_key(token: Column) -> Column:
        is_numeric = token.rlike(r"\A\d")
        digits = regexp_replace(token, r"\A0+", "")
        return struct(
            (~is_numeric).alias("is_text"),
            when(is_numeric, length(digits)).otherwise(0).alias("digits"),
            when(is_numeric, digits).otherwise(token).alias("run"),
        )

    return transform(
        regexp_extract_all(text, lit(rf"\d+|[^\d{separators}]+"), 0), build_token_key
    )


def utc_date(ts: ColumnOrName) -> Column:
    return date_from_unix_date(divide_floor(unix_seconds(ts), 86_400).cast("int"))


def utc_hour(ts: ColumnOrName) -> Column:
    return timestamp_seconds(divide_floor(unix_seconds(ts), 3_600) * 3_600)


def format_utc(ts: ColumnOrName, pattern: str) -> Column:
    """Format a timestamp in UTC. Uses ``to_csv`` because ``date_format`` only supports the session time zone."""
    return to_csv(struct(ts), {"timestampFormat": pattern, "timeZone": "UTC"})
