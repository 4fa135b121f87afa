"""Strictly typed access to JSON text through Spark's variant type.

``from_json`` coerces the number 2 to the string "2" and cannot distinguish a missing key from a null value. Here,
a type mismatch returns null, and a field declared as ``variant`` is SQL null only when it is missing.
"""

import functools
import uuid
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from fleetlens.functions.arrays import ColumnOrName, let

_VARIANT_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "bigint": "BIGINT",
}
# Randomized on every run so that input data cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex


def parse(text: ColumnOrName, target_type: str = "variant") -> Column:
    """Parse ``text`` as JSON and cast it to ``target_type``. Return null if it is malformed."""

    def unwrap_if_valid(pair: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "string") == _END_SENTINEL,
            try_variant_get(pair, "$[0]", target_type),
        )

    # Spark ignores content after the first value. The text is exactly one value if the sentinel is the next element.
    return let(
        try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))),
        unwrap_if_valid,
    )


def at(value: ColumnOrName, path: str | Column) -> Column:
    """Return the value at a dotted path: SQL null if the path is missing, a variant null for JSON ``null``."""
    return try_variant_get(
        value,
        f"$.{path}" if isinstance(path, str) else concat(lit("$."), path),
        "variant",
    )


def members(value: ColumnOrName) -> Column:
    """Return a JSON object as a map, or null for any other type."""
    return try_variant_get(value, "$", "map<string, variant>")


def elements(value: ColumnOrName) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def scalar(value: ColumnOrName, data_type: str) -> Column:
    """Extract a ``string``, ``boolean``, ``int`` or ``bigint``. Return null if the value is not a ``data_type``."""
    return when(
        schema_of_variant(value) == _VARIANT_TYPES[data_type],
        try_variant_get(value, "$", data_type),
    )


def equals(value: ColumnOrName, literal: str) -> Column:
    """Check type-sensitive equality with a JSON scalar such as ``'"2"'`` or ``'null'``. Missing values give null."""
    return to_json(value) == literal


def to_json_string(text: ColumnOrName) -> Column:
    """Encode a string as a JSON literal."""
    return btrim(to_json(array(text)), lit("[]"))


def to_json_object(fields: Mapping[str, Column]) -> Column:
    """Build a JSON object with sorted keys from JSON-encoded columns. SQL nulls become JSON ``null``."""
    pairs = (
        concat(lit(f'"{key}":'), coalesce(fields[key], lit("null")))
        for key in sorted(fields)
    )
    return concat(lit("{"), concat_ws(",", *pairs), lit("}"))


def decode(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON text with a struct or array ``schema``. Return null unless it is a matching object or array."""
    data_type = _parse_ddl(schema)
    return let(
        parse(text, _variant_schema(data_type)),
        lambda value: _cast_variant(value, data_type),
    )


@functools.cache
def _parse_ddl(schema: str) -> DataType:
    return DataType.fromDDL(schema)


def _variant_schema(data_type: DataType) -> str:
    """Return the DDL for ``data_type`` with every scalar type replaced by ``variant``."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'`{field.name}`: {_variant_schema(field.dataType)}' for field in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_variant_schema(data_type.elementType)}>"
    return "variant"


def _cast_variant(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _cast_variant(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: _cast_variant(item, data_type.elementType))
    type_name = data_type.simpleString()
    return value if type_name == "variant" else scalar(value, type_name)
