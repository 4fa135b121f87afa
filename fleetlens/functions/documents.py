"""Column expressions for arbitrarily nested JSON documents.

Spark expressions cannot recurse, and they reformat numbers (``1.50`` becomes ``1.5``), so these per-document
traversals run as Python Arrow UDFs. JSON output is canonical: sorted keys, no whitespace, minimal escaping and
the original number formatting. Text that is not a JSON object is considered *invalid*.

A *leaf* is a scalar, null, array or empty object below the root. Flattening leaves to ``(path, value_json)`` rows
lets Spark join and aggregate across documents.
"""

import functools
import json
import re
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import GeneratorType

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat,
    forall,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fleetlens.functions import json_values
from fleetlens.functions.arrays import to_column, let

_LEAVES_SCHEMA = "array<struct<path: array<string>, value_json: string>>"
# Matches JSON values that Spark already serializes in canonical form.
_PLAIN_VALUE_PATTERN = r'\A(true|false|null|"[^\\]*")\z'


class _RawJson(str):
    """JSON text that is serialized verbatim, such as a number in its original format."""


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


_RAW_NUMBER_OPTIONS = {
    "parse_float": _RawJson,
    "parse_int": _RawJson,
    "parse_constant": _reject_constant,
}


def _parse(text: str):
    try:
        return json.loads(text, **_RAW_NUMBER_OPTIONS)
    except RecursionError:
        # The C scanner is limited by the C stack. The pure-Python scanner keeps its frames on the heap.
        decoder = json.JSONDecoder(**_RAW_NUMBER_OPTIONS)
        original_limit = sys.getrecursionlimit()
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
        sys.setrecursionlimit(original_limit + 2 * len(text))
        try:
            return decoder.decode(text)
        finally:
            sys.setrecursionlimit(original_limit)


def _load_object(text: str | None) -> dict | None:
    try:
        value = _parse(text)
        if "\\ud" in text or "\\uD" in text:
            # A lone surrogate parses successfully but cannot be encoded as UTF-8.
            _dump(value).encode()
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _flatten_generators(generator: Iterator) -> Iterator:
    """Flatten nested generators depth-first, using an explicit stack to avoid recursion."""
    stack = [generator]
    while stack:
        for item in stack[-1]:
            if isinstance(item, GeneratorType):
                stack.append(item)
                break
            yield item
        else:
            stack.pop()


def _iter_members(container: dict | list) -> Iterator[tuple[str, str | None, object]]:
    """Yield ``(JSON prefix, key, value)`` for each member of an object or array. The key is None for arrays."""
    if isinstance(container, list):
        return (("," if i else "[", None, item) for i, item in enumerate(container))
    return (
        (("," if i else "{") + _dump(key) + ":", key, container[key])
        for i, key in enumerate(sorted(container))
    )


def _has_members(value) -> bool:
    return isinstance(value, (dict, list)) and bool(value)


def _iter_json_chunks(container: dict | list) -> Iterator:
    for prefix, _, member in _iter_members(container):
        yield prefix
        yield _iter_json_chunks(member) if _has_members(member) else _dump(member)
    yield "]" if isinstance(container, list) else "}"


def _dump(value) -> str:
    if isinstance(value, str):
        return (
            value
            if isinstance(value, _RawJson)
            else json.encoder.encode_basestring(value)
        )
    return (
        "".join(_flatten_generators(_iter_json_chunks(value)))
        if _has_members(value)
        else json.dumps(value)
    )


def _merge(earlier: dict, later: dict) -> dict:
    """Deep-merge ``later`` into ``earlier``."""
    stack = [(earlier, later)]
    while stack:
        target, source = stack.pop()
        for key, value in source.items():
            if isinstance(value, dict) and isinstance(target.get(key), dict):
                stack.append((target[key], value))
            else:
                target[key] = value
    return earlier


def _iter_leaves(
    document: dict, is_leaf: Callable[[list, dict], bool] | None = None
) -> Iterator[tuple[tuple, object]]:
    """Yield ``(path, value)`` for each leaf. Objects that satisfy ``is_leaf(path, value)`` also count as leaves."""
    path = []

    def walk(node: dict) -> Iterator:
        for key, value in node.items():
            path.append(key)
            should_descend = (
                isinstance(value, dict)
                and value
                and not (is_leaf and is_leaf(path, value))
            )
            yield walk(value) if should_descend else (tuple(path), value)
            path.pop()

    return _flatten_generators(walk(document))


def _apply_row_udf(function: Callable, schema: str, *columns: Column | str) -> Column:
    data_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(data_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(function, *(array.to_pylist() for array in arrays)), arrow_type
        )

    return arrow_udf(process_batch, data_type)(*columns)


def canonical(text: Column | str, without: Sequence[str] = ()) -> Column:
    """Canonicalize a document, dropping the top-level keys in ``without``. Return null if it is invalid."""

    def canonicalize(raw_json):
        document = _load_object(raw_json)
        return (
            None
            if document is None
            else _dump({k: v for k, v in document.items() if k not in without})
        )

    return _apply_row_udf(canonicalize, "string", text)


def truncate_depth(text: Column | str, max_depth: int = 200) -> Column:
    """Truncate a document to ``max_depth`` levels to stay within Spark's 1,000-level parser limit.

    Deeper objects and arrays are emptied. Only documents with enough brackets to exceed the depth are traversed.
    """

    def truncate(raw_json):
        if (document := _load_object(raw_json)) is None:
            return None
        level = [document]
        for _ in range(max_depth):
            level = [
                member
                for container in level
                for *_, member in _iter_members(container)
                if _has_members(member)
            ]
        for container in level:
            container.clear()
        return _dump(document)

    candidate_text = when(
        regexp_count(text, lit(r"[\[{]")) > max_depth, to_column(text)
    )
    return coalesce(_apply_row_udf(truncate, "string", candidate_text), text)


def has_object(text: Column | str, key: str | None = None) -> Column:
    """Check whether a document is valid and, if ``key`` is given, has an object under that top-level key."""

    def check_object(raw_json):
        document = _load_object(raw_json)
        return document is not None and (
            key is None or isinstance(document.get(key), dict)
        )

    return _apply_row_udf(check_object, "boolean", text)


def values_at(text: Column | str, paths: Mapping[str, str]) -> Column:
    """Extract ``(name, value_json)`` for each named dotted path present in the document, sorted by name.

    Uses native Spark expressions, falling back to Python only if Spark would reformat a value or fail to parse.
    """

    def extract_native(parsed: Column) -> Column:
        def build_entry(name: str) -> Column:
            value = to_json(json_values.at(parsed, paths[name]))
            return struct(lit(name).alias("name"), value.alias("value_json"))

        entries = F.filter(
            F.array(*map(build_entry, sorted(paths))),
            lambda item: item["value_json"].isNotNull(),
        )
        return when(
            parsed.isNotNull()
            & forall(
                entries, lambda item: item["value_json"].rlike(_PLAIN_VALUE_PATTERN)
            ),
            entries,
        )

    def extract(raw_json):
        document, entries = _load_object(raw_json), []
        for name, path in sorted(paths.items()):
            *parent_keys, last_key = path.split(".")
            parent = document
            for key in parent_keys:
                parent = parent.get(key) if isinstance(parent, dict) else None
            if isinstance(parent, dict) and last_key in parent:
                entries.append((name, _dump(parent[last_key])))
        return entries

    native = let(json_values.parse(text), extract_native)
    fallback_text = when(native.isNull(), to_column(text))
    return coalesce(
        native,
        _apply_row_udf(
            extract, "array<struct<name: string, value_json: string>>", fallback_text
        ),
    )


def list_items(text: Column | str, key: str) -> Column:
    """Return the elements of the array under a top-level key, each as canonical JSON."""

    def extract_items(raw_json):
        value = (_load_object(raw_json) or {}).get(key)
        return [_dump(item) for item in value] if isinstance(value, list) else []

    return _apply_row_udf(extract_items, "array<string>", text)


def leaves(*layers: Column | str) -> Column:
    """Deep-merge documents from left to right and return the leaves. Invalid documents are treated as empty.

    Objects are merged by key. Otherwise the later value, including a null or an array, overwrites the earlier one.
    """

    def flatten(*raw_layers):
        merged = {}
        for raw_json in raw_layers:
            merged = _merge(merged, _load_object(raw_json) or {})
        return [(path, _dump(value)) for path, value in _iter_leaves(merged)]

    return _apply_row_udf(flatten, _LEAVES_SCHEMA, *layers)


def from_leaves(leaf_list: Column | str) -> Column:
    """Rebuild a nested document from its leaves."""

    def unflatten(rows):
        document = {}
        for row in rows:
            parent = document
            for key in row["path"][:-1]:
                parent = parent.setdefault(key, {})
            parent[row["path"][-1]] = _RawJson(row["value_json"])
        return _dump(document)

    return _apply_row_udf(unflatten, "string", leaf_list)


def json_pointer(path: Column | str) -> Column:
    """Format a leaf's path as a JSON Pointer (RFC 6901)."""
    segments = transform(
        path, lambda key: regexp_replace(regexp_replace(key, "~", "~0"), "/", "~1")
    )
    return concat(lit("/"), array_join(segments, "/"))


def resolve_inheritance(text: Column | str, key: str) -> Column:
    """Deep-merge a document over the parent object under ``key``, which may have a parent of its own."""

    def merge_ancestors(document):
        chain = [document]
        while isinstance(parent := chain[-1].pop(key, None), dict):
            chain.append(parent)
        return functools.reduce(_merge, reversed(chain))

    def resolve(raw_json):
        document = _load_object(raw_json)
        return None if document is None else _dump(merge_ancestors(document))

    return _apply_row_udf(resolve, "string", text)


def keep_paths(
    text: Column | str, kind: Column | str, allowlists: Mapping[str, Sequence[str]]
) -> Column:
    """Prune a document to the dotted paths allowed for its kind. Return null for unknown kinds or invalid documents.

    The value at the end of a path is kept intact. Intermediate arrays are pruned element by element and
    intermediate scalars become null, so an unexpected structure cannot leak data. The ``*`` wildcard matches any
    key not explicitly listed at the same level.
    """
    path_trees = {name: {} for name in allowlists}
    for name, paths in allowlists.items():
        for path in paths:
            node = path_trees[name]
            for key in path.split("."):
                node = node.setdefault(key, {})

    def iter_pruned_json(value, allowed):
        if allowed and isinstance(value, dict):
            value = {
                key: member
                for key, member in value.items()
                if key in allowed or "*" in allowed
            }
        if not allowed or value in ({}, []):
            yield _dump(value)
        elif not _has_members(value):
            yield "null"
        else:
            for prefix, key, member in _iter_members(value):
                yield prefix
                yield iter_pruned_json(
                    member,
                    allowed if key is None else allowed.get(key, allowed.get("*")),
                )
            yield "]" if isinstance(value, list) else "}"

    def prune(raw_json, name):
        document = _load_object(raw_json) if name in path_trees else None
        if document is None:
            return None
        return (
            "".join(_flatten_generators(iter_pruned_json(document, path_trees[name])))
            if path_trees[name]
            else "{}"
        )

    return _apply_row_udf(prune, "string", text, kind)


def _generator_pieces(spec: dict, variable_names: Sequence[str]) -> list[dict]:
    """Convert a ``generator`` spec to the template pieces of the string it generates."""
    generator = spec["generator"]
    argument = spec.get("generator_arg")
    if generator == "ip" and argument not in ("admin", "master"):
        return [{"text": '"127.0.0.1"'}]
    if generator == "ip" or (
        generator == "from_settings" and argument in variable_names
    ):
        return [
            {"text": '"'},
            {"slot": "MASTER_IP" if generator == "ip" else argument},
            {"text": '"'},
        ]
    if generator == "identical" and type(argument) is str:
        return [{"text": _dump(argument)}]
    return [{"text": "null", "unknown": _dump(spec)}]


def _iter_template_pieces(
    value, variable_names: Sequence[str], frozen: bool = False
) -> Iterator:
    if frozen or not value or type(value) not in (str, list, dict):
        yield {"text": _dump(value)}
    elif isinstance(value, str):
        for position, part in enumerate(re.split(r"(\{\w+\})", _dump(value))):
            if position % 2 and part[1:-1] in variable_names:
                yield {"slot": part[1:-1]}
            else:
                yield {"text": part, "unknown": part if position % 2 else None}
    elif isinstance(value, dict) and "generator" in value:
        yield from _generator_pieces(value, variable_names)
    else:
        for prefix, key, member in _iter_members(value):
            yield {"text": prefix}
            yield _iter_template_pieces(member, variable_names, frozen=key == "regex")
        yield {"text": "]" if isinstance(value, list) else "}"}


def template_leaves(text: Column | str, variable_names: Sequence[str]) -> Column:
    """Parse a settings template into leaves that Spark can render by concatenation.

    Each leaf has a ``path`` and the ``pieces`` of its canonical JSON. A piece is either literal ``text`` or a
    ``slot`` for one of ``variable_names`` inside a string. ``unknown`` marks an unresolved placeholder or generator.
    Everything under a ``regex`` key is treated as literal, since braces there are regex syntax.
    """

    def parse_template(raw_json):
        document = _load_object(raw_json) or {}
        if "generator" in document:
            return []
        entries = _iter_leaves(
            document, lambda path, value: "generator" in value and "regex" not in path
        )
        return [
            (
                path,
                list(
                    _flatten_generators(
                        _iter_template_pieces(value, variable_names, "regex" in path)
                    )
                ),
            )
            for path, value in entries
        ]

    schema = "array<struct<path: array<string>, pieces: array<struct<text: string, slot: string, unknown: string>>>>"
    return _apply_row_udf(parse_template, schema, text)
