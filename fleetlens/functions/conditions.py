"""Predicates on a cluster's parsed settings."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exists, regexp_extract, to_json, when

from fleetlens.functions import json_values
from fleetlens.functions.arrays import ColumnOrName, to_column
from fleetlens.functions.scalars import is_true

# Captures a dotted path, an operator and a JSON scalar.
_CONDITION_PATTERN = r"(?s)\A([^\s.\[]+(?:\.[^\s.\[]+)*) (==|!=) (\s*[^\s\[{].*)\z"


def holds(condition: ColumnOrName, settings: ColumnOrName) -> Column:
    """Evaluate a condition string, ``PATH == X`` or ``PATH != X``, against ``settings``. Never returns null.

    Comparison is type-sensitive, so "2" does not equal 2. A missing path or unsupported syntax evaluates to false.
    """
    path, operator, literal = (
        regexp_extract(condition, _CONDITION_PATTERN, group) for group in (1, 2, 3)
    )
    is_equal = to_json(json_values.at(settings, path)) == to_json(
        json_values.parse(literal)
    )
    return is_true(
        when(
            to_column(condition).rlike(_CONDITION_PATTERN),
            is_equal == (operator == "=="),
        )
    )


def setting_equals(
    path: str, literal: str, settings: ColumnOrName = "settings"
) -> Column:
    """Check whether the setting at ``path`` equals a JSON scalar. Return null if the path is missing."""
    return json_values.equals(json_values.at(settings, path), literal)


def setting_contains(
    path: str, text: str, settings: ColumnOrName = "settings"
) -> Column:
    """Check whether ``text`` is a substring or an array element of a setting. Return null for other value types."""
    value = json_values.at(settings, path)
    return coalesce(
        json_values.scalar(value, "string").contains(text),
        exists(
            json_values.elements(value),
            lambda item: json_values.scalar(item, "string").eqNullSafe(text),
        ),
    )
