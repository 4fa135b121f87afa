"""Helpers for comparing results regardless of row order."""

import bisect
from collections import Counter
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from tests.brute_force import EXPECTED, load_tables


def plain(value):
    """Normalize to a hashable value: convert structs and lists to tuples, timestamps to naive UTC, and round floats."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return round(value, 7) if isinstance(value, float) else value


def collect_rows(result) -> list[tuple]:
    return list(
        map(
            plain,
            result.toArrow().to_pylist() if isinstance(result, DataFrame) else result,
        )
    )


def assert_same_rows(actual, expected):
    actual, expected = Counter(collect_rows(actual)), Counter(collect_rows(expected))
    unexpected, missing = (
        sorted(diff.elements(), key=repr)
        for diff in (actual - expected, expected - actual)
    )
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus rows, such as {unexpected[:3]}\n{len(missing)} missing, such as {missing[:3]}"
        )


def _is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, exact / 10)


def _assert_same_changes(actual, expected):
    """Assert that the changes match, accepting any fingerprints that map one-to-one to report contents."""
    assert_same_rows([row[:4] for row in actual], [row[:4] for row in expected])
    contents = {row[0]: row[4] for row in expected}
    pairs = {(row[4], contents[row[0]]) for row in actual}
    assert (
        len(pairs)
        == len({fingerprint for fingerprint, _ in pairs})
        == len({content for _, content in pairs})
    )


def _assert_close_errors(actual, expected):
    assert_same_rows([row[:2] for row in actual], [row[:2] for row in expected])
    assert all(
        _is_close_count(row[2], expected_row[2])
        for row, expected_row in zip(sorted(actual), sorted(expected))
    )


def _assert_close_profile(actual, expected):
    assert_same_rows([row[:5] for row in actual], [row[:5] for row in expected])
    for actual_row, (*_, durations, actor_count) in zip(
        sorted(actual), sorted(expected)
    ):
        assert _is_close_count(actual_row[8], actor_count)
        for quantile, value in zip((0.5, 0.95, 0.99), actual_row[5:8]):
            if not durations:
                assert value is None
                continue
            ranks = range(
                bisect.bisect_left(durations, value) + 1,
                bisect.bisect_right(durations, value) + 1,
            )
            assert any(
                abs(rank - quantile * len(durations)) <= len(durations) / 100 + 1
                for rank in ranks
            )


_CUSTOM_COMPARATORS = {
    "changed_reports_stream": _assert_same_changes,
    "frequent_error_messages": _assert_close_errors,
    "request_latency_profile": _assert_close_profile,
}


def assert_job_result(job_name: str, dtypes: list[tuple[str, str]], rows, input_dir):
    """Assert that a job's schema and rows match its brute-force reference implementation on the same input."""
    schema_ddl, reference_fn = EXPECTED[job_name]
    assert dtypes == [
        (field.name, field.dataType.simpleString())
        for field in DataType.fromDDL(schema_ddl)
    ]
    _CUSTOM_COMPARATORS.get(job_name, assert_same_rows)(
        collect_rows(rows), reference_fn(load_tables(str(input_dir)))
    )


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return sorted(value for (value,) in collect_rows(df.select(column)))
