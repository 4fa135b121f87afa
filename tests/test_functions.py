"""Test column expressions against the standard library, using generated and hand-picked inputs."""

import ipaddress
import json
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_compact, col, lit, struct, to_json

from fleetlens.functions import addresses, conditions, documents, json_values, scalars
from fleetlens.session import with_setting
from tests.brute_force import terms
from tests.compare import collect_rows

few_batches = settings(max_examples=5, deadline=None, database=None, derandomize=True)
json_objects = st.dictionaries(
    st.text(max_size=3),
    st.recursive(
        st.none() | st.booleans() | st.integers() | st.text(max_size=5),
        lambda children: st.lists(children, max_size=3)
        | st.dictionaries(st.text(max_size=3), children, max_size=3),
        max_leaves=6,
    ),
    max_size=3,
)


def evaluate(spark, expression, texts) -> list:
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    return [value for (value,) in collect_rows(df.select(expression))]


@few_batches
@given(st.lists(st.tuples(st.ip_addresses(v=4), st.integers(1, 32)), min_size=30))
def test_cidr_bounds_and_masks(spark, subnets):
    texts = [f"{address}/{prefix}" for address, prefix in subnets]
    subnet = addresses.cidr_span("text")
    bounds_and_mask = array(
        addresses.ip_text(subnet["lo"]),
        addresses.ip_text(subnet["hi"]),
        addresses.netmask(subnet),
    )
    networks = [ipaddress.IPv4Network(text, strict=False) for text in texts]
    assert evaluate(spark, bounds_and_mask, texts) == [
        (str(n[0]), str(n[-1]), str(n.netmask)) for n in networks
    ]


def test_ip_number_accepts_only_strict_ipv4(spark):
    malformed = [
        "1.2.3",
        "1.2.3.4.5",
        "1.2.3.04",
        "1.2.3.256",
        "1.2.3.4\n",
        "١.2.3.4",
        "::1",
        "",
        None,
    ]
    assert evaluate(spark, addresses.ip_number("text"), ["0.0.1.0", *malformed]) == [
        256
    ] + [None] * len(malformed)


def test_normalizes_mac_address_formats(spark):
    mac_variants = [
        "00-1B-77-49-54-FD",
        "001b.7749.54fd",
        "001B774954FD",
        "0:1b:77:49:54:fd",
    ]
    normalized = evaluate(
        spark,
        addresses.canonical_mac("text"),
        [*mac_variants, "0:1b-77:49:54:fd", "text"],
    )
    assert normalized == ["00:1b:77:49:54:fd"] * 4 + [None, None]


def test_decode_rejects_type_mismatches_and_trailing_text(spark):
    # The malformed inputs are synthetic test data.
    texts = [
        '{"a": 1, "b": "x"}',
        '{"a": "1", "b": 2}',
        '{"a": 1.0}',
        '{"a": 1} x',
        '{"a": 1}}',
        "[]",
        None,
    ]
    decoded = evaluate(
        spark, json_values.decode("text", "struct<a: int, b: string>"), texts
    )
    assert decoded == [(1, "x"), (None, None), (None, None), None, None, None, None]


def test_malformed_json_cannot_escape_parser_wrapper(spark):
    # The malformed inputs are synthetic test data.
    texts = [
        '{"a":4},"x":1',
        '{"a":4}}] junk',
        '{"a":4}] junk',
        '{"a":4},"x"]',
        '{"a":4},{}',
        "[1",
        '"a',
        "",
    ]
    assert evaluate(spark, to_json(json_values.parse("text")), texts) == [None] * len(
        texts
    )


@pytest.mark.parametrize(
    ("condition", "holds"),
    [
        ("a.n == null", True),
        ("a.n == false", False),
        ('a.i != "123"', True),
        ("a.i == 123", True),
        ("a.x != 1", False),
        ("a.i > 1", False),
    ],
)
def test_stored_conditions_use_type_aware_comparison(spark, condition, holds):
    parsed = json_values.parse(lit('{"a": {"n": null, "i": 123}}'))
    assert evaluate(spark, conditions.holds("text", parsed), [condition]) == [holds]


@few_batches
@given(st.lists(json_objects, min_size=10))
def test_documents_round_trip_through_flattening(spark, objects):
    rebuilt = evaluate(
        spark, documents.from_leaves(documents.leaves("text")), map(json.dumps, objects)
    )
    assert rebuilt == list(map(terms.canonical, objects))


def test_canonical_json_preserves_number_literals_at_any_depth(spark):
    nested_json = '{"a":[' * 30_000 + "1.50" + "]}" * 30_000
    texts = ['{ "b": [1E3, -0, 0.10], "a": "\\u00e9\\/" }', nested_json, '{"a": NaN}']
    assert evaluate(spark, documents.canonical("text"), texts) == [
        '{"a":"é/","b":[1E3,-0,0.10]}',
        nested_json,
        None,
    ]


def test_traversals_handle_deeply_nested_documents(spark):
    def nest(inner: str, opening: str = '{"a":', closing: str = "}") -> str:
        return opening * 20_000 + inner + closing * 20_000

    merged = documents.from_leaves(documents.leaves(lit(nest('{"x":1}')), "text"))
    assert evaluate(spark, merged, [nest('{"y":2}')]) == [nest('{"x":1,"y":2}')]
    assert evaluate(
        spark, documents.resolve_inheritance("text", "a"), [nest('{"x":1}')]
    ) == ['{"x":1}']
    placeholders = array_compact(
        documents.template_leaves("text", ["OS"])[0]["pieces"]["slot"]
    )
    assert evaluate(spark, placeholders, [nest(nest('"{OS}"', "[", "]"))]) == [("OS",)]
    original, pruned = (
        f'{{"a":{nest(inner, "[", "]")}}}' for inner in ('{"x":1,"y":2}', '{"x":1}')
    )
    assert evaluate(
        spark, documents.keep_paths("text", lit("k"), {"k": ["a.x"]}), [original]
    ) == [pruned]


def test_malformed_documents_return_null_without_failing_job(spark):
    # These inputs are synthetic test data.
    texts = [
        '{"a":' * 30_001 + "1" + "}" * 30_000,
        '{"a":' + "[" * 200_000,
        '{"a": "\\ud800"}',
        '{"a": "\\ud83d\\ude00"}',
    ]
    assert evaluate(spark, documents.canonical("text"), texts) == [
        None,
        None,
        None,
        '{"a":"😀"}',
    ]


def test_format_one_decimal_rounds_half_up(spark):
    assert evaluate(
        spark,
        scalars.format_one_decimal(col("text"), 1000),
        ["49", "50", "1050", "1250"],
    ) == [
        "0.0",
        "0.1",
        "1.1",
        "1.3",
    ]


def test_utc_functions_ignore_session_time_zone(spark):
    timestamp = lit(datetime(2024, 3, 10, 2, 30, tzinfo=UTC))
    utc_fields = struct(
        scalars.utc_date(timestamp),
        scalars.utc_hour(timestamp),
        scalars.format_utc(timestamp, "dd HH:mm"),
    )
    with with_setting(spark, "spark.sql.session.timeZone", "America/St_Johns"):
        assert evaluate(spark, utc_fields, [""]) == [
            (datetime(2024, 3, 10).date(), datetime(2024, 3, 10, 2), "10 02:30")
        ]
