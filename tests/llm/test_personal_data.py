# All addresses, numbers and identifiers in this file are synthetic test data.

import random
import re

from fleetlens.llm import queries
from fleetlens.llm.personal_data import find_personal_data, redacted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    sha256,
    read_document_texts,
)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(reversed(digits(value)))
    )
    return 16 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}


def base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_identifiers(docs, **options):
    rows = find_personal_data(docs, **options).collect()
    return {
        row.text[start:end]
        for row in rows
        for kind, start, end in row.pii_spans
        if kind == "identifier"
    }


def test_base_spans_match_reference_regexes(spark, scattered):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_x@y.z",
        "@",
        "10.0.0.1",
        "0000000000001.",
        "256",
        "4111 1111-1111 1111",
        "4111111111111112",
    ]
    fragments += ["+1 (555) 010-0199", "+49", "7", ".", "-", " ", " ", "\n", "é😀", "٣"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 20))) for _ in range(400)
    ]
    rows = by_id(find_personal_data(documents(spark, texts), min_confidence=0.3))
    actual_base_spans = [
        [span for span in row.pii_spans if span.kind != "identifier"] for row in rows
    ]
    assert actual_base_spans == list(map(base_spans, texts))
    id_spans = [
        (span, row)
        for row in rows
        for span in row.pii_spans
        if span.kind == "identifier"
    ]
    assert id_spans and all(
        end <= s.start or s.end <= start
        for s, row in id_spans
        for _, start, end in base_spans(row.text)
    )


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "a@b" + ".c" * 100_000,
        "+1" + " " * 300_000,
        "1.2.3.4, " * 20_000,
    ]
    assert [
        len(row.pii_spans) for row in by_id(find_personal_data(documents(spark, texts)))
    ] == [0, 0, 1, 0, 20_000]


def test_bootstraps_patterns_and_identifiers_from_seeds(spark):
    first_iteration_ids = {f"KD-77{n:02}" for n in range(30)}
    texts = [
        *(f"reach me: user{n}@example.org" for n in range(150)),
        *(f"reach me: {value}" for value in first_iteration_ids),
        *(f"Patient {value}" for value in first_iteration_ids),
        "patient ZX/4471-B",
        "Nothing here hints at ZX/4471-B.",
        *(f"see release-{n}.0" for n in range(30)),
        *(f"see user{n}@example.org" for n in range(10)),
    ]
    docs = documents(spark, texts)
    assert detect_identifiers(docs, iterations=1) == first_iteration_ids
    assert detect_identifiers(docs) == first_iteration_ids | {"ZX/4471-B"}
    assert find_personal_data(docs).where("text LIKE 'Nothing%'").first().pii_spans == [
        ("identifier", 22, 31)
    ]


def test_learns_patterns_from_custom_seeds_but_not_from_one_repeated_seed(spark):
    docs = documents(
        spark,
        [f"badge B-000{n}" for n in range(9)]
        + ["ping a@example.org"] * 50
        + ["ping host-42"],
    )
    seeds = spark.createDataFrame(
        [(f"B-000{n}",) for n in range(8)] + [(None,)], "badge string"
    )
    assert detect_identifiers(docs, seeds=seeds) == {f"B-000{n}" for n in range(9)}


def test_redaction_replaces_overlapping_spans_once(spark):
    texts = ["é a@10.0.0.1 or +1 555 010 0199.", "clean", None]
    redacted_df = find_personal_data(documents(spark, texts)).withColumn(
        "text", redacted()
    )
    assert [row.text for row in by_id(redacted_df)] == [
        "é <email> or <phone>.",
        "clean",
        None,
    ]


def test_personal_data_spans_on_sample_corpus(spark, sample_corpus):
    rows = by_id(queries.personal_data_spans(spark, sample_corpus))
    for row, text in zip(rows, read_document_texts(sample_corpus), strict=True):
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in base_spans(text)
        )
        assert row[1:6] == (
            *(expected_spans.count(kind) for kind in REFERENCE_FORMATS),
            sha256(expected_spans),
        )
        assert row.spans.startswith(expected_spans)
