import itertools
import random
import textwrap
from collections import Counter

from fleetlens.llm import queries
from fleetlens.llm.license_templates import TEMPLATES
from fleetlens.llm.licenses import scan_licenses
from tests.llm.samples import by_id, documents, generate_text, read_document_texts


def bigrams(text):
    return Counter(itertools.pairwise(text.split()))


def brute_force(text, templates, min_percent):
    lines = text.split("\n")
    matches = []
    selected = []
    non_empty_indices = [i for i, line in enumerate(lines) if line]
    for first, last in itertools.combinations_with_replacement(non_empty_indices, 2):
        passage = bigrams(" ".join(lines[first : last + 1]))
        for name, template in templates:
            n_shared = (passage & bigrams(template)).total()
            n_total = passage.total() + bigrams(template).total()
            if n_shared and 200 * n_shared >= min_percent * n_total:
                matches.append((name, 2 * n_shared / n_total, first, last))
    for match in sorted(matches, key=lambda m: (-m[1], m[2], -m[3], m[0])):
        if all(match[3] < other[2] or other[3] < match[2] for other in selected):
            selected.append(match)
    return selected


def test_size_bound_pruning_preserves_all_matches(spark, scattered):
    rng = random.Random(2)
    templates = [
        (f"L{i}", generate_text(rng, n_words, vocabulary=5))
        for i, n_words in enumerate([0, 1, 2, 4, 7, 12, 12, 30])
    ]
    texts = [
        "\n".join(
            generate_text(rng, rng.randint(0, 7), vocabulary=6) for _ in range(12)
        )
        for _ in range(60)
    ]
    actual = [
        row.license_matches
        for row in by_id(scan_licenses(documents(spark, texts), templates, 55))
    ]
    assert actual == [brute_force(text, templates, 55) for text in texts]
    assert sum(map(len, actual)) > 30


def test_distinguishes_each_template_from_similar_licenses_in_source_file(spark):
    def make_source_file(text):
        return "\n".join(
            [
                "#!/bin/sh",
                "",
                *(f"# {line}" for line in textwrap.wrap(text, 50)),
                "echo hello",
            ]
        )

    rows = by_id(
        scan_licenses(
            documents(spark, [make_source_file(text) for _, text in TEMPLATES])
        )
    )
    assert [(row.license, row.dice, len(row.license_matches)) for row in rows] == [
        (n, 1.0, 1) for n, _ in TEMPLATES
    ]


def test_tolerates_spelling_variants_and_small_edits_but_ignores_mentions(spark):
    mit = TEMPLATES[0][1]
    texts = [
        "RELEASED UNDER THE “MIT” LICENCE",
        mit.replace("AUTHORS", "EDITORS"),
        "We like the MIT License a lot.",
    ]
    rows = by_id(scan_licenses(documents(spark, texts)))
    assert [row.license for row in rows] == ["MIT", "MIT", None]
    assert rows[0].dice == 1 and 0.95 < rows[1].dice < 1


def test_detects_license_notices_in_sample_corpus(spark, sample_corpus):
    markers = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    expected = [
        ",".join(name for name in markers if markers[name] in text)
        for text in read_document_texts(sample_corpus)
    ]
    assert [
        row.licenses for row in by_id(queries.license_scan(spark, sample_corpus))
    ] == expected
