import random

import pytest

from fleetlens.llm.line_dedup import remove_repeated_lines
from tests.llm.samples import EDGE_CASE_TEXTS, by_id, documents, table


def brute_force(texts, width):
    seen = set()
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        for window_indices in zip(
            *(non_blank_indices[offset:] for offset in range(width))
        ):
            window = tuple(lines[i] for i in window_indices)
            if window in seen:
                removed.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        yield sorted(removed), text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )


@pytest.mark.parametrize("width", [3, 1])
def test_line_dedup_matches_brute_force(spark, scattered, width):
    rng = random.Random(1)
    lines = ["a", "b", "ab", "A", "a ", "é\r", "", " \t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(60)),
        "x\n" * 20_000,
    ]
    rows = by_id(remove_repeated_lines(documents(spark, texts).repartition(5), width))
    assert [(row.removed_lines, row.clean_text) for row in rows] == list(
        brute_force(texts, width)
    )


def test_merges_overlapping_windows_and_keeps_duplicates_shorter_than_window(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\n\nc\nd\n\ny", "a\nb\nz", "a\nb\nc\nd"]
    rows = by_id(remove_repeated_lines(documents(spark, texts)))
    assert [row.clean_text for row in rows] == ["a\nb\nc\nd", "x\n\ny", "a\nb\nz", ""]


def test_null_ids_sort_first_and_duplicate_rows_count_as_one_document(spark):
    docs_df = table(
        spark, [(1, "a\nb\nc\nd"), (None, "a\nb\nc"), (2, "x\ny\nz"), (2, "x\ny\nz")]
    )
    assert [row.clean_text for row in by_id(remove_repeated_lines(docs_df))] == [
        "a\nb\nc",
        "d",
        "x\ny\nz",
        "x\ny\nz",
    ]
