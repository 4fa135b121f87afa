import math
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm import decontamination
from fleetlens.llm.decontamination import decontaminate
from fleetlens.llm.suffix_automaton import SuffixAutomaton
from fleetlens.sources.staging import stage
from tests.llm.samples import EDGE_CASE_TEXTS, by_id, documents, generate_text, table

TOKENS = st.lists(st.integers(0, 2), min_size=1, max_size=12)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def runs(tokens, length):
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def brute_force(text, items, min_words, coverage):
    tokens, hits, item_ids = words(text), set(), set()
    for item_id, item_text in items:
        length = min(min_words, math.ceil(coverage * len(words(item_text))))
        item_ngrams = set(runs(words(item_text), length))
        for start, ngram in enumerate(runs(tokens, length) if length else []):
            if ngram in item_ngrams:
                hits.update(range(start, start + length))
                item_ids.add(item_id)
    return (
        len(tokens),
        len(hits),
        sorted(map(str, item_ids - {None})),
        [w for i, w in enumerate(tokens) if i not in hits],
    )


@given(st.lists(TOKENS, max_size=5), TOKENS, st.integers(1, 5))
def test_automaton_finds_all_windows_and_longest_match(sequences, stream, limit):
    lengths = [min(limit, len(sequence)) for sequence in sequences]
    automaton = SuffixAutomaton(sequences, lengths)

    def get_longest_match_length(end):
        return max(
            n
            for n in range(end + 1)
            for seq in sequences
            if tuple(stream[end - n : end]) in runs(seq, n)
        )

    actual = {
        (end, seq_idx, match_length)
        for end, length, state, match_length in automaton.scan(stream)
        for seq_idx in automaton.windows[state][length]
    }
    assert actual == {
        (start + length, seq_idx, get_longest_match_length(start + length))
        for seq_idx, length in enumerate(lengths)
        for start, ngram in enumerate(runs(stream, length))
        if ngram in runs(sequences[seq_idx], length)
    }


@pytest.mark.parametrize(
    "min_words, coverage, automaton_bytes", [(10, 1.0, 1 << 20), (6, 0.75, 200)]
)
def test_hits_match_brute_force(spark, scattered, min_words, coverage, automaton_bytes):
    rng = random.Random(1)
    items = [
        (n, generate_text(rng, rng.randint(7, 20), vocabulary=3)) for n in range(12)
    ]
    items += [
        items[0],
        (20, items[1][1]),
        (21, "ONE!"),
        (None, "école"),
        (22, None),
        (23, " ... "),
    ]
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(rng, 150, vocabulary=3) for _ in range(30)]
        + [f"x {t.upper()}" for _, t in items[:3]]
    )
    result_df = decontaminate(
        documents(spark, texts),
        benchmark(spark, items),
        min_words,
        coverage,
        automaton_bytes,
    )
    actual = [
        (row.n_words, row.n_hit, row.item_ids, words(row.clean_text))
        for row in by_id(result_df)
    ]
    assert actual == [brute_force(text, items, min_words, coverage) for text in texts]


def test_removes_only_matched_span_and_ignores_cross_document_matches(spark):
    docs_df = documents(
        spark, ["Keep: One, two; THREE four. Keep!", "one two", "three four", None]
    )
    rows = by_id(
        decontaminate(
            docs_df, benchmark(spark, [(7, "one two three four five")]), min_words=3
        )
    )
    assert [row.clean_text for row in rows] == [
        "Keep: . Keep!",
        "one two",
        "three four",
        None,
    ]
    assert (rows[0].hit_spans, rows[0].longest_match) == ([(1, 5)], 4)


def test_empty_benchmark_leaves_text_unchanged(spark):
    rows = by_id(decontaminate(documents(spark, EDGE_CASE_TEXTS), benchmark(spark, [])))
    assert [(row.clean_text, row.n_hit) for row in rows] == [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]


def test_sharded_automata_match_single_automaton_without_staging_corpus(
    spark, monkeypatch
):
    rows = [
        (1, "a b c d e"),
        (1, "a b c d e"),
        (1, "x a b c"),
        (None, "c d e x"),
        (2, "f g"),
        (3, None),
        (4, "x"),
    ]
    docs_df = table(spark, rows).selectExpr("*", "'mine' AS key", "1 AS item_ids")
    benchmark_df = benchmark(
        spark, [(1, "a b c"), (2, "c d e"), (2, "b c d"), (3, "f g")]
    )
    expected_df = decontaminate(docs_df, benchmark_df)
    staged_columns = []
    monkeypatch.setattr(
        decontamination,
        "stage",
        lambda df: staged_columns.append(set(df.columns)) or stage(df),
    )
    sharded_df = decontaminate(docs_df, benchmark_df, automaton_bytes=1).select(
        expected_df.columns
    )
    assert (
        sharded_df.orderBy("doc_id", "text").collect()
        == expected_df.orderBy("doc_id", "text").collect()
    )
    assert staged_columns[1:] == [{"key", "hit_spans", "item_ids", "longest_match"}] * 3
