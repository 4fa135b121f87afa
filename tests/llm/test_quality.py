import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm import queries
from fleetlens.llm.boosting import fit_forest
from fleetlens.llm.quality import (
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    read_document_texts,
)

BASE_FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def base_counts(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


TEXT = st.lists(
    st.sampled_from(["a ", "a ", "a\n", "é# ", "\n", " "]), max_size=40
).map("".join)


@given(st.lists(TEXT | st.sampled_from(EDGE_CASE_TEXTS), min_size=1, max_size=5))
def test_text_statistics_match_reference_counts(texts):
    counts = compute_text_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(counts[name] for name in BASE_FEATURES))) == list(
        map(base_counts, texts)
    )


def test_forest_learns_feature_interaction():
    features = np.random.default_rng(1).random((2000, 3))
    targets = ((features[:, 0] > 0.4) & (abs(features[:, 1] - 0.5) < 0.3)).astype(int)
    forest = fit_forest(features[:1000], targets[:1000], [1, 0, 0])
    assert (
        np.mean((forest.probabilities(features[1000:]) > 0.5) == targets[1000:]) > 0.98
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(2)
    features = rng.random((800, 3))
    targets = (
        features[:, 0] - features[:, 1] + np.sin(15 * features).sum(axis=1) / 2 > 0
    )

    def compute_margin_deltas(constraints, feature_index):
        forest = fit_forest(features, targets.astype(int), constraints)
        grid = np.repeat(features[:50], 100, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 100), 50)
        return np.diff(forest.margins(grid).reshape(50, 100))

    assert compute_margin_deltas([0, 0, 0], 0).min() < -0.1
    assert (
        compute_margin_deltas([1, -1, 0], 0).min() > -1e-9
        and compute_margin_deltas([1, -1, 0], 0).max() > 0.1
    )
    assert compute_margin_deltas([1, -1, 0], 1).max() < 1e-9


def test_falls_back_to_base_rules_without_usable_labels(spark):
    rng = random.Random(3)
    phrase = generate_text(rng, 9)
    texts = [
        generate_text(rng, 19),
        generate_text(rng, 20),
        *(f"{phrase} {generate_text(rng, n)} {phrase}" for n in (42, 41)),
        None,
    ]
    docs = documents(spark, texts)
    model = fit_quality_model(docs, labels(spark, [(1, None), (None, 0), (99, 0)]))
    assert [row.kept for row in by_id(score_quality(docs, model))] == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [generate_text(random.Random(n), 30) for n in range(40)])
    labels_df = labels(spark, [(n, 1) for n in range(40)] * 2)
    models = [
        fit_quality_model(docs.repartition(n), labels_df, max_rows=9) for n in (1, 5)
    ]
    assert models[0].bias == np.log(10) and np.array_equal(
        models[0].value, models[1].value
    )


def test_predicts_held_out_labels_on_sample_corpus(spark, sample_corpus):
    docs, labels_df = (
        queries.read_table(spark, sample_corpus, name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs, fit_quality_model(docs, labels_df.where("doc_id % 2 = 0"))
    )
    held_out = (
        scored_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.kept == label for row in held_out if row.quality == label])
            > 0.9
        )


def test_quality_scores_on_sample_corpus(spark, sample_corpus):
    rows = by_id(queries.quality_scores(spark, sample_corpus))
    assert [row[1:6] for row in rows] == list(
        map(base_counts, read_document_texts(sample_corpus))
    )
    assert {(row.base_failed, row.kept) for row in rows} == {
        (True, False),
        (False, False),
        (False, True),
    }
