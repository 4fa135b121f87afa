import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import chosen_path
from fleetlens.llm.near_dedup import (
    SearchConfig,
    find_near_duplicates,
    deduplicate_documents,
)
from fleetlens.llm.shingles import ShingleSets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    edited,
    generate_text,
    table,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}


def brute_force(texts):
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[i] != labels[j]
            and 100 * len(left & right) >= 75 * len(left | right)
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (len(shingle_set), label, label == n)
        for n, (shingle_set, label) in enumerate(zip(shingle_sets, labels))
    ]


def found(docs, config=SearchConfig()):
    return [
        (row.n_shingles, row.component_id, row.kept)
        for row in by_id(find_near_duplicates(docs, config))
    ]


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(leaf_size=4, block_shingles=8000)],
    ids=["usual", "tiny blocks"],
)
def test_components_match_brute_force(spark, scattered, search):
    rng = random.Random(1)
    base_text = generate_text(rng, 100)
    shared_prefix = generate_text(rng, 60)
    words = generate_text(rng, 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("One  two\nthree", "one two three", "one two three four", "ÉCOLE", "école"),
        *(edited(rng, base_text, rng.randint(0, 5)) for _ in range(120)),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randint(5, 90))}"
            for _ in range(60)
        ),
        *(" ".join(words[n : n + 100]) for n in range(0, 300, 10)),
    ]
    rng.shuffle(texts)
    assert found(documents(spark, texts), search) == brute_force(texts)


def test_detects_pairs_at_similarity_threshold_but_not_below(spark):
    rng, texts = random.Random(2), []
    for n_shared_shingles in [75, 74] * 300:
        words = generate_text(rng, 104, vocabulary=10**6).split()
        texts += [" ".join(words), " ".join(words[: n_shared_shingles + 4])]
    assert [kept for *_, kept in found(documents(spark, texts))] == [
        True,
        False,
        True,
        True,
    ] * 300


def test_handles_null_and_duplicate_ids(spark):
    docs = table(
        spark,
        [
            (None, "a b"),
            (1, "a b"),
            (1, "a b"),
            (2, "a b"),
            (2, "c d"),
            (3, "c d"),
            (4, "e"),
        ],
    )
    assert [row[1:] for row in found(docs)] == [
        (None, True),
        *[(1, True)] * 2,
        *[(1, False)] * 3,
        (4, True),
    ]
    assert by_id(deduplicate_documents(docs)) == [(None, "a b"), (1, "a b"), (4, "e")]


def test_empty_shingle_sets_in_same_block_are_not_merged():
    assert ShingleSets.of(pa.array([None, "a b", " ", "A B"]), 5).leaders(
        75
    ).tolist() == [0, 1, 2, 1]


def test_minhash_collision_rate_approximates_jaccard_similarity():
    words = generate_text(random.Random(3), 1004, vocabulary=10**6).split()
    signatures = ShingleSets.of(
        pa.array([" ".join(words), " ".join(words[:604])]), 5
    ).minwise_tokens(2000)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(0.6, abs=0.04)


def test_higher_recall_requires_more_trees():
    assert (
        1
        <= chosen_path.trees_needed(0.75, 0.9)
        < chosen_path.trees_needed(0.75, 0.9999)
        < 8
    )
