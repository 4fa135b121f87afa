import base64
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import bpe, queries
from fleetlens.llm.merge_replay import Vocabulary
from fleetlens.llm.word_cache import WordCache
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    sha256,
    read_document_texts,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def library_ids(ranks_file):
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("  \n\taaesthl'-=.01é  \x1fя漢😀", max_size=60), min_size=1, max_size=6
    )
)
def test_merge_replay_matches_tiktoken(vocabulary, library_ids, texts):
    cache = WordCache(max_bytes=100)
    for batch in (texts[:1], texts, texts[::-1]):
        encoded = cache.encode(
            *bpe.split_words(pa.array(batch)), vocabulary.encode_words
        )
        assert encoded.to_pylist() == list(map(library_ids, batch))


def test_identical_adjacent_tokens_merge_left_to_right():
    vocabulary = Vocabulary(BYTE_VOCAB | {b"aa": 256, b"aaaa": 257, b"aab": 258})
    encoded = vocabulary.encode_words(pa.array([b"aaaaaaa", b"", b"aaab", b"aab"]))
    assert encoded.to_pylist() == [[257, 256, 97], [], [256, 97, 98], [258]]


def test_vocabulary_rejects_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="abc"):
        Vocabulary(BYTE_VOCAB | {b"abc": 256})


@pytest.mark.parametrize("common_words", [0, 30, 500_000])
def test_encode_decode_round_trip(
    spark, scattered, vocabulary, library_ids, common_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(random.Random(n), 50, vocabulary=200) for n in range(20)),
        " " * 5000,
    ]
    encoded_df = bpe.encode(documents(spark, texts), vocabulary, common_words)
    rows = by_id(encoded_df.withColumn("decoded", bpe.decode("token_ids", vocabulary)))
    assert [(row.token_ids, row.decoded.decode()) for row in rows] == [
        (library_ids(t), t or "") for t in texts
    ]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [([64],), ([],), (None,), ([64, None],), ([-1],), ([64, 10**6],)],
        "ids array<int>",
    )
    decoded = ids_df.coalesce(1).select(bpe.decode("ids", vocabulary)).collect()
    assert [row[0] for row in decoded] == [b"a", b"", None, None, None, None]


def test_round_trip_report_on_sample_corpus(spark, sample_corpus, library_ids):
    encoded = [(library_ids(text), text) for text in read_document_texts(sample_corpus)]
    expected = [
        (len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for ids, text in encoded
    ]
    assert [
        row[1:] for row in by_id(queries.bpe_round_trip(spark, sample_corpus))
    ] == expected
