"""Byte-level BPE encoding and decoding of a corpus."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, length, log2, make_valid_utf8

from fleetlens.functions.arrays import ColumnOrName
from fleetlens.llm.annotation import annotate
from fleetlens.llm.batches import (
    Texts,
    binary_array,
    byte_class,
    slice_batches,
    lengths_to_offsets,
    ranges,
)
from fleetlens.llm.merge_replay import Vocabulary
from fleetlens.llm.word_cache import WordCache
from fleetlens.sources.staging import stage, stage_with_cleanup

# GPT-2 pre-tokenization pattern, which splits text into words. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_GRAPHIC = byte_class(bytes(range(0x21, 0x7F)))
_SLICE_BYTES = 6 << 20
_MAX_COMMON_BYTES = 32


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_size: int = 500_000,
    round_trip: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``round_trip`` is set, a ``decoded`` column with the decoded bytes.

    BPE merges are applied to distinct words rather than whole texts. The first pass counts words across the corpus.
    Up to ``cache_size`` of the most frequent words, at most 32 bytes each, are encoded once and broadcast. The
    second pass looks those up and applies the merges to the cache misses in each slice, so no text is shuffled.
    The result does not depend on ``cache_size``.

    Special token strings are encoded as ordinary text. Null text is treated as empty and yields no tokens, and
    invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently, so document ids may be null or duplicated.
    """
    text = make_valid_utf8("text")
    texts = docs.select(text.alias("text"))
    common_words = stage_with_cleanup(
        docs.sparkSession, lambda: _encode_frequent_words(texts, vocabulary, cache_size)
    )
    cache = WordCache(common_words.toArrow())

    def encode_batch(batch: pa.RecordBatch) -> dict:
        token_ids = cache.encode(*split_words(batch["text"]), vocabulary.encode_words)
        return {"token_ids": token_ids} | (
            {"decoded": _decode_tokens(token_ids, vocabulary.tokens)}
            if round_trip
            else {}
        )

    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return annotate(docs, encode_batch, schema, _SLICE_BYTES, text=text)


def decode(token_ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Return null if the array is null or contains a null or unknown id."""
    tokens = vocabulary.tokens

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                _decode_tokens(batch[start : start + 1000], tokens)
                for start in range(0, len(batch), 1000)
            )

    return arrow_udf(decode_ids, "binary")(token_ids)


def split_words(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Pre-tokenize texts with ``SPLIT_PATTERN``, returning the words and each text's offset into them.

    A match always ends before a space that is adjacent to a visible character. Texts are split at those spaces
    first, so the regex only runs on the distinct chunks.
    """
    texts = Texts.of(column)
    is_graphic = np.pad(texts.mask(_GRAPHIC), 1)
    is_boundary = np.append(
        (texts.data == ord(" ")) & (is_graphic[:-2] | is_graphic[2:]), True
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = binary_array(texts.data, boundaries).dictionary_encode()

    distinct_chunks = chunks.dictionary.cast(pa.large_string()).to_numpy(
        zero_copy_only=False
    )
    matches = list(map(regex.compile(SPLIT_PATTERN).findall, distinct_chunks))
    counts = np.fromiter(map(len, matches), np.int64)
    words = pa.array(
        list(itertools.chain.from_iterable(matches)), pa.large_binary()
    ).dictionary_encode()

    chunk_ids = chunks.indices.to_numpy()
    occurrences = words.take(
        ranges(lengths_to_offsets(counts)[chunk_ids], counts[chunk_ids])
    )
    return (
        occurrences,
        lengths_to_offsets(counts[chunk_ids])[
            np.searchsorted(boundaries, texts.offsets)
        ],
    )


def _encode_frequent_words(
    texts: DataFrame, vocabulary: Vocabulary, limit: int
) -> DataFrame:
    """Return ``word`` and ``token_ids`` for up to ``limit`` of the most frequent words."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            words, _ = split_words(batch["text"])
            yield pa.record_batch(
                {
                    "word": words.dictionary.cast(pa.binary()),
                    "uses": np.bincount(words.indices),
                }
            )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.chunked_array(
            [batch["word"].cast(pa.binary()) for batch in batches], pa.binary()
        ).combine_chunks()
        yield pa.record_batch(
            {"word": words, "token_ids": vocabulary.encode_words(words)}
        )

    short_words = texts.mapInArrow(count_words, "word binary, uses bigint").where(
        length("word") <= _MAX_COMMON_BYTES
    )
    repeated_words = (
        short_words.groupBy("word").agg(F.sum("uses").alias("uses")).where("uses > 1")
    )
    # Log-scale frequency buckets (about 20% apart) give a small histogram, so the cutoff needs no global sort.
    bucketed = stage(
        repeated_words.select("word", floor(4 * log2("uses")).alias("grade"))
    )
    histogram = sorted(bucketed.groupBy("grade").count().collect(), reverse=True)
    running_totals = itertools.accumulate(count for _, count in histogram)
    buckets = [
        bucket
        for (bucket, _), total in zip(histogram, running_totals)
        if total <= limit
    ]
    return bucketed.where(col("grade").isin(buckets)).mapInArrow(
        encode_partition, "word binary, token_ids array<int>"
    )


def _decode_tokens(token_ids: pa.ListArray, tokens: pa.LargeBinaryArray) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    row_offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    has_unknown = (
        np.diff(np.searchsorted(np.flatnonzero(token_bytes.is_null()), row_offsets)) > 0
    )
    flat = Texts.of(token_bytes)
    decoded = binary_array(flat.data, flat.offsets[row_offsets]).cast(pa.binary())
    return pc.if_else(pc.or_(token_ids.is_null(), has_unknown), None, decoded)
