"""Score document quality using two heuristic rules and boosted trees trained on text statistics."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from fleetlens.llm.annotation import annotate
from fleetlens.llm.batches import (
    DIGITS,
    LETTERS,
    NOT_SPACE,
    Texts,
    Words,
    byte_class,
    chain_hashes,
    sliding_reduce,
)
from fleetlens.llm.boosting import Forest, fit_forest
from fleetlens.sources.staging import stage

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_BYTE_COUNTS = {
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_punctuation": byte_class(string.punctuation.encode()),
    "n_capitals": byte_class(string.ascii_uppercase.encode()),
    "n_digits": DIGITS,
    # Exclude UTF-8 continuation bytes so that each character is counted once.
    "word_chars": NOT_SPACE & ~byte_class(bytes(range(0x80, 0xC0))),
}
_WORD_COUNTS = (
    "n_words",
    "n_letter_words",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
)
_STATISTICS_SCHEMA = ", ".join(
    f"{name} bigint"
    for name in (*_WORD_COUNTS, "n_lines", "n_dup_lines", *_BYTE_COUNTS)
)

# Ratio features as (numerator, denominator, monotonic constraint). The constraint makes predicted quality
# non-decreasing (1), non-increasing (-1) or unconstrained (0) in that feature.
FEATURES = (
    ("n_symbols", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_top_word", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_letter_words", "n_words", 1),
    ("n_distinct_words", "n_words", 1),
    ("n_punctuation", "word_chars", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> Forest:
    """Train a quality classifier on ``labels (doc_id, quality)``, where 1 is high quality and 0 is low quality.

    Statistics for at most ``max_rows`` labelled documents, sampled by id hash, are collected to the driver. Null
    labels are ignored and conflicting labels resolve to 0. With no labels, the model rejects nothing.
    """
    resolved_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = resolved_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = stage(matched_labels.orderBy(xxhash64("doc_id")).limit(max_rows))
    labelled_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    doc_stats = annotate(
        labelled_docs,
        lambda batch: compute_text_statistics(batch["text"]),
        _STATISTICS_SCHEMA,
        1 << 20,
    ).drop("text")
    # Apply the limit again because multiple rows can share an id.
    table = doc_stats.orderBy(*doc_stats.columns).limit(max_rows).toArrow()
    columns = {name: table[name].to_numpy() for name in table.column_names}
    return fit_forest(
        _build_features(columns),
        columns["quality"],
        [constraint for *_, constraint in FEATURES],
    )


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Add the ``compute_text_statistics`` columns, the model's ``quality_score``, ``base_failed`` and ``kept``.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` of its
    words are in repeated n-grams. Texts that pass are kept if their score is at least ``min_score``.

    Null texts have no words and therefore fail. Each row is scored independently, so ids may be null or duplicated.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        stats = compute_text_statistics(batch["text"])
        return stats | {"quality_score": model.probabilities(_build_features(stats))}

    scored = annotate(
        docs, score_batch, f"{_STATISTICS_SCHEMA}, quality_score double", 1 << 20
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("quality_score") >= min_score),
        }
    )


def compute_text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute word, line and character counts for each text, splitting words on ASCII whitespace.

    Only lines containing a word are counted, and a line is a duplicate if it equals an earlier one.
    ``n_repeat_words`` counts words inside an n-gram of ``REPEAT_WINDOW`` words that occurs at least twice in the
    text. ``n_top_word`` is the count of the most frequent word.
    """
    texts = Texts.of(column)
    words = texts.words(NOT_SPACE)
    text_indices = words.owners()
    hashes = words.hashes()
    # Seed each hash with its text index so that it only matches the same word in the same text.
    hashes = chain_hashes(text_indices.astype(np.uint64), hashes)
    _, first_indices, frequencies = np.unique(
        hashes, return_index=True, return_counts=True
    )
    top_word_counts = np.zeros(len(column), np.int64)
    np.maximum.at(top_word_counts, text_indices[first_indices], frequencies)
    has_letter = np.logical_or.reduceat(texts.mask(LETTERS), words.starts)
    line_text_indices, distinct_line_text_indices = _line_text_indices(texts, words)

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(column))

    return {
        "n_words": count_per_text(text_indices),
        "n_letter_words": count_per_text(text_indices[has_letter]),
        "n_distinct_words": count_per_text(text_indices[first_indices]),
        "n_top_word": top_word_counts,
        "n_repeat_words": count_per_text(
            text_indices[_in_repeated_window(words, hashes)]
        ),
        "n_lines": count_per_text(line_text_indices),
        "n_dup_lines": count_per_text(line_text_indices)
        - count_per_text(distinct_line_text_indices),
        **{
            name: _count_bytes(texts, byte_mask)
            for name, byte_mask in _BYTE_COUNTS.items()
        },
    }


def _count_bytes(texts: Texts, byte_mask: np.ndarray) -> np.ndarray:
    return np.diff(
        np.searchsorted(np.flatnonzero(texts.mask(byte_mask)), texts.offsets)
    )


def _line_text_indices(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index of each non-blank line, before and after deduplicating lines within each text."""
    lines = texts.words(~byte_class(b"\n"))
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_indices = lines.owners()[has_word]
    line_ids = lines.values.dictionary_encode().indices.to_numpy()[has_word]
    return text_indices, np.unique(text_indices << 32 | line_ids) >> 32


def _in_repeated_window(words: Words, hashes: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = sliding_reduce(hashes, REPEAT_WINDOW, chain_hashes)[starts]
    _, window_ids, frequencies = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    is_repeat_start = np.zeros(len(hashes) + REPEAT_WINDOW - 1, bool)
    is_repeat_start[starts[frequencies[window_ids] > 1] + REPEAT_WINDOW - 1] = True
    return sliding_reduce(is_repeat_start, REPEAT_WINDOW, np.logical_or)


def _build_features(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            stats[numerator] / np.maximum(stats[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )
