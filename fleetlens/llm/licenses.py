"""Detect license texts and notices in documents using the Dice coefficient against license templates."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, make_valid_utf8

from fleetlens.llm.annotation import annotate
from fleetlens.llm.batches import (
    DIGITS,
    LETTERS,
    Texts,
    Words,
    lengths_to_offsets,
    find_sorted_indices,
    ranges,
    run_offsets,
)
from fleetlens.llm.license_templates import TEMPLATES

# Spelling variants, mapped to the canonical form used for matching.
CANONICAL_SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "https": "http",
}

_MATCHES_SCHEMA = "license_matches array<struct<license:string,dice:double,first_line:bigint,last_line:bigint>>"


class _Match(NamedTuple):
    license: str
    dice: float
    first_line: int
    last_line: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_percent: int = 80,
) -> DataFrame:
    """Find passages in each document that match one of the ``(license, text)`` pairs in ``templates``.

    A passage is any sequence of consecutive whole lines, so notices are found inside long texts regardless of line
    wrapping. Matching ignores case, punctuation and the variants in ``CANONICAL_SPELLINGS``. The Dice coefficient is
    twice the number of word bigrams shared by passage and template, divided by their total bigram count (including
    repeats), and must be at least ``min_percent``. The threshold also bounds their difference in length, which
    prunes most passage-template comparisons.

    Adds ``license_matches``, an array of ``license``, ``dice`` and zero-based ``first_line`` and ``last_line``, plus
    the ``license`` and ``dice`` of the best match. Non-overlapping matches are selected greedily by score; ties are
    broken by earliest start, longest passage, then license name. Null and empty texts have no matches. Each row is
    processed independently.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    matcher = _Matcher(templates, min_percent)
    scanned = annotate(
        docs, matcher.describe, _MATCHES_SCHEMA, 1 << 20, text=make_valid_utf8("text")
    )
    best_match = get("license_matches", 0)
    return scanned.withColumns(
        {"license": best_match["license"], "dice": best_match["dice"]}
    )


def _normalize_texts(texts: pa.Array) -> Texts:
    return Texts.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " ")
    )


class _Matcher:
    """Template matcher backed by an inverted index from each bigram to its templates and frequencies."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_percent: int):
        self.licenses = [name for name, _ in templates]
        self.min_percent = min_percent
        words = _normalize_texts(
            pa.array([text for _, text in templates], pa.string())
        ).words(LETTERS | DIGITS)
        known_words = sorted(
            {
                *(word.decode() for word in words.values.to_pylist()),
                *CANONICAL_SPELLINGS,
                *CANONICAL_SPELLINGS.values(),
            }
        )
        word_to_id = {word: word_id for word_id, word in enumerate(known_words)}
        self.vocabulary = pa.array(known_words, pa.large_binary())
        self.meanings = np.array(
            [word_to_id[CANONICAL_SPELLINGS.get(word, word)] for word in known_words]
        )

        positions, bigrams = self._known_bigrams(words)
        postings, self.counts = np.unique(
            np.stack([bigrams, words.owners()[positions]]), axis=1, return_counts=True
        )
        self.posting_offsets = run_offsets(postings[0])
        self.templates = postings[1]
        self.bigrams = postings[0][self.posting_offsets[:-1]]
        self.sizes = np.maximum(np.diff(words.offsets) - 1, 0)
        # Bounds on the bigram count of a matching passage. The lower bound is also the minimum required overlap.
        self.fewest = -(-self.sizes * min_percent // (200 - min_percent))
        self.most = self.sizes * (200 - min_percent) // min_percent

    def describe(self, batch: pa.RecordBatch) -> dict:
        texts = _normalize_texts(batch["text"])
        words = texts.words(LETTERS | DIGITS)
        newlines = np.flatnonzero(texts.data == ord("\n"))
        matches_by_row = [[] for _ in range(len(batch))]
        for row, template_id, positions, postings in self._candidates(words):
            start, end = words.offsets[row : row + 2]
            line_numbers = np.searchsorted(
                newlines, words.starts[start:end]
            ) - np.searchsorted(newlines, texts.offsets[row])
            matches_by_row[row].extend(
                self._passages(template_id, positions - start, postings, line_numbers)
            )
        return {
            "license_matches": [
                _best_non_overlapping(matches) for matches in matches_by_row
            ]
        }

    def _known_bigrams(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and ids of bigrams whose words are both in the vocabulary."""
        word_ids = words.numbers_in(self.vocabulary)
        positions = words.window_starts(2)
        positions = positions[
            (word_ids[positions] >= 0) & (word_ids[positions + 1] >= 0)
        ]
        return (
            positions,
            self.meanings[word_ids[positions]] * len(self.meanings)
            + self.meanings[word_ids[positions + 1]],
        )

    def _candidates(
        self, words: Words
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield each row-template pair with enough shared bigrams, along with their positions and postings."""
        positions, bigrams = self._known_bigrams(words)
        entries = find_sorted_indices(self.bigrams, bigrams)
        positions = positions[entries >= 0]
        entries = entries[entries >= 0]
        fan_out = np.diff(self.posting_offsets)[entries]
        positions = np.repeat(positions, fan_out)
        postings = ranges(self.posting_offsets[entries], fan_out)
        rows = words.owners()[positions]
        template_ids = self.templates[postings]
        pair_keys = rows * len(self.licenses) + template_ids
        order = np.argsort(pair_keys, kind="stable")
        group_offsets = run_offsets(pair_keys[order])
        for group in np.flatnonzero(
            np.diff(group_offsets)
            >= self.fewest[template_ids[order[group_offsets[:-1]]]]
        ):
            indices = order[group_offsets[group] : group_offsets[group + 1]]
            yield rows[indices[0]], template_ids[indices[0]], positions[
                indices
            ], postings[indices]

    def _passages(
        self,
        template_id: int,
        positions: np.ndarray,
        postings: np.ndarray,
        line_numbers: np.ndarray,
    ) -> Iterator[_Match]:
        """Yield every line range that matches a template, given the shared bigrams and each word's line number."""
        template_size = self.sizes[template_id]
        min_size = self.fewest[template_id]
        max_size = self.most[template_id]
        line_offsets = run_offsets(line_numbers)
        nth_previous = self._rivals(positions, postings)
        lower_bounds = np.searchsorted(positions, line_offsets)
        upper_bounds = np.searchsorted(positions, line_offsets + max_size)
        for line in np.flatnonzero(upper_bounds - lower_bounds >= min_size):
            start = line_offsets[line]
            window = slice(lower_bounds[line], upper_bounds[line])
            ends = line_offsets[
                slice(
                    *np.searchsorted(
                        line_offsets, [start + min_size + 1, start + max_size + 2]
                    )
                )
            ]
            shared_counts = lengths_to_offsets(nth_previous[window] < start)[
                np.searchsorted(positions[window], ends - 1)
            ]
            total_counts = template_size + ends - start - 1
            for i in np.flatnonzero(
                200 * shared_counts >= self.min_percent * total_counts
            ):
                dice = float(2 * shared_counts[i] / total_counts[i])
                yield _Match(
                    self.licenses[template_id],
                    dice,
                    int(line_numbers[start]),
                    int(line_numbers[ends[i] - 1]),
                )

    def _rivals(self, positions: np.ndarray, postings: np.ndarray) -> np.ndarray:
        """Return the position of each bigram's n-th previous occurrence, or -1, where n is its count in the template.

        A passage that includes that position has already matched the bigram n times, so the current occurrence does
        not count toward the overlap.
        """
        order = np.argsort(postings, kind="stable")
        lag_indices = np.arange(len(order)) - self.counts[postings[order]]
        candidates = order[np.maximum(lag_indices, 0)]
        nth_previous = np.empty_like(positions)
        nth_previous[order] = np.where(
            (lag_indices >= 0) & (postings[candidates] == postings[order]),
            positions[candidates],
            -1,
        )
        return nth_previous


def _best_non_overlapping(matches: list[_Match]) -> list[_Match]:
    covered_lines, selected = set(), []
    for match in sorted(
        matches, key=lambda m: (-m.dice, m.first_line, -m.last_line, m.license)
    ):
        lines = range(match.first_line, match.last_line + 1)
        if covered_lines.isdisjoint(lines):
            covered_lines.update(lines)
            selected.append(match)
    return selected
