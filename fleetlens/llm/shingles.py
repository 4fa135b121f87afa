"""Word shingle sets, with MinHash signatures and exact intersection sizes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from fleetlens.llm.batches import (
    NOT_SPACE,
    Texts,
    chain_hashes,
    lengths_to_offsets,
    run_offsets,
    sliding_reduce,
)

# Intersections are accumulated over this many shingles at a time to bound the size of the incidence matrix.
_MATRIX_COLUMNS = 4096


class ShingleSets(NamedTuple):
    """Sorted 64-bit hashes of each text's distinct shingles. Set ``n`` is ``hashes[offsets[n]:offsets[n + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, shingle_size: int) -> "ShingleSets":
        """Shingle each text after lowercasing ASCII letters and splitting on ASCII whitespace.

        A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
        """
        words = Texts.of(column).lowered().words(NOT_SPACE)
        word_hashes = words.hashes()
        window_hashes = sliding_reduce(word_hashes, shingle_size, chain_hashes)

        def get_distinct_shingles(start: int, end: int) -> np.ndarray:
            if end - start < shingle_size:
                return np.array(
                    (
                        [xxhash.xxh3_64_intdigest(word_hashes[start:end])]
                        if end > start
                        else []
                    ),
                    np.uint64,
                )
            sorted_hashes = np.sort(window_hashes[start : end - shingle_size + 1])
            return sorted_hashes[run_offsets(sorted_hashes)[:-1]]

        sets = list(
            map(
                get_distinct_shingles,
                words.offsets[:-1].tolist(),
                words.offsets[1:].tolist(),
            )
        )
        return cls(np.concatenate(sets), lengths_to_offsets(list(map(len, sets))))

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def part(self, start: int, end: int) -> "ShingleSets":
        offsets = self.offsets[start : end + 1]
        return ShingleSets(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Identical sets have the same digest."""
        return [
            xxhash.xxh3_128_digest(set_hashes)
            for set_hashes in np.split(self.hashes, self.offsets[1:-1])
        ]

    def minwise_tokens(self, n_permutations: int) -> np.ndarray:
        """Return each set's MinHash signature. The fraction of matching values estimates Jaccard similarity."""
        non_empty = self.sizes() > 0
        signatures = np.zeros((len(non_empty), n_permutations), np.uint32)
        starts = self.offsets[:-1][non_empty]
        high_bits = (self.hashes >> np.uint64(32)).astype(np.uint32)
        for seed in range(n_permutations):
            multiplier = np.uint32(xxhash.xxh32_intdigest(b"", seed) | 1)
            signatures[non_empty, seed] = np.minimum.reduceat(
                high_bits * multiplier, starts
            )
        return signatures

    def overlaps(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes. Diagonal entries are not meaningful."""
        n_sets = len(self.offsets) - 1
        sort_order = np.argsort(self.hashes, kind="stable")
        doc_freqs = np.diff(run_offsets(self.hashes[sort_order]))
        row_indices = np.repeat(np.arange(n_sets), self.sizes())[
            sort_order[np.repeat(doc_freqs > 1, doc_freqs)]
        ]
        doc_freqs = doc_freqs[doc_freqs > 1]
        column_offsets = lengths_to_offsets(doc_freqs)
        intersections = np.zeros((n_sets, n_sets), np.int64)
        for start in range(0, len(doc_freqs), _MATRIX_COLUMNS):
            chunk = doc_freqs[start : start + _MATRIX_COLUMNS]
            incidence = np.zeros((n_sets, len(chunk)), np.float32)
            incidence[
                row_indices[column_offsets[start] : column_offsets[start + len(chunk)]],
                np.repeat(np.arange(len(chunk)), chunk),
            ] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        return intersections

    def leaders(self, min_percent: int) -> np.ndarray:
        """Label each set with the lowest index in its connected component.

        Two sets are adjacent if they overlap with a Jaccard similarity of at least ``min_percent`` percent.
        """
        intersections = self.overlaps()
        sizes = self.sizes()
        adjacency = (intersections > 0) & (
            100 * intersections
            >= min_percent * (sizes[:, None] + sizes - intersections)
        )
        labels = np.arange(len(sizes))
        while True:
            min_labels = np.minimum(
                labels, np.where(adjacency, labels, len(sizes)).min(axis=1)
            )
            if (min_labels == labels).all():
                return labels
            labels = min_labels[min_labels]
