"""Vectorized byte-pair encoding (BPE) that applies merges to a batch of words in the order they were learned."""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa

from fleetlens.llm.batches import (
    Texts,
    lengths_to_offsets,
    find_sorted_indices,
    run_offsets,
)

_NONE = -1


class Vocabulary:
    """A byte-level BPE vocabulary and its merge rules. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the byte {missing[0]} has no token")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (_find_merge_pair(token, ranks), rank)
            for token, rank in ranks.items()
            if len(token) > 1
        )
        self._pairs = np.array([pair for pair, _ in merges], np.int64)
        self._ranks = np.array([*(rank for _, rank in merges), _NONE], np.int32)

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of the merged token for each pair, or -1 if the pair has no merge rule."""
        return self._ranks[
            find_sorted_indices(self._pairs, left.astype(np.int64) << 32 | right)
        ]

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as a list of token ids."""
        return _MergeReplayer(self, Texts.of(words)).run()


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> int:
    """Apply lower-rank merges to a token's bytes and return the two remaining token ids, packed into one integer."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(parts[i] + parts[i + 1], token_rank), i)
            for i in range(len(parts) - 1)
        )
        if rank >= token_rank:
            raise ValueError(f"no merges of lower rank lead to the token {token!r}")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]] << 32 | ranks[parts[1]]


class _MergeReplayer:
    """Applies BPE merges to a batch of words stored as a single doubly linked list of tokens.

    An index maps each mergeable pair, keyed by merge rank, to its start positions. Entries invalidated by a merge
    stay in the index and are filtered out lazily using ``pair_ranks``. Sentinels between words and at both ends hold
    no token and are never merged.
    """

    def __init__(self, vocabulary: Vocabulary, words: Texts):
        self.vocabulary = vocabulary
        self.gaps = words.offsets + np.arange(len(words.offsets))
        self.tokens = np.insert(vocabulary.byte_ids[words.data], words.offsets, _NONE)
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.pair_ranks = np.full(len(positions), _NONE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        self._index_pairs(positions[:-1])

    def run(self) -> pa.ListArray:
        while self.due:
            rank = heapq.heappop(self.due)
            positions = np.concatenate(self.index.pop(rank))
            positions = positions[self.pair_ranks[positions] == rank]
            if len(positions):
                self._merge(self._without_overlaps(positions), rank)
        has_token = self.tokens != _NONE
        return pa.ListArray.from_arrays(
            lengths_to_offsets(has_token)[self.gaps], self.tokens[has_token]
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs: in a run of identical tokens, keep every other pair, starting from the left."""
        if self.tokens[positions[0]] != self.tokens[self.after[positions[0]]]:
            return positions
        positions, indices = np.sort(positions), np.arange(len(positions))
        is_run_start = np.append(True, self.after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.tokens[positions] = rank
        self.tokens[right_positions] = self.pair_ranks[right_positions] = _NONE
        self.after[positions], self.before[next_positions] = next_positions, positions
        prev_positions = self.before[positions]
        self._index_pairs(
            np.concatenate(
                [positions, prev_positions[self.tokens[prev_positions] != rank]]
            )
        )

    def _index_pairs(self, positions: np.ndarray) -> None:
        ranks = self.vocabulary.merge_ranks(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        self.pair_ranks[positions] = ranks
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        group_offsets = run_offsets(ranks)
        for rank, start, end in zip(
            ranks[group_offsets[:-1]].tolist(),
            group_offsets.tolist(),
            group_offsets[1:].tolist(),
        ):
            if rank not in self.index:
                heapq.heappush(self.due, rank)
            self.index.setdefault(rank, []).append(positions[start:end])
