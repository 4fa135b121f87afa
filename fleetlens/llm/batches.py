"""NumPy views of Arrow text columns for vectorized processing of all words in a batch."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_class(b" \t\n\v\f\r")
# Every byte of a non-ASCII character counts as a letter.
LETTERS = byte_class(bytes(n for n in range(256) if n > 127 or chr(n).isalpha()))
DIGITS = byte_class(b"0123456789")


class Words(NamedTuple):
    """The words in a batch. The words of text ``n`` are ``values[offsets[n]:offsets[n + 1]]``."""

    values: pa.LargeBinaryArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[
            encoded.indices.to_numpy()
        ]

    def numbers_in(self, vocabulary: pa.LargeBinaryArray) -> np.ndarray:
        """Return each word's vocabulary index, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(self.values, vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )


class Texts(NamedTuple):
    """The UTF-8 bytes of a batch. Text ``n`` is ``data[offsets[n]:offsets[n + 1]]``; nulls are treated as empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return self._replace(data=np.frombuffer(self.data.tobytes().lower(), np.uint8))

    def mask(self, byte_table: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.tobytes().translate(byte_table.tobytes()), bool)

    def words(self, byte_table: np.ndarray, cuts: np.ndarray | None = None) -> Words:
        """Tokenize into maximal runs of bytes in a ``byte_class``, also splitting at text boundaries and ``cuts``."""
        in_word = self.mask(byte_table)
        before = np.append(False, in_word)
        after = np.append(in_word, False)
        is_boundary = before != after
        is_boundary[self.offsets if cuts is None else np.append(self.offsets, cuts)] = (
            True
        )
        starts = np.flatnonzero(is_boundary & after)
        ends = np.flatnonzero(is_boundary & before)
        values = binary_array(self.data[in_word], lengths_to_offsets(ends - starts))
        return Words(values, starts, ends, np.searchsorted(starts, self.offsets))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from ``data`` and its byte offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_values, values)
    return np.where(sorted_values.take(indices, mode="clip") == values, indices, -1)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every sliding window of ``width`` values by combining its two halves, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def chain_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine pairs of hashes into order-sensitive 64-bit hashes."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _chunk_boundaries(offsets: np.ndarray, target_bytes: int) -> np.ndarray:
    """Group consecutive segments into chunks that exceed ``target_bytes`` by less than their last segment."""
    return run_offsets(offsets[:-1] // target_bytes)


def _byte_offsets(column: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of data in ``column`` to bound task memory."""
    for batch in batches:
        boundaries = _chunk_boundaries(_byte_offsets(batch[column]), target_bytes)
        yield from (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))


def slice_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like ``slice_batches``, but keep each key's rows in one slice. Batches must be sorted by the numeric key."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        group_offsets = run_offsets(batch[key].to_numpy())
        boundaries = group_offsets[
            _chunk_boundaries(_byte_offsets(batch[column])[group_offsets], target_bytes)
        ]
        yield from (
            batch[start:end] for start, end in zip(boundaries, boundaries[1:-1])
        )
        pending = [batch[boundaries[-2] :]]
    yield from pending
