"""Repeated substring detection in a block of texts, using the longest common prefix (LCP) array of its rotations.

LCP values are computed directly from the Burrows-Wheeler transform in increasing order, so computation can stop at
the target length (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
Burrows-Wheeler transform", 2013).
"""

import numpy as np

from fleetlens.llm.batches import Texts, ranges, run_offsets, true_runs


def sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all rotations of a text, sorted by at least their first ``depth`` symbols."""
    size = len(text)
    index_bits = size.bit_length()
    indices = np.arange(size)
    ranks = (np.cumsum(np.bincount(text) > 0) - 1)[text]
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = max((63 - index_bits) // rank_bits, 2)
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -i * prefix_length)
        prefix_length *= ranks_per_key
        if ranks_per_key * rank_bits + index_bits <= 63:
            # Sorting keys with the index packed into the low bits is three times as fast as argsort.
            packed = np.sort(keys << index_bits | indices)
            order = packed & (1 << index_bits) - 1
            keys = packed >> index_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        is_new_key = keys[1:] != keys[:-1]
        if prefix_length >= depth or is_new_key.all():
            return order
        ranks[order] = np.append(0, np.cumsum(is_new_key))


def compute_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted rotation and its predecessor, capped at ``limit``, plus a trailing 0.

    Rotations that share a prefix form an interval, and prepending a symbol to the prefix maps it to another
    interval. Pass ``n`` extends prefixes of length ``n``. An interval with a previously unseen end position
    marks an LCP of exactly ``n``, and only those intervals need to be extended further.
    """
    size = len(bwt)
    runs = run_offsets(bwt)
    row_to_run = np.repeat(np.arange(len(runs) - 1), np.diff(runs))
    symbols = bwt[runs[:-1]]
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size)
    # The LF mapping shifts all rows in a run by the same amount, so repetitive text is cheap to process.
    shifts = lf_mapping[runs[:-1]] - runs[:-1]

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(limit):
        first_runs = row_to_run[starts]
        counts = row_to_run[ends - 1] - first_runs + 1
        run_ids = ranges(first_runs, counts)
        interval_ids = np.repeat(np.arange(len(starts)), counts)
        symbol_order = np.argsort(symbols[run_ids], kind="stable")
        run_ids = run_ids[symbol_order]
        interval_ids = interval_ids[symbol_order]
        extensions = run_offsets(interval_ids << 16 | symbols[run_ids])
        last = run_ids[extensions[1:] - 1]
        parent_ids = interval_ids[extensions[:-1]]
        ends = np.minimum(runs[last + 1], ends[parent_ids]) + shifts[last]
        unseen = np.flatnonzero(lcp[ends] == limit)
        if not len(unseen):
            break
        first = run_ids[extensions[unseen]]
        starts = np.maximum(runs[first], starts[parent_ids[unseen]]) + shifts[first]
        ends = ends[unseen]
        lcp[ends] = length
    return lcp


def find_repeated_spans(
    texts: Texts, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each run of ``length``-byte windows that are repeated in the block."""
    # Windows that cross into the next text are sorted too, so separate texts with a sentinel outside the byte range.
    joined = np.insert(texts.data.astype(np.uint16), texts.offsets[1:], 256)
    offsets = texts.offsets + np.arange(len(texts.offsets))
    order = sort_rotations(joined, length)
    matches_previous = compute_lcp_array(joined[order - 1], length) == length
    is_repeated = np.empty(len(joined), bool)
    is_repeated[order] = matches_previous[:-1] | matches_previous[1:]
    tail_lengths = np.minimum(np.diff(offsets), length)
    is_repeated[ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    starts, ends = true_runs(is_repeated)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    return (
        text_indices,
        starts - offsets[text_indices],
        ends - offsets[text_indices] + length - 1,
    )
