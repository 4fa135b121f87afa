"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

A corpus is too large for a single suffix array, so Spark first partitions the windows to co-locate identical ones:

1. A window's *anchor* is its minimizer, the substring with the lowest hash. Identical windows share an anchor, as do
   most adjacent windows. Windows whose anchor occurs only once are unique and are skipped.
2. Each remaining anchor is assigned a *bucket* (the ``home`` column): the text block where it first occurs. Adjacent
   windows in the same bucket are shuffled as one *segment*, so a copied passage stays intact. Identical segments are
   deduplicated.
3. The segments in each bucket are searched for repeats using the Burrows-Wheeler transform.
4. The spans of each distinct segment are merged into one row and joined back to every occurrence of that segment.

A passage shared by many documents causes skew: its bucket has too many segments for one task. Such buckets are
repartitioned into short segments using anchors nearly as long as a window. Segments inside the passage are then
identical and get deduplicated; only the few at its edges still differ in their context. If those still overflow a
bucket, entire windows are used as anchors. That deduplicates them too, but costs a row per byte, so it is tried last.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    collect_set,
    get,
    greatest,
    inline,
    length,
    lit,
    sha2,
    shiftleft,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from fleetlens.functions.arrays import let, or_empty, running, total
from fleetlens.functions.scalars import divide_truncate, is_true, or_default
from fleetlens.llm.batches import (
    Texts,
    chain_hashes,
    slice_batches,
    slice_batches_by_key,
    run_offsets,
    sliding_reduce,
)
from fleetlens.llm.burrows_wheeler import find_repeated_spans
from fleetlens.llm.corpus import join_annotations, document_key
from fleetlens.operators.rows import union_all
from fleetlens.sources.staging import stage, stage_with_count, stage_with_cleanup

# Maximum number of windows per segment, regardless of document length.
_SEGMENT_WINDOWS = 1 << 15
# Bytes of text per slice, small enough for the derived arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 17


class _PartitionScheme(NamedTuple):
    """Parameters for bucketing windows: the byte lengths of an anchor and of the text block that defines a bucket."""

    anchor_bytes: int
    block_bytes: int


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, home_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    document boundaries. Adds ``removed_spans`` (maximal removed ranges as UTF-8 byte offsets, end-exclusive),
    ``n_removed`` and ``kept_bytes``, which is binary because a span may start or end inside a multi-byte character.
    ``home_bytes`` limits how much text one task sorts at a time and does not affect the result.

    Null text is treated as empty. Ids may be null or duplicated; a duplicate row is another occurrence of its text.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    content = or_default("text", "").cast("binary")

    def find_document_spans() -> DataFrame:
        texts_df = docs.select(document_key().alias("key"), content.alias("content"))
        schemes = [
            _PartitionScheme(max(min_bytes // 3, 1), 8192),
            _PartitionScheme(min_bytes - min_bytes // 8, 16),
            _PartitionScheme(min_bytes, 128),
        ]
        spans_df = _find_repeated_spans(
            texts_df.where(length("content") >= min_bytes),
            min_bytes,
            schemes,
            home_bytes,
        )
        return _merge_spans_by_key(spans_df, "key").withColumnRenamed(
            "spans", "removed_spans"
        )

    annotated_df = join_annotations(
        docs, stage_with_cleanup(docs.sparkSession, find_document_spans)
    )
    spans = or_empty("removed_spans")
    n_removed = total(transform(spans, lambda span: span["end"] - span["start"]))
    return annotated_df.withColumns(
        {
            "removed_spans": spans,
            "n_removed": n_removed,
            "kept_bytes": _remove_spans(content, spans),
        }
    )


def _find_repeated_spans(
    texts_df: DataFrame,
    window_bytes: int,
    schemes: Sequence[_PartitionScheme],
    home_bytes: int,
) -> DataFrame:
    """Return ``(key, start, end)`` spans that together cover the repeated windows in ``texts_df (key, content)``."""
    scheme, *finer_schemes = schemes
    segments_df = stage(_candidate_segments(texts_df, window_bytes, scheme))
    counts_df = stage(segments_df.groupBy("home", "digest", "size").count())
    duplicate_spans_df = counts_df.where("count > 1").select(
        "digest", lit(0).alias("start"), col("size").alias("end")
    )
    span_dfs = [duplicate_spans_df]
    distinct_df = segments_df.select("home", "digest", "content").distinct()
    if finer_schemes:
        bucket_sizes_df = counts_df.groupBy("home").agg(F.sum("size").alias("load"))
        skewed_buckets_df, n_skewed = stage_with_count(
            bucket_sizes_df.where(col("load") > home_bytes).select("home")
        )
        if n_skewed:
            skewed_segments_df = stage(
                distinct_df.join(skewed_buckets_df, "home", "left_semi").select(
                    col("digest").alias("key"), "content"
                )
            )
            span_dfs.append(
                _find_repeated_spans(
                    skewed_segments_df, window_bytes, finer_schemes, home_bytes
                ).withColumnRenamed("key", "digest")
            )
            distinct_df = distinct_df.join(skewed_buckets_df, "home", "left_anti")
    # Merging reduces a duplicated segment to one full-length span, which avoids a copies-by-spans row explosion.
    spans_df = stage(
        _merge_spans_by_key(
            union_all([*span_dfs, _find_repeats_in_buckets(distinct_df, window_bytes)]),
            "digest",
        )
    )
    joined_df = (
        segments_df.select("key", "offset", "digest")
        .join(spans_df, "digest")
        .select("key", "offset", inline("spans"))
    )
    return joined_df.select(
        "key",
        *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end")),
    )


def _candidate_segments(
    texts_df: DataFrame, window_bytes: int, scheme: _PartitionScheme
) -> DataFrame:
    """Return the segments that may contain repeated windows, each with its bucket (``home``) and ``offset``."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "content", 16 * _SLICE_BYTES):
            chunks = slice_batches([batch], "content", _SLICE_BYTES)
            yield pa.concat_batches(
                [
                    _anchor_rows(chunk, window_bytes, scheme.anchor_bytes)
                    for chunk in chunks
                ]
            )

    schema = f"key {texts_df.schema['key'].dataType.simpleString()}, anchor bigint, start int, end int, uses int"
    anchors_df = stage(texts_df.mapInArrow(find_anchors, schema))
    block_id = shiftleft(xxhash64("key"), 24).bitwiseOR(
        divide_truncate("start", scheme.block_bytes)
    )
    buckets_df = (
        anchors_df.groupBy("anchor")
        .agg(F.min(block_id).alias("home"), F.sum("uses").alias("uses"))
        .where("uses > 1")
    )
    runs_df = (
        anchors_df.join(stage(buckets_df.drop("uses")), "anchor")
        .groupBy("key")
        .agg(sort_array(collect_set(struct("start", "end", "home"))).alias("runs"))
        .select("key", _merge_runs_by_bucket(col("runs")).alias("runs"))
    )

    def extract_segment(run: Column) -> Column:
        content = col("content").substr(
            run["start"] + 1, run["end"] - run["start"] + window_bytes - 1
        )
        return struct(
            run["home"].alias("home"),
            run["start"].alias("offset"),
            content.alias("content"),
        )

    segments_df = texts_df.join(stage(runs_df), "key").select(
        "key", inline(transform("runs", extract_segment))
    )
    return segments_df.withColumns(
        {"digest": unhex(sha2("content", 256)).substr(1, 16), "size": length("content")}
    )


def _anchor_rows(
    batch: pa.RecordBatch, window_bytes: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Return one row per run of windows sharing an anchor, with the window range and the anchor's occurrence count."""
    texts = Texts.of(batch["content"])
    byte_hashes = (texts.data + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    hashes = sliding_reduce(byte_hashes, anchor_bytes, chain_hashes)
    # Pack the position into the low 32 bits, so the minimum identifies the leftmost lowest hash in a window.
    packed_hashes = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = sliding_reduce(
        packed_hashes, window_bytes - anchor_bytes + 1, np.minimum
    )

    text_starts = texts.offsets[:-1]
    window_ends = texts.offsets[1:] - window_bytes + 1
    starts = np.union1d(run_offsets(minimizers)[:-1], text_starts)
    row_indices = np.searchsorted(text_starts, starts, "right") - 1
    in_bounds = starts < window_ends[row_indices]
    starts = starts[in_bounds]
    row_indices = row_indices[in_bounds]
    ends = np.minimum(np.append(starts[1:], len(minimizers)), window_ends[row_indices])
    anchors = hashes[minimizers[starts].astype(np.uint32)]
    starts = starts - text_starts[row_indices]
    ends = ends - text_starts[row_indices]

    # Merge consecutive runs with the same anchor, since periodic text repeats an anchor every few bytes.
    run_bounds = np.union1d(
        run_offsets(anchors),
        run_offsets(row_indices << 32 | starts // _SEGMENT_WINDOWS),
    )
    first_indices = run_bounds[:-1]
    last_indices = run_bounds[1:] - 1
    int_columns = {
        "start": starts[first_indices],
        "end": ends[last_indices],
        "uses": np.diff(run_bounds),
    }
    columns = {
        "key": batch["key"].take(row_indices[first_indices]),
        "anchor": anchors[first_indices].view(np.int64),
    }
    return pa.record_batch(
        columns
        | {name: values.astype(np.int32) for name, values in int_columns.items()}
    )


def _find_repeats_in_buckets(segments_df: DataFrame, window_bytes: int) -> DataFrame:
    """Return the ``(digest, start, end)`` spans of distinct segments that repeat within the segment or its bucket."""

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_key(batches, "home", "content", _SLICE_BYTES):
            row_indices, starts, ends = find_repeated_spans(
                Texts.of(batch["content"]), window_bytes
            )
            bounds = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
            yield pa.record_batch(
                {"digest": batch["digest"].take(row_indices), **bounds}
            )

    partitioned_df = segments_df.repartition("home").sortWithinPartitions("home")
    return partitioned_df.mapInArrow(find_repeats, "digest binary, start int, end int")


def _merge_consecutive(
    spans: Column, can_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive spans in a sorted array wherever ``can_merge`` holds for the pair."""

    def is_boundary(left: Column, right: Column) -> Column:
        return ~is_true(can_merge(left, right))

    first_spans = F.filter(spans, lambda span, i: is_boundary(get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: is_boundary(span, get(spans, i + 1)))
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _merge_runs_by_bucket(runs: Column) -> Column:
    def can_merge(left: Column, right: Column) -> Column:
        same_block = divide_truncate(
            left["start"], _SEGMENT_WINDOWS
        ) == divide_truncate(right["start"], _SEGMENT_WINDOWS)
        return (
            (left["end"] == right["start"])
            & (left["home"] == right["home"])
            & same_block
        )

    return _merge_consecutive(runs, can_merge)


def _merge_spans(spans: Column) -> Column:
    extended_spans = zip_with(
        spans,
        running(spans["end"], greatest),
        lambda span, end: span.withField("end", end),
    )
    return let(
        extended_spans,
        lambda spans: _merge_consecutive(
            spans, lambda left, right: right["start"] <= left["end"]
        ),
    )


def _merge_spans_by_key(spans_df: DataFrame, key_column: str) -> DataFrame:
    """Return one row per key, with its overlapping or adjacent ``(start, end)`` ranges merged into ``spans``."""
    grouped_df = spans_df.groupBy(key_column).agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    return grouped_df.select(key_column, _merge_spans(col("spans")).alias("spans"))


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(content))
    remaining_parts = let(
        content,
        lambda data: zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        ),
    )
    # array_join only accepts strings. Neither cast validates or changes the bytes.
    return array_join(remaining_parts.cast("array<string>"), "").cast("binary")
