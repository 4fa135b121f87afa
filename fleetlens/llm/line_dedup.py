"""Deduplicate repeated sequences of lines across a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetlens.functions.arrays import let, or_empty, sorted_set
from fleetlens.llm.corpus import join_annotations, document_key
from fleetlens.operators.rows import with_computed
from fleetlens.sources.staging import stage, stage_with_cleanup

# Each window is identified by two independent 64-bit hashes. A single hash would collide at 100 billion windows.
_HASH_COLUMNS = ["high", "low"]


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Keep only the first occurrence of each sequence of ``window`` lines, ordered by ``doc_id`` and line number.

    Lines are split on line feeds and compared exactly. Sliding windows are computed on the original input. They skip
    blank lines (ASCII whitespace only), which are removed only if they fall inside a removed window. Adds
    ``removed_lines`` (sorted, zero-based line numbers) and ``clean_text`` (the remaining lines).

    Null texts stay null and texts with too few lines are unchanged. Null ids sort first. Rows with the same id and
    text are treated as one document and get the same result; different texts with the same id are ordered by hash.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")

    def find_duplicate_lines() -> DataFrame:
        windows = stage(_hash_line_windows(docs, window))
        position = struct("key", "first")
        first_occurrences = windows.groupBy(_HASH_COLUMNS).agg(
            F.min(position).alias("origin"), count("*").alias("uses")
        )
        duplicates = windows.join(
            stage(first_occurrences.where("uses > 1")), _HASH_COLUMNS
        ).where(position != col("origin"))
        line_numbers = sorted_set(flatten(collect_set(sequence("first", "last"))))
        return duplicates.groupBy("key").agg(line_numbers.alias("removed_lines"))

    annotated = join_annotations(
        docs, stage_with_cleanup(docs.sparkSession, find_duplicate_lines)
    )
    removed_lines = col("removed_lines")
    rebuilt_text = let(
        split("text", "\n"),
        lambda lines: array_join(_remove_lines(lines, removed_lines), "\n"),
    )
    clean_text = when(removed_lines.isNull(), col("text")).otherwise(rebuilt_text)
    return annotated.withColumns(
        {"removed_lines": or_empty(removed_lines), "clean_text": clean_text}
    )


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per window with its document ``key``, ``first`` and ``last`` line numbers, and hashes."""
    numbered_lines = transform(
        split("text", "\n"),
        lambda line, i: struct(line.alias("line"), i.alias("number")),
    )
    non_blank_lines = F.filter(numbered_lines, lambda item: item["line"].rlike(r"\S"))
    lines = col("lines")

    def hash_window(start: Column) -> Column:
        window_lines = [lines[start + i] for i in range(window)]
        hashes = (
            xxhash64(lit(name), *(item["line"] for item in window_lines)).alias(name)
            for name in _HASH_COLUMNS
        )
        return struct(
            window_lines[0]["number"].alias("first"),
            window_lines[-1]["number"].alias("last"),
            *hashes
        )

    starts = when(size(lines) >= window, sequence(lit(0), size(lines) - window))
    docs_with_lines = with_computed(
        docs.select(document_key().alias("key"), "text"), lines=non_blank_lines
    )
    return docs_with_lines.select("key", inline(transform(starts, hash_window)))


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    return transform(
        array_except(sequence(lit(0), size(lines) - 1), line_numbers),
        lambda i: lines[i],
    )
