"""Benchmark decontamination: removes passages that match benchmark items from training documents."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
)

from fleetlens.functions.scalars import divide_truncate
from fleetlens.llm.annotation import annotate
from fleetlens.llm.batches import (
    DIGITS,
    LETTERS,
    Texts,
    Words,
    find_sorted_indices,
    true_runs,
)
from fleetlens.llm.corpus import join_annotations, document_key
from fleetlens.llm.suffix_automaton import SuffixAutomaton
from fleetlens.operators.ordering import with_running_aggregates, running_sum
from fleetlens.operators.rows import union_all
from fleetlens.sources.staging import stage

_SPANS = "array<struct<start:bigint,end:bigint>>"
_FINDINGS = f"n_words bigint, n_hit bigint, longest_match bigint, hit_spans {_SPANS}, item_ids array<string>, clean_text string"


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Find and remove passages that overlap with the benchmark ``items (item_id, text)``.

    Words are runs of ASCII letters (lowercased), digits and non-ASCII characters. A word sequence shared with an
    item is a hit if it has at least ``min_words`` words or covers at least ``min_coverage`` of that item. Adds
    ``n_words``, ``n_hit``, ``hit_spans`` (word indices, end exclusive), ``longest_match`` (longest hit, in words),
    ``item_ids`` (distinct, sorted as strings) and ``clean_text`` (the text with the spans removed).

    Items are compiled into suffix automata of about ``automaton_bytes`` of text each, which bounds the data
    collected and broadcast. Each automaton needs one pass over the documents. All but the last stage only their
    hits, which are joined to the documents for the final pass; with a single automaton nothing is shuffled.

    Null text has no words and stays null. Items without words never match, and matches of an item with a null id
    are removed but not listed. Rows are processed independently, so document ids may be null or duplicated.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive and min_coverage above 0 and at most 1"
        )
    defaults = {
        "hit_spans": array().cast(_SPANS),
        "item_ids": array().cast("array<string>"),
        "longest_match": lit(0).cast("bigint"),
    }
    items = _partition_items(items, automaton_bytes)

    def scan_docs(
        df: DataFrame, part: int, prior_hits: Mapping[str, Column]
    ) -> DataFrame:
        scanner = _ContaminationScanner(
            items.where(col("part") == part).toArrow(), min_words, min_coverage
        )
        return annotate(df, scanner.describe, _FINDINGS, 2 << 20, **prior_hits)

    *prior_parts, last_part = sorted(
        row.part for row in items.select("part").distinct().collect()
    ) or [0]
    prior_hits = defaults
    if prior_parts:
        texts = docs.select(document_key().alias("key"), "text")
        hits = [
            stage(
                scan_docs(texts, part, defaults)
                .where("n_hit > 0")
                .select("key", *defaults)
            )
            for part in prior_parts
        ]
        docs = join_annotations(docs, _aggregate_hits(union_all(hits)))
        prior_hits = {
            name: coalesce(name, default) for name, default in defaults.items()
        }
    return scan_docs(docs, last_part, prior_hits).withColumn(
        "clean_text", coalesce("clean_text", "text")
    )


def _partition_items(items: DataFrame, size: int) -> DataFrame:
    """Drop items with null or empty text and assign the rest to partitions (``part``) of about ``size`` bytes."""
    items = items.select(col("item_id").cast("string"), "text").where("text != ''")
    with_offsets = with_running_aggregates(
        items, [], ["item_id", "text"], offset=running_sum(octet_length("text"))
    )
    return stage(with_offsets.withColumn("part", divide_truncate("offset", size)))


def _aggregate_hits(hits: DataFrame) -> DataFrame:
    """Combine the hits from all automata into one row per ``key``. Duplicate document rows have no effect."""
    array_aggs = (
        flatten(collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
    )
    return hits.groupBy("key").agg(
        *array_aggs, F.max("longest_match").alias("longest_match")
    )


def _normalized_words(texts: Texts) -> Words:
    return texts.lowered().words(LETTERS | DIGITS)


class _ContaminationScanner:
    """Scans documents with a suffix automaton built from one partition of benchmark items."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float):
        words = _normalized_words(Texts.of(items["text"].combine_chunks()))
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary = words.values.unique()
        tokens = words.numbers_in(self.vocabulary)
        sequences = [
            tokens[start:end].tolist()
            for start, end in zip(words.offsets, words.offsets[1:])
        ]
        window_lengths = [
            min(min_words, math.ceil(Fraction(str(min_coverage)) * len(item)))
            for item in sequences
        ]
        self.automaton = SuffixAutomaton(sequences, window_lengths)
        self.shortest_window = min(filter(None, window_lengths), default=min_words)
        self.pairs = np.unique(self._pairs_at(tokens, words.window_starts(2)))

    def describe(self, rows: pa.RecordBatch) -> dict:
        """Merge this automaton's hits with those of earlier passes. ``clean_text`` is null for rows without hits."""
        texts = Texts.of(rows["text"])
        words = _normalized_words(texts)
        results = rows.drop_columns("text").to_pydict()
        spans = defaultdict(list)
        windows = defaultdict(set)
        for row, offset, tokens in self._stretches(words):
            for end, length, state, match_length in self.automaton.scan(tokens):
                spans[row].append({"start": offset + end - length, "end": offset + end})
                windows[row].add((state, length))
                results["longest_match"][row] = max(
                    results["longest_match"][row], match_length
                )
        for row in spans.keys() | {
            row for row, prior_spans in enumerate(results["hit_spans"]) if prior_spans
        }:
            hit_ids = {
                self.item_ids[n]
                for state, length in windows[row]
                for n in self.automaton.windows[state][length]
            }
            results["item_ids"][row] = sorted(
                hit_ids.union(results["item_ids"][row]) - {None}
            )
            results["hit_spans"][row] = _merge_spans(
                results["hit_spans"][row] + spans[row]
            )
        hit_spans = results["hit_spans"]
        return results | {
            "n_words": np.diff(words.offsets),
            "n_hit": [
                sum(span["end"] - span["start"] for span in hits) for hits in hit_spans
            ],
            "clean_text": [
                _remove_spans(texts, words, row, hits) if hits else None
                for row, hits in enumerate(hit_spans)
            ],
        }

    def _pairs_at(self, tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return tokens[positions] * len(self.vocabulary) + tokens[positions + 1]

    def _stretches(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the row index, word offset and tokens of each candidate span that could contain a hit.

        A match cannot include a bigram that is absent from all items, which filters out most of the text.
        """
        tokens = words.numbers_in(self.vocabulary)
        in_vocab = tokens >= 0
        is_known_bigram = np.zeros(len(tokens), bool)
        positions = words.window_starts(2)
        positions = positions[in_vocab[positions] & in_vocab[positions + 1]]
        is_known_bigram[positions] = (
            find_sorted_indices(self.pairs, self._pairs_at(tokens, positions)) >= 0
        )
        starts, ends = true_runs(np.column_stack([in_vocab, is_known_bigram]).ravel())
        starts, ends = starts // 2, (ends + 1) // 2
        long_enough = ends - starts >= self.shortest_window
        starts = starts[long_enough]
        ends = ends[long_enough]
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
            yield row, start - int(words.offsets[row]), tokens[start:end].tolist()


def _merge_spans(spans: Iterable[dict]) -> list[dict]:
    merged = []
    for span in sorted(spans, key=lambda span: span["start"]):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(texts: Texts, words: Words, row: int, spans: Sequence[dict]) -> str:
    word_offset = words.offsets[row]
    starts = [
        texts.offsets[row],
        *(words.ends[word_offset + span["end"] - 1] for span in spans),
    ]
    ends = [
        *(words.starts[word_offset + span["start"]] for span in spans),
        texts.offsets[row + 1],
    ]
    return b"".join(texts.data[start:end] for start, end in zip(starts, ends)).decode(
        errors="replace"
    )
