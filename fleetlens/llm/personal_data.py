"""Finding personal data: by format where it has one, and otherwise by the words that tend to surround it."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    forall,
    format_string,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from fleetlens.functions.arrays import (
    ColumnOrName,
    to_column,
    let,
    or_empty,
    running,
    total,
)
from fleetlens.functions.scalars import divide_truncate, is_true, or_default
from fleetlens.llm.corpus import join_annotations, document_key
from fleetlens.operators.rows import prepare_skew_join, with_computed
from fleetlens.sources.staging import stage, stage_with_metric, stage_with_cleanup

DISCOVERED_KIND = "identifier"


class _PiiFormat(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."), lambda octet: is_true(octet.try_cast("int") <= 255)
    )


def _is_card(value: Column) -> Column:
    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0).cast(
        "array<int>"
    )
    weighted = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    luhn_digits = transform(
        weighted, lambda product: when(product > 9, product - 9).otherwise(product)
    )
    return F.length(_digits(value)).between(16, 19) & (total(luhn_digits) % 10 == 0)


# Regexes and validators for the base PII kinds. The possessive quantifiers and lookbehinds do not change what matches;
# they prevent quadratic backtracking and stack overflows on long runs of letters or digits.
PII_FORMATS = {
    "email": _PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    "ip": _PiiFormat(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": _PiiFormat(r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": _PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(8, 15),
    ),
}

# Candidate identifiers: six or more of these characters, including at least one digit or @.
_CANDIDATE_PATTERN = r"(?<![\w.%+@/-])(?=[\w.%+@/-]*?[0-9@])[\w.%+@/-]{5,}[A-Za-z0-9]"
_CONTEXT_CHARS = 48
# Confidence is stored as integer thousandths so that sums do not depend on row order.
_MAX_SCORE = 1000
# Additive smoothing: score each pattern as if it had this many extra non-PII values, so that a few chance matches
# cannot make it trusted.
_SCORE_SMOOTHING = 2


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.7,
    iterations: int = 3,
) -> DataFrame:
    """Add ``pii_spans``: the ``kind``, ``start`` and ``end`` (code points, the end excluded) of all personal data.

    The base spans are the leftmost, non-overlapping matches of each of the ``FORMATS`` that pass its check. Their
    values, and those of the one-column table ``seeds``, are certain. The words next to a value form its patterns,
    and values and patterns form a graph over the whole corpus. Up to ``iterations`` times over, a pattern scores
    the mean confidence of its distinct values, and those that reach ``min_confidence`` pass their score on to all
    their values. Wherever a value with a score occurs outside the base spans, it adds a span of kind ``identifier``.

    Spans are ordered by kind, as in ``FORMATS`` with the added ones last, and then by start. Null and empty texts
    have none. Ids may be null or repeated, and repeated rows get the same spans without adding to any score.
    """

    def compute_spans() -> DataFrame:
        mentions = stage(_extract_mentions(docs))
        seed_values = mentions.where(col("kind") != DISCOVERED_KIND).select("value")
        if seeds is not None:
            seed_values = seed_values.union(
                seeds.toDF("value").select(col("value").cast("string"))
            )
        scores = _bootstrap_scores(
            mentions, seed_values, round(min_confidence * _MAX_SCORE), iterations
        )
        kind_order = array_position(lit([*PII_FORMATS, DISCOVERED_KIND]), col("kind"))
        sorted_spans = sort_array(
            collect_set(
                struct(kind_order, struct("kind", "start", "end").alias("span"))
            )
        )
        return (
            mentions.join(scores, "value", "left_semi")
            .groupBy("key")
            .agg(sorted_spans["span"].alias("pii_spans"))
        )

    annotated = join_annotations(
        docs, stage_with_cleanup(docs.sparkSession, compute_spans)
    )
    return annotated.withColumn("pii_spans", or_empty("pii_spans"))


def redacted(text: ColumnOrName = "text", spans: ColumnOrName = "pii_spans") -> Column:
    """Replace each span in the text with a ``<kind>`` placeholder, skipping spans fully covered by earlier ones."""

    def replace_spans(sorted_spans: Column) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            gap = to_column(text).substr(
                prev_end + 1, coalesce(span["start"], F.length(text)) - prev_end
            )
            return concat(
                gap,
                when(
                    span["end"] > prev_end, format_string("<%s>", span["kind"])
                ).otherwise(""),
            )

        return array_join(
            zip_with(
                sorted_spans,
                array_prepend(running(sorted_spans["end"], greatest), 0),
                build_segment,
            ),
            "",
        )

    sortable_spans = transform(
        spans, lambda span: struct(span["start"], -span["end"], span.alias("span"))
    )
    return when(
        to_column(text).isNotNull(),
        let(sort_array(sortable_spans)["span"], replace_spans),
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract all base spans and the candidates outside them, each with its ``value`` and context ``patterns``."""
    texts = docs.where(col("text").rlike("[0-9@]")).select(
        document_key().alias("key"), "text"
    )
    base_matches = (
        _find_valid_matches(kind, pii_format)
        for kind, pii_format in PII_FORMATS.items()
    )
    candidates = _find_valid_matches(
        DISCOVERED_KIND, _PiiFormat(_CANDIDATE_PATTERN, lambda _: lit(True))
    )
    annotated = with_computed(
        texts, mentions=sort_array(concat(*base_matches, candidates))
    )
    mentions = annotated.select(
        "key", inline(_drop_overlapping_candidates(col("mentions")))
    )
    return mentions.select(
        "key", "kind", "start", "end", "value", _context_patterns().alias("patterns")
    )


def _find_valid_matches(kind: str, pii_format: _PiiFormat) -> Column:
    """Return the matches in ``text`` that pass the format's validator.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """
    context_chars = lit(_CONTEXT_CHARS)

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_mention(end: Column, i: Column) -> Column:
            fields = {
                "start": end - F.length(values[i]),
                "end": end,
                "kind": lit(kind),
                "value": values[i],
                "before": right(gaps[i], context_chars),
                "after": left(gaps[i + 1], context_chars),
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        segment_lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            running(segment_lengths, lambda acc, length: acc + length), build_mention
        )

    def locate_matches_if_any(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(
                split("text", pii_format.pattern),
                lambda gaps: locate_matches(values, gaps),
            ),
        )

    matches = let(
        regexp_extract_all("text", lit(pii_format.pattern), 0), locate_matches_if_any
    )
    return F.filter(
        or_empty(matches), lambda mention: pii_format.is_valid(mention["value"])
    )


def _drop_overlapping_candidates(mentions: Column) -> Column:
    """Drop candidates that overlap a base span. ``mentions`` must be sorted by start."""

    def get_base_offsets(field: str) -> Column:
        return transform(
            mentions,
            lambda mention: when(mention["kind"] != DISCOVERED_KIND, mention[field]),
        )

    def should_keep(item: Column) -> Column:
        mention = item["mention"]
        overlaps = is_true(
            (item["reached"] > mention["start"]) | (item["upcoming"] < mention["end"])
        )
        return (mention["kind"] != DISCOVERED_KIND) | ~overlaps

    prev_base_ends = running(get_base_offsets("end"), greatest)
    next_base_starts = reverse(running(reverse(get_base_offsets("start")), least))
    bounds = zip_with(
        prev_base_ends,
        next_base_starts,
        lambda end, start: struct(end.alias("reached"), start.alias("upcoming")),
    )
    items = zip_with(
        bounds, mentions, lambda item, mention: item.withField("mention", mention)
    )
    return F.filter(items, should_keep)["mention"]


def _context_patterns() -> Column:
    """Build a mention's context patterns, where available: one word before, two before, two after, one on each side."""
    before, after = (
        regexp_extract_all(lower(side), lit(r"\S+"), 0) for side in ("before", "after")
    )
    second_last, last = (try_element_at(before, lit(i)) for i in (-2, -1))
    first, second = (get(after, i) for i in (0, 1))
    slot, space = lit(" _ "), lit(" ")
    templates = [
        (last, slot),
        (second_last, space, last, slot),
        (slot, first, space, second),
        (last, slot, first),
    ]
    return array_compact(array(*(concat(*template) for template in templates)))


def _bootstrap_scores(
    mentions: DataFrame, seed_values: DataFrame, min_score: int, iterations: int
) -> DataFrame:
    """Return a ``score`` for each ``value`` that is a seed or matches a pattern scoring at least ``min_score``."""
    edges = stage(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    scores, total_score = stage_with_metric(
        seed_values.distinct().withColumn("score", lit(_MAX_SCORE)), F.sum("score")
    )
    for _ in range(iterations):
        smoothed_mean = divide_truncate(
            or_default(F.sum("score"), 0), count("*") + _SCORE_SMOOTHING
        )
        pattern_scores = (
            edges.join(scores, "value", "left")
            .groupBy("pattern")
            .agg(smoothed_mean.alias("score"))
        )
        propagated_scores = edges.join(
            prepare_skew_join(
                pattern_scores.where(col("score") >= min_score), "pattern"
            ),
            "pattern",
        )
        best_scores = (
            scores.unionByName(propagated_scores.drop("pattern"))
            .groupBy("value")
            .agg(F.max("score").alias("score"))
        )
        prev_total_score, (scores, total_score) = total_score, stage_with_metric(
            best_scores, F.sum("score")
        )
        if total_score == prev_total_score:
            break
    return scores
