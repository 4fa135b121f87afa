"""Parse raw log lines into entries, and filter and aggregate them.

A *file* is identified by ``folder`` and ``source``. A *header* is a line that matches its source's format, and an
*entry* is a header plus the non-empty lines up to the next header. File sizes can be heavily skewed, so files are
split into blocks: line-level windows run per block, and file-level windows run over one summary row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    dense_rank,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    octet_length,
    overlay,
    regexp_replace,
    row_number,
    shiftright,
    size,
    struct,
    substring_index,
    timestamp_seconds,
    try_to_timestamp,
    upper,
    when,
    xxhash64,
)

from fleetlens.functions.arrays import or_empty, collect_sorted
from fleetlens.functions.scalars import (
    BIG_INTEGER,
    is_true,
    null_if_empty,
    or_default,
    utc_hour,
)
from fleetlens.operators.folds import Fold
from fleetlens.operators.rows import (
    get_first_per_key,
    prepare_skew_join,
    union_all,
    with_computed,
)
from fleetlens.sources.staging import stage, stage_partitioned

FILE_KEYS = ["folder", "source"]
_BLOCK_KEYS = [*FILE_KEYS, "block"]
# Raw lines are split into blocks of 2 ** BLOCK_BITS line numbers.
BLOCK_BITS = 14
# The syslog severities, in their short and long spellings.
SEVERITIES = {
    "DEBUG": 0,
    "INFO": 1,
    "NOTICE": 2,
    "WARNING": 3,
    "ERR": 4,
    "ERROR": 4,
    "CRIT": 5,
    "CRITICAL": 5,
    "ALERT": 6,
    "EMERG": 7,
}


@dataclass(frozen=True)
class LogFormat:
    """Log format for sources whose name starts with ``prefix``.

    ``header`` is a regex that matches a header up to its message text. It captures the timestamp (UTC) and then
    the level (INFO if empty). ``levels`` lists the severities the format supports. Lines that match ``skip``
    are ignored, as are all non-header lines unless the format is ``multiline``.
    """

    prefix: str
    header: str
    levels: tuple[str, ...]
    skip: str | None = None
    multiline: bool = True

    def levels_from(self, threshold: str) -> tuple[str, ...]:
        """Return the levels at or above ``threshold``, which may use another format's spelling."""
        return tuple(
            level for level in self.levels if SEVERITIES[level] >= SEVERITIES[threshold]
        )


_SYSLOG_TIME_PATTERN = r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?"
_SYSLOG_LEVELS = ("DEBUG", "INFO", "NOTICE", "WARNING", "ERR", "CRIT", "ALERT", "EMERG")
# Services repeat their own timestamp, process id and level after the syslog header.
_SERVICE_PREFIX_PATTERN = r"(?:\d{4}-\d\d-\d\d\s\d\d:\d\d:\d\d(?:[.,]\d{3})?)?(?:\s+\d+\s+)?(?:[A-Z]{3,8})?\s*"

# Order matters: a source uses the first format whose prefix matches.
FORMATS = (
    LogFormat(
        "local/",
        r"(\d{4}-\d\d-\d\d\s\d\d:\d\d:\d\d)(?:\.\d{3})?\s([A-Z]+)\s",
        ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL"),
    ),
    LogFormat(
        "os/",
        rf"{_SYSLOG_TIME_PATTERN}\s([a-z]{{3,8}}):\s+{_SERVICE_PREFIX_PATTERN}",
        _SYSLOG_LEVELS,
    ),
    LogFormat("", rf"{_SYSLOG_TIME_PATTERN}\s([a-z]{{3,7}}):\s", _SYSLOG_LEVELS),
)

LOG_RATE_AGGREGATION = Fold(
    ["cluster_id", "source", "hour_start"], {"entries": F.sum, "errors": F.sum}
)


def _dispatch_by_format(
    formats: Sequence[LogFormat], build_expr: Callable[[LogFormat], Column]
) -> Column:
    result = lit(None)
    for log_format in reversed(formats):
        result = when(
            col("source").startswith(log_format.prefix), build_expr(log_format)
        ).otherwise(result)
    return result


def meets_severity_threshold(
    threshold: str, formats: Sequence[LogFormat] = FORMATS
) -> Column:
    """Check whether ``level`` is at or above ``threshold`` among the levels of the source's format."""
    if not any(threshold in log_format.levels for log_format in formats):
        raise ValueError(f"no log format has the level {threshold!r}")
    return _dispatch_by_format(
        formats,
        lambda log_format: col("level").isin(list(log_format.levels_from(threshold))),
    )


def is_error(formats: Sequence[LogFormat] = FORMATS) -> Column:
    return meets_severity_threshold("WARNING", formats) & (col("level") != "WARNING")


def _delimit_header_fields(log_format: LogFormat) -> Column:
    """Delimit a header's timestamp, level and text. Ignored lines become empty; other lines are unchanged.

    Lines never contain a newline, so a single regex pass can safely use it as the field delimiter.
    """
    line = col("line")
    header_pattern = rf"\A{log_format.header}"
    delimited = regexp_replace(line, header_pattern, "$1\n$2\n")
    if not log_format.multiline:
        delimited = when(line.rlike(header_pattern), delimited).otherwise("")
    return (
        when(line.rlike(log_format.skip), "").otherwise(delimited)
        if log_format.skip
        else delimited
    )


def parse_headers(
    lines: DataFrame, formats: Sequence[LogFormat] = FORMATS
) -> DataFrame:
    """Add ``level`` (null for non-headers), ``ts`` (null for non-headers and invalid timestamps) and ``text``."""
    ts_string = overlay(substring_index("marked", "\n", 1), lit("T"), 11)
    level = upper(substring_index(substring_index("marked", "\n", 2), "\n", -1))
    is_header = col("marked").contains("\n")
    # Spark accepts year 0, but it is not valid in a log timestamp.
    has_valid_year = is_header & ~col("marked").startswith("0000")
    return with_computed(
        lines, marked=_dispatch_by_format(formats, _delimit_header_fields)
    ).select(
        *lines.columns,
        when(has_valid_year, try_to_timestamp(concat(ts_string, lit("Z")))).alias("ts"),
        when(is_header, or_default(null_if_empty(level), "INFO")).alias("level"),
        substring_index("marked", "\n", -1).alias("text"),
    )


def parse_log_records(
    lines: DataFrame,
    header_filter: Column | None = None,
    formats: Sequence[LogFormat] = FORMATS,
) -> DataFrame:
    """Parse files into one record per header, plus one for each non-empty line before the first header.

    ``lines`` has ``(folder, source, block, line_no, line)``, is ordered within a file by ``(block, line_no)`` and
    may contain duplicates. A record has its header's ``line_no``, ``byte_offset``, ``ts`` and ``level``, plus ``text``
    and ``line_count``. It is an entry if ``ts`` is set; otherwise ``text`` holds raw lines that belong to no entry.

    ``header_filter`` selects records by their header. It is evaluated before the shuffle, so excluded headers
    are shuffled with their length but not their text.

    Single-line entries only need an offset, so they are staged separately from the lines that need aggregating.
    The result reads from staged tables and can be reused without repeating the parsing or grouping.
    """
    annotated = _annotate_lines(
        parse_headers(lines, formats),
        lit(True) if header_filter is None else header_filter,
    )
    annotated = stage_partitioned(annotated, "stands_alone")
    preceding_window = (
        Window.partitionBy(*FILE_KEYS)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = stage(
        annotated.where("ends_block AND NOT stands_alone")
        .select(
            *_BLOCK_KEYS,
            F.sum("end").over(preceding_window).alias("block_offset"),
            last("header_no", ignorenulls=True)
            .over(preceding_window)
            .alias("open_header_no"),
        )
        .where("block_offset IS NOT NULL")
    )
    with_offsets = (
        annotated.where("text IS NOT NULL")
        .join(block_offsets, _BLOCK_KEYS, "left")
        .withColumn("header_no", coalesce("header_no", "open_header_no"))
        .withColumn("byte_offset", expr("coalesce(block_offset, 0) + end - width"))
    )
    # Single-line entries always have a ts. Making it non-nullable lets a ts IS NULL filter skip their files.
    non_null_ts = coalesce("ts", timestamp_seconds(lit(0))).alias("ts")
    single_line_entries = with_offsets.where("stands_alone").select(
        *FILE_KEYS, "line_no", "byte_offset", non_null_ts, "level", "text"
    )
    aggregated_records = stage(
        _aggregate_record_lines(with_offsets.where("NOT stands_alone"))
    )
    return union_all([single_line_entries, aggregated_records]).select(
        *FILE_KEYS,
        "line_no",
        "byte_offset",
        "ts",
        "level",
        concat_ws("\n", "text", "rest").alias("text"),
        (size(or_empty("rest")) + 1).alias("line_count"),
    )


def _aggregate_record_lines(lines: DataFrame) -> DataFrame:
    """Return each record's first line, with its continuation lines in ``rest`` (none if ``folder`` is null)."""
    is_record_start = expr("level IS NOT NULL OR (header_no IS NULL AND wanted)")
    is_continuation = expr(
        "level IS NULL AND header_no IS NOT NULL AND folder IS NOT NULL"
    )
    return (
        lines.where(is_record_start | is_continuation)
        .groupBy(*FILE_KEYS, coalesce("header_no", "line_no").alias("line_no"))
        .agg(
            F.max(
                when(is_record_start, struct("byte_offset", "ts", "level", "text"))
            ).alias("opening"),
            collect_sorted(when(is_continuation, struct("byte_offset", "text")))[
                "text"
            ].alias("rest"),
        )
        .where("opening IS NOT NULL")
        .select(*FILE_KEYS, "line_no", "opening.*", "rest")
    )


def _annotate_lines(parsed: DataFrame, header_filter: Column) -> DataFrame:
    """Deduplicate lines and add each line's ``header_no`` and ``end`` offset within its block.

    Keeps only the lines that may belong to a record matching ``header_filter``, with their text, plus the last
    line of each block. ``stands_alone`` flags entries whose next line in the block is also a header.
    """
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    text_expr = "CASE WHEN level IS NULL THEN nullif(text, '') WHEN wanted THEN if(ts IS NULL, line, text) END AS text"
    return (
        parsed.withColumn("wanted", is_true(header_filter))
        .selectExpr(
            *_BLOCK_KEYS,
            "line_no",
            "octet_length(line) + 1 AS width",
            "ts",
            "level",
            "wanted",
            text_expr,
        )
        .withColumn("next_no", lead("line_no").over(block_window))
        .where("next_no IS DISTINCT FROM line_no")
        .withColumns(
            {
                "ends_block": isnull("next_no"),
                "stands_alone": isnotnull("ts")
                & isnotnull(lead("level").over(block_window)),
                "end": F.sum("width").over(running_window),
                "header_no": F.max(expr("if(level IS NULL, NULL, line_no)")).over(
                    running_window
                ),
                "wanted_no": F.max(
                    expr("if(level IS NOT NULL AND wanted, line_no, NULL)")
                ).over(running_window),
            }
        )
        .where("ends_block OR (text IS NOT NULL AND header_no <=> wanted_no)")
        .drop("next_no", "wanted_no")
    )


def log_entries(
    raw_lines: DataFrame,
    header_filter: Column | None = None,
    formats: Sequence[LogFormat] = FORMATS,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Parse entries, optionally filtered by header, from raw lines that may be out of order or duplicated."""
    is_entry = (
        isnotnull("ts") if header_filter is None else isnotnull("ts") & header_filter
    )
    return parse_log_records(
        raw_lines.withColumn("block", shiftright("line_no", block_bits)),
        is_entry,
        formats,
    )


def compute_file_revisions(raw_lines: DataFrame) -> DataFrame:
    """Compute a ``revision`` per file that changes whenever lines are added, without reading the line text."""
    fingerprint_aggs = (
        count("*"),
        F.sum(xxhash64("line_no", "received_at").cast(BIG_INTEGER)),
    )
    return raw_lines.groupBy(*FILE_KEYS).agg(
        concat_ws(" ", *fingerprint_aggs).alias("revision")
    )


def get_node_log_folders(nodes: DataFrame) -> DataFrame:
    """Return each node's log folder: its IP address during discovery, and its FQDN afterwards."""
    return nodes.selectExpr(
        "id AS node_id", "cluster_id", "if(status = 'discover', ip, fqdn) AS folder"
    )


def join_nodes_by_folder(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``node_id`` and ``cluster_id`` of the lowest-id node that logs to a row's folder, if there is one."""
    folder_owners = get_first_per_key(
        get_node_log_folders(nodes), ["folder"], ["node_id"]
    )
    return df.join(prepare_skew_join(folder_owners, "folder"), "folder", "left")


def filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Keep the rows that match ``files`` on ``folder``, and also on ``source`` if ``files`` has that column."""
    join_keys = [name for name in FILE_KEYS if name in files.columns]
    return df.join(
        prepare_skew_join(files.select(join_keys).distinct(), *join_keys),
        join_keys,
        "left_semi",
    )


def build_entry_filter(
    threshold: str | None = None,
    after: datetime | None = None,
    before: datetime | None = None,
) -> Column:
    """Build a predicate for a minimum severity and ``after <= ts < before``; each condition is optional."""
    predicate = lit(True) if threshold is None else meets_severity_threshold(threshold)
    if after is not None:
        predicate &= col("ts") >= after
    if before is not None:
        predicate &= col("ts") < before
    return predicate


def summarize_sources_by_node(raw_lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node's log files with their line count, size in bytes and last received timestamp."""
    deduplicated = raw_lines.select(
        *FILE_KEYS, "line_no", "received_at", (octet_length("line") + 1).alias("width")
    ).distinct()
    file_stats = deduplicated.groupBy(*FILE_KEYS).agg(
        count("*").alias("line_count"),
        F.sum("width").alias("size_bytes"),
        F.max("received_at").alias("last_received"),
    )
    return (
        get_node_log_folders(nodes)
        .join(file_stats, "folder")
        .drop("folder", "cluster_id")
    )


def extract_header_metrics(raw_lines: DataFrame) -> DataFrame:
    """Extract each valid header's hour and error flag. Counting needs nothing else, so the shuffle stays small."""
    headers = parse_headers(raw_lines).where("ts IS NOT NULL")
    return headers.select(
        *FILE_KEYS,
        "line_no",
        utc_hour("ts").alias("hour_start"),
        is_true(is_error()).alias("is_error"),
    )


def count_hourly_entries(headers: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count entries and errors per file and hour, with the file's cluster, as input for ``LOG_RATE_AGGREGATION``."""
    hourly_counts = headers.groupBy(*FILE_KEYS, "hour_start").agg(
        count("*").alias("entries"), count_if("is_error").alias("errors")
    )
    return join_nodes_by_folder(hourly_counts, nodes).drop("folder", "node_id")


def tail_lines(
    raw_lines: DataFrame, num_entries: int, stage_starts: bool = False
) -> DataFrame:
    """Return the lines that can still belong to a file's last ``num_entries`` entries, allowing for late data.

    Keeps the lines from the n-th last valid header onward, or all lines if the file has fewer entries.
    ``stage_starts`` materializes those headers first, so Spark knows their size and can avoid shuffling the
    lines when that side of the join is small.
    """
    # Spark also applies the rank limit before the shuffle, so a large file is never sorted in one task.
    rank_from_end = dense_rank().over(
        Window.partitionBy(*FILE_KEYS).orderBy(desc("line_no"))
    )
    headers = (
        parse_headers(raw_lines)
        .where("ts IS NOT NULL")
        .select(*FILE_KEYS, "line_no", rank_from_end.alias("from_end"))
    )
    tail_starts = headers.where(col("from_end") == num_entries).select(
        *FILE_KEYS, col("line_no").alias("first_needed")
    )
    tail_starts = (
        stage(tail_starts.distinct()) if stage_starts else tail_starts.distinct()
    )
    joined = raw_lines.join(
        prepare_skew_join(tail_starts, *FILE_KEYS), FILE_KEYS, "left"
    )
    return joined.where("first_needed IS NULL OR line_no >= first_needed").select(
        raw_lines.columns
    )


def get_latest_entries(tails: DataFrame) -> DataFrame:
    """Parse the output of ``tail_lines`` into entries, numbered from the end of each file."""
    entry_no = (
        row_number()
        .over(Window.partitionBy(*FILE_KEYS).orderBy(desc("line_no")))
        .alias("entry_no")
    )
    return log_entries(tails).select(
        *FILE_KEYS, entry_no, "line_no", "ts", "level", "text"
    )


def find_frequent_errors(raw_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find error messages (numbers masked) with at least ``min_share`` of all errors, and estimate their folder counts."""
    errors = parse_headers(raw_lines).where(isnotnull("ts") & is_error())
    deduplicated = errors.select(
        *FILE_KEYS, "line_no", regexp_replace("text", r"\d+", "#").alias("signature")
    ).distinct()
    counts = deduplicated.groupBy("signature").agg(
        count("*").alias("entries"),
        hll_sketch_estimate(hll_sketch_agg(xxhash64("folder"), 14)).alias("folders"),
    )
    counts = stage(counts)
    return counts.where(
        col("entries") / counts.select(F.sum("entries")).scalar() >= min_share
    )
