import functools
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta

from tests.brute_force.terms import (
    Record,
    get,
    group,
    readable,
    register_expected,
    get_typed,
)

TIMESTAMP_PATTERN = r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?"
LOCAL_LOG_PATTERN = r"(\d{4}-\d\d-\d\d\s\d\d:\d\d:\d\d)(?:\.\d{3})?\s([A-Z]+)\s(.*)"
SERVICE_LOG_PATTERN = (
    TIMESTAMP_PATTERN
    + r"\s([a-z]{3,8}):\s+(?:\d{4}-\d\d-\d\d\s\d\d:\d\d:\d\d(?:[.,]\d{3})?)?(?:\s+\d+\s+)?(?:[A-Z]{3,8})?\s*(.*)"
)
GENERIC_LOG_PATTERN = TIMESTAMP_PATTERN + r"\s([a-z]{3,7}):\s(.*)"


@functools.cache
def files(t):
    deduplicated = {
        (line.folder, line.source, line.line_no): line for line in t.log_lines
    }
    return group(
        (deduplicated[key] for key in sorted(deduplicated)),
        lambda line: (line.folder, line.source),
    )


@functools.cache
def entries(t):
    entries_by_file = defaultdict(list)
    for (folder, source), lines in files(t).items():
        pattern = (
            LOCAL_LOG_PATTERN
            if source.startswith("local/")
            else (
                SERVICE_LOG_PATTERN if source.startswith("os/") else GENERIC_LOG_PATTERN
            )
        )
        error_levels = (
            ("ERROR", "CRITICAL")
            if source.startswith("local/")
            else ("ERR", "CRIT", "ALERT", "EMERG")
        )
        offset, entry = 0, None
        for line in lines:
            if header := re.fullmatch(pattern, line.line, re.ASCII | re.DOTALL):
                try:
                    ts = datetime(*map(int, re.findall(r"\d+", header[1])), tzinfo=UTC)
                except ValueError:
                    entry = None
                else:
                    level = header[2].upper()
                    entry = Record(
                        line,
                        offset=offset,
                        ts=ts,
                        level=level,
                        text=header[3],
                        is_error=level in error_levels,
                    )
                    entries_by_file[folder, source].append(entry)
            elif line.line and entry:
                entry["text"] += f"\n{line.line}"
            offset += len(line.line.encode()) + 1
    return entries_by_file


def all_entries(t):
    return [entry for file_entries in entries(t).values() for entry in file_entries]


def folder_of(node):
    return node.ip if node.status == "discover" else node.fqdn


def nodes_by_folder(t):
    return {folder_of(node): node for node in reversed(t.nodes)}


@register_expected(
    """folder string, source string, byte_offset bigint, node_id bigint, ts timestamp, level string, text string,
    line_count int"""
)
def log_ingest(t):
    nodes = nodes_by_folder(t)
    for e in all_entries(t):
        yield e.folder, e.source, e.offset, get(
            nodes.get(e.folder), "id"
        ), e.ts, e.level, e.text, e.text.count("\n") + 1


@register_expected(
    """folder string, source string, byte_offset bigint, node_id bigint, cluster_id bigint, ts timestamp, level string,
    text string"""
)
def log_search(t):
    nodes = nodes_by_folder(t)
    start_ts = datetime(2024, 3, 5, tzinfo=UTC)
    end_ts = datetime(2024, 3, 9, tzinfo=UTC)
    for e in all_entries(t):
        if (e.is_error or e.level == "WARNING") and start_ts <= e.ts < end_ts:
            node = nodes.get(e.folder)
            yield e.folder, e.source, e.offset, get(node, "id"), get(
                node, "cluster_id"
            ), e.ts, e.level, e.text


@register_expected(
    """request_seq bigint, entry_no int, byte_offset bigint, ts timestamp, level string, text string,
    next_cursor bigint, has_more boolean"""
)
def log_page_requests(t):
    for request, _, body in t.requests("GET", "/api/logs"):
        node, cursor = t.by_id("nodes").get(get_typed(body, "node", int)), get_typed(
            body, "cursor", int
        )
        matches = (
            entries(t).get((folder_of(node), get_typed(body, "source", str)), [])
            if node
            else []
        )
        if cursor is not None:
            matches = [
                entry
                for entry in matches
                if (entry.offset < cursor) == bool(get_typed(body, "older", bool))
            ]
        page = matches[::-1][:100]
        for entry_no, e in enumerate(page, 1):
            yield request.seq, entry_no, e.offset, e.ts, e.level, e.text, page[
                -1
            ].offset, len(matches) > 100


@register_expected(
    "folder string, source string, entry_no int, line_no bigint, ts timestamp, level string, text string"
)
def log_follow_stream(t):
    for file_entries in entries(t).values():
        for entry_no, e in enumerate(file_entries[::-1][:100], 1):
            yield e.folder, e.source, entry_no, e.line_no, e.ts, e.level, e.text


@register_expected(
    "cluster_id bigint, source string, hour_start timestamp, entries bigint, errors bigint, error_share double"
)
def log_error_rate_stream(t):
    nodes = nodes_by_folder(t)
    hourly_windows = group(
        all_entries(t),
        lambda e: (
            get(nodes.get(e.folder), "cluster_id"),
            e.source,
            e.ts.replace(minute=0, second=0),
        ),
    )
    for key, window_entries in hourly_windows.items():
        error_count = sum(entry.is_error for entry in window_entries)
        yield *key, len(window_entries), error_count, error_count / len(window_entries)


@register_expected(
    "node_id bigint, source string, line_count bigint, size_bytes bigint, last_received timestamp"
)
def log_sources_by_node(t):
    nodes = group(t.nodes, folder_of)
    for (folder, source), lines in files(t).items():
        size, latest_ts = sum(len(line.line.encode()) + 1 for line in lines), max(
            line.received_at for line in lines
        )
        yield from (
            (node.id, source, len(lines), size, latest_ts) for node in nodes[folder]
        )


@register_expected(
    """seq bigint, node_id bigint, failed_at timestamp, errors_last_day bigint, source string, error_ts timestamp,
    error_text string"""
)
def failure_log_context(t):
    errors_by_folder = group(
        (entry for entry in all_entries(t) if entry.is_error),
        lambda entry: entry.folder,
    )
    for message in t.task_messages:
        node = t.by_id("nodes").get(message.node_id)
        if (
            node
            and message.method in ("deploy_resp", "provision_resp")
            and get(readable(message.payload), "status") == "error"
        ):
            prior_errors = [
                entry
                for entry in errors_by_folder[folder_of(node)]
                if entry.ts <= message.ts
            ]
            latest_error = min(
                prior_errors,
                key=lambda e: (-e.ts.timestamp(), e.source, -e.line_no),
                default=Record(),
            )
            recent_count = sum(
                entry.ts > message.ts - timedelta(hours=24) for entry in prior_errors
            )
            yield message.seq, node.id, message.ts, recent_count, latest_error.source, latest_error.ts, latest_error.text


@register_expected("signature string, entries bigint, folders bigint")
def frequent_error_messages(t):
    errors = [entry for entry in all_entries(t) if entry.is_error]
    for signature, matches in group(
        errors, lambda entry: re.sub("[0-9]+", "#", entry.text.split("\n")[0])
    ).items():
        if len(matches) * 100 >= len(errors):
            yield signature, len(matches), len({entry.folder for entry in matches})
