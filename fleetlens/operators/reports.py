"""Validate hardware reports from machine agents, match them to nodes and apply them as updates.

Machines resend the same hardware payload every minute, so each distinct payload is parsed only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    sha2,
    size,
    struct,
    to_json,
    try_variant_get,
    when,
)

from fleetlens.functions import json_values
from fleetlens.functions.addresses import (
    IP_PATTERN,
    PLAIN_MAC_PATTERN,
    cidr_span,
    ip_number,
    in_span,
)
from fleetlens.functions.arrays import items, total
from fleetlens.functions.fleet import NODE_STATUSES
from fleetlens.functions.scalars import BIG_INTEGER, matches, or_default
from fleetlens.operators.folds import (
    Fold,
    apply_writes,
    is_written_not_before,
    write_if,
    last_write_or_stored,
)
from fleetlens.operators.lookups import select_with_key, with_admin_network
from fleetlens.operators.ordering import (
    with_row_numbers,
    with_running_aggregates,
    running_last,
)
from fleetlens.operators.rows import (
    get_latest_per_key,
    map_distinct_text,
    prepare_skew_join,
    union_all,
    validate,
    where_not_in,
    with_computed,
)
from fleetlens.sources.schemas import HARDWARE_SCHEMA

# Only the hardware fields needed for validation; decoding the full schema is several times more expensive.
_HARDWARE_SUMMARY_SCHEMA = """struct<
    cpu: struct<total: int>, memory: struct<total: bigint>, disks: array<struct<>>, interfaces: variant>"""

_REPORT_WRITE_COLUMNS = (
    "power_ip_write",
    "status_write",
    "discovery_write",
    "disks_write",
    "nics_write",
)
REPORT_AGGREGATION = Fold(
    ["node_id"], dict.fromkeys(("heard_at", *_REPORT_WRITE_COLUMNS), F.max)
)


def _parse_hardware_summary(texts: DataFrame) -> DataFrame:
    interfaces = try_variant_get("outline.interfaces", "$", "array<struct<>>")
    return with_computed(
        texts, outline=json_values.decode("meta", _HARDWARE_SUMMARY_SCHEMA)
    ).select(
        "meta",
        isnull("outline").alias("bad_meta"),
        (isnotnull("outline.interfaces") & interfaces.isNull()).alias("bad_interfaces"),
        col("outline.cpu.total").alias("cpu_total"),
        col("outline.memory.total").alias("ram_bytes"),
        array_size(array_compact("outline.disks")).alias("disk_count"),
        array_size(array_compact(interfaces)).alias("nic_count"),
    )


def validate_reports(reports: DataFrame) -> DataFrame:
    """Add ``reasons`` and ``valid``, plus hardware summary columns where the payload can be parsed."""
    error_conditions = {
        "bad_mac": ~matches("mac", PLAIN_MAC_PATTERN),
        "bad_ip": ~matches("ip", IP_PATTERN),
        "bad_status": ~col("status").isin(*NODE_STATUSES),
        "bad_meta": col("bad_meta"),
        "bad_interfaces": col("bad_interfaces"),
    }
    return validate(
        map_distinct_text(reports, "meta", _parse_hardware_summary), error_conditions
    ).drop("bad_meta", "bad_interfaces")


def with_typed_hardware(reports: DataFrame) -> DataFrame:
    """Parse the JSON string in ``meta`` into the struct used by the node table."""
    hardware = json_values.decode("meta", HARDWARE_SCHEMA)
    decoded = map_distinct_text(
        reports, "meta", lambda texts: texts.withColumn("hardware", hardware)
    )
    return decoded.withColumn("meta", col("hardware")).select(reports.columns)


def match_to_nodes(
    reports: DataFrame, nodes: DataFrame, *node_columns: str
) -> DataFrame:
    """Match rows with an ``ip`` and a ``mac`` to a node by IP, falling back to power IP and then MAC.

    Adds ``node_id`` (the lowest matching id), ``node`` (a struct of that node's id and ``node_columns``),
    ``matched_by`` (the join key, or ``new`` if unmatched) and ``candidates`` (the number of nodes with that key).
    Nodes are first deduplicated per join key, so a shared address does not cause join fan-out.
    """
    nodes = nodes.select(
        "mac", "ip", "power_ip", struct("id", *node_columns).alias("node")
    )
    match_aggs = [F.min("node").alias("node"), count("*").alias("candidates")]
    match = struct(col("node.id").alias("node_id"), "node", "matched_by", "candidates")
    addresses = (
        nodes.unpivot("node", ["ip", "power_ip"], "matched_by", "ip")
        .groupBy("ip", "matched_by")
        .agg(*match_aggs)
    )
    ip_lookup = addresses.groupBy("ip").agg(
        min_by(match, col("matched_by") != "ip").alias("by_address")
    )
    mac_lookup = nodes.groupBy(
        col("mac").alias("machine"), lit("mac").alias("matched_by")
    ).agg(*match_aggs)
    return (
        reports.withColumn("machine", lower("mac"))
        .join(prepare_skew_join(ip_lookup, "ip"), "ip", "left")
        .join(
            prepare_skew_join(
                mac_lookup.select("machine", match.alias("by_mac")), "machine"
            ),
            "machine",
            "left",
        )
        .withColumn("match", coalesce("by_address", "by_mac"))
        .select(*reports.columns, "match.*")
        .fillna({"matched_by": "new", "candidates": 0})
    )


def resolve_identity(reports: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per report with its matched node, the key it matched on and whether the MACs differ."""
    mac_differs = col("node_id").isNotNull() & ~lower("mac").eqNullSafe(col("node.mac"))
    matched = match_to_nodes(
        reports.select("seq", "ip", "mac").distinct(), nodes, "mac"
    )
    return matched.select(
        "seq", "node_id", "matched_by", "candidates", mac_differs.alias("mac_differs")
    )


def filter_unmatched_reports(reports: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the reports that match no node."""
    # Nearly all reports match by MAC, so anti-joining on it first leaves few to compare by IP.
    unmatched_by_mac = reports.join(
        nodes.selectExpr("mac AS node_mac"), expr("lower(mac) = node_mac"), "left_anti"
    )
    return where_not_in(
        unmatched_by_mac,
        "ip",
        nodes.select(explode(array("ip", "power_ip"))).distinct(),
    )


def _key_by_mac(reports: DataFrame) -> DataFrame:
    return reports.where("mac != ''").withColumn("mac", lower("mac"))


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report and the report count for each machine."""
    reports = _key_by_mac(reports).select("mac", "seq", "ts", "ip", "status", "meta")
    # Count separately so that deduplication shuffles two narrow columns instead of the hardware payload.
    counts = reports.groupBy("mac").agg(count_distinct("seq").alias("reports"))
    return get_latest_per_key(reports, ["mac"], ["ts", "seq"]).join(counts, "mac")


def with_fingerprints(reports: DataFrame) -> DataFrame:
    """Return the reports that have a MAC, with a content hash that ignores JSON key order and whitespace."""

    def hash_hardware(texts: DataFrame) -> DataFrame:
        parsed = with_computed(texts, document=to_json(json_values.parse("meta")))
        return parsed.selectExpr(
            "meta", "sha2(if(document LIKE '{%', document, meta), 256) AS hardware"
        )

    reports = map_distinct_text(_key_by_mac(reports), "meta", hash_hardware)
    fingerprint = sha2(to_json(array("ip", "status", "hardware")), 256)
    return reports.select(
        "seq", "mac", "ts", fingerprint.alias("fingerprint"), "ip", "status", "meta"
    )


def get_contents_by_fingerprint(
    reports: DataFrame, fingerprints: DataFrame
) -> DataFrame:
    """Look up the report content for each fingerprint. ``reports`` must be deduplicated."""
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min("seq").alias("example")
    )
    # A shuffle hash join holds only the narrow side in memory and avoids sorting the hardware payloads.
    matched = reports.join(
        representatives.hint("shuffle_hash"), col("seq").eqNullSafe(col("example"))
    )
    return matched.select("fingerprint", "ip", "status", "meta")


def changed_reports(
    fingerprints: DataFrame, last_changes: DataFrame | None = None
) -> DataFrame:
    """Return the reports whose fingerprint differs from the machine's previous one, numbered per machine.

    ``fingerprints`` must have one row per report. For machines whose history starts before ``fingerprints``,
    ``last_changes`` holds the latest prior change, from which numbering continues.
    """
    order_by = ["ts", "seq"]
    with_previous = with_running_aggregates(
        fingerprints.select("seq", "mac", "ts", "fingerprint"),
        ["mac"],
        order_by,
        before=running_last("fingerprint"),
    )
    if last_changes is None:
        with_previous = with_previous.withColumn("earlier_changes", lit(0))
    else:
        prior_state = last_changes.selectExpr(
            "mac", "fingerprint AS resumed", "change_no AS earlier_changes"
        )
        with_previous = with_previous.join(
            prepare_skew_join(prior_state, "mac"), "mac", "left"
        )
        with_previous = with_previous.withColumn(
            "before", coalesce("before", "resumed")
        )
    changes = with_previous.where("fingerprint IS DISTINCT FROM before").drop(
        "before", "resumed"
    )
    change_no = (
        (col("position") + or_default("earlier_changes", 0))
        .cast("int")
        .alias("change_no")
    )
    return with_row_numbers(changes, ["mac"], order_by, "position").select(
        "seq", "mac", "ts", change_no, "fingerprint"
    )


def compute_change_upserts(
    changes: DataFrame, history: DataFrame, new_reports: DataFrame
) -> DataFrame:
    """Return the rows to upsert into ``changes`` for ``new_reports``, which ``history`` must already include.

    Each machine is replayed only from its earliest new report. A late-arriving report can supersede an existing
    change, which is then retracted with a null ``change_no``.
    """
    replay_starts = prepare_skew_join(
        new_reports.groupBy("mac").agg(F.min(struct("ts", "seq")).alias("since")), "mac"
    )
    needs_replay = struct("ts", "seq") >= col("since")
    active_changes = changes.where("change_no IS NOT NULL").join(replay_starts, "mac")
    last_changes = get_latest_per_key(
        active_changes.where(~needs_replay), ["mac"], ["ts", "seq"]
    )
    replayed = changed_reports(
        history.join(replay_starts, "mac").where(needs_replay), last_changes
    )
    retracted = active_changes.where(needs_replay).join(replayed, "seq", "left_anti")
    return union_all([replayed, retracted.select("seq", "mac", "ts", "fingerprint")])


def is_applicable() -> Column:
    """Return whether a validated report can update its node. A bad MAC or IP only makes it harder to match."""
    return ~arrays_overlap("reasons", lit(["bad_meta", "bad_status"]))


def select_candidate_reports(
    validated_reports: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Select the reports that may be quarantined or hold a node's latest write. The input must be deduplicated.

    Only ``doubtful`` reports (not applicable, or with an unknown MAC) can be quarantined, so all of them are kept.
    Of the rest, the latest report supersedes those with the same sender, status and non-empty hardware lists.
    """
    known_macs = prepare_skew_join(
        nodes.selectExpr("mac AS node_mac").distinct(), "node_mac"
    )
    flagged = validated_reports.join(
        known_macs, expr("lower(mac) = node_mac"), "left"
    ).select(
        *validated_reports.columns,
        (~is_applicable() | isnull("node_mac")).alias("doubtful"),
    )
    derived_keys = {
        "has_disks": col("disk_count") > 0,
        "has_nics": col("nic_count") > 0,
        "doubtful_seq": when(col("doubtful"), col("seq")),
    }
    dedup_keys = ["mac", "ip", "status", "doubtful", *derived_keys]
    return get_latest_per_key(
        flagged.withColumns(derived_keys), dedup_keys, ["ts", "seq"]
    ).select(flagged.columns)


def report_writes(
    validated_reports: DataFrame, nodes: DataFrame, networks: DataFrame
) -> DataFrame:
    """Convert validated reports to node writes, as input for ``REPORT_AGGREGATION``.

    A report from outside the node's admin network counts as a heartbeat, but its writes are discarded.
    """
    status = col("status")
    writes = validated_reports.where(is_applicable()).select(
        "ip",
        lower("mac").alias("mac"),
        col("ts").alias("heard_at"),
        write_if(lit(True), "ip").alias("power_ip_write"),
        write_if(status != "discover", status).alias("status_write"),
        write_if(status == "discover", status).alias("discovery_write"),
        write_if(col("disk_count") > 0, "meta").alias("disks_write"),
        write_if(col("nic_count") > 0, "meta").alias("nics_write"),
    )
    # The node and network depend only on the sender (IP and MAC), so pre-aggregate by sender before joining.
    sender_writes = Fold(["ip", "mac"], REPORT_AGGREGATION.aggregates)(writes)
    matched = (
        match_to_nodes(sender_writes, nodes, "group_id")
        .where("node_id IS NOT NULL")
        .select("*", "node.group_id")
    )
    with_subnet = with_admin_network(
        matched, networks, cidr_span("cidr").alias("subnet")
    )
    return with_computed(
        with_subnet, trusted=in_span(ip_number("ip"), "admin.subnet")
    ).select(
        "node_id",
        "heard_at",
        *(
            when(col("trusted"), col(name)).alias(name)
            for name in _REPORT_WRITE_COLUMNS
        ),
    )


def apply_reports(nodes: DataFrame, aggregated_writes: DataFrame) -> DataFrame:
    """Apply aggregated report writes to the nodes.

    A node that reboots into discovery keeps its status if that status is ``provisioning`` or ``error``.
    """

    def resolve_hardware_field(write_column: str, field: str) -> Column:
        schema = f"struct<{field}: {nodes.schema['meta'].dataType[field].dataType.simpleString()}>"
        return coalesce(
            json_values.decode(f"{write_column}.value", schema)[field], f"meta.{field}"
        ).alias(field)

    status = last_write_or_stored("status_write", "status")
    is_rediscovered = is_written_not_before(
        "discovery_write", "status_write"
    ) & ~status.isin("provisioning", "error")
    hardware = struct(
        "meta.cpu",
        "meta.memory",
        resolve_hardware_field("disks_write", "disks"),
        resolve_hardware_field("nics_write", "interfaces"),
        "meta.system",
    )
    return apply_writes(
        nodes,
        aggregated_writes,
        "node_id",
        status=when(is_rediscovered, "discover").otherwise(status),
        last_seen=greatest("last_seen", "heard_at"),
        meta=when(
            coalesce("disks_write", "nics_write").isNotNull(), hardware
        ).otherwise(col("meta")),
    )


def hardware_changes(nodes_before: DataFrame, nodes_after: DataFrame) -> DataFrame:
    """Return each node's state after ingestion, flagging changes in disk capacity or NIC count."""

    def build_metric_columns(prefix: str) -> list[Column]:
        disk_bytes = total("meta.disks.size", BIG_INTEGER).try_cast("bigint")
        return [
            disk_bytes.alias(f"{prefix}disk_bytes"),
            size(items("meta.interfaces")).alias(f"{prefix}nic_count"),
        ]

    return (
        select_with_key(
            nodes_after,
            "node_id",
            "status",
            "power_ip",
            "last_seen",
            *build_metric_columns(""),
        )
        .join(
            select_with_key(nodes_before, "node_id", *build_metric_columns("old_")),
            "node_id",
        )
        .withColumn("disks_changed", expr("disk_bytes IS DISTINCT FROM old_disk_bytes"))
        .withColumn("nics_changed", expr("nic_count != old_nic_count"))
        .withColumn("needs_replanning", expr("disks_changed OR nics_changed"))
        .drop("old_disk_bytes", "old_nic_count")
    )
