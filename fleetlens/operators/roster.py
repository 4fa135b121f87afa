"""Validate and merge the manually entered asset roster, and use it to name newly discovered machines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    substring_index,
    when,
)

from fleetlens.functions import json_values
from fleetlens.functions.addresses import PADDED_IP_PATTERN, PLAIN_MAC_PATTERN
from fleetlens.functions.arrays import has_item, or_empty, collect_sorted
from fleetlens.functions.fleet import NOT_IN_ROSTER
from fleetlens.functions.scalars import matches, null_if_empty
from fleetlens.operators.hardware import build_hardware_labels
from fleetlens.operators.inventory import get_roster_unique_keys
from fleetlens.operators.reports import validate_reports, filter_unmatched_reports
from fleetlens.operators.rows import (
    get_first_per_key,
    prepare_skew_join,
    union_all,
    validate,
    where_in,
    where_not_in,
    with_computed,
    assign_new_ids,
)
from fleetlens.sources.schemas import HARDWARE_SCHEMA
from fleetlens.sources.staging import stage

# A machine name may contain anything except whitespace and these special characters.
NAME_PATTERN = r"\A[^\s~#^$@%&!、\\/*]+\z"


def filter_stored_rows(roster: DataFrame) -> DataFrame:
    return roster.where("sheet IS NULL")


def filter_uploaded_rows(roster: DataFrame) -> DataFrame:
    return roster.where("sheet IS NOT NULL")


def validate_uploads(uploads: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``reasons`` and ``accepted`` to uploaded rows and lowercase their MACs.

    All uploads with a duplicate name or address are rejected, so the result does not depend on row order.
    An upload is not compared with the stored row of the same id, which is the same record from an earlier import.
    """
    upload_keys = get_roster_unique_keys(uploads)
    all_keys = upload_keys.unionByName(
        get_roster_unique_keys(where_not_in(stored, "id", uploads.select("id")))
    )
    duplicate_keys = all_keys.groupBy("field", "value").count().where("count > 1")
    conflicts = upload_keys.join(
        prepare_skew_join(duplicate_keys, "field", "value"), ["field", "value"]
    )
    duplicate_fields = conflicts.groupBy("id").agg(
        collect_list("field").alias("repeated")
    )
    error_conditions = {
        "bad_name": ~matches("name", NAME_PATTERN),
        "bad_ip": ~matches("ip", PADDED_IP_PATTERN),
        "bad_mp_ip": ~matches("mp_ip", PADDED_IP_PATTERN),
        "bad_mac": ~matches("mac", PLAIN_MAC_PATTERN),
        **{
            f"repeated_{field}": has_item("repeated", field)
            for field in ("name", "ip", "mp_ip", "mac")
        },
    }
    validated_uploads = validate(
        uploads.join(duplicate_fields, "id", "left"), error_conditions
    ).withColumnRenamed("valid", "accepted")
    return validated_uploads.drop("repeated").withColumn(
        "mac", null_if_empty(lower("mac"))
    )


def merge_uploads(stored: DataFrame, validated_uploads: DataFrame) -> DataFrame:
    """Append accepted uploads to the stored roster, skipping ids that already exist."""
    new_rows = where_not_in(
        validated_uploads.where("accepted"), "id", stored.select("id")
    )
    return union_all([stored, new_rows.drop("sheet", "reasons", "accepted")])


def with_node_status(roster: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``node_id`` and ``node_status`` from the lowest-id node with a matching IP."""
    node_statuses = nodes.where("ip != ''").selectExpr(
        "ip", "id AS node_id", "status AS node_status"
    )
    matched = roster.join(
        prepare_skew_join(get_first_per_key(node_statuses, ["ip"], ["node_id"]), "ip"),
        "ip",
        "left",
    )
    return matched.select(*roster.columns, "node_id", "node_status")


def get_registration_attempts(reports: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return reports from unknown machines. A valid attempt needs a plain MAC, a valid IP and an interface list."""
    validated_reports = validate_reports(
        stage(filter_unmatched_reports(reports.drop("facts"), nodes).distinct())
    )
    error_conditions = {
        "bad_ip": has_item("reasons", "bad_ip"),
        "bad_mac": has_item("reasons", "bad_mac"),
        "no_interfaces": col("nic_count").isNull(),
    }
    return validate(validated_reports, error_conditions).select(
        "seq", "ts", "mac", "ip", "status", "meta", "reasons", "valid"
    )


def discover_machines(
    attempts: DataFrame, nodes: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return one row per new machine, based on its first valid registration attempt.

    The name, IP and type come from the roster row that matches any of its MACs. Existing nodes with that IP
    that are not in the roster are earlier records of the same machine and are listed in ``replaced_ids``.
    """
    valid_attempts = attempts.where("valid").selectExpr(
        "lower(mac) AS mac", "ts", "seq", "ip AS power_ip", "meta"
    )
    machines = with_computed(
        get_first_per_key(valid_attempts, ["mac"], ["ts", "seq"]),
        meta=json_values.decode("meta", HARDWARE_SCHEMA),
    )
    roster_entries = filter_stored_rows(roster).selectExpr(
        "lower(mac) AS nic", "id AS roster_id", "name", "ip", "use_type"
    )
    roster_matches = (
        machines.select("mac", explode("meta.interfaces.mac").alias("nic"))
        .withColumn("nic", lower("nic"))
        .join(
            prepare_skew_join(
                get_first_per_key(roster_entries, ["nic"], ["roster_id"]), "nic"
            ),
            "nic",
        )
    )
    is_unmatched = col("roster_id").isNull()
    default_name = concat(lit("node"), substring_index("power_ip", ".", -1))
    enriched = machines.join(
        get_first_per_key(roster_matches, ["mac"], ["roster_id"]), "mac", "left"
    ).select(
        "mac",
        col("ts").alias("discovered_at"),
        "power_ip",
        "roster_id",
        when(is_unmatched, default_name).otherwise(col("name")).alias("name"),
        when(is_unmatched, col("power_ip")).otherwise(col("ip")).alias("ip"),
        when(is_unmatched, NOT_IN_ROSTER).otherwise(col("use_type")).alias("node_type"),
        "meta",
    )
    return _with_replaced_ids(stage(enriched), nodes)


def _with_replaced_ids(machines: DataFrame, nodes: DataFrame) -> DataFrame:
    replaced_nodes = where_in(
        nodes.where(col("node_type") == NOT_IN_ROSTER),
        "ip",
        machines.select("ip").distinct(),
    )
    ids_by_ip = prepare_skew_join(
        replaced_nodes.groupBy("ip").agg(collect_sorted("id").alias("ids")), "ip"
    )
    return machines.join(ids_by_ip, "ip", "left").select(
        *machines.columns, or_empty("ids").alias("replaced_ids")
    )


def build_node_rows(machines: DataFrame, historical_nodes: DataFrame) -> DataFrame:
    """Convert discovered machines to node table rows, assigning ids not used in ``historical_nodes``."""
    rows = machines.selectExpr(
        "name",
        "mac",
        "ip",
        "power_ip",
        "node_type",
        "meta",
        "discovered_at AS last_seen",
    )
    return assign_new_ids(rows, historical_nodes, ["last_seen", "mac"])


def discovery_notifications(new_nodes: DataFrame) -> DataFrame:
    """Build one notification per new node, describing its hardware."""
    message = concat(
        lit("Discovered a machine with "),
        concat_ws(", ", *build_hardware_labels().values()),
    )
    return new_nodes.select(
        col("id").alias("node_id"),
        "mac",
        col("last_seen").alias("raised_at"),
        message.alias("message"),
    )
