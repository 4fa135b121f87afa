"""Compare observed network probe results with the expected results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count_distinct,
    explode,
    expr,
    inline,
    isnull,
    lit,
)

from fleetlens.functions import json_values
from fleetlens.functions.addresses import canonical_mac
from fleetlens.functions.arrays import (
    first_where,
    has_item,
    items,
    or_empty,
    sorted_set,
)
from fleetlens.operators.lookups import select_with_key
from fleetlens.operators.rows import get_latest_per_key, with_computed

_PROBE_KEYS = ["task_id", "node_id"]
_VLAN_RESPONSE_SCHEMA = (
    "struct<networks: array<struct<iface: string, vlans: array<int>>>>"
)
_DHCP_RESPONSE_SCHEMA = "struct<status: string, data: array<struct<iface: string, server_ip: string, mac: string>>>"


def _get_finished_tasks(tasks: DataFrame, task_name: str) -> DataFrame:
    finished_tasks = tasks.where(
        (col("name") == task_name) & (col("status") != "running")
    )
    return select_with_key(
        finished_tasks, "task_id", sorted_set("node_ids").alias("members")
    )


def _get_latest_responses(
    tasks: DataFrame, messages: DataFrame, task_name: str, schema: str
) -> DataFrame:
    """Return the latest parseable ``answer`` for each node in each finished task, or null if there is none."""
    responses = messages.where(col("method") == f"{task_name}_resp")
    responses = with_computed(
        responses, answer=json_values.decode("payload", schema)
    ).where("answer IS NOT NULL")
    latest_responses = get_latest_per_key(
        responses.select(*_PROBE_KEYS, "ts", "seq", "answer"),
        _PROBE_KEYS,
        ["ts", "seq"],
    )
    return (
        _get_finished_tasks(tasks, task_name)
        .select("task_id", explode("members").alias("node_id"))
        .join(latest_responses, _PROBE_KEYS, "left")
    )


def missing_vlans(
    tasks: DataFrame, messages: DataFrame, expected_vlans: DataFrame
) -> DataFrame:
    """Return the NICs missing any of their ``expected_vlans`` in a verification, plus unresponsive nodes."""
    observed_vlans = first_where(
        "answer.networks", lambda interface: interface["iface"] == col("iface")
    )["vlans"]
    expected_interfaces = expected_vlans.withColumnRenamed("node_id", "owner_id")
    return (
        _get_latest_responses(tasks, messages, "verify_networks", _VLAN_RESPONSE_SCHEMA)
        .join(
            expected_interfaces,
            expr("node_id = owner_id AND answer IS NOT NULL"),
            "left",
        )
        .withColumn("missing_vlans", array_except("vlans", or_empty(observed_vlans)))
        .where("answer IS NULL OR size(missing_vlans) > 0")
        .selectExpr(
            *_PROBE_KEYS,
            "interface_id",
            "if(answer IS NULL, 'silent', 'missing') AS problem",
            "iface",
            "mac",
            "missing_vlans",
        )
    )


def verification_verdicts(tasks: DataFrame, problems: DataFrame) -> DataFrame:
    """Return the status of each finished verification: ``error`` if it has problems, otherwise ``ready``."""
    problem_counts = _get_finished_tasks(tasks, "verify_networks").join(
        problems.groupBy("task_id").count(), "task_id", "left"
    )
    return problem_counts.selectExpr(
        "task_id",
        "if(count > 0, 'error', 'ready') AS status",
        "coalesce(count, 0) AS problems",
    )


def unreachable_peers(tasks: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the probe members each node received no multicast from (including itself), plus unresponsive nodes."""
    task_name = "multicast_verification"
    probe_members = _get_finished_tasks(tasks, task_name).withColumnRenamed(
        "task_id", "probe_id"
    )
    return (
        _get_latest_responses(
            tasks, messages, task_name, "struct<heard: array<bigint>>"
        )
        .join(probe_members, expr("task_id = probe_id AND answer IS NOT NULL"), "left")
        .select(
            *_PROBE_KEYS,
            isnull("answer").alias("silent"),
            array_except("members", or_empty("answer.heard")).alias("not_heard"),
        )
        .where("silent OR size(not_heard) > 0")
    )


def extract_dhcp_offers(messages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Extract offers from the finished DHCP probes of known nodes. ``server_mac`` is null if the MAC is invalid."""
    responses = (
        messages.where("method = 'check_dhcp_resp'")
        .select("seq", "ts", "node_id", "payload")
        .distinct()
    )
    return (
        with_computed(
            responses, answer=json_values.decode("payload", _DHCP_RESPONSE_SCHEMA)
        )
        .where("answer.status = 'ready'")
        .select("seq", "ts", "node_id", inline(items("answer.data")))
        .join(nodes.selectExpr("id AS node_id", "name AS node_name"), "node_id")
        .withColumn("server_mac", canonical_mac("mac"))
    )


def find_rogue_dhcp_servers(
    offers: DataFrame, trusted_macs: Sequence[str]
) -> DataFrame:
    """Return the untrusted DHCP servers detected by each node, with a detection count and last-seen timestamp."""
    mac_allowlist = array(*(canonical_mac(lit(mac)) for mac in trusted_macs)).cast(
        "array<string>"
    )
    return (
        offers.where(
            col("server_mac").isNotNull() & ~has_item(mac_allowlist, col("server_mac"))
        )
        .groupBy("node_id", "iface", "server_ip", "server_mac", "node_name")
        .agg(count_distinct("seq").alias("sightings"), F.max("ts").alias("last_seen"))
    )
