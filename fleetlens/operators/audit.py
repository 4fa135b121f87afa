"""Audit trail of API requests and tasks, with redaction and batching for off-site export."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    exists,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from fleetlens.functions import documents
from fleetlens.functions.arrays import or_empty, collect_sorted
from fleetlens.functions.fleet import is_accepted
from fleetlens.functions.scalars import (
    divide_truncate,
    is_true,
    lookup,
    null_if_empty,
    or_default,
    utc_date,
)
from fleetlens.operators.feedback import task_messages
from fleetlens.operators.lookups import select_with_key
from fleetlens.operators.ordering import with_row_numbers
from fleetlens.operators.rows import union_all, with_computed

AUDITED_METHODS = ("POST", "PUT", "DELETE", "PATCH")
# Audited URL suffixes and their action names, by action group. N is a placeholder for a numeric ID.
ROUTES = {
    "cluster_changes": {
        "/clusters/N/changes": "deploy_changes",
        "/clusters/N/provision": "provision",
        "/clusters/N/deploy": "deploy",
        "/clusters/N/stop_deployment": "stop_deployment",
        "/clusters/N/reset": "reset",
        "/clusters/N/update": "update",
        "/clusters": "cluster_collection",
        "/clusters/N": "cluster_instance",
    },
    "network_configuration": {
        "/clusters/N/network_configuration/neutron": "neutron",
        "/clusters/N/network_configuration/nova_network": "nova_network",
    },
    "network_verification": {
        "/clusters/N/network_configuration/neutron/verify": "neutron",
        "/clusters/N/network_configuration/nova_network/verify": "nova_network",
    },
    "cluster_attributes": {
        "/clusters/N/attributes": "attributes",
        "/clusters/N/attributes/defaults": "attributes_defaults",
    },
    "orchestrator": {
        "/clusters/N/orchestrator/deployment": "deployment_info",
        "/clusters/N/orchestrator/provisioning": "provisioning_info",
    },
    "master_node_settings": {"/settings": "master_node_settings"},
    "release_changes": {
        "/releases": "releases_collection",
        "/releases/N": "release_instance",
    },
    "tasks_changes": {"/tasks": "tasks_collection", "/tasks/N": "task_instance"},
}
# Audited task names, by action group.
TASK_GROUPS = {
    "cluster_changes": (
        "deploy",
        "deployment",
        "provision",
        "node_deletion",
        "update",
        "cluster_deletion",
        "stop_deployment",
        "reset_environment",
    ),
    "cluster_checking": (
        "check_networks",
        "check_before_deployment",
        "verify_networks",
        "check_dhcp",
        "multicast_verification",
    ),
    "operations": ("dump", "capacity_log"),
}
# Task payload paths that contain no secrets, by task name.
_ENVELOPE_PATHS = (
    "method",
    "respond_to",
    "api_version",
    "args.task_uuid",
    "args.nodes.uid",
)
PAYLOAD_WHITELISTS = {
    **dict.fromkeys(
        ("verify_networks", "check_dhcp", "multicast_verification"), _ENVELOPE_PATHS
    ),
    **dict.fromkeys(
        ("node_deletion", "cluster_deletion", "reset_environment", "stop_deployment"),
        (*_ENVELOPE_PATHS, "args.nodes.id", "args.nodes.roles"),
    ),
    **dict.fromkeys(
        ("provision", "deployment", "update"),
        (*_ENVELOPE_PATHS, "args.settings.debug", "args.settings.*.enabled"),
    ),
}
ROWS_PER_CHUNK = 100


def audit_requests(
    requests: DataFrame, routes: Mapping[str, Mapping[str, str]] = ROUTES
) -> DataFrame:
    """Return one audit row per mutating request to a known route. Tokens are hashed and request bodies dropped."""
    actions = {
        suffix: (group, name)
        for group, suffixes in routes.items()
        for suffix, name in suffixes.items()
    }
    suffix_pattern = "|".join(actions).replace("N", r"\d+")
    mutating_requests = with_computed(
        requests.where(col("method").isin(*AUDITED_METHODS)),
        ending=regexp_extract("url", rf"({suffix_pattern})/?\z", 1),
    )
    action = lookup(
        {suffix: list(names) for suffix, names in actions.items()},
        regexp_replace("ending", r"\d+", "N"),
    )
    audited = mutating_requests.where("ending != ''").withColumn("action", action)
    return audited.select(
        "seq",
        get("action", 0).alias("action_group"),
        get("action", 1).alias("action_name"),
        regexp_extract("ending", r"\A/clusters/(\d+)", 1)
        .try_cast("bigint")
        .alias("cluster_id"),
        sha2(null_if_empty("token"), 256).alias("actor_id"),
        "ts",
        "end_ts",
        "status",
        when(~is_true(is_accepted()), col("response")).alias("message"),
    ).distinct()


def is_unacknowledged() -> Column:
    """Return true for requests whose audit row has not been acknowledged by any collector."""
    return ~is_true(exists("acks", lambda ack: ack != "failed"))


def export_chunks(
    audit_rows: DataFrame,
    site_uid: str,
    chunk_offset: Column,
    chunk_size: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Wrap audit rows in envelopes and batch them, in ``seq`` order, into ``(chunk_no, envelopes)`` rows."""
    envelope = struct(
        col("seq").alias("external_id"),
        lit(site_uid).alias("site_uid"),
        struct(*audit_rows.columns).alias("body"),
    )
    return (
        with_row_numbers(audit_rows, [], ["seq"], "position")
        .groupBy(
            (divide_truncate(col("position") - 1, chunk_size) + 1).alias("chunk_no")
        )
        .agg(collect_sorted(envelope).alias("envelopes"))
        .withColumn("chunk_no", col("chunk_no") + chunk_offset)
    )


def audit_tasks(
    tasks: DataFrame, messages: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Return one audit row per task of an audited type. Rows from an ``earlier`` audit are updated incrementally."""
    terminal_messages = task_messages(messages).where(
        "said.status IN ('ready', 'error')"
    )
    progress_dfs = [
        terminal_messages.selectExpr(
            "task_id", "struct(ts, seq, said.status) AS closing"
        ),
        messages.where("node_id IS NOT NULL").select("task_id", "node_id"),
        tasks.selectExpr("parent_id AS task_id", "id AS subtask_id"),
    ]
    if earlier is not None:
        end_state_expr = (
            "struct(ended_at AS ts, ended_seq AS seq, ended_with AS status) AS closing"
        )
        progress_dfs.append(
            earlier.selectExpr(
                "task_id", end_state_expr, "explode_outer(answered_node_ids) AS node_id"
            )
        )
    progress = (
        union_all(progress_dfs)
        .groupBy("task_id")
        .agg(
            F.max("closing").alias("closing"),
            collect_sorted("subtask_id").alias("subtask_ids"),
            sort_array(collect_set("node_id")).alias("answered_node_ids"),
        )
    )
    group_by_name = {
        name: group for group, names in TASK_GROUPS.items() for name in names
    }
    audited = select_with_key(
        tasks.where(col("name").isin(*group_by_name)),
        "task_id",
        "name",
        "cluster_id",
        "ts",
    )
    return audited.join(progress, "task_id", "left").select(
        "task_id",
        lookup(group_by_name, "name").alias("action_group"),
        col("name").alias("action_name"),
        "cluster_id",
        col("ts").alias("started_at"),
        col("closing.ts").alias("ended_at"),
        col("closing.status").alias("ended_with"),
        or_empty("subtask_ids").alias("subtask_ids"),
        or_empty("answered_node_ids").alias("answered_node_ids"),
        col("closing.seq").alias("ended_seq"),
    )


def redact_payloads(
    tasks: DataFrame, whitelists: Mapping[str, Sequence[str]] = PAYLOAD_WHITELISTS
) -> DataFrame:
    """Keep only the whitelisted paths of each task's payload. The result is null for tasks without a whitelist."""
    payload = when(col("name").isin(*whitelists), col("payload"))
    return select_with_key(
        tasks,
        "task_id",
        documents.keep_paths(payload, "name", whitelists).alias("redacted"),
    )


def latency_profile(requests: DataFrame) -> DataFrame:
    """Compute request counts, latency percentiles and distinct actors per day, method and route.

    Percentiles (0.1% rank error) and actor counts (about 1% error) use sketches, which merge across partitions.
    """
    duration = when(
        col("end_ts") >= col("ts"), unix_micros("end_ts") - unix_micros("ts")
    )
    quantiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    deduplicated = requests.select(
        "seq",
        utc_date("ts").alias("day"),
        "method",
        regexp_replace("url", r"\d+", "N").alias("route"),
        duration.alias("duration"),
        when(col("token") != "", xxhash64("token")).alias("actor"),
    ).distinct()
    profile = deduplicated.groupBy("day", "method", "route").agg(
        count("*").alias("requests"),
        count("duration").alias("timed"),
        percentile_approx("duration", list(quantiles.values()), 1_000).alias(
            "percentiles"
        ),
        or_default(hll_sketch_estimate(hll_sketch_agg("actor", 14)), 0).alias("actors"),
    )
    percentiles = (
        get("percentiles", index).alias(name) for index, name in enumerate(quantiles)
    )
    return profile.select(
        "day", "method", "route", "requests", "timed", *percentiles, "actors"
    )
