"""Parse and validate node and cluster changes from the request log, and replay them onto the node table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    struct,
    when,
)

from fleetlens.functions import json_values
from fleetlens.functions.addresses import PLAIN_MAC_PATTERN
from fleetlens.functions.arrays import sorted_set
from fleetlens.functions.fleet import (
    NODE_STATUSES,
    is_accepted,
    is_offline,
    is_not_pending_deletion,
    nics,
)
from fleetlens.functions.scalars import is_true, or_default
from fleetlens.operators.catalog import upgrade_paths
from fleetlens.operators.folds import Fold, apply_writes
from fleetlens.operators.graphs import traverse_linked_lists
from fleetlens.operators.lookups import filter_accepted_requests, select_with_key
from fleetlens.operators.ordering import with_running_aggregates, running_last
from fleetlens.operators.rows import (
    get_first_per_key,
    get_latest_per_key,
    prepare_skew_join,
    union_all,
    validate,
    where_in,
    where_not_in,
    with_computed,
)

# URL patterns, by change type, for changes that only take effect on the next deployment.
CLUSTER_CHANGE_URLS = {
    "attributes": r"/api/clusters/\d+/attributes(/defaults)?",
    "networks": r"/api/clusters/\d+/network_configuration/(neutron|nova_network)",
}
NODE_CHANGE_URLS = {
    "disks": r"/api/nodes/\d+/disks",
    "interfaces": r"/api/nodes/\d+/interfaces",
}
# The fields of a node that a bulk update may set.
EDITABLE_FIELDS = {
    "name": "string",
    "kernel_params": "string",
    "pending_deletion": "boolean",
}

_UPDATE_ITEM_SCHEMA = f"""struct<id: bigint, mac: string, meta: struct<interfaces: array<struct<mac: string>>>,
    {', '.join(f'{name}: variant' for name in EDITABLE_FIELDS)}>"""


def explode_request_items(
    requests: DataFrame, method: str, url: str, item_schema: str
) -> DataFrame:
    """Explode the JSON array bodies of accepted requests into one row per ``item``, with sort key ``at``.

    A request whose body is not an array produces one row with a null item.
    """
    parsed = with_computed(
        filter_accepted_requests(requests, method, url),
        list=json_values.decode("body", f"array<{item_schema}>"),
    )
    exploded = parsed.select("*", posexplode_outer("list").alias("position", "item"))
    return (
        exploded.where("list IS NULL OR item IS NOT NULL")
        .withColumn("at", struct("ts", "seq", "position"))
        .drop("body", "list", "ts", "seq", "position")
    )


def compute_membership_diff(
    requests: DataFrame, clusters: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the nodes to ``add``, ``keep`` and ``remove`` to match each cluster's latest requested membership."""
    requested_ids = json_values.decode("body", "struct<nodes: array<bigint>>")["nodes"]
    updates = filter_accepted_requests(requests, "PUT", "/api/clusters/ID")
    member_lists = with_computed(updates, wanted=requested_ids).where(
        "wanted IS NOT NULL"
    )
    latest = get_latest_per_key(
        member_lists.selectExpr("url_id AS cluster_id", "ts", "seq", "wanted"),
        ["cluster_id"],
        ["ts", "seq"],
    )
    latest = latest.join(
        select_with_key(clusters, "cluster_id"), "cluster_id", "left_semi"
    )
    desired = latest.select(
        "cluster_id",
        explode(sorted_set("wanted")).alias("node_id"),
        lit(True).alias("desired"),
    )
    members = where_in(nodes, "cluster_id", latest.select("cluster_id"))
    current = select_with_key(
        members, "node_id", "cluster_id", lit(True).alias("current")
    )
    violation = (
        when(is_offline(), "offline")
        .when(isnotnull("cluster_id"), "other_cluster")
        .alias("obstacle")
    )
    return (
        desired.join(current, ["cluster_id", "node_id"], "full")
        .join(
            select_with_key(nodes, "node_id", violation, lit(True).alias("known")),
            "node_id",
            "left",
        )
        .selectExpr(
            "cluster_id",
            "node_id",
            "CASE WHEN desired AND current THEN 'keep' WHEN desired THEN 'add' ELSE 'remove' END AS action",
            "CASE WHEN current THEN NULL WHEN known THEN obstacle ELSE 'unknown_node' END AS violation",
        )
    )


def validate_cluster_updates(
    requests: DataFrame, clusters: DataFrame, releases: DataFrame
) -> DataFrame:
    """Validate accepted cluster updates against the stored tables, returning ``(seq, cluster_id, reasons, valid)``."""
    body = json_values.decode(
        "body", "struct<name: string, net_provider: string, pending_release_id: bigint>"
    )
    paths = upgrade_paths(releases).toDF("from_release", "to_release")
    updates = (
        with_computed(
            filter_accepted_requests(requests, "PUT", "/api/clusters/ID"), asked=body
        )
        .join(
            select_with_key(clusters, "url_id", "net_provider", "release_id"),
            "url_id",
            "left",
        )
        .join(
            select_with_key(clusters, "name_owner", "name"),
            expr("asked.name = name"),
            "left",
        )
        .join(
            paths,
            expr("release_id = from_release AND asked.pending_release_id = to_release"),
            "left",
        )
    )
    failure_conditions = {
        "unreadable_body": isnull("asked"),
        "unknown_cluster": isnull("release_id"),
        "name_taken": expr(
            "name_owner IS NOT NULL AND name_owner IS DISTINCT FROM url_id"
        ),
        "provider_changed": expr("asked.net_provider != net_provider"),
        "upgrade_not_allowed": expr(
            "asked.pending_release_id IS NOT NULL AND to_release IS NULL"
        ),
    }
    return validate(updates, failure_conditions).selectExpr(
        "seq", "url_id AS cluster_id", "reasons", "valid"
    )


def _parse_unassignment_items(requests: DataFrame) -> DataFrame:
    return explode_request_items(
        requests, "POST", "/api/clusters/ID/unassignment", "struct<id: bigint>"
    )


def pending_changes(
    requests: DataFrame, tasks: DataFrame, nodes: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the requested changes not yet cleared by a later deployment or node unassignment."""

    def extract_change_requests(url_patterns: dict[str, str], id_col: str) -> DataFrame:
        kind = coalesce(
            *(
                when(col("url").rlike(rf"\A{url}\z"), name)
                for name, url in url_patterns.items()
            )
        )
        entity_id = regexp_extract("url", r"\d+", 0).try_cast("bigint").alias(id_col)
        updates = requests.where(col("method").isin("PUT", "PATCH") & is_accepted())
        return (
            updates.select("seq", "ts", kind.alias("kind"), entity_id)
            .where("kind IS NOT NULL")
            .distinct()
        )

    node_changes = extract_change_requests(NODE_CHANGE_URLS, "node_id").join(
        select_with_key(nodes, "node_id", "cluster_id"), "node_id"
    )
    latest_deployments = (
        tasks.where("name = 'deploy' AND status = 'ready'")
        .groupBy("cluster_id")
        .agg(F.max("ts").alias("deployed_at"))
    )
    latest_unassignments = (
        _parse_unassignment_items(requests)
        .groupBy(col("url_id").alias("cluster_id"), col("item.id").alias("node_id"))
        .agg(F.max("at.ts").alias("left_at"))
    )
    node_changes = node_changes.join(
        prepare_skew_join(latest_unassignments, "cluster_id", "node_id"),
        ["cluster_id", "node_id"],
        "left",
    )
    known_clusters = select_with_key(clusters, "cluster_id").join(
        latest_deployments, "cluster_id", "left"
    )
    return (
        union_all(
            [extract_change_requests(CLUSTER_CHANGE_URLS, "cluster_id"), node_changes]
        )
        .join(prepare_skew_join(known_clusters, "cluster_id"), "cluster_id")
        .where("ts = greatest(ts, deployed_at, left_at)")
        .groupBy("cluster_id", "kind", "node_id")
        .agg(count("*").alias("requests"), F.min("ts").alias("since"))
    )


def parse_assignment_items(
    requests: DataFrame, nodes: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Parse the request items that assign a node to cluster ``target`` (``assigns`` is true) or unassign it.

    ``fault`` holds the rejection reason for items that are invalid regardless of earlier requests.
    """
    assignments = explode_request_items(
        requests,
        "POST",
        "/api/clusters/ID/assignment",
        "struct<id: bigint, roles: array<string>>",
    )
    all_items = union_all(
        [
            assignments.withColumn("assigns", lit(True)),
            _parse_unassignment_items(requests).withColumn("assigns", lit(False)),
        ]
    )
    node_flags = select_with_key(
        nodes,
        "node_id",
        (col("status") == "discover").alias("unused"),
        is_not_pending_deletion().alias("staying"),
    )
    rejection_reason = expr("""
        CASE WHEN item IS NULL THEN 'unreadable_body'
             WHEN staying IS NULL THEN 'unknown_node'
             WHEN assigns AND known_cluster IS NULL THEN 'unknown_cluster'
             WHEN NOT assigns AND NOT staying THEN 'already_leaving' END""")
    return (
        all_items.withColumn("node_id", col("item.id"))
        .join(node_flags, "node_id", "left")
        .join(
            select_with_key(clusters, "url_id", lit(True).alias("known_cluster")),
            "url_id",
            "left",
        )
        .select(
            "node_id",
            "at",
            col("url_id").alias("target"),
            "assigns",
            "item.roles",
            "unused",
            rejection_reason.alias("fault"),
        )
    )


def validate_assignments(item_rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Set ``fault`` on items that are invalid for their node's state at the time; items without a fault apply.

    Each item is a state transition: it requires its node to be in one state (unassigned, or in a given cluster)
    and moves it to another. The next item to apply is the first later one that requires the new state. Traversing
    these links from a node's stored state replays its history without collecting it into a single task.
    """

    def membership_state(cluster_id: Column) -> Column:
        return or_default(cluster_id.cast("string"), "free").alias("state")

    candidates = item_rows.where("fault IS NULL")
    is_assignment = col("assigns")
    target = col("target")
    required_states = candidates.select(
        "node_id",
        "at",
        membership_state(when(~is_assignment, target)),
        lit(True).alias("is_need"),
    )
    # Unassigning a node that is in use only marks it for deletion, after which no further items apply.
    resulting_states = candidates.select(
        "node_id",
        "at",
        when(
            is_assignment | col("unused"), membership_state(when(is_assignment, target))
        ).alias("state"),
    )
    initial_states = select_with_key(
        nodes, "node_id", membership_state(col("cluster_id"))
    ).join(candidates.select("node_id").distinct(), "node_id")
    with_next_item = with_running_aggregates(
        union_all([required_states, resulting_states, initial_states]),
        ["node_id", "state"],
        [col("at").desc_nulls_last()],
        next=running_last(when(col("is_need"), col("at"))),
    )
    links = with_next_item.where("is_need IS NULL").selectExpr(
        "node_id AS chain", "at AS item", "next", "at IS NULL AS visited"
    )
    applied = traverse_linked_lists(links).selectExpr(
        "chain AS node_id", "item AS at", "true AS applies"
    )
    rejection_reason = expr(
        "CASE WHEN applies THEN NULL WHEN assigns THEN 'already_assigned' ELSE 'not_a_member' END"
    )
    validated_items = item_rows.join(applied, ["node_id", "at"], "left").withColumn(
        "fault", coalesce("fault", rejection_reason)
    )
    return validated_items.select(item_rows.columns)


def apply_assignments(nodes: DataFrame, validated_items: DataFrame) -> DataFrame:
    """Apply validated assignment items to the nodes, adding ``applied`` and ``refused`` counts."""
    summary = validated_items.groupBy(col("node_id").alias("id")).agg(
        expr("count_if(fault IS NULL) AS applied"),
        expr("count(fault) AS refused"),
        expr(
            "max(if(fault IS NULL AND assigns, struct(at, target, roles), NULL)) AS assignment"
        ),
        expr("max(if(fault IS NULL AND NOT assigns, at, NULL)) AS taken_out_at"),
    )
    was_assigned = isnotnull("assignment")
    was_unassigned = isnotnull("taken_out_at")
    was_released = was_unassigned & (col("status") == "discover")
    remains_unassigned = was_released & ~is_true(expr("assignment.at > taken_out_at"))
    updates = {
        "cluster_id": when(
            ~remains_unassigned, coalesce("assignment.target", "cluster_id")
        ),
        "group_id": when(~was_released, col("group_id")),
        "roles": sorted_set(when(~was_released, col("roles"))),
        "pending_roles": sorted_set(
            when(
                ~remains_unassigned,
                when(was_assigned, col("assignment.roles")).otherwise(
                    col("pending_roles")
                ),
            )
        ),
        "primary_roles": when(was_released, array()).otherwise(col("primary_roles")),
        "pending_addition": is_true("pending_addition") | was_assigned,
        "pending_deletion": is_true("pending_deletion")
        | (was_unassigned & ~was_released),
    }
    updated_nodes = (
        nodes.join(summary, "id", "left")
        .withColumns(updates)
        .fillna(0, ["applied", "refused"])
    )
    return updated_nodes.select(*nodes.columns, "applied", "refused")


def parse_update_items(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Parse bulk update items into their target ``node_id`` and a ``<field>_write`` struct for each field they set.

    Items are matched to nodes by MAC, or by id if no MAC is given, falling back to the MAC of any of their NICs.
    """
    item_rows = explode_request_items(
        requests, "PUT", "/api/nodes", _UPDATE_ITEM_SCHEMA
    )
    with_node_ids = (
        item_rows.join(
            nodes.selectExpr("mac", "id AS by_mac"),
            expr("lower(item.mac) = mac"),
            "left",
        )
        .join(
            nodes.selectExpr("id AS by_id"),
            expr("item.id = by_id AND item.mac IS NULL"),
            "left",
        )
        .withColumn("named_id", coalesce("by_mac", "by_id"))
    )
    nic_owners = (
        nodes.select("id", explode(nics()["mac"]).alias("nic"))
        .groupBy("nic")
        .agg(F.min("id").alias("by_nic"))
    )

    def build_field_write(field: str) -> Column:
        value = json_values.scalar(f"item.{field}", EDITABLE_FIELDS[field]).alias(
            "value"
        )
        return when(isnotnull(f"item.{field}"), struct("at", value)).alias(
            f"{field}_write"
        )

    updates = with_node_ids.select(
        "at",
        isnotnull("item").alias("readable"),
        "named_id",
        *map(build_field_write, EDITABLE_FIELDS),
        when(isnull("named_id"), col("item.meta.interfaces.mac")).alias("nic"),
    )
    return (
        updates.withColumn("nic", explode_outer("nic"))
        .withColumn("nic", lower("nic"))
        .join(prepare_skew_join(nic_owners, "nic"), "nic", "left")
        .groupBy(*(name for name in updates.columns if name != "nic"))
        .agg(coalesce("named_id", F.min("by_nic")).alias("node_id"))
        .drop("named_id")
    )


def parse_insert_items(requests: DataFrame) -> DataFrame:
    """Parse the bodies of node creation requests."""
    body = json_values.decode(
        "body", "struct<mac: string, name: string, status: string>"
    )
    return with_computed(
        filter_accepted_requests(requests, "POST", "/api/nodes"), item=body
    ).select(
        "ts",
        "seq",
        isnotnull("item").alias("readable"),
        when(col("item.mac").rlike(PLAIN_MAC_PATTERN), lower("item.mac")).alias("mac"),
        "item.name",
        when(col("item.status").isin(*NODE_STATUSES), col("item.status")).alias(
            "status"
        ),
    )


def build_new_nodes(inserts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build a node row, without an id, from the earliest insert for each MAC that is not in the node table."""
    new_inserts = where_not_in(
        inserts.where("mac IS NOT NULL"), "mac", nodes.select("mac")
    )
    return get_first_per_key(new_inserts, ["mac"], ["ts", "seq"]).selectExpr(
        "mac", "name", "status", "ts AS last_seen"
    )


def apply_node_changes(
    nodes: DataFrame, updates: DataFrame, requests: DataFrame
) -> DataFrame:
    """Apply deletes and updates to the stored nodes, setting ``change`` to ``updated`` or ``kept``."""
    latest_writes = Fold(
        ["node_id"], {f"{field}_write": F.max for field in EDITABLE_FIELDS}
    )(updates)
    deleted_ids = (
        filter_accepted_requests(requests, "DELETE", "/api/nodes/ID")
        .select("url_id")
        .distinct()
    )
    remaining = where_not_in(nodes, "id", deleted_ids).withColumn("change", lit("kept"))
    return apply_writes(
        remaining,
        latest_writes,
        "node_id",
        change=expr("if(node_id IS NULL, change, 'updated')"),
    )


def get_rejected_changes(updates: DataFrame, inserts: DataFrame) -> DataFrame:
    """Return ``(seq, position, reason)`` for the request bodies and items that could not be merged."""
    unmatched_updates = updates.where("node_id IS NULL").selectExpr(
        "at.seq",
        "at.position",
        "if(readable, 'no_target', 'unreadable_body') AS reason",
    )
    invalid_inserts = inserts.where("mac IS NULL").selectExpr(
        "seq", "if(readable, 'bad_mac', 'unreadable_body') AS reason"
    )
    return union_all([unmatched_updates, invalid_inserts])
