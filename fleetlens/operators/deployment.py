"""Deployment planning: affected nodes, readiness checks, provisioning manifests and task creation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    exists,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    nullif,
    regexp_extract,
    size,
    struct,
    to_json,
    transform,
    when,
)

from fleetlens.functions import documents, json_values
from fleetlens.functions.addresses import span_size
from fleetlens.functions.arrays import (
    items,
    true_condition_names,
    or_empty,
    sort_by_fields,
    sorted_set,
    total,
)
from fleetlens.functions.conditions import setting_equals
from fleetlens.functions.fleet import (
    CONTROLLER,
    failed_with,
    held_roles,
    holds_role,
    is_ha,
    is_offline,
    is_not_pending_deletion,
    nics,
    pool,
)
from fleetlens.functions.scalars import is_true, lookup, null_if_empty, or_default
from fleetlens.operators.disks import audit_disks
from fleetlens.operators.inventory import build_action_flags
from fleetlens.operators.lookups import cluster_nodes, select_with_key
from fleetlens.operators.roles import get_cluster_roles
from fleetlens.operators.rows import (
    prepare_skew_join,
    union_all,
    update_rows,
    where_in,
    with_computed,
    assign_new_ids,
)

# Cloud clusters require controllers, public addresses and pre-deployment checks.
CLOUD_CLUSTER_TYPE = 1
# Weight of each subtask in the overall deployment progress.
SUBTASK_WEIGHTS = {"node_deletion": 0.4, "provision": 0.4, "deployment": 1.0}
DOMAIN = "fleet.test"


def _stale_roles(
    nodes: DataFrame, clusters: DataFrame, releases: DataFrame
) -> DataFrame:
    """Return the ``stale_roles`` each cluster must redeploy because of pending roles on ``changed`` nodes."""
    new_roles = (
        nodes.where("changed")
        .select("cluster_id", explode("pending_roles").alias("role"))
        .distinct()
    )
    existing_roles = nodes.select(
        "cluster_id", explode("roles").alias("role"), lit(True).alias("present")
    ).distinct()
    affected_roles = concat(
        or_empty("update_required"),
        or_empty(when(isnull("present"), col("update_once"))),
    )
    return (
        new_roles.join(get_cluster_roles(clusters, releases), ["cluster_id", "role"])
        .join(existing_roles, ["cluster_id", "role"], "left")
        .select("cluster_id", explode(affected_roles).alias("role"))
        .groupBy("cluster_id")
        .agg(collect_set("role").alias("stale_roles"))
    )


def deployment_plan(
    nodes: DataFrame, clusters: DataFrame, releases: DataFrame
) -> DataFrame:
    """Return the cluster nodes to delete, provision or deploy when pending changes are applied.

    ``deploy_reason`` is ``changed`` if the node itself changed, ``dependent`` if it depends on a role pending on
    another node, or ``ha_controller`` because the controllers of an HA cluster must be deployed together.
    """
    flags = build_action_flags()
    nodes = nodes.withColumn(
        "changed", is_true("pending_addition") | flags["needs_redeploy"]
    )
    stale_roles = _stale_roles(nodes, clusters, releases)
    has_stale_role = is_true(arrays_overlap("roles", "stale_roles"))
    controller_changes = (
        nodes.where(holds_role(CONTROLLER))
        .join(prepare_skew_join(stale_roles, "cluster_id"), "cluster_id", "left")
        .where(col("changed") | has_stale_role)
        .selectExpr("cluster_id", "true AS controller_touched")
        .distinct()
    )
    cluster_context = (
        select_with_key(clusters, "cluster_id", "mode")
        .join(stale_roles, "cluster_id", "left")
        .join(controller_changes, "cluster_id", "left")
    )
    needs_ha_redeploy = (
        is_ha()
        & col("controller_touched")
        & is_not_pending_deletion()
        & holds_role(CONTROLLER)
    )
    reason = (
        when(col("changed"), "changed")
        .when(has_stale_role, "dependent")
        .when(needs_ha_redeploy, "ha_controller")
    )
    planned_nodes = with_computed(
        nodes.join(prepare_skew_join(cluster_context, "cluster_id"), "cluster_id"),
        to_delete=flags["needs_delete"],
        to_provision=flags["needs_provision"],
        deploy_reason=reason,
    ).where("to_delete OR to_provision OR deploy_reason IS NOT NULL")
    roles_after = when(isnull("deploy_reason"), sorted_set("roles")).otherwise(
        held_roles()
    )
    return select_with_key(
        planned_nodes,
        "node_id",
        "cluster_id",
        "to_delete",
        "to_provision",
        "deploy_reason",
        roles_after.alias("roles_after"),
    )


def promote_roles(nodes: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply pending roles and clear ``pending_addition`` on the nodes about to be deployed."""
    updates = {
        "roles": col("change.roles_after"),
        "pending_roles": array(),
        "pending_addition": lit(False),
    }
    return update_rows(
        nodes, plan.where("deploy_reason IS NOT NULL"), "node_id", updates
    )


def nodes_to_upgrade(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the nodes in the given clusters that are eligible for a release upgrade.

    If one controller in an HA cluster is eligible, all of its controllers not pending deletion are included.
    """
    members = cluster_nodes(nodes, clusters, "mode").withColumn(
        "fit", build_action_flags()["can_upgrade"]
    )
    ha_cluster_ids = (
        members.where(is_ha() & col("fit") & holds_role(CONTROLLER))
        .select("cluster_id")
        .distinct()
    )
    other_controllers = members.where(
        ~col("fit") & is_not_pending_deletion() & holds_role(CONTROLLER)
    )
    return (
        members.where("fit")
        .union(where_in(other_controllers, "cluster_id", ha_cluster_ids))
        .select(nodes.columns)
    )


def _is_cloud() -> Column:
    return col("cluster_type") == CLOUD_CLUSTER_TYPE


def _required_replicas() -> Column:
    """Return the storage node count required by a cluster's parsed ``settings``, or null if it does not use Ceph."""
    storage_settings = map_entries(
        json_values.members(json_values.at("settings", "storage"))
    )
    uses_ceph = exists(
        storage_settings,
        lambda entry: entry["key"].contains("_ceph")
        & setting_equals("value", "true", entry["value"]),
    )
    pool_size = to_json(json_values.at("settings", "storage.osd_pool_size.value"))
    return when(
        uses_ceph, regexp_extract(pool_size, r'\A"?(\d+)"?\z', 1).try_cast("double")
    )


def _node_count_blockers(clusters: DataFrame, node_counts: DataFrame) -> DataFrame:
    """Return blockers for clusters that have too few nodes with a required role."""
    count_cols = ["osds", "controllers", "settled_controllers"]
    cluster_counts = node_counts.groupBy("cluster_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    was_deployed = col("status").isin("operational", "error", "update_error")
    blocker_conditions = {
        "too_few_osds": col("osds") < col("replicas"),
        "no_controller": _is_cloud() & (col("controllers") == 0),
        "no_deployed_controller": _is_cloud()
        & was_deployed
        & (col("settled_controllers") == 0),
    }
    parsed = with_computed(clusters, settings=json_values.parse("editable_attrs"))
    return (
        select_with_key(
            parsed,
            "cluster_id",
            "cluster_type",
            "status",
            _required_replicas().alias("replicas"),
        )
        .join(cluster_counts, "cluster_id", "left")
        .fillna(0, count_cols)
        .select(
            "cluster_id",
            explode(true_condition_names(blocker_conditions)).alias("blocker"),
        )
    )


def _undersized_public_pools(
    clusters: DataFrame, networks: DataFrame, node_counts: DataFrame
) -> DataFrame:
    """Return blockers for public networks whose address pool is too small.

    A node group needs one address per node, plus one more if it has controllers in an HA cluster.
    """
    pool_size = total(transform(pool(), span_size)).alias("pool_size")
    return (
        select_with_key(
            networks.where("name = 'public'"),
            "network_id",
            "cluster_id",
            "group_id",
            pool_size,
        )
        .join(
            select_with_key(clusters.where(_is_cloud()), "cluster_id", "mode"),
            "cluster_id",
        )
        .join(node_counts, ["cluster_id", "group_id"])
        .where(
            col("pool_size")
            < col("nodes") + (is_ha() & (col("controllers") > 0)).cast("int")
        )
        .selectExpr("cluster_id", "'public_pool' AS blocker", "network_id")
    )


def deployment_blockers(
    clusters: DataFrame, nodes: DataFrame, networks: DataFrame, releases: DataFrame
) -> DataFrame:
    """Return ``(cluster_id, blocker)`` per failed readiness check, with any related ``node_id`` or ``network_id``."""
    offline_nodes = cluster_nodes(nodes, clusters).where(
        is_not_pending_deletion() & is_offline() & (col("status") != "ready")
    )
    unprovisioned = nodes.where(
        col("status").isin("discover", "provisioning", "removing")
        | failed_with("provision")
    )
    disk_violations = audit_disks(unprovisioned, clusters, releases)
    node_counts = nodes.groupBy("cluster_id", "group_id").agg(
        count("*").alias("nodes"),
        count_if(holds_role("ceph-osd")).alias("osds"),
        count_if(holds_role(CONTROLLER)).alias("controllers"),
        count_if(
            holds_role(CONTROLLER)
            & is_not_pending_deletion()
            & ~is_true("pending_addition")
        ).alias("settled_controllers"),
    )
    return union_all(
        [
            _node_count_blockers(clusters, node_counts),
            offline_nodes.selectExpr(
                "cluster_id", "'offline_nodes' AS blocker", "id AS node_id"
            ),
            disk_violations.selectExpr(
                "cluster_id", "'disk_space' AS blocker", "node_id"
            ).distinct(),
            _undersized_public_pools(clusters, networks, node_counts),
        ]
    )


def readiness(clusters: DataFrame, blockers: DataFrame) -> DataFrame:
    """Return each cluster's ``ready`` flag and its distinct ``blockers``."""
    blocker_types = blockers.groupBy("cluster_id").agg(
        collect_set("blocker").alias("kinds")
    )
    joined = select_with_key(clusters, "cluster_id").join(
        blocker_types, "cluster_id", "left"
    )
    return joined.select(
        "cluster_id",
        isnull("kinds").alias("ready"),
        sorted_set("kinds").alias("blockers"),
    )


def is_overridden() -> Column:
    """Check whether an administrator has overridden the node's manifest."""
    return is_true(size(json_values.parse("replaced_info", "map<string, variant>")) > 0)


def provisioning_manifests(
    nodes: DataFrame, clusters: DataFrame, domain: str = DOMAIN
) -> DataFrame:
    """Build each node's provisioning manifest as canonical JSON. Generated settings hold secrets and are not read."""
    settings = json_values.parse("editable_attrs")
    cluster_params = json_values.scalar(
        json_values.at(settings, "kernel_params.kernel.value"), "string"
    )
    nodes = with_computed(
        nodes.join(
            select_with_key(
                clusters, "cluster_id", cluster_params.alias("cluster_params")
            ),
            "cluster_id",
            "left",
        ),
        ports=sort_by_fields(
            F.filter(nics(), lambda nic: nic["mac"].isNotNull()), "name", "id"
        ),
        overridden=is_overridden(),
    )
    unique_ports = F.filter(
        "ports", lambda port, i: array_position("ports.name", port["name"]) == i + 1
    )
    macs_by_name = map_from_entries(
        transform(unique_ports, lambda port: struct(port["name"], port["mac"]))
    )
    disk_layout = transform(
        items("volumes"),
        lambda part: struct(part["disk"], part["size_mib"], part["volume"]),
    )
    udev_rules = transform(
        "ports", lambda port: concat_ws("_", port["mac"], port["name"])
    )
    # Keys are listed in sorted order, which to_json preserves.
    generated = struct(
        coalesce("fqdn", concat("name", lit(f".{domain}"))).alias("hostname"),
        macs_by_name.alias("interfaces"),
        coalesce(null_if_empty("kernel_params"), "cluster_params").alias(
            "kernel_params"
        ),
        col("power_ip").alias("power_address"),
        disk_layout.alias("spaces"),
        array_join(udev_rules, ",").alias("udevrules"),
        col("id").cast("string").alias("uid"),
    )
    override = documents.canonical(when(col("overridden"), col("replaced_info")))
    manifest = coalesce(override, to_json(generated, {"ignoreNullFields": "false"}))
    return select_with_key(
        nodes, "node_id", "cluster_id", "overridden", manifest.alias("manifest")
    )


def blocking_findings(blockers: DataFrame, violations: DataFrame) -> DataFrame:
    """Union failed readiness checks with network violations, excluding warnings."""
    readiness_failures = blockers.withColumnRenamed("blocker", "rule").withColumn(
        "category", lit("readiness")
    )
    return union_all([readiness_failures, violations.where("category != 'warnings'")])


def changed_clusters(clusters: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the clusters in the deployment plan, with ``checked`` marking those that need validation first.

    Only cloud clusters without manifest overrides are validated.
    """
    flags = build_action_flags()
    has_changes = (
        is_true("pending_addition")
        | flags["needs_redeploy"]
        | flags["needs_delete"]
        | flags["needs_provision"]
    )
    agg_exprs = [
        bool_or(has_changes).alias("has_work"),
        bool_or(is_overridden()).alias("has_overrides"),
    ]
    changed = clusters.join(
        nodes.groupBy(col("cluster_id").alias("id")).agg(*agg_exprs).where("has_work"),
        "id",
    )
    return changed.select(
        *clusters.columns, is_true(_is_cloud() & ~col("has_overrides")).alias("checked")
    )


def create_tasks(
    df: DataFrame, existing_tasks: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Create a running task for each row, with an ID not used in ``existing_tasks``."""
    initial_state = {
        "status": lit("running"),
        "progress": lit(0),
        "ts": current_timestamp(),
    }
    return assign_new_ids(df, existing_tasks, order_by).withColumns(initial_state)


def deployment_tasks(
    plan: DataFrame, existing_tasks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Create a ``deploy`` task for each cluster in the plan, with one subtask per action type.

    Return the tasks and a ``(task_id, node_id)`` mapping for the subtasks. The mapping is a separate table
    because a large cluster's node list would not fit in a single row.
    """
    subtask_conditions = {
        "node_deletion": col("to_delete"),
        "provision": col("to_provision"),
        "deployment": isnotnull("deploy_reason"),
    }
    node_actions = plan.select(
        "cluster_id",
        "node_id",
        explode(array_append(true_condition_names(subtask_conditions), "deploy")).alias(
            "name"
        ),
    )
    new_tasks = create_tasks(
        node_actions.drop("node_id").distinct(), existing_tasks, ["cluster_id", "name"]
    )
    root_tasks = new_tasks.where("name = 'deploy'").selectExpr(
        "cluster_id", "id AS root_id"
    )
    hierarchy_cols = {
        "parent_id": nullif("root_id", "id"),
        "weight": or_default(lookup(SUBTASK_WEIGHTS, "name"), 1.0),
    }
    task_nodes = node_actions.where("name != 'deploy'").join(
        new_tasks, ["cluster_id", "name"]
    )
    tasks = (
        new_tasks.join(root_tasks, "cluster_id")
        .withColumns(hierarchy_cols)
        .drop("root_id")
    )
    return tasks, select_with_key(task_nodes, "task_id", "node_id")


def change_summary(
    clusters: DataFrame,
    planned_clusters: DataFrame,
    plan: DataFrame,
    allocations: DataFrame,
    primaries: DataFrame,
    waves: DataFrame,
) -> DataFrame:
    """Return each cluster's ``outcome`` and rollout counts. Counts are 0 for clusters not in ``planned_clusters``."""
    metric_flags = union_all(
        [
            plan.selectExpr(
                "cluster_id",
                "to_delete",
                "to_provision",
                "deploy_reason IS NOT NULL AS to_deploy",
            ),
            allocations.selectExpr("cluster_id", "outcome = 'new' AS new_addresses"),
            primaries.selectExpr("cluster_id", "true AS primaries"),
            waves.select("cluster_id", "wave")
            .distinct()
            .selectExpr("cluster_id", "true AS waves"),
        ]
    )
    cluster_markers = [
        planned_clusters.selectExpr("cluster_id", "true AS planned"),
        clusters.selectExpr("id AS cluster_id", "id"),
    ]
    outcome_expr = "if(bool_or(planned), 'planned', if(count(to_deploy) > 0, 'blocked', 'no_changes')) AS outcome"
    count_exprs = (
        f"if(bool_or(planned), count_if({name}), 0) AS {name}"
        for name in metric_flags.columns[1:]
    )
    summary = (
        union_all([metric_flags, *cluster_markers])
        .groupBy("cluster_id")
        .agg(*map(expr, ["max(id) AS id", outcome_expr, *count_exprs]))
    )
    return summary.where("id IS NOT NULL").drop("id")
