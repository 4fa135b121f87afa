"""Build orders to provision or deploy selected nodes, and to install machines outside any cluster."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    max_by,
    size,
    struct,
    when,
)

from fleetlens.functions import json_values
from fleetlens.functions.arrays import items, or_empty, collect_sorted, sorted_set
from fleetlens.functions.fleet import (
    CONTROLLER,
    held_roles,
    holds_role,
    is_ha,
    is_not_pending_deletion,
)
from fleetlens.functions.scalars import lookup
from fleetlens.operators.disks import plan_disks
from fleetlens.operators.lookups import select_with_key
from fleetlens.operators.rows import union_all, update_rows
from fleetlens.operators.settings import expand_release_settings
from fleetlens.operators.wiring import find_admin_interfaces
from fleetlens.sources.staging import stage

# The node status set when each type of request starts.
STARTED_STATUSES = {"provision": "provisioning", "deployment": "deploying"}
INSTALL_KERNEL_PARAMS = "console=ttyS0,9600 console=tty0 biosdevname=0 crashkernel=none rootdelay=90 nomodeset"
# Paths to the release settings that define the installation source.
INSTALL_SETTINGS = {"profile": ["boot", "profile"], "mirror_url": ["mirror", "url"]}


def explode_requested_nodes(tasks: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one row per node id in each running provision or deployment task of a known cluster."""
    running_tasks = tasks.where(
        col("name").isin(*STARTED_STATUSES) & (col("status") == "running")
    )
    node_id = explode(sorted_set("node_ids")).alias("node_id")
    requests = select_with_key(
        running_tasks,
        "task_id",
        "cluster_id",
        col("name").alias("action"),
        "ts",
        node_id,
    )
    return requests.join(select_with_key(clusters, "cluster_id", "mode"), "cluster_id")


def resolve_node_selections(selections: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each request's nodes with their state once started and the reason they are included.

    A request with ``unknown`` node ids is rejected and yields rows only for those ids. Otherwise its nodes are
    ``selected``. Deploying a controller in an HA cluster also includes the other controllers as ``ha_controller``.
    """
    request_columns = ["task_id", "cluster_id", "action", "ts", "mode"]
    state_columns = ("status", "roles", "pending_roles")
    requested_nodes = stage(
        selections.join(
            select_with_key(nodes, "node_id", lit(True).alias("known"), *state_columns),
            "node_id",
            "left",
        )
    )
    unknown_nodes = requested_nodes.where("known IS NULL").select(
        *request_columns, "node_id", lit("unknown").alias("reason")
    )
    selected_nodes = requested_nodes.join(
        stage(unknown_nodes.select("task_id").distinct()), "task_id", "left_anti"
    )
    is_deployment = col("action") == "deployment"
    controllers = select_with_key(
        nodes.where(is_not_pending_deletion() & holds_role(CONTROLLER)),
        "node_id",
        "cluster_id",
        *state_columns,
    )
    additional_controllers = (
        selected_nodes.where(is_deployment & is_ha() & holds_role(CONTROLLER))
        .select(request_columns)
        .distinct()
        .join(controllers, "cluster_id")
        .join(requested_nodes, ["task_id", "node_id"], "left_anti")
    )
    nodes_by_reason = {
        "selected": selected_nodes,
        "ha_controller": additional_controllers,
    }
    started_nodes = union_all(
        df.withColumn("reason", lit(reason)) for reason, df in nodes_by_reason.items()
    ).select(
        *unknown_nodes.columns,
        lookup(STARTED_STATUSES, "action").alias("status"),
        lit(0).alias("progress"),
        lit(False).alias("pending_addition"),
        when(is_deployment, held_roles()).otherwise(sorted_set("roles")).alias("roles"),
        sorted_set(when(~is_deployment, col("pending_roles"))).alias("pending_roles"),
        # A node that is already deploying is sent as provisioned; otherwise it would be skipped.
        expr(
            "if(action = 'deployment' AND status = 'deploying', 'provisioned', status) AS sent_status"
        ),
    )
    return union_all([started_nodes, unknown_nodes]).drop("mode")


def mark_nodes_started(nodes: DataFrame, orders: DataFrame) -> DataFrame:
    """Apply orders to nodes. The latest order sets the status, and any deployment promotes the pending roles."""
    node_updates = orders.groupBy("node_id").agg(
        max_by("status", struct("ts", "task_id")).alias("status"),
        expr("bool_or(action = 'deployment') AS deployed"),
    )
    assignments = {
        "status": col("change.status"),
        "progress": lit(0),
        "pending_addition": lit(False),
        "roles": when(col("change.deployed"), held_roles()).otherwise(col("roles")),
        "pending_roles": when(col("change.deployed"), array()).otherwise(
            col("pending_roles")
        ),
    }
    return update_rows(nodes, node_updates, "node_id", assignments)


def extract_install_profiles(releases: DataFrame, site: Mapping[str, str]) -> DataFrame:
    """Extract each release's ``INSTALL_SETTINGS``. Missing and non-string values become null."""

    def get_string_setting(path: list[str]) -> Column:
        string_value = json_values.scalar(json_values.parse("value_json"), "string")
        return F.max(when(col("path") == lit(path), string_value))

    setting_columns = (
        get_string_setting(path).alias(name) for name, path in INSTALL_SETTINGS.items()
    )
    settings = (
        expand_release_settings(releases, site)
        .groupBy("release_id")
        .agg(*setting_columns)
    )
    return select_with_key(releases, "release_id").join(settings, "release_id", "left")


def install_orders(
    machines: DataFrame,
    profiles: DataFrame,
    clusters: DataFrame,
    releases: DataFrame,
    networks: DataFrame,
    domain: str,
) -> DataFrame:
    """Build an install order for each of ``machines`` (nodes with a ``release_id``) whose release has a profile.

    A machine without a stored disk layout gets the default one. Stored host names and kernel parameters are ignored
    because they belong to a previous installation.
    """
    volume_entry = struct(
        "disk_no", "volume", struct("disk", "volume", "size_mib").alias("space")
    )
    has_layout = size(items("volumes")) > 0
    disk_plans = plan_disks(
        machines.where(~has_layout).drop("release_id"), clusters, releases
    )
    return (
        select_with_key(
            machines, "node_id", "release_id", "name", "power_ip", "volumes"
        )
        .join(profiles, "release_id")
        .join(find_admin_interfaces(machines, networks), "node_id", "left")
        .join(
            disk_plans.groupBy("node_id").agg(
                collect_sorted(volume_entry)["space"].alias("planned")
            ),
            "node_id",
            "left",
        )
        .select(
            "node_id",
            "release_id",
            *INSTALL_SETTINGS,
            concat("name", lit(f".{domain}")).alias("fqdn"),
            col("power_ip").alias("power_address"),
            col("physical_mac").alias("boot_mac"),
            lit(INSTALL_KERNEL_PARAMS).alias("kernel_params"),
            when(has_layout, items("volumes"))
            .otherwise(or_empty("planned"))
            .alias("spaces"),
            lit(STARTED_STATUSES["provision"]).alias("status"),
            lit(0).alias("progress"),
            lit(False).alias("pending_addition"),
        )
    )
