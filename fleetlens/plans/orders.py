"""Jobs that process requests for cluster creation, rollouts of selected nodes and bare-metal installation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from fleetlens.operators import creation, orders
from fleetlens.operators.deployment import DOMAIN, create_tasks
from fleetlens.operators.rows import overwrite_columns, union_all, where_not_in
from fleetlens.operators.settings import MASTER_IP
from fleetlens.sources.staging import stage
from fleetlens.sources.tables import Fleet

REQUEST_COLUMNS = (
    "request_id",
    "name",
    "release_id",
    "mode",
    "net_provider",
    "cluster_type",
    "net_config",
)


def _resolve_table(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    return spark.read.parquet(source) if isinstance(source, str) else source


def create_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    requests: str | DataFrame,
    templates: str | DataFrame,
    master_ip: str = MASTER_IP,
    domain: str = DOMAIN,
) -> DataFrame:
    """Create clusters in bulk, each with its default group, settings, networks and initial pending changes.

    Both inputs are DataFrames or Parquet paths. ``requests`` has a unique ``request_id`` and the ``name``,
    ``release_id``, ``mode``, ``net_provider``, ``cluster_type`` and ``net_config`` of a cluster. ``templates`` has a
    ``request_id`` and the network columns. Updates ``clusters`` and ``networks`` and appends to
    ``cluster_changes``. Requests with an unknown release or a name conflict are written to ``refused_clusters``.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    history = {name: fleet.history(name) for name in ("clusters", "networks", "nodes")}
    cluster_requests = _resolve_table(spark, requests).select(*REQUEST_COLUMNS)
    validated_requests = stage(
        creation.validate_requests(cluster_requests, fleet.clusters, fleet.releases)
    )
    accepted_requests = validated_requests.where("outcome = 'created'").drop("outcome")
    site_variables = {"MASTER_IP": master_ip, "DOMAIN": domain}
    clusters = stage(
        creation.build_clusters(
            accepted_requests, history, fleet.releases, site_variables
        )
    )
    networks = stage(
        creation.build_networks(
            _resolve_table(spark, templates), clusters, history["networks"]
        )
    )
    with fleet.commit("create_clusters") as draft:
        draft.replace(
            "clusters", union_all([fleet.clusters, clusters.drop("request_id")])
        )
        draft.replace("networks", union_all([fleet.networks, networks]))
        changes = clusters.select("id", explode(lit(creation.INITIAL_CHANGES)))
        draft.append("cluster_changes", changes.toDF("cluster_id", "kind"))
        draft.replace(
            "refused_clusters", validated_requests.where("outcome != 'created'")
        )
    return creation.creation_report(validated_requests, clusters, networks)


def selected_nodes_rollout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Start provisioning or deploying the nodes listed in running tasks, plus the controllers required for HA.

    Appends each request's nodes to ``rollout_orders``, writes the unknown node ids of rejected requests to
    ``refused_rollouts`` and updates ``nodes``. Requests started by a previous run are not applied again.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    selections = stage(
        orders.resolve_node_selections(
            orders.explode_requested_nodes(fleet.tasks, fleet.clusters), fleet.nodes
        )
    )
    pending_orders = selections.where("reason != 'unknown'")
    if existing_orders := fleet.find_all("rollout_orders"):
        pending_orders = where_not_in(
            pending_orders,
            "task_id",
            union_all(existing_orders).select("task_id").distinct(),
        )
    with fleet.commit("selected_nodes_rollout") as draft:
        draft.append("rollout_orders", pending_orders)
        draft.replace(
            "refused_rollouts",
            selections.where("reason = 'unknown'").select(
                "task_id", "cluster_id", "node_id"
            ),
        )
        draft.replace("nodes", orders.mark_nodes_started(fleet.nodes, pending_orders))
    return selections.drop("ts")


def bare_metal_install(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    choices: str | DataFrame | None = None,
    release_id: int = 1,
    master_ip: str = MASTER_IP,
    domain: str = DOMAIN,
) -> DataFrame:
    """Create OS install orders for unallocated nodes and mark them as provisioning.

    ``choices`` is a DataFrame or Parquet path of ``(node_id, release_id)``; the lowest release id per node is used.
    If omitted, every unallocated node gets ``release_id``. Writes ``install_orders``, updates ``nodes`` and adds
    one provision task to ``tasks``, recording its nodes in ``task_nodes``.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    target_nodes = fleet.nodes.where("cluster_id IS NULL")
    if choices is None:
        target_nodes = target_nodes.withColumn(
            "release_id", lit(release_id).cast("bigint")
        )
    else:
        node_releases = (
            _resolve_table(spark, choices)
            .groupBy("node_id")
            .agg(F.min("release_id").cast("bigint"))
        )
        target_nodes = target_nodes.join(node_releases.toDF("id", "release_id"), "id")
    profiles = stage(
        orders.extract_install_profiles(
            fleet.releases, {"MASTER_IP": master_ip, "DOMAIN": domain}
        )
    )
    with fleet.commit("bare_metal_install") as draft:
        planned_orders = orders.install_orders(
            target_nodes,
            profiles,
            fleet.clusters,
            fleet.releases,
            fleet.networks,
            domain,
        )
        draft.replace("install_orders", planned_orders)
        install_orders = draft.read("install_orders")
        update_columns = ["fqdn", "status", "progress", "pending_addition"]
        draft.replace(
            "nodes",
            overwrite_columns(fleet.nodes, install_orders, "node_id", update_columns),
        )
        task_spec = install_orders.selectExpr(
            "'provision' AS name", "1D AS weight"
        ).distinct()
        task = create_tasks(task_spec, fleet.history("tasks"), ["name"])
        draft.replace("tasks", union_all([fleet.tasks, task]))
        draft.append(
            "task_nodes",
            install_orders.select(
                task.select(F.max("id")).scalar().alias("task_id"), "node_id"
            ),
        )
    return install_orders
