"""Jobs over the dependency graphs of deployment steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlens.functions.fleet import is_not_pending_deletion
from fleetlens.operators import steps, waves
from fleetlens.operators.deployment import deployment_plan
from fleetlens.operators.rows import where_in
from fleetlens.sources.staging import stage
from fleetlens.sources.tables import Fleet


def dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edge table of each cluster's deployment graph from its step definitions."""
    return steps.build_dependency_edges(Fleet(spark, data_dir).deploy_steps)


def dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort each cluster's deployment steps into levels and detect cycles."""
    return steps.compute_dependency_levels(Fleet(spark, data_dir).deploy_steps)


def dependency_slice(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "prepare",
    end: str | None = "deploy",
    run: str = "^install_",
) -> DataFrame:
    """Extract the subgraph between ``start`` and ``end`` from each graph, for a partial deployment.

    ``run`` is a regular expression matching the names of the steps to run; other regular steps are skipped.
    """
    return steps.slice_dependency_graph(
        Fleet(spark, data_dir).deploy_steps, start, end, col("step").rlike(run)
    )


def group_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the steps of each group and stage in topological order."""
    return steps.order_steps_by_group(Fleet(spark, data_dir).deploy_steps)


def step_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve which nodes each deployment step runs on."""
    fleet = Fleet(spark, data_dir)
    return steps.step_targets(fleet.deploy_steps, fleet.nodes)


def stage_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Plan each cluster's pre- and post-deployment stages, listing the steps in order with their target nodes.

    Writes ``stage_plan``. A cluster whose graph has a cycle gets a single row flagged ``cyclic`` and is listed in
    ``unplanned_clusters``.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    nodes_to_deploy = deployment_plan(
        fleet.nodes, fleet.clusters, fleet.releases
    ).where("deploy_reason IS NOT NULL")
    nodes = where_in(
        fleet.nodes.select("id", "cluster_id", "roles", "pending_roles"),
        "id",
        nodes_to_deploy.select("node_id"),
    )
    with fleet.commit("stage_plan") as draft:
        draft.replace("stage_plan", steps.stage_plan(fleet.deploy_steps, stage(nodes)))
        draft.replace(
            "unplanned_clusters",
            draft.read("stage_plan").where("cyclic").select("cluster_id"),
        )
    return fleet.table("stage_plan")


def rollout_waves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Schedule each cluster's nodes and roles into numbered waves. Writes skipped clusters to ``cyclic_clusters``."""
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    schedule, cyclic_clusters = waves.rollout_waves(fleet.deploy_steps, fleet.nodes)
    fleet.publish("cyclic_clusters", cyclic_clusters)
    return schedule


def role_order_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule nodes not pending deletion into per-cluster waves by fixed role order, for releases without a graph."""
    fleet = Fleet(spark, data_dir)
    return waves.assign_waves_by_role_order(
        fleet.nodes.where(is_not_pending_deletion()), fleet.clusters, fleet.releases
    )
