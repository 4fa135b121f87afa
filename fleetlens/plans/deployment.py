"""Deployment planning jobs. They write plans but do not dispatch any work."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import (
    addressing,
    catalog,
    deployment,
    facts,
    network_audit,
    roles,
    steps,
    wiring,
)
from fleetlens.operators.lookups import select_with_key
from fleetlens.operators.rows import union_all, where_in, where_not_in
from fleetlens.operators.waves import assign_waves_by_role_order, rollout_waves
from fleetlens.sources.json_files import read_all_clusters, write_by_cluster
from fleetlens.sources.snapshots import Draft
from fleetlens.sources.staging import run_concurrently, submit_in_background, stage
from fleetlens.sources.tables import Fleet


def deployment_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Determine the nodes to delete, provision and deploy for pending changes, and write ``deployment_plan``."""
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    return fleet.publish(
        "deployment_plan",
        deployment.deployment_plan(fleet.nodes, fleet.clusters, fleet.releases),
    )


def role_promotion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Promote pending roles to deployed roles on all nodes scheduled for deployment.

    Writes the updated ``nodes`` and returns the scheduled nodes with their ``roles`` and newly ``gained`` roles.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    old_nodes = fleet.nodes
    plan = stage(deployment.deployment_plan(old_nodes, fleet.clusters, fleet.releases))
    fleet.publish("nodes", deployment.promote_roles(old_nodes, plan))
    promoted = plan.where("deploy_reason IS NOT NULL").join(
        select_with_key(old_nodes, "node_id", "roles"), "node_id"
    )
    return promoted.selectExpr(
        "node_id",
        "cluster_id",
        "roles_after AS roles",
        "array_except(roles_after, coalesce(roles, array())) AS gained",
    )


def upgrade_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Schedule each cluster's upgrade to its pending release, one node and role per wave.

    Clusters with no valid upgrade path to that release are excluded and written to ``refused_upgrades``.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    allowed = catalog.cluster_upgrade_paths(fleet.clusters, fleet.releases).where(
        "is_pending"
    )
    allowed = stage(allowed.select("cluster_id", "target_release_id"))
    requested = select_with_key(
        fleet.clusters.where("pending_release_id IS NOT NULL"),
        "cluster_id",
        "release_id",
        "pending_release_id",
    )
    fleet.publish(
        "refused_upgrades", requested.join(allowed, "cluster_id", "left_anti")
    )
    clusters = stage(
        where_in(
            fleet.clusters.select("id", "mode", "release_id"),
            "id",
            allowed.select("cluster_id"),
        )
    )
    nodes = deployment.nodes_to_upgrade(fleet.nodes, clusters)
    return assign_waves_by_role_order(
        nodes, clusters, fleet.releases, one_by_one=True
    ).join(allowed, "cluster_id")


def deployment_readiness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pre-deployment checks on every cluster and list its blockers.

    ``deployment_blockers`` identifies the node or network that causes each blocker.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    blockers = deployment.deployment_blockers(
        fleet.clusters, fleet.nodes, fleet.networks, fleet.releases
    )
    return deployment.readiness(
        fleet.clusters, fleet.publish("deployment_blockers", blockers)
    )


def primary_election(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Elect a primary node for each role that needs one in every HA cluster, and write the updated ``nodes``."""
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    primaries = stage(
        roles.elect_primaries(fleet.nodes, fleet.clusters, fleet.releases)
    )
    fleet.publish("nodes", roles.update_primaries(fleet.nodes, primaries))
    return primaries


def provisioning_manifests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    domain: str = deployment.DOMAIN,
) -> DataFrame:
    """Export one provisioning manifest per node, with overrides applied, as JSON that can be read by cluster."""
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    manifests = stage(
        deployment.provisioning_manifests(fleet.nodes, fleet.clusters, domain)
    )
    with fleet.commit("provisioning_manifests") as draft:
        draft.export("manifests", write_by_cluster, manifests, document="manifest")
    return manifests


def apply_cluster_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate all pending cluster changes, then allocate addresses, elect primaries and schedule the rollout.

    For blocked clusters, writes only ``blocking_findings``. For each planned cluster, writes a deploy task with
    subtasks and their ``task_nodes``, plus leases, primaries, ``rollout_waves`` and ``manifests``. All output is
    written in a single commit. No new task is created for a cluster whose task from an earlier run is still running.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    clusters = fleet.clusters
    nodes = fleet.nodes
    networks = fleet.networks
    releases = fleet.releases
    # Clusters can share a network, so the address allocation order depends on the nodes of all clusters.
    allocation_future = submit_in_background(
        spark, lambda: addressing.allocate_addresses(clusters, nodes, networks)
    )
    changed = stage(deployment.changed_clusters(clusters, nodes))
    to_check = changed.where("checked")
    deploy_steps = where_in(fleet.deploy_steps, "cluster_id", changed.select("id"))
    waves_future = submit_in_background(
        spark, lambda: stage(rollout_waves(deploy_steps, nodes)[0])
    )
    violations, blockers, plan, primaries = run_concurrently(
        spark,
        lambda: network_audit.network_violations(to_check, networks, nodes),
        lambda: stage(
            deployment.deployment_blockers(to_check, nodes, networks, releases)
        ),
        lambda: stage(deployment.deployment_plan(nodes, changed, releases)),
        lambda: stage(roles.elect_primaries(nodes, changed, releases)),
    )
    findings = deployment.blocking_findings(blockers, violations)
    planned_clusters = stage(
        select_with_key(changed, "cluster_id").join(findings, "cluster_id", "left_anti")
    )

    def filter_to_planned(df: DataFrame) -> DataFrame:
        return df.join(planned_clusters, "cluster_id", "left_semi").select(df.columns)

    with fleet.commit("apply_cluster_changes") as draft:
        draft.replace("blocking_findings", findings)
        tasks_future = submit_in_background(
            spark, lambda: _issue_tasks(fleet, draft, filter_to_planned(plan))
        )
        manifests = deployment.provisioning_manifests(filter_to_planned(nodes), changed)
        draft.export("manifests", write_by_cluster, manifests, document="manifest")
        (vips, addresses), waves = allocation_future.result(), waves_future.result()
        nodes_with_leases = addressing.apply_leases(nodes, filter_to_planned(addresses))
        draft.replace(
            "nodes",
            roles.update_primaries(nodes_with_leases, filter_to_planned(primaries)),
        )
        draft.replace(
            "networks", addressing.apply_vips(networks, filter_to_planned(vips))
        )
        draft.replace("rollout_waves", filter_to_planned(waves))
        allocations = union_all([vips, addresses])
        summary = stage(
            deployment.change_summary(
                clusters, planned_clusters, plan, allocations, primaries, waves
            )
        )
        tasks_future.result()
    return summary


def _issue_tasks(fleet: Fleet, draft: Draft, plan: DataFrame) -> None:
    """Write the tasks for a plan, skipping clusters whose task from an earlier run is still running."""
    if issued_task_dfs := fleet.find_all("issued_tasks"):
        running_tasks = where_in(
            fleet.tasks.where("status = 'running'"), "id", union_all(issued_task_dfs)
        )
        plan = where_not_in(plan, "cluster_id", running_tasks.select("cluster_id"))
    new_tasks, task_nodes = deployment.deployment_tasks(plan, fleet.history("tasks"))
    draft.replace("tasks", union_all([fleet.tasks, new_tasks]))
    draft.append("task_nodes", task_nodes)
    draft.append("issued_tasks", new_tasks.where("parent_id IS NULL").select("id"))


def deployment_facts_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a deployment document per node and role with its settings, network scheme, peers, steps and priority.

    The documents assume all addresses are allocated and primaries elected, but neither change is persisted.
    Manually edited documents in a cluster's latest upload to ``deployment_overrides`` replace a node's generated ones.
    Writes ``deployment_facts`` as JSON that can be read by cluster, along with ``cluster_members``.
    The settings include each cluster's generated secrets, so the output needs the same protection as the input.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    clusters = fleet.clusters
    (vips, addresses), waves, dependency_levels, primaries = run_concurrently(
        spark,
        lambda: addressing.allocate_addresses(clusters, fleet.nodes, fleet.networks),
        lambda: stage(rollout_waves(fleet.deploy_steps, fleet.nodes)[0]),
        lambda: stage(steps.compute_dependency_levels(fleet.deploy_steps)),
        lambda: stage(roles.elect_primaries(fleet.nodes, clusters, fleet.releases)),
    )
    endpoints = stage(
        wiring.node_networks(
            addressing.apply_leases(fleet.nodes, addresses), clusters, fleet.networks
        )
    )
    with fleet.commit("deployment_facts_export") as draft:
        draft.replace(
            "cluster_members",
            facts.cluster_members(fleet.nodes, clusters, primaries, endpoints),
        )
        members = draft.read("cluster_members")
        overrides, cluster_facts, network_schemes, role_steps = run_concurrently(
            spark,
            lambda: stage(
                facts.latest_uploaded_documents(
                    fleet.deployment_overrides, fleet.nodes, clusters
                )
            ),
            lambda: stage(facts.cluster_facts(clusters, fleet.releases, members, vips)),
            lambda: stage(
                facts.network_schemes(fleet.nodes, clusters, fleet.networks, endpoints)
            ),
            lambda: stage(
                facts.role_steps(fleet.deploy_steps, dependency_levels, members)
            ),
        )
        documents = facts.deployment_facts(
            members, cluster_facts, network_schemes, role_steps, waves, overrides
        )
        path = draft.export(
            "deployment_facts", write_by_cluster, documents, document="document"
        )
    return read_all_clusters(spark, path, documents.drop("document").schema, "document")
