"""Jobs that process node and cluster changes from the request log.

Jobs that apply requests record them in a tracking table in the same commit, so no request is applied twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlens.operators import membership
from fleetlens.operators.lifecycle import insert_nodes
from fleetlens.operators.lookups import select_with_key
from fleetlens.operators.rows import union_all, where_not_in, assign_new_ids
from fleetlens.sources.snapshots import Draft
from fleetlens.sources.staging import run_concurrently, stage
from fleetlens.sources.tables import Fleet


def _claim_requests(
    fleet: Fleet, draft: Draft, tracking_table: str, url_prefix: str
) -> DataFrame:
    """Return unprocessed non-GET requests under ``url_prefix`` and record them in ``tracking_table`` on commit."""
    requests = fleet.api_requests.where(
        col("url").startswith(url_prefix) & (col("method") != "GET")
    )
    if processed_requests := fleet.find_all(tracking_table):
        requests = where_not_in(requests, "seq", union_all(processed_requests))
    draft.append(tracking_table, requests.select("seq"))
    return requests


def node_change_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge logged inserts, partial updates and deletes into the node table and return each node's change type.

    Updates ``nodes``, assigning unused ids to inserted nodes, and appends to ``rejected_node_changes``.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    nodes = fleet.nodes
    with fleet.commit("node_change_merge") as draft:
        requests = _claim_requests(fleet, draft, "merged_requests", "/api/nodes")
        updates, inserts = run_concurrently(
            spark,
            lambda: stage(membership.parse_update_items(requests, nodes)),
            lambda: stage(membership.parse_insert_items(requests)),
        )
        draft.append(
            "rejected_node_changes", membership.get_rejected_changes(updates, inserts)
        )
        updated_nodes = membership.apply_node_changes(nodes, updates, requests)
        new_nodes = membership.build_new_nodes(inserts, nodes)
        new_nodes_with_ids = assign_new_ids(
            new_nodes, fleet.history("nodes"), ["last_seen", "mac"]
        )
        draft.replace(
            "nodes", insert_nodes(updated_nodes.drop("change"), new_nodes_with_ids)
        )
    inserted_nodes = new_nodes.selectExpr(
        "mac", "name", "false AS pending_deletion", "'inserted' AS change"
    )
    return union_all(
        [
            updated_nodes.selectExpr(
                "mac", "id AS node_id", *membership.EDITABLE_FIELDS, "change"
            ),
            inserted_nodes,
        ]
    )


def node_assignment_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay node assignment and unassignment requests and return each node's cluster membership.

    Updates ``nodes`` and appends each rejected item, with its reason, to ``refused_assignments``.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    with fleet.commit("node_assignment_apply") as draft:
        requests = _claim_requests(fleet, draft, "replayed_requests", "/api/clusters/")
        assignments = stage(
            membership.parse_assignment_items(requests, fleet.nodes, fleet.clusters)
        )
        validated_assignments = membership.validate_assignments(
            assignments, fleet.nodes
        )
        updated_nodes = membership.apply_assignments(fleet.nodes, validated_assignments)
        draft.replace("nodes", updated_nodes.drop("applied", "refused"))
        draft.append(
            "refused_assignments",
            validated_assignments.where("fault IS NOT NULL").select(
                "at.*", "node_id", "target", "assigns", "fault"
            ),
        )
    state_columns = (
        "cluster_id",
        "group_id",
        "roles",
        "pending_roles",
        "pending_addition",
        "pending_deletion",
    )
    return select_with_key(
        updated_nodes, "node_id", *state_columns, "applied", "refused"
    )


def membership_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each cluster's requested and current members, listing nodes to add, keep or remove and any blockers."""
    fleet = Fleet(spark, data_dir)
    return membership.compute_membership_diff(
        fleet.api_requests, fleet.clusters, fleet.nodes
    )


def pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the configuration changes that each cluster has not yet deployed."""
    fleet = Fleet(spark, data_dir)
    return membership.pending_changes(
        fleet.api_requests, fleet.tasks, fleet.nodes, fleet.clusters
    )


def cluster_update_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check logged cluster updates for name conflicts, network provider changes and disallowed upgrades."""
    fleet = Fleet(spark, data_dir)
    return membership.validate_cluster_updates(
        fleet.api_requests, fleet.clusters, fleet.releases
    )
