"""Node inventory listing, search and reporting jobs."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.fleet import NOT_IN_ROSTER
from fleetlens.operators import hardware, inventory, risk
from fleetlens.operators.rows import paginate, project, where_equal
from fleetlens.sources.tables import Fleet

# Default listing filters: include ready, online nodes, except those that are both absent from the roster and error-free.
HEALTHY_NODE_FILTER = MappingProxyType({"status": "ready", "online": True})
UNLISTED_NODE_FILTER = MappingProxyType(
    {"node_type": NOT_IN_ROSTER, "error_type": None}
)


def node_listing_page(
    spark: SparkSession,
    data_dir: str,
    where: Mapping[str, object] = HEALTHY_NODE_FILTER,
    where_not: Mapping[str, object] = UNLISTED_NODE_FILTER,
    order: Sequence[str] = ("-cluster_id", "name"),
    page: int = 0,
    page_size: int = 25,
    natural: bool = False,
) -> DataFrame:
    """List nodes with equality filters, sorting and pagination. Page 0 returns all pages.

    A leading ``-`` in ``order`` sorts descending. ``natural`` enables natural sort order (``n2`` before ``n10``).
    """
    nodes = where_equal(
        where_equal(Fleet(spark, data_dir).nodes, where), where_not, negate=True
    )
    fields = dict.fromkeys(
        [
            "id",
            "name",
            "cluster_id",
            "interfaces",
            *(key.removeprefix("-") for key in order),
        ]
    )
    pages = paginate(
        project(nodes, list(fields)), [*order, "id"], page_size, page, natural
    )
    return pages.selectExpr(
        "id AS node_id",
        "page_no",
        "row_no",
        "name",
        "cluster_id",
        "interfaces AS interface_ids",
    )


def node_search(spark: SparkSession, data_dir: str, text: str = "1 02:") -> DataFrame:
    """Search nodes by name or MAC substring and number the matches in natural sort order."""
    return inventory.search_nodes(Fleet(spark, data_dir).nodes, text)


def node_work_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's deletion, provisioning, redeployment, upgrade and service control flags."""
    return inventory.compute_node_action_flags(Fleet(spark, data_dir).nodes)


def node_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested record per node with its cluster, roles, NICs, bonds and addresses."""
    fleet = Fleet(spark, data_dir)
    return inventory.build_node_details(fleet.nodes, fleet.clusters, fleet.networks)


def cluster_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each cluster is locked, uses bonds or has pending node changes."""
    fleet = Fleet(spark, data_dir)
    return inventory.compute_cluster_flags(fleet.clusters, fleet.nodes)


def role_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List node addresses by cluster and deployed role."""
    fleet = Fleet(spark, data_dir)
    return inventory.build_role_directory(fleet.nodes, fleet.clusters)


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate names and addresses within the node table or within the roster."""
    fleet = Fleet(spark, data_dir)
    return inventory.find_key_conflicts(fleet.nodes, fleet.roster)


def duplicate_machine_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group potential duplicate node records linked by shared MACs or serial numbers."""
    return inventory.group_duplicate_machines(Fleet(spark, data_dir).nodes)


def hardware_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build human-readable labels for each node's CPUs, memory, disks and fastest link."""
    return hardware.describe_hardware(Fleet(spark, data_dir).nodes)


def node_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each cluster's nodes by role and hardware, and flag groups that cannot be configured together."""
    fleet = Fleet(spark, data_dir)
    return hardware.group_nodes(fleet.nodes, fleet.clusters)


def component_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count memory modules by size, CPUs by frequency and NICs by speed in each cluster."""
    return hardware.count_components(Fleet(spark, data_dir).nodes)


def node_failure_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a failure risk model on the hardware features of completed installations, and score every node.

    Saves ``failure_model``, reloads it for scoring and writes holdout metrics to ``failure_model_metrics``.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    examples = risk.build_examples(fleet.nodes)
    with fleet.commit("node_failure_risk") as draft:
        model_path = draft.export_path("failure_model")
        risk.fit_model(examples).save(model_path)
        draft.replace(
            "failure_risks", risk.score(examples, PipelineModel.load(model_path))
        )
        draft.replace(
            "failure_model_metrics",
            risk.compute_holdout_metrics(draft.read("failure_risks")),
        )
    return fleet.table("failure_risks")
