"""Batch jobs over the history of hardware reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from fleetlens.operators import hardware, liveness, reports, roster
from fleetlens.operators.lifecycle import insert_nodes
from fleetlens.operators.rows import where_not_in
from fleetlens.sources.staging import stage
from fleetlens.sources.tables import Fleet


def report_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every hardware report and return the results with any rejection reasons.

    Writes ``valid_reports`` with typed hardware fields and ``rejected_reports`` with their raw text.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    validated_reports = stage(reports.validate_reports(fleet.agent_reports.distinct()))
    columns = fleet.agent_reports.columns
    with fleet.commit("report_validation") as draft:
        draft.replace(
            "rejected_reports",
            validated_reports.where("NOT valid").select(*columns, "reasons"),
        )
        draft.replace(
            "valid_reports",
            reports.with_typed_hardware(
                validated_reports.where("valid").select(columns)
            ),
        )
    return validated_reports.select(
        "seq", "valid", "reasons", "cpu_total", "ram_bytes", "disk_count"
    )


def report_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each hardware report to a node by IP, power IP or MAC, using the first match."""
    fleet = Fleet(spark, data_dir)
    return reports.resolve_identity(fleet.agent_reports, fleet.nodes)


def latest_report_per_machine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the report history to the latest report per machine and write it to ``latest_reports``."""
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    return fleet.publish("latest_reports", reports.latest_reports(fleet.agent_reports))


def host_facts_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw probe output into hardware records, keeping only physical NICs and disks."""
    return hardware.normalize_facts(Fleet(spark, data_dir).agent_reports)


def memory_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract memory modules, slots and capacity from the firmware table dumps in raw probe output."""
    return hardware.extract_memory_inventory(Fleet(spark, data_dir).agent_reports)


def cluster_availability(
    spark: SparkSession, data_dir: str, timeout: int = liveness.TIMEOUT_SECONDS
) -> DataFrame:
    """Aggregate outages and downtime per cluster from the heartbeat history."""
    fleet = Fleet(spark, data_dir)
    return liveness.cluster_availability(fleet.agent_reports, fleet.nodes, timeout)


def node_discovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register machines reporting for the first time, looking up their name and type in the roster.

    Inserts them into ``nodes``, deletes the records they supersede and appends a row per new node to
    ``discovery_notifications``. Invalid registration attempts are written to ``rejected_registrations``.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    attempts = roster.get_registration_attempts(fleet.agent_reports, fleet.nodes)
    with fleet.commit("node_discovery") as draft:
        draft.append_new(
            "rejected_registrations", attempts.where("NOT valid").drop("valid"), ["seq"]
        )
        machines = roster.discover_machines(attempts, fleet.nodes, fleet.roster)
        new_nodes = roster.build_node_rows(machines, fleet.history("nodes"))
        retained_nodes = where_not_in(
            fleet.nodes, "id", machines.select(explode("replaced_ids"))
        )
        draft.replace("nodes", insert_nodes(retained_nodes, new_nodes))
        draft.append(
            "discovery_notifications", roster.discovery_notifications(new_nodes)
        )
    return machines.drop("meta")
