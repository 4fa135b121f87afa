"""Capacity and usage reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from fleetlens.functions.scalars import utc_date
from fleetlens.operators import capacity, usage
from fleetlens.operators.ordering import with_row_numbers
from fleetlens.sources.json_files import write_json
from fleetlens.sources.sheets import verify_csv_checksum, write_checksummed_csv
from fleetlens.sources.tables import Fleet


def capacity_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count nodes per cluster, by allocation and by combination of roles.

    Each run appends a timestamped snapshot to ``capacity_log`` and returns the latest snapshot.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    report = capacity.capacity_report(fleet.clusters, fleet.nodes).withColumn(
        "reported_at", current_timestamp()
    )
    with fleet.commit("capacity_report") as draft:
        draft.append(
            "capacity_log",
            report.withColumn("date", utc_date("reported_at")),
            partition_by=["date"],
        )
    return capacity.get_latest_snapshot(fleet.table("capacity_log"))


def capacity_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the capacity report as a single CSV file with a trailing checksum.

    The file is published only after it has been read back and verified. Returns its records.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    records = capacity.to_csv_records(
        capacity.capacity_report(fleet.clusters, fleet.nodes)
    )
    with fleet.commit("capacity_csv_export") as draft:
        csv_dir = draft.export_path("capacity_sheet")
        csv_rows = write_checksummed_csv(
            with_row_numbers(records, [], ["place"], "line_no"), csv_dir, "capacity.csv"
        )
        verify_csv_checksum(spark, f"{csv_dir}/capacity.csv")
    return csv_rows


def resource_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum CPUs, memory and disk space per cluster, for the spare pool and for the whole fleet."""
    fleet = Fleet(spark, data_dir)
    return capacity.resource_totals(fleet.nodes, fleet.clusters)


def installation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the anonymized usage report with each cluster's release, size, groups and features.

    Also exports cluster nodes and fleet totals as JSON, excluding all names and addresses.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    with fleet.commit("installation_report") as draft:
        draft.replace(
            "installation_summary",
            usage.installation_summary(fleet.clusters, fleet.releases, fleet.nodes),
        )
        draft.export(
            "installation_nodes",
            write_json,
            usage.build_installation_documents(fleet.clusters, fleet.nodes),
        )
        draft.export(
            "installation_totals",
            write_json,
            usage.compute_fleet_totals(fleet.clusters, fleet.nodes),
        )
    return fleet.table("installation_summary")


def feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clusters and nodes that use each value of the reportable settings, per release."""
    fleet = Fleet(spark, data_dir)
    return usage.count_feature_usage(fleet.clusters, fleet.nodes)
