"""Jobs that plan and validate disk layouts."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import disks
from fleetlens.sources.tables import Fleet, ensure_parallelism


def volume_demands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each node's required volumes and their minimum sizes from its roles, memory and first disk."""
    fleet = Fleet(spark, data_dir)
    return disks.volume_requirements(fleet.nodes, fleet.clusters, fleet.releases)


def disk_layout_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Plan the default volume layout of each node's disks and write it to ``disk_layouts``."""
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    return fleet.publish(
        "disk_layouts",
        disks.plan_disks(
            ensure_parallelism(fleet.nodes), fleet.clusters, fleet.releases
        ),
    )


def storage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply requested resizes to the stored disk layouts and report the space per node and volume."""
    fleet = Fleet(spark, data_dir)
    return disks.storage_summary(fleet.nodes, disks.requested_sizes(fleet.api_requests))


def disk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes whose disks or stored layouts do not meet the storage requirements of their roles."""
    fleet = Fleet(spark, data_dir)
    return disks.audit_disks(
        ensure_parallelism(fleet.nodes), fleet.clusters, fleet.releases
    )
