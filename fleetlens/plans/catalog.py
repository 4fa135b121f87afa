"""Release, role and plugin catalog jobs."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import catalog, roles
from fleetlens.sources.tables import Fleet


def newest_plugins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each plugin, comparing versions numerically."""
    return catalog.get_latest_plugins(
        catalog.extract_plugins(Fleet(spark, data_dir).fixture_records)
    )


def compatible_plugins(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plugins compatible with each cluster and the latest compatible version of each."""
    fleet = Fleet(spark, data_dir)
    return catalog.compatible_plugins(
        fleet.clusters, fleet.releases, catalog.extract_plugins(fleet.fixture_records)
    )


def cluster_upgrade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid target releases for each cluster, ranked newest first."""
    fleet = Fleet(spark, data_dir)
    return catalog.cluster_upgrade_paths(fleet.clusters, fleet.releases)


def role_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find node roles that are undefined in the release, conflict with each other or require a disabled setting."""
    fleet = Fleet(spark, data_dir)
    return roles.audit_roles(fleet.nodes, fleet.clusters, fleet.releases)


def role_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each cluster's number of nodes per role against minimum, maximum and recommended counts."""
    fleet = Fleet(spark, data_dir)
    return roles.audit_role_limits(fleet.nodes, fleet.clusters, fleet.releases)


def release_role_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each release's defined roles with those in use to identify removable roles."""
    fleet = Fleet(spark, data_dir)
    return roles.compute_role_usage(fleet.nodes, fleet.clusters, fleet.releases)


def release_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate releases by name and version, and flag releases that no cluster uses as deletable."""
    fleet = Fleet(spark, data_dir)
    return catalog.audit_releases(fleet.releases, fleet.clusters)
