"""The software catalog: releases, upgrade paths and plugins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    get,
    lower,
    row_number,
    split,
    struct,
)

from fleetlens.functions import json_values
from fleetlens.functions.scalars import lookup, natural_sort_key, or_default
from fleetlens.operators.lookups import select_with_key
from fleetlens.operators.rows import with_computed

# Operating systems that sort first among releases with the same version.
PREFERRED_SYSTEMS = {"Ubuntu": 1, "CentOS": 2}
# Installer version for the only release whose version string omits it.
IMPLIED_INSTALLERS = {"2014.1": "5.0"}

_PLUGIN_RECORD_SCHEMA = """struct<model: string, fields: struct<
    name: string, version: string, releases: array<struct<os: string, version: string, mode: array<string>>>>>"""


def environment_version() -> Column:
    """Return ``env_version``, the installer version contained in or implied by the release version."""
    return coalesce(
        get(split("version", "-"), 1), lookup(IMPLIED_INSTALLERS, "version")
    ).alias("env_version")


def audit_releases(releases: DataFrame, clusters: DataFrame) -> DataFrame:
    """Flag duplicate releases and releases that no cluster uses.

    ``duplicate_of`` is the lowest ID among the other releases with the same name and version.
    """
    matching_ids = collect_list("id").over(Window.partitionBy("name", "version"))
    duplicate_of = array_min(array_remove(matching_ids, col("id"))).alias(
        "duplicate_of"
    )
    return (
        select_with_key(releases, "release_id", "name", "version", duplicate_of)
        .join(
            clusters.groupBy("release_id").agg(count("*").alias("clusters")),
            "release_id",
            "left",
        )
        .fillna({"clusters": 0})
        .withColumn("can_delete", col("clusters") == 0)
    )


def rank_releases(releases: DataFrame) -> DataFrame:
    """Rank releases newest first, comparing the parts of ``<platform>-<installer>`` lexicographically.

    The catalog does not grow with the fleet, so an unpartitioned window is safe.
    """
    platform, installer = (get(split("version", "-"), index) for index in (0, 1))
    newest_first = Window.orderBy(
        or_default(installer, "").desc(),
        platform.desc(),
        lookup(PREFERRED_SYSTEMS, "operating_system").asc_nulls_last(),
        "operating_system",
        "id",
    )
    return select_with_key(
        releases,
        "release_id",
        row_number().over(newest_first).alias("release_rank"),
        environment_version(),
    )


def upgrade_paths(releases: DataFrame) -> DataFrame:
    """Return the allowed ``(release_id, target_release_id)`` pairs.

    A target is the release itself, or one with the same OS where either lists the other as an upgrade source.
    """
    source_versions = releases.selectExpr(
        "id AS newer_id",
        "operating_system",
        "explode(can_update_from_versions) AS version",
    )
    upgrade_pairs = source_versions.join(
        releases.selectExpr("id AS older_id", "operating_system", "version"),
        ["operating_system", "version"],
    )
    self_pairs = releases.selectExpr("id AS release_id", "id AS target_release_id")
    return self_pairs.union(
        upgrade_pairs.selectExpr("stack(2, older_id, newer_id, newer_id, older_id)")
    ).distinct()


def cluster_upgrade_paths(clusters: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the target releases available to each cluster."""
    targets = upgrade_paths(releases).join(
        rank_releases(releases).withColumnRenamed("release_id", "target_release_id"),
        "target_release_id",
    )
    return clusters.join(targets, "release_id").selectExpr(
        "id AS cluster_id",
        "target_release_id",
        "target_release_id = release_id AS is_current",
        "target_release_id <=> pending_release_id AS is_pending",
        "release_rank",
        "env_version",
    )


def extract_plugins(records: DataFrame) -> DataFrame:
    """Extract plugins from fixture records as ``(seq, name, version, releases)``."""
    decoded = with_computed(
        records, record=json_values.decode("record", _PLUGIN_RECORD_SCHEMA)
    )
    return (
        decoded.where("record.model = 'plugin'")
        .select("seq", "record.fields.*")
        .dropna(subset=["name", "version"])
    )


def _version_sort_key() -> Column:
    """Build a sort key whose maximum is the highest version (1.9 < 1.10). Ties go to the record loaded first."""
    return struct(
        natural_sort_key("version", separators=".").alias("parts"),
        bitwise_not("seq"),
        "version",
        "seq",
    )


def get_latest_plugins(plugins: DataFrame) -> DataFrame:
    """Return the highest version and the record count for each plugin."""
    latest = plugins.groupBy("name").agg(
        F.max(_version_sort_key()).alias("newest"), count("*").alias("records")
    )
    return latest.select("name", "newest.version", "newest.seq", "records")


def compatible_plugins(
    clusters: DataFrame, releases: DataFrame, plugins: DataFrame
) -> DataFrame:
    """Return the latest version of each plugin compatible with each cluster's OS, release version and mode."""
    platforms = select_with_key(
        releases,
        "release_id",
        lower("operating_system").alias("os"),
        col("version").alias("release"),
    )
    # Compatibility depends only on release and mode, so join plugins to those few pairs instead of every cluster.
    release_modes = (
        clusters.select("release_id", "mode").distinct().join(platforms, "release_id")
    )
    compatible = (
        plugins.withColumn("target", explode("releases"))
        .selectExpr(
            "seq",
            "name",
            "version",
            "lower(target.os) AS os",
            "target.version AS release",
            "target.mode AS modes",
        )
        .join(release_modes, ["os", "release"])
        .where(exists("modes", lambda mode: col("mode").contains(mode)))
        .select("release_id", "mode", "seq", "name", "version")
        .distinct()
        .groupBy("release_id", "mode", "name")
        .agg(
            F.max(_version_sort_key())["version"].alias("version"),
            count("*").alias("records"),
        )
    )
    matched = select_with_key(clusters, "cluster_id", "release_id", "mode").join(
        compatible, ["release_id", "mode"]
    )
    return matched.select("cluster_id", "name", "version", "records")
