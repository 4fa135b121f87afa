"""Bulk cluster creation, including each cluster's default group, settings and networks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, isnotnull, lit, struct, when

from fleetlens.functions.arrays import or_empty, collect_sorted
from fleetlens.functions.scalars import or_default
from fleetlens.operators import settings
from fleetlens.operators.addressing import derive_pools
from fleetlens.operators.lookups import select_with_key
from fleetlens.operators.rows import (
    get_max_id,
    prepare_skew_join,
    union_all,
    assign_new_ids,
)

# Changes pending deployment on a new cluster.
INITIAL_CHANGES = ["attributes", "networks"]


def validate_requests(
    requests: DataFrame, clusters: DataFrame, releases: DataFrame
) -> DataFrame:
    """Add an ``outcome`` to each request: ``unknown_release``, ``name_taken`` or ``created``.

    Only the first valid request for an unused name is ``created``.
    """
    with_release = requests.join(
        select_with_key(releases, "release_id", lit(True).alias("has_release")),
        "release_id",
        "left",
    )
    first_requests = (
        with_release.where("has_release")
        .groupBy("name")
        .agg(F.min("request_id").alias("winner"))
    )
    outcome = expr(
        "if(has_release IS NULL, 'unknown_release', if(request_id = winner, 'created', 'name_taken'))"
    )
    joined = with_release.join(
        prepare_skew_join(first_requests.join(clusters, "name", "left_anti"), "name"),
        "name",
        "left",
    )
    return joined.select(*requests.columns, outcome.alias("outcome"))


def build_clusters(
    accepted_requests: DataFrame,
    existing: Mapping[str, DataFrame],
    releases: DataFrame,
    site: Mapping[str, str],
) -> DataFrame:
    """Build cluster table rows from accepted requests, with their ``request_id`` and their release's settings.

    New cluster and default group IDs start above those used by the ``existing`` clusters, networks and nodes.
    """
    group_id_dfs = [
        existing["clusters"].select("default_group_id"),
        *(existing[table].select("group_id") for table in ("networks", "nodes")),
    ]
    group_id = (
        col("id")
        - get_max_id(existing["clusters"])
        + get_max_id(union_all(df.toDF("id") for df in group_id_dfs))
    )
    new_clusters = assign_new_ids(
        accepted_requests, existing["clusters"], ["request_id"]
    )
    flat_settings = settings.expand_templates(
        new_clusters, settings.flatten_templates(releases, site), site
    )
    documents = settings.build_json_documents(
        flat_settings, "editable_attrs"
    ).withColumnRenamed("cluster_id", "id")
    default_cols = {
        "status": lit("new"),
        "base_attrs": lit("{}"),
        "replaced_info": lit("{}"),
    }
    derived_cols = {
        "default_group_id": group_id,
        "editable_attrs": or_default("editable_attrs", "{}"),
    }
    return new_clusters.join(documents, "id", "left").withColumns(
        default_cols | derived_cols
    )


def build_networks(
    templates: DataFrame, clusters: DataFrame, existing_networks: DataFrame
) -> DataFrame:
    """Build network table rows from the templates of the new ``clusters``, with default pools and gateways."""
    cluster_keys = select_with_key(
        clusters, "cluster_id", "request_id", col("default_group_id").alias("group_id")
    )
    cluster_templates = (
        templates.withColumnRenamed("id", "template_id")
        .drop("cluster_id", "group_id")
        .join(cluster_keys, "request_id")
    )
    new_networks = assign_new_ids(
        cluster_templates, existing_networks, ["cluster_id", "template_id"]
    )
    pools = derive_pools(new_networks).withColumnRenamed("network_id", "id")
    pool = when(
        isnotnull("first_ip"), expr("array(struct(first_ip AS first, last_ip AS last))")
    )
    with_pools = new_networks.drop("gateway").join(pools, "id", "left")
    address_cols = {"ip_ranges": or_empty(pool), "vips": array().cast("array<string>")}
    return with_pools.withColumns(address_cols).select(existing_networks.columns)


def creation_report(
    validated_requests: DataFrame, clusters: DataFrame, networks: DataFrame
) -> DataFrame:
    """Report each request's outcome, along with any cluster and networks created for it."""
    pool_bounds = (
        get("ip_ranges", 0)[bound].alias(f"{bound}_ip") for bound in ("first", "last")
    )
    network_summary = struct("name", "cidr", "vlan_start", *pool_bounds, "gateway")
    cluster_networks = networks.groupBy("cluster_id").agg(
        collect_sorted(struct("id", network_summary.alias("shown"))).alias("listed")
    )
    created = select_with_key(
        clusters,
        "cluster_id",
        "request_id",
        "status",
        "default_group_id",
        "editable_attrs",
    )
    details = created.join(cluster_networks, "cluster_id", "left").select(
        "request_id",
        "cluster_id",
        "status",
        col("default_group_id").alias("group_id"),
        col("editable_attrs").alias("settings"),
        or_empty("listed.shown").alias("networks"),
        lit(INITIAL_CHANGES).alias("pending_changes"),
    )
    return validated_requests.select("request_id", "name", "outcome").join(
        details, "request_id", "left"
    )
