"""Common lookup joins from a node to its cluster, release and networks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    inline,
    min_by,
    regexp_extract,
    struct,
)

from fleetlens.functions.arrays import ColumnOrName, items, or_empty
from fleetlens.functions.fleet import ADMIN_NETWORK, is_accepted
from fleetlens.operators.rows import prepare_skew_join


def select_with_key(df: DataFrame, join_key: str, *columns: ColumnOrName) -> DataFrame:
    """Select ``id``, aliased to the foreign key name ``join_key``, along with the given columns."""
    return df.select(col("id").alias(join_key), *columns)


def cluster_nodes(
    nodes: DataFrame, clusters: DataFrame, *cluster_columns: ColumnOrName
) -> DataFrame:
    """Inner join nodes to their cluster, adding the given cluster columns."""
    return nodes.join(
        select_with_key(clusters, "cluster_id", *cluster_columns), "cluster_id"
    )


def explode_release_roles(releases: DataFrame) -> DataFrame:
    """Return one row per release and role, with the role's rules as columns."""
    return select_with_key(
        releases, "release_id", inline(items("roles"))
    ).withColumnRenamed("name", "role")


def get_shared_admin_network(networks: DataFrame, *columns: ColumnOrName) -> Column:
    """Return the ``id`` and given columns of the fallback admin network for groups that have none of their own."""
    ungrouped = networks.where(
        (col("name") == ADMIN_NETWORK) & col("group_id").isNull()
    )
    return ungrouped.select(min_by(struct("id", *columns), "id")).scalar()


def with_admin_network(
    nodes: DataFrame, networks: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Add ``admin``: the ``id`` and given columns of the node group's admin network, defaulting to the shared one."""
    admin_by_group = (
        networks.where(col("name") == ADMIN_NETWORK)
        .groupBy("group_id")
        .agg(min_by(struct("id", *columns), "id").alias("admin"))
    )
    shared_admin = get_shared_admin_network(networks, *columns)
    return nodes.join(
        prepare_skew_join(admin_by_group, "group_id"), "group_id", "left"
    ).withColumn("admin", coalesce("admin", shared_admin))


def with_group_networks(
    nodes: DataFrame, networks: DataFrame, network_col: ColumnOrName
) -> DataFrame:
    """Add ``group_networks``. ``nodes`` must have ``default_group_id``, the fallback for a null ``group_id``."""
    networks_by_group = networks.groupBy(col("group_id").alias("home")).agg(
        collect_list(network_col).alias("group_networks")
    )
    joined = nodes.join(
        prepare_skew_join(networks_by_group, "home"),
        expr("coalesce(group_id, default_group_id) = home"),
        "left",
    )
    return joined.withColumn("group_networks", or_empty("group_networks")).drop("home")


def get_assigned_network_ids() -> Column:
    """Return the distinct ids of the networks assigned to any of a node's interfaces."""
    return array_distinct(items(flatten(items("interfaces.network_ids"))))


def with_assigned_networks(
    nodes: DataFrame, networks: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, an array of the ids in ``networks`` that are assigned to the node's interfaces."""
    assigned_networks = (
        nodes.select("id", explode(get_assigned_network_ids()).alias("network_id"))
        .join(select_with_key(networks, "network_id"), "network_id", "left_semi")
        .groupBy("id")
        .agg(collect_list("network_id").alias(output_col))
    )
    return nodes.join(assigned_networks, "id", "left").withColumn(
        output_col, items(output_col)
    )


def filter_accepted_requests(requests: DataFrame, method: str, url: str) -> DataFrame:
    """Return deduplicated accepted requests to a URL. ``ID`` in the URL matches a number, extracted as ``url_id``."""
    pattern = rf"\A{url.replace('ID', '([0-9]+)')}\z"
    prefix, has_id, _ = url.partition("ID")
    # Unlike the regex, the prefix predicate is pushed down to the file scan.
    matches_url = (
        col("url").startswith(prefix) & col("url").rlike(pattern)
        if has_id
        else col("url") == url
    )
    url_id = (
        [regexp_extract("url", pattern, 1).try_cast("bigint").alias("url_id")]
        if has_id
        else []
    )
    matching = requests.where((col("method") == method) & matches_url & is_accepted())
    return matching.select("seq", "ts", "body", *url_id).distinct()
