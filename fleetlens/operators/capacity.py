"""Fleet capacity reporting: node counts, cluster allocation and resource totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    lit,
    replace,
    struct,
    when,
)

from fleetlens.functions.arrays import sorted_set, total
from fleetlens.functions.scalars import BIG_INTEGER, lookup, or_default
from fleetlens.operators.lookups import select_with_key
from fleetlens.operators.rows import union_all

# Headers and labels for the capacity report CSV.
CLUSTER_HEADING = "Environment Name,Node Count"
ROLE_HEADING = "Node role(s),Number of nodes with this configuration"
TOTAL_LABELS = {
    "allocated": "Total number allocated of nodes",
    "unallocated": "Total number of unallocated nodes",
}


def nodes_per_cluster(clusters: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(cluster_id, label, nodes)`` for every cluster, labelled by name. Empty clusters have a count of 0."""
    counts = nodes.groupBy("cluster_id").agg(count("*").alias("nodes"))
    cluster_labels = select_with_key(clusters, "cluster_id", col("name").alias("label"))
    return cluster_labels.join(counts, "cluster_id", "left").fillna({"nodes": 0})


def allocation_totals(nodes: DataFrame) -> DataFrame:
    """Return a single row with the ``allocated``, ``unallocated`` and ``total`` node counts."""
    return nodes.selectExpr(
        "count(cluster_id) AS allocated",
        "count_if(cluster_id IS NULL) AS unallocated",
        "count(*) AS total",
    )


def count_role_combinations(nodes: DataFrame) -> DataFrame:
    """``(label, nodes)`` for each combination of deployed roles, such as ``cinder+compute``."""
    deployed = nodes.select(sorted_set("roles").alias("roles")).where("size(roles) > 0")
    return deployed.groupBy(array_join("roles", "+").alias("label")).agg(
        count("*").alias("nodes")
    )


def capacity_report(clusters: DataFrame, nodes: DataFrame) -> DataFrame:
    """Combine the cluster, allocation and role counts into ``(section, label, nodes, cluster_id)``.

    ``cluster_id`` is set only in the cluster section.
    """
    totals = allocation_totals(nodes)
    sections = {
        "cluster": nodes_per_cluster(clusters, nodes),
        "allocation": totals.unpivot([], totals.columns, "label", "nodes"),
        "roles": count_role_combinations(nodes),
    }
    report = union_all(
        df.withColumn("section", lit(name)) for name, df in sections.items()
    )
    return report.select("section", "label", "nodes", "cluster_id")


def get_latest_snapshot(capacity_log: DataFrame) -> DataFrame:
    """Return the most recent report in the capacity log."""
    latest_ts = capacity_log.select(F.max("reported_at")).scalar()
    return capacity_log.where(col("reported_at") == latest_ts).select(
        "section", "label", "nodes"
    )


def _csv_field(text: Column) -> Column:
    """Quote a CSV field if needed. The report's dialect uses ``|`` as the quote character."""
    quoted = concat(lit("|"), replace(text, lit("|"), lit("||")), lit("|"))
    return when(text.rlike(r"[,|\r\n]"), quoted).otherwise(text)


def to_csv_records(report: DataFrame) -> DataFrame:
    """Format a capacity report as CSV records, with the text in ``line`` and the sort key in ``place``."""
    section_order = {"cluster": 2, "allocation": 3, "roles": 6}
    headings = report.sparkSession.sql(
        "SELECT * FROM VALUES (1, :clusters), (4, ''), (5, :roles) AS headings (block, line)",
        {"clusters": CLUSTER_HEADING, "roles": ROLE_HEADING},
    )
    display_label = when(
        col("section") == "allocation", lookup(TOTAL_LABELS, "label")
    ).otherwise(col("label"))
    counts = report.where(display_label.isNotNull()).withColumns(
        {
            "block": lookup(section_order, "section"),
            "line": concat_ws(",", _csv_field(display_label), "nodes"),
        }
    )
    return union_all([counts, headings]).select(
        struct("block", "cluster_id", "label").alias("place"), "line"
    )


def resource_totals(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Sum nodes, CPUs, memory and disk space for each cluster, for unallocated nodes and for the whole fleet."""
    metrics = {
        "nodes": lit(1),
        "cores": col("meta.cpu.real"),
        "threads": col("meta.cpu.total"),
        "ram_bytes": col("meta.memory.total").cast(BIG_INTEGER),
        "disk_bytes": total("meta.disks.size", BIG_INTEGER),
    }
    cluster_totals = nodes.groupBy("cluster_id").agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )
    sum_exprs = [F.sum(name).alias(name) for name in metrics]
    scopes = {
        "cluster": select_with_key(clusters, "cluster_id").join(
            cluster_totals, "cluster_id", "left"
        ),
        "unallocated": cluster_totals.where("cluster_id IS NULL").agg(*sum_exprs),
        "fleet": cluster_totals.agg(*sum_exprs),
    }
    totals = union_all(
        df.withColumn("scope", lit(scope)) for scope, df in scopes.items()
    )
    return totals.select(
        "scope", "cluster_id", *(or_default(name, 0).alias(name) for name in metrics)
    )
