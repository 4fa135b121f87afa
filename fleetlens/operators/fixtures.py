"""Bulk-load and dump nodes as JSON fixture records of the form ``{pk, model, fields}``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    current_timestamp,
    expr,
    lit,
    lower,
    struct,
)
from pyspark.sql.types import ArrayType

from fleetlens.functions import documents, json_values
from fleetlens.operators.rows import prepare_skew_join, with_computed
from fleetlens.sources.schemas import HARDWARE_SCHEMA

NODE_FIELDS = (
    "name",
    "mac",
    "ip",
    "status",
    "online",
    "progress",
    "error_msg",
    "cluster_id",
    "roles",
)

_RESOLVED_RECORD_SCHEMA = f"""struct<
    model: string, fields: struct<name: string, mac: string, status: string, cluster_id: bigint, meta: {HARDWARE_SCHEMA}>>"""


def dump_records(df: DataFrame, model: str, fields: Sequence[str]) -> DataFrame:
    """Convert rows to fixture records, dropping null array elements. The JSON writer preserves the sorted key order."""
    array_cols = {
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    }
    values = struct(
        *(
            array_compact(name).alias(name) if name in array_cols else name
            for name in sorted(fields)
        )
    )
    return df.select(
        values.alias("fields"), lit(model).alias("model"), col("id").alias("pk")
    )


def load_outcomes(
    records: DataFrame, nodes: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the load outcome of each record as ``(seq, pk, outcome, fields, record)``.

    A record inherits everything except its primary key from its ``extend`` record. Only the first node record with
    an unused key is an insert candidate and has ``fields``; it is ``inserted`` unless it references an unknown cluster.
    """
    parsed = with_computed(records, text=documents.truncate_depth("record"))
    parsed = with_computed(
        parsed, own=json_values.decode("text", "struct<pk: bigint, extend: struct<>>")
    )
    parsed = with_computed(
        parsed,
        inherited=documents.resolve_inheritance(
            expr("if(own.extend IS NULL, NULL, record)"), "extend"
        ),
    )
    parsed = with_computed(
        parsed.withColumn(
            "text", coalesce(documents.truncate_depth("inherited"), "text")
        ),
        resolved=json_values.decode("text", _RESOLVED_RECORD_SCHEMA),
    ).selectExpr("seq", "record", "own IS NOT NULL AS readable", "own.pk", "resolved.*")
    first_seq_by_pk = (
        parsed.where("model = 'node'")
        .groupBy("pk")
        .agg(F.min("seq").alias("first_seq"))
    )
    outcome = expr("""
        CASE WHEN NOT readable THEN 'unreadable'
             WHEN pk IS NULL THEN 'no_pk'
             WHEN model IS DISTINCT FROM 'node' THEN 'other_model'
             WHEN stored_id IS NOT NULL OR seq > first_seq THEN 'exists'
             WHEN fields.cluster_id IS NOT NULL AND known_cluster IS NULL THEN 'unresolved'
             ELSE 'inserted' END""")
    return (
        parsed.join(prepare_skew_join(first_seq_by_pk, "pk"), "pk", "left")
        .join(nodes.selectExpr("id AS stored_id"), expr("pk = stored_id"), "left")
        .join(
            clusters.selectExpr("id AS known_cluster"),
            expr("fields.cluster_id = known_cluster"),
            "left",
        )
        .withColumn("outcome", outcome)
        .selectExpr(
            "seq",
            "pk",
            "outcome",
            "if(outcome IN ('unresolved', 'inserted'), fields, NULL) AS fields",
            "record",
        )
    )


def inserted_nodes(outcomes: DataFrame) -> DataFrame:
    """Convert inserted records to rows for the node table."""
    new_nodes = outcomes.where("outcome = 'inserted'").selectExpr(
        "pk AS id", "fields.*"
    )
    return new_nodes.withColumns(
        {"mac": lower("mac"), "last_seen": current_timestamp()}
    )
