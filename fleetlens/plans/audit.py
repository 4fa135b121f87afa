"""Jobs that maintain and export the audit trail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fleetlens.functions.scalars import or_default, utc_date
from fleetlens.operators import audit
from fleetlens.operators.rows import where_not_in
from fleetlens.sources.json_files import read_json, write_json
from fleetlens.sources.tables import Fleet


def request_audit_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an audit log of classified actions with hashed actor IDs from the request log.

    Appends only new rows to ``request_audit``, which is partitioned by date, and returns that table.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    audit_records = audit.audit_requests(fleet.api_requests).withColumn(
        "date", utc_date("ts")
    )
    with fleet.commit("request_audit_log") as draft:
        draft.append_new("request_audit", audit_records, ["seq"], partition_by=["date"])
    return fleet.table("request_audit").drop("date")


def task_audit_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain one audit row per task with its start, end, outcome and responding nodes.

    Upserts into ``task_audit``, so messages processed in a later run update the existing rows.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    audit_records = audit.audit_tasks(
        fleet.tasks, fleet.task_messages, earlier=fleet.stored.read("task_audit")
    )
    with fleet.commit("task_audit_log") as draft:
        draft.upsert_changed("task_audit", audit_records, ["task_id"])
    return fleet.table("task_audit").drop("ended_seq")


def task_payload_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact task payloads, keeping only allowlisted paths so they can be exported without exposing secrets."""
    return audit.redact_payloads(Fleet(spark, data_dir).tasks)


def audit_export_unsent(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site_uid: str = "site-1",
) -> DataFrame:
    """Export the audit rows that no collector has acknowledged, then read back and return the export.

    Each JSON line in ``audit_export`` is one chunk of envelopes. ``exported_audit_rows`` is updated in the same
    commit, so each row is exported exactly once and later runs resume from the next chunk number.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    unsent_requests = fleet.api_requests.where(audit.is_unacknowledged())
    chunk_offset = lit(0)
    if (exported_rows := fleet.stored.read("exported_audit_rows")) is not None:
        unsent_requests = where_not_in(
            unsent_requests, "seq", exported_rows.select("seq")
        )
        chunk_offset = exported_rows.select(or_default(F.max("chunk_no"), 0)).scalar()
    chunks = audit.export_chunks(
        audit.audit_requests(unsent_requests), site_uid, chunk_offset
    )
    with fleet.commit("audit_export_unsent") as draft:
        draft.append(
            "exported_audit_rows",
            chunks.selectExpr("explode(envelopes.external_id) AS seq", "chunk_no"),
        )
        write_json(chunks, draft.export_path("audit_export", mode="append"))
    envelopes = read_json(
        spark, fleet.stored.paths("audit_export"), chunks.schema
    ).selectExpr("chunk_no", "inline(envelopes)")
    return envelopes.select(
        "external_id",
        "site_uid",
        "chunk_no",
        "body.action_name",
        "body.actor_id",
        "body.ts",
    )


def request_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles and distinct actors per route and day from the request log."""
    return audit.latency_profile(Fleet(spark, data_dir).api_requests)
