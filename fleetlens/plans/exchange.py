"""Import and export jobs for asset sheets, fixture files and backups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from fleetlens.operators import fixtures, roster
from fleetlens.operators.lifecycle import compare_tables, insert_nodes
from fleetlens.sources import backup, formats
from fleetlens.sources.json_files import read_json, write_json
from fleetlens.sources.schemas import STATE_TABLES, TABLE_SCHEMAS
from fleetlens.sources.sheets import read_csv, write_sheets
from fleetlens.sources.staging import resolve_output_dir, stage
from fleetlens.sources.tables import Fleet


def roster_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheets_dir: str | None = None,
) -> DataFrame:
    """Load uploaded asset sheets into the roster, rejecting malformed rows and duplicate names or addresses.

    ``sheets_dir`` contains CSV files partitioned as ``sheet=<upload>``. If omitted, pending uploads in the roster
    table are first written to ``uploaded_sheets`` in that layout. Writes the updated ``roster`` and
    ``rejected_uploads``. Row IDs are unique across sheets, so the import is idempotent.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    stored = roster.filter_stored_rows(fleet.roster)
    with fleet.commit("roster_import") as draft:
        if sheets_dir is None:
            sheets_dir = draft.export_path("uploaded_sheets")
            write_sheets(
                roster.filter_uploaded_rows(Fleet(spark, data_dir).roster),
                sheets_dir,
                partition_by=["sheet"],
            )
        validated = stage(
            roster.validate_uploads(
                stage(read_csv(spark, sheets_dir, TABLE_SCHEMAS["roster"])), stored
            )
        )
        draft.replace("roster", roster.merge_uploads(stored, validated))
        draft.append_new(
            "rejected_uploads", validated.where("NOT accepted").drop("accepted"), ["id"]
        )
    return validated.select("id", "mac", "reasons", "accepted")


def roster_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stored roster as CSV with each machine's node status, then read back and return the export."""
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    roster_with_status = roster.with_node_status(
        roster.filter_stored_rows(fleet.roster).drop("sheet"), fleet.nodes
    )
    with fleet.commit("roster_export") as draft:
        path = draft.export("roster_sheet", write_sheets, roster_with_status)
    return read_csv(spark, path, roster_with_status.schema)


def fixture_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    records_dir: str | None = None,
) -> DataFrame:
    """Bulk-load fixture records into the node table, inserting only new keys, and return each record's outcome.

    ``records_dir`` contains JSON Lines files with ``seq`` and ``record`` fields. If omitted, the ``fixture_records``
    table is first written to ``fixture_files`` in that format. Writes the updated ``nodes``, plus
    ``rejected_fixtures`` for records that cannot be parsed or that reference an unknown cluster.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    with fleet.commit("fixture_load") as draft:
        if records_dir is None:
            records_dir = draft.export_path("fixture_files")
            write_json(fleet.fixture_records, records_dir)
        records = read_json(spark, records_dir, TABLE_SCHEMAS["fixture_records"])
        outcomes = stage(fixtures.load_outcomes(records, fleet.nodes, fleet.clusters))
        draft.replace(
            "nodes", insert_nodes(fleet.nodes, fixtures.inserted_nodes(outcomes))
        )
        draft.replace(
            "rejected_fixtures",
            outcomes.where("outcome IN ('unreadable', 'unresolved')").drop("fields"),
        )
    return outcomes.selectExpr(
        "seq",
        "pk",
        "outcome",
        "fields.name",
        "fields.status",
        "fields.cluster_id",
        "fields.meta.cpu.total AS cpu_total",
        "fields.meta.memory.total AS ram_bytes",
    )


def fixture_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dump the node table as fixture records in JSON Lines format, then read back and return the records."""
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    with fleet.commit("fixture_dump") as draft:
        path = draft.export_path("node_fixtures")
        fixtures.dump_records(fleet.nodes, "node", fixtures.NODE_FIELDS).write.json(
            path, ignoreNullFields=True
        )
    return spark.read.text(path, lineSep="\n").selectExpr(
        "bigint(get_json_object(value, '$.pk')) AS pk", "value AS document"
    )


def table_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "nodes",
    fields: Sequence[str] | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Export selected fields of a table as CSV, JSON, ORC or Parquet, then read back and return the export.

    In CSV, nested fields are serialized as JSON and null is written as a backslash followed by N.
    """
    fleet = Fleet.for_writing(spark, data_dir, out_dir)
    schema = formats.get_table_schema(table, fields)
    with fleet.commit("table_export") as draft:
        path = draft.export_path(f"{table}_{file_format}")
        formats.write_table(fleet.table(table).select(schema.names), path, file_format)
    return formats.read_table(spark, path, file_format, schema)


def table_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str,
    source: str,
    file_format: str = "csv",
) -> DataFrame:
    """Overwrite a table from ``source``: a directory of CSV, JSON, ORC or Parquet files, or a JDBC URL."""
    if source.startswith("jdbc:"):
        df = formats.read_database_table(spark, source, table)
    else:
        df = formats.read_table(
            spark, source, file_format, formats.get_table_schema(table)
        )
    return Fleet.for_writing(spark, data_dir, out_dir).publish(table, df)


def _build_counts_df(
    spark: SparkSession, counts: dict[str, int], count_col: str
) -> DataFrame:
    rows = (
        struct(lit(name), lit(count).cast("bigint")) for name, count in counts.items()
    )
    return spark.tvf.inline(array(*rows)).toDF("table_name", count_col)


def fleet_backup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Back up the fleet's state tables to ``out_dir``, which must not already exist."""
    fleet = Fleet(spark, data_dir)
    tables = {name: fleet.table(name) for name in STATE_TABLES}
    return _build_counts_df(
        spark,
        backup.back_up(spark, tables, resolve_output_dir(spark, out_dir)),
        "rows_saved",
    )


def fleet_restore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the completed backup in ``data_dir`` to ``out_dir``, which must not already exist."""
    return _build_counts_df(
        spark,
        backup.restore(spark, data_dir, resolve_output_dir(spark, out_dir)),
        "rows_restored",
    )


def fleet_backup_restore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test recovery by backing up the state tables, restoring them elsewhere and comparing them with the source."""
    fleet, out_dir = Fleet(spark, data_dir), resolve_output_dir(spark, out_dir)
    backup_counts = fleet_backup(spark, data_dir, f"{out_dir}/backup")
    fleet_restore(spark, f"{out_dir}/backup", f"{out_dir}/restored")
    source_tables = {name: fleet.table(name) for name in STATE_TABLES}
    # Read without an explicit schema, since supplying one would mask schema drift.
    restored_tables = {
        name: spark.read.parquet(f"{out_dir}/restored/{name}.parquet")
        for name in STATE_TABLES
    }
    same_schema_tables = [
        name
        for name in STATE_TABLES
        if source_tables[name].dtypes == restored_tables[name].dtypes
    ]
    return (
        backup_counts.join(
            compare_tables(source_tables, restored_tables), "table_name", "left"
        )
        .fillna(0)
        .withColumnRenamed("rows_copied", "rows_restored")
        .withColumn("same_schema", col("table_name").isin(same_schema_tables))
    )
