"""Back up and restore tables as Parquet. The manifest is written last to mark a backup as complete."""

import functools
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from fleetlens.sources import files
from fleetlens.sources.staging import run_concurrently

_MANIFEST_FILENAME = "_manifest.json"


def back_up(
    spark: SparkSession, tables: Mapping[str, DataFrame], target_dir: str
) -> dict[str, int]:
    """Copy the tables to ``target_dir``, which must not already exist, and return their row counts."""
    if files.exists(spark, target_dir):
        raise FileExistsError(f"{target_dir} already exists")

    def copy_table(name: str) -> dict:
        observation = Observation()
        tables[name].observe(observation, count("*").alias("rows")).write.parquet(
            f"{target_dir}/{name}.parquet"
        )
        return {
            "rows": observation.get["rows"],
            "schema": tables[name].schema.jsonValue(),
        }

    manifest = dict(
        zip(
            tables,
            run_concurrently(
                spark, *(functools.partial(copy_table, name) for name in tables)
            ),
        )
    )
    files.publish_text(
        spark, f"{target_dir}/{_MANIFEST_FILENAME}", json.dumps(manifest)
    )
    return read_row_counts(spark, target_dir)


def restore(spark: SparkSession, backup_dir: str, target_dir: str) -> dict[str, int]:
    """Restore a completed backup to a new directory that jobs can read, and return the row counts."""
    expected_counts = read_row_counts(spark, backup_dir)
    tables = {
        name: spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            f"{backup_dir}/{name}.parquet"
        )
        for name, entry in _read_manifest(spark, backup_dir).items()
    }
    actual_counts = dict(
        zip(tables, run_concurrently(spark, *(df.count for df in tables.values())))
    )
    if mismatched_tables := [
        name for name in tables if actual_counts[name] != expected_counts[name]
    ]:
        raise ValueError(
            f"the backup in {backup_dir} has lost or gained rows of: {', '.join(mismatched_tables)}"
        )
    return back_up(spark, tables, target_dir)


def read_row_counts(spark: SparkSession, backup_dir: str) -> dict[str, int]:
    return {
        name: entry["rows"] for name, entry in _read_manifest(spark, backup_dir).items()
    }


def _read_manifest(spark: SparkSession, backup_dir: str) -> dict:
    if not files.exists(spark, f"{backup_dir}/{_MANIFEST_FILENAME}"):
        raise FileNotFoundError(f"there is no finished backup in {backup_dir}")
    return json.loads(files.read_text(spark, f"{backup_dir}/{_MANIFEST_FILENAME}"))
