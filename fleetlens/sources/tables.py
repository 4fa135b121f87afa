"""Readers for the fleet tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import prepare
from fleetlens.sources import files
from fleetlens.sources.schemas import TABLE_SCHEMAS
from fleetlens.sources.snapshots import SnapshotStore
from fleetlens.sources.staging import resolve_output_dir


def scan(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small table to the default parallelism so that expensive per-row work uses all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def scan_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream a table's Parquet files in arrival order."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if files.is_directory(spark, f"{folder}/{table}.parquet"):
        return reader.parquet(f"{folder}/{table}.parquet")
    # The file source requires a directory or a glob, so match a single file with a glob.
    return reader.parquet(f"{folder}/{{{table}.parquet}}")


def _table_property(name: str) -> property:
    return property(
        lambda fleet: fleet.table(name), doc=f"A new scan of the {name} table."
    )


class Fleet:
    """The fleet tables in a directory: either raw input files or job output layered on top of them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        base: str | None = None,
        as_of: int | None = None,
    ):
        self.spark = prepare(spark)
        self.stored = SnapshotStore(spark, folder, base, as_of)
        self.commit = self.stored.commit
        self.beneath = Fleet(spark, self.stored.base) if self.stored.base else None
        self.folders = [
            files.qualify_path(spark, folder),
            *(self.beneath.folders if self.beneath else []),
        ]
        self.input_folder = self.folders[-1]
        if self.folders[0] in self.folders[1:]:
            raise ValueError(
                f"{folder} cannot take the output of a job whose input is built on it"
            )

    @classmethod
    def for_writing(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None
    ) -> "Fleet":
        """Open ``out_dir``, including its existing commits, as a writable layer over the tables in ``data_dir``."""
        return cls(spark, resolve_output_dir(spark, out_dir), base=data_dir)

    def find_all(self, name: str) -> list[DataFrame]:
        """Return the table's snapshot from every layer that has one, top layer first."""
        snapshot_df = self.stored.read(name)
        return ([] if snapshot_df is None else [snapshot_df]) + (
            self.beneath.find_all(name) if self.beneath else []
        )

    def table(self, name: str) -> DataFrame:
        """Return the latest committed version of a table, falling back to the input files."""
        snapshot_df = self.stored.read(name)
        if snapshot_df is not None:
            return snapshot_df
        return (
            self.beneath.table(name)
            if self.beneath
            else scan(self.spark, self.input_folder, name)
        )

    def history(self, name: str) -> DataFrame:
        """Union all versions of an input table. New IDs are allocated above these, which may still be referenced."""
        base_df = (
            self.beneath.history(name)
            if self.beneath
            else scan(self.spark, self.input_folder, name)
        )
        if not self.stored.parts(name):
            return base_df
        versions_df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.stored.root}/{name}"
        )
        return base_df.union(versions_df.select(base_df.columns))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the next version of a single table and return the committed table."""
        with self.commit(name) as draft:
            draft.replace(name, df)
        return self.table(name)

    releases = _table_property("releases")
    clusters = _table_property("clusters")
    networks = _table_property("networks")
    nodes = _table_property("nodes")
    roster = _table_property("roster")
    deploy_steps = _table_property("deploy_steps")
    tasks = _table_property("tasks")
    task_messages = _table_property("task_messages")
    agent_reports = _table_property("agent_reports")
    api_requests = _table_property("api_requests")
    fixture_records = _table_property("fixture_records")
    log_lines = _table_property("log_lines")
    deployment_overrides = _table_property("deployment_overrides")
