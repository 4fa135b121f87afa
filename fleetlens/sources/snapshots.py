"""Versioned table storage with atomic multi-table commits.

Plain Parquet cannot be updated in place, so a run writes each table to a new ``<table>/commit_id=...`` directory
and then publishes one small manifest under ``_commits``. Readers use only the latest manifest, so partial writes from
an interrupted run are never visible, nothing is overwritten, and every earlier version stays readable.
"""

import bisect
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, wait
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fleetlens.sources import files
from fleetlens.sources.staging import submit_in_background

# Maximum number of upserts merged on read; the next upsert compacts the table instead.
MAX_PARTS = 16
_REPLACED_KEYS = "replaced_keys"


def filter_by_keys(
    stored: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    how: str,
    *conditions: Column,
) -> DataFrame:
    """Filter ``stored`` with a null-safe ``left_semi`` or ``left_anti`` join against ``new`` on ``keys``."""
    key_conditions = [
        col(f"stored.{key}").eqNullSafe(col(f"new.{key}")) for key in keys
    ]
    return stored.alias("stored").join(
        new.alias("new"), [*key_conditions, *conditions], how
    )


class SnapshotStore:
    """The committed tables under ``root``. Supports a single writer; a concurrent writer fails to commit.

    ``base`` is the fallback directory for tables not written to this store, and is recorded in the manifests.
    ``as_of`` pins the store to that version, ignoring later commits (time travel).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: str | None = None,
        as_of: int | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = (
            self._count_commits()
            if as_of is None
            else min(as_of, self._count_commits())
        )
        manifest = (
            json.loads(files.read_text(spark, self._manifest_path(self.version)))
            if self.version
            else {}
        )
        self.last_label: str | None = manifest.get("label")
        self.base: str | None = manifest.get("base")
        self._tables: dict[str, list[dict]] = manifest.get("tables", {})
        if base and files.qualify_path(spark, base) != files.qualify_path(spark, root):
            self.base = files.qualify_path(spark, base)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:09d}.json"

    def _count_commits(self) -> int:
        """Count commits by exponential search, which relies on manifests being numbered without gaps."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(1, upper_bound), True, key=is_missing)

    def parts(self, table: str) -> list[dict]:
        """Return a table's parts, oldest first: its last full snapshot and all later incremental writes."""
        return self._tables.get(table, [])

    def parts_with(self, table: str, part: dict) -> list[dict]:
        """Return the parts a table will have once ``part`` is committed. Only the last part keeps table metadata."""
        existing_parts = [] if part["mode"] == "replace" else self.parts(table)
        return [
            *({"path": existing_part["path"]} for existing_part in existing_parts),
            part,
        ]

    def is_fragmented(self, table: str) -> bool:
        return len(self.parts(table)) >= MAX_PARTS

    def paths(self, table: str) -> list[str]:
        return [f"{self.root}/{part['path']}" for part in self.parts(table)]

    def read(self, table: str) -> DataFrame | None:
        """Read the table as last committed, or return None if it was never written to this store."""
        parts = self.parts(table)
        return self.read_parts(table, parts) if parts else None

    def read_parts(self, table: str, parts: Sequence[dict]) -> DataFrame:
        if "schema" not in parts[-1]:
            raise ValueError(
                f"{table} is an export and no table; its files are in {self.root}/{parts[-1]['path']}"
            )
        schema = StructType.fromJson(parts[-1]["schema"])
        keys = parts[-1]["keys"]
        rows = self._scan(self.root, table, parts, schema)
        if keys and len(parts) > 1:
            # Only the upserted keys are shuffled. The first part, which holds most of the data, is just filtered.
            root = (
                f"{self.root}/{_REPLACED_KEYS}"
                if parts[-1].get("keys_apart")
                else self.root
            )
            latest_commits_df = (
                self._scan(root, table, parts[1:], schema)
                .groupBy(*keys)
                .agg(F.max("commit_id").alias("latest"))
            )
            rows = filter_by_keys(
                rows,
                latest_commits_df,
                keys,
                "left_anti",
                col("stored.commit_id") < col("new.latest"),
            )
        return rows.select(schema.names)

    def _scan(
        self, root: str, table: str, parts: Sequence[dict], schema: StructType
    ) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(schema)).add("commit_id", "string")
        )
        return reader.option("basePath", f"{root}/{table}").parquet(
            *(f"{root}/{part['path']}" for part in parts)
        )

    @contextmanager
    def commit(self, label: str) -> Iterator["Draft"]:
        """Yield a draft and commit its writes atomically on exit, unless the block or any write fails."""
        draft = Draft(self, f"{self.version + 1:09d}-{uuid.uuid4().hex[:12]}")
        try:
            yield draft
        finally:
            wait(draft.writes.values())
        for future in draft.writes.values():
            future.result()
        tables = self._tables | {
            name: self.parts_with(name, part) for name, part in draft.tables.items()
        }
        manifest = {"label": label, "base": self.base, "tables": tables}
        files.publish_text(
            self.spark, self._manifest_path(self.version + 1), json.dumps(manifest)
        )
        self.version, self.last_label, self._tables = self.version + 1, label, tables


class Draft:
    """The pending writes of one commit. Writes run concurrently; reading a table blocks until its write completes."""

    def __init__(self, folder: SnapshotStore, commit_id: str):
        self.folder = folder
        self.commit_id = commit_id
        self.tables: dict[str, dict] = {}
        self.writes: dict[str, Future] = {}

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the table's contents with ``rows`` in the next version."""
        self._write(table, rows, "replace", partition_by)

    def append(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self._write(table, rows, "append", partition_by)

    def append_new(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append only rows whose keys are not already in the table. Keys must not be null."""
        stored = self.folder.read(table)
        self.append(
            table,
            rows if stored is None else rows.join(stored, list(keys), "left_anti"),
            partition_by,
        )

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Insert ``rows``, replacing stored rows with matching keys. ``rows`` must be unique on ``keys``."""
        if not self.folder.is_fragmented(table):
            self._write(table, rows, "append", partition_by, keys)
            return
        unmatched_df = filter_by_keys(self.folder.read(table), rows, keys, "left_anti")
        self.replace(table, unmatched_df.unionByName(rows), partition_by)

    def upsert_changed(self, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert only new or changed rows."""
        stored = self.folder.read(table)
        self.upsert(table, rows if stored is None else rows.subtract(stored), keys)

    def replace_groups(
        self,
        table: str,
        rows: DataFrame,
        keys_df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Delete all stored rows matching ``keys_df``, even for keys absent from ``rows``, and insert ``rows``."""
        stored = self.folder.read(table)
        if stored is None or self.folder.is_fragmented(table):
            unmatched_df = (
                rows.limit(0)
                if stored is None
                else filter_by_keys(stored, keys_df, keys_df.columns, "left_anti")
            )
            self.replace(table, unmatched_df.unionByName(rows), partition_by)
            return
        self._write(table, rows, "append", partition_by, keys_df.columns)
        self.tables[table]["keys_apart"] = True
        keys_df.write.parquet(
            f"{self.folder.root}/{_REPLACED_KEYS}/{self.tables[table]['path']}"
        )

    def export_path(self, name: str, mode: str = "replace") -> str:
        """Register an output in this commit and return its path. The caller can write files there in any format."""
        self.tables[name] = {"mode": mode, "path": f"{name}/commit_id={self.commit_id}"}
        return f"{self.folder.root}/{self.tables[name]['path']}"

    def export(
        self, name: str, write_fn: Callable[..., None], rows: DataFrame, **options
    ) -> str:
        """Start ``write_fn(rows, path, **options)`` concurrently with the other writes and return the path."""
        path = self.export_path(name)
        self.writes[name] = submit_in_background(
            self.folder.spark, lambda: write_fn(rows, path, **options)
        )
        return path

    def written(self, table: str) -> DataFrame:
        """Read only the rows that this commit wrote to the table."""
        self.writes[table].result()
        return self.folder.read_parts(table, [self.tables[table]])

    def read(self, table: str) -> DataFrame:
        """Read the table with this commit's pending changes applied."""
        self.writes[table].result()
        return self.folder.read_parts(
            table, self.folder.parts_with(table, self.tables[table])
        )

    def _write(
        self,
        table: str,
        rows: DataFrame,
        mode: str,
        partition_by: Sequence[str] = (),
        keys: Sequence[str] = (),
    ) -> None:
        path = self.export_path(table, mode)
        self.tables[table].update(schema=rows.schema.jsonValue(), keys=list(keys))
        # Rebalance to avoid one small file per task in every partition, and to split skewed partitions.
        writer = (
            rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
            if partition_by
            else rows.write
        )
        self.writes[table] = submit_in_background(
            self.folder.spark, lambda: writer.parquet(path)
        )
