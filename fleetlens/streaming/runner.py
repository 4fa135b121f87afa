"""Run a stream into an output directory with exactly-once semantics."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, timestamp_seconds

from fleetlens.functions.scalars import utc_date
from fleetlens.operators.folds import Fold
from fleetlens.operators.rows import where_in
from fleetlens.session import with_shuffle_partitions, with_task_bytes
from fleetlens.sources import files
from fleetlens.sources.snapshots import Draft, SnapshotStore, filter_by_keys
from fleetlens.sources.staging import resolve_output_dir, scratch_scope, stage
from fleetlens.sources.tables import Fleet, scan_stream

FILES_PER_BATCH = 1_000
# Spark sizes tasks by compressed bytes but sorts uncompressed rows. Event text is highly repetitive, so rows are
# at least ten times larger in memory.
_BYTES_PER_TASK = 8 << 20
_PARTITIONS_PER_SPLIT = 2


class Once(NamedTuple):
    """Identifies redelivered rows by their ``keys``, within the day given by the ``time`` column."""

    keys: Sequence[str]
    time: str


class StreamJob:
    """A streaming job that reads from ``data_dir`` and stores its checkpoint and output tables in ``out_dir``.

    Tables that are not streamed provide the initial state.

    Each micro-batch is written as one atomic commit, labelled with the batch ID. If Spark replays a batch after a
    restart, an already published commit is skipped, and an unpublished one has had no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        out_dir: str | None,
        files_per_batch: int,
    ):
        self.spark = spark
        self.name = name
        self.files_per_batch = files_per_batch
        self.fleet = Fleet(spark, data_dir)
        self.stored = SnapshotStore(
            spark, resolve_output_dir(spark, out_dir), base=data_dir
        )
        if self.stored.version and not self.stored.last_label.startswith(f"{name} "):
            raise ValueError(
                f"{self.stored.root} holds the output of another job; a stream needs a folder of its own"
            )
        self.progress = f"{self.stored.root}/_progress"
        if self.stored.version and not files.exists(spark, self.progress):
            raise ValueError(
                f"{self.progress} is missing, so new batches could not be told from those committed"
            )

    def source(self, table: str) -> DataFrame:
        return scan_stream(
            self.spark, self.fleet.input_folder, table, self.files_per_batch
        )

    def run(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, Draft], None],
        dedup: Once | None = None,
        staged: bool = True,
    ) -> None:
        """Call ``handler(batch_df, draft)`` on each available micro-batch, deduplicating first if ``dedup`` is set.

        The task count scales with the batch size to keep task size bounded. Pass ``staged=False`` if the batch is
        a plain projection of the source files, since a staged copy would be no cheaper to read.
        """

        @scratch_scope(self.spark)
        def on_batch(batch_df: DataFrame, batch_id: int | str) -> None:
            label = f"{self.name} batch {batch_id}"
            if label == self.stored.last_label:
                return
            num_partitions = _PARTITIONS_PER_SPLIT * batch_df.rdd.getNumPartitions()
            if dedup:
                # Duplicates are rare, so repartition first: map-side deduplication would sort a whole file for no gain.
                batch_df = batch_df.repartition(*dedup.keys).dropDuplicates(
                    list(dedup.keys)
                )
            with with_shuffle_partitions(batch_df.sparkSession, num_partitions):
                if staged:
                    # Staging reads the batch once and moves it from the stream's session to the main session.
                    batch_df = stage(batch_df, self.spark)
                with with_shuffle_partitions(
                    self.spark, num_partitions
                ), self.stored.commit(label) as draft:
                    handler(
                        self._unseen(batch_df, dedup, draft) if dedup else batch_df,
                        draft,
                    )

        writer = stream_df.writeStream.foreachBatch(on_batch).option(
            "checkpointLocation", self.progress
        )
        with with_task_bytes(self.spark, _BYTES_PER_TASK):
            writer.trigger(availableNow=True).start().awaitTermination()
        if not self.stored.version:
            on_batch(self.spark.createDataFrame([], stream_df.schema), "without input")

    def _unseen(self, batch_df: DataFrame, dedup: Once, draft: Draft) -> DataFrame:
        """Drop rows seen in earlier batches and append the new keys to ``seen_rows`` in the draft's commit.

        Keys in that table never expire. Duplicates are exact copies, so only the batch's day partitions are read.
        """
        day_col = utc_date(coalesce(dedup.time, timestamp_seconds(lit(0)))).alias("day")
        if (seen_df := self.stored.read("seen_rows")) is not None:
            batch_days = [
                row.day for row in batch_df.select(day_col).distinct().collect()
            ]
            batch_df = stage(
                batch_df.join(
                    seen_df.where(col("day").isin(batch_days)),
                    list(dedup.keys),
                    "left_anti",
                )
            )
        draft.append(
            "seen_rows", batch_df.select(*dedup.keys, day_col), partition_by=["day"]
        )
        return batch_df

    def fold(
        self, draft: Draft, table: str, aggregation: Fold, df: DataFrame
    ) -> DataFrame:
        """Merge ``df`` into a stored aggregate table and return the updated rows for the affected keys."""
        aggregated_df = stage(aggregation(df))
        if (existing_df := self.stored.read(table)) is not None:
            affected_df = filter_by_keys(
                existing_df, aggregated_df, aggregation.keys, "left_semi"
            )
            aggregated_df = stage(aggregation(affected_df.unionByName(aggregated_df)))
        draft.upsert(table, aggregated_df, aggregation.keys)
        return aggregated_df

    def to_refresh(self, table: str, aggregated_df: DataFrame) -> DataFrame:
        """Return the input rows matching the aggregate's single key, or all rows if the table is not yet stored."""
        input_df = self.fleet.table(table)
        return (
            where_in(input_df, "id", aggregated_df.select(aggregated_df.columns[0]))
            if self.stored.parts(table)
            else input_df
        )
