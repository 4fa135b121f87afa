"""Stage intermediate tables in the cluster's shared directory so that they survive executor loss."""

import functools
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from fleetlens.session import with_isolated_conf, with_setting
from fleetlens.sources.files import NO_CHECKSUM_FILES, TemporaryFolder

# Skip .crc and _SUCCESS files: Parquet pages have their own checksums, and a staged table is read only after its
# write has returned.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    **NO_CHECKSUM_FILES,
}
# Halve the row group size so that two open files buffer no more than one does at Parquet's 128 MB default.
_TWO_FILE_OPTIONS = {"parquet.block.size": 64 << 20, **NO_CHECKSUM_FILES}
_scoped_temp_dir: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_scratch", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave it unset, and then gets Hadoop's ``hadoop.tmp.dir``.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a unique shared temporary path that is deleted on application exit."""
    return (
        out_dir
        or f"{_get_app_temp_dir(spark, get_shared_dir(spark)).path}/run-{uuid.uuid4().hex}"
    )


@functools.cache
def _get_app_temp_dir(spark: SparkSession, shared: str) -> TemporaryFolder:
    return TemporaryFolder(spark, shared)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged inside the block when it exits. Tables staged outside a scope last until application exit."""
    temp_dir = TemporaryFolder(spark, get_shared_dir(spark))
    token = _scoped_temp_dir.set(temp_dir)
    try:
        yield
    finally:
        _scoped_temp_dir.reset(token)
        temp_dir.remove()


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` to Parquet and read them back. Pass ``spark`` to bind the result to another session.

    This truncates lineage like ``checkpoint()``, but downstream steps get column pruning and accurate size statistics
    for join planning. A checkpoint keeps the size estimate, which grows without bound in a loop.
    """
    spark = spark or rows.sparkSession
    temp_dir = _scoped_temp_dir.get() or _get_app_temp_dir(spark, get_shared_dir(spark))
    path = f"{temp_dir.path}/{uuid.uuid4().hex}"
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_partitioned(rows: DataFrame, flag_col: str) -> DataFrame:
    """Stage ``rows`` partitioned by a boolean column so that filters on it can prune partitions."""
    spark = rows.sparkSession
    temp_dir = _scoped_temp_dir.get() or _get_app_temp_dir(spark, get_shared_dir(spark))
    path = f"{temp_dir.path}/{uuid.uuid4().hex}"
    # Avoid a sort: Spark sorts a task's rows by the flag once this many writers are open, and a boolean needs only two.
    unsorted_df = with_isolated_conf(
        rows, "spark.sql.maxConcurrentOutputFileWriters", "3"
    )
    unsorted_df.write.options(**_TWO_FILE_OPTIONS).partitionBy(flag_col).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build_fn`` and free the disk space used by its intermediate steps.

    Shuffle files are deleted as soon as the table they feed is staged, and intermediate tables as soon as the final
    result is staged.
    """
    outer_context = copy_context()
    with scratch_scope(spark), with_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        return outer_context.run(stage, build_fn())


def stage_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Stage ``rows`` and compute the aggregate ``metric`` in the same pass. The metric is 0 for empty input."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, metric.alias("number")))
    return staged_df, observation.get.get("number") or 0


def stage_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage ``rows`` and count those matching ``condition`` (all rows by default)."""
    return stage_with_metric(
        rows, count("*") if condition is None else count_if(condition)
    )


def submit_in_background(spark: SparkSession, fn: Callable) -> Future:
    """Run ``fn`` on a background thread that inherits the caller's Spark job group."""
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(copy_context().run, inheritable_thread_target(spark)(fn))
    pool.shutdown(wait=False)
    return future


def run_concurrently(spark: SparkSession, *fns: Callable) -> list:
    """Run independent Spark operations concurrently and return their results in argument order."""
    futures = [submit_in_background(spark, fn) for fn in fns]
    return [future.result() for future in futures]
