"""Spark session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that the jobs require and apply to any session passed to them.
REQUIRED_SETTINGS = {
    # Data can be heavily skewed toward one cluster, network or log file. Split skewed join partitions even
    # if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep the last value for duplicate keys, as most JSON parsers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no min/max statistics, so timestamp filters cannot skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run many short queries. These three settings cut per-query overhead by avoiding verbose plan
    # descriptions after every stage, session-scoped class loading and recompilation of generated code.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("fleetlens").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings required by the operators to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def with_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting that has no reader or writer option while starting a read or write."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def with_isolated_conf(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rebind ``df`` to a cloned session with one setting overridden, so concurrent queries are unaffected."""
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(key, value)
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(cloned_session._jsparkSession, df._jdf.logicalPlan()),
        cloned_session,
    )


@contextmanager
def with_task_bytes(spark: SparkSession, most: int) -> Iterator[None]:
    """Temporarily cap the target size of file and shuffle partitions at ``most`` compressed bytes."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        for key in (
            "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        ):
            if parse_bytes(spark.conf.get(key)) > most:
                stack.enter_context(with_setting(spark, key, str(most)))
        yield


@contextmanager
def with_shuffle_partitions(spark: SparkSession, least: int) -> Iterator[None]:
    """Temporarily use ``least`` or more shuffle partitions. AQE coalesces small partitions but rarely splits any."""
    key = "spark.sql.shuffle.partitions"
    with with_setting(spark, key, str(max(int(spark.conf.get(key)), least))):
        yield
