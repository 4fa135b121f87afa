import os
from pathlib import Path

import pytest

from fleetlens.session import build_session, with_setting
from tests.dirty_fleet import write_dirty_fleet, write_fleet

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # The tests run thousands of tiny queries, so favor fast JIT compilation over fully optimized code.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_fleet() -> str:
    return str(
        Path(
            os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"),
            "sf0.01",
        )
    )


@pytest.fixture(scope="session")
def dirty_fleet(spark, tmp_path_factory) -> str:
    return write_dirty_fleet(tmp_path_factory.mktemp("dirty"), seed=1)


@pytest.fixture(scope="session")
def empty_fleet(spark, tmp_path_factory) -> str:
    return write_fleet(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles use all partitions, as large ones do."""
    with with_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
