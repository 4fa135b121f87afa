import os
from pathlib import Path

import pytest

from fleetlens.llm.merge_replay import Vocabulary
from fleetlens.llm.queries import RANKS_FILE, TOKENIZER_FILE, tokenizer_path
from fleetlens.session import with_setting


def _get_env_or_skip(env_var: str) -> str:
    return os.environ.get(env_var) or pytest.skip(f"{env_var} is not set")


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return str(Path(_get_env_or_skip("TEST_DATA_DIR"), "sf0.01"))


@pytest.fixture(scope="session")
def ranks_file() -> str:
    return tokenizer_path(RANKS_FILE, _get_env_or_skip("TOKENIZER_DIR"))


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return tokenizer_path(TOKENIZER_FILE, _get_env_or_skip("TOKENIZER_DIR"))


@pytest.fixture(scope="session")
def vocabulary(ranks_file) -> Vocabulary:
    return Vocabulary.from_file(ranks_file)


@pytest.fixture
def scattered(spark, many_partitions):
    """Make a small table behave like a large one: many partitions, many Arrow batches and no broadcast joins."""
    with (
        with_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
        with_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield
