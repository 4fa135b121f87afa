"""Compare each job with its brute-force reference implementation and, where available, its SQL equivalent."""

import os
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from fleetlens.cli import jobs
from fleetlens.plans.sql import load_statements
from fleetlens.sources.schemas import TABLE_SCHEMAS
from tests.brute_force import EXPECTED
from tests.compare import assert_job_result, assert_same_rows

FLEETS = [
    "dirty_fleet",
    "empty_fleet",
    *(["sample_fleet"] if os.environ.get("TEST_DATA_DIR") else []),
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected (job, fleet) pair. Small jobs are latency-bound, so several run concurrently."""

    def run_job(name, input_dir):
        result_df = jobs()[name](spark, input_dir)
        return result_df.dtypes, result_df.toArrow().to_pylist()

    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = dict.fromkeys(
        (item.callspec.params["name"], item.callspec.params["fleet"])
        for item in selected_tests
    )
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, fleet): pool.submit(run_job, name, request.getfixturevalue(fleet))
        for name, fleet in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
@pytest.mark.parametrize("fleet", FLEETS)
def test_job_matches_brute_force(request, results, name, fleet):
    assert_job_result(
        name, *results[name, fleet].result(), request.getfixturevalue(fleet)
    )


@pytest.mark.parametrize("name", load_statements())
@pytest.mark.parametrize("fleet", FLEETS)
def test_job_matches_sql(request, results, name, fleet):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(
                f"{request.getfixturevalue(fleet)}/{table}.parquet"
            ).create_view(table)
        sql_result = connection.sql(load_statements()[name])
        dtypes, rows = results[name, fleet].result()
        assert [column for column, _ in dtypes] == sql_result.columns
        assert_same_rows(rows, sql_result.fetchall())


def test_only_jobs_with_dedicated_tests_lack_brute_force_reference():
    custom_input_jobs = {"create_clusters", "fleet_restore", "table_import"}
    assert set(jobs()) - set(EXPECTED) == custom_input_jobs | {
        "deployment_facts_export",
        "node_failure_risk",
        "fleet_backup",
    }
