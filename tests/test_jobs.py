"""Test every catalog job against its reference SQL on sample, edge-case and empty tables.

Query planning dominates the runtime on tables this small, so each fixture runs its jobs concurrently.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from fxloom.queries import catalog
from fxloom.runtime import EmptyInputError
from tests.awkward_tables import write_tables
from tests.support import (
    assert_matches_sql,
    get_test_data_dir,
    large_scale_routes,
    get_executed_plan,
    session_settings,
    get_reference_sql,
)

JOBS = catalog()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
FAIL_ON_EMPTY_PREFIXES = (
    "bronze_snapshot_ingest",
    "silver_dimension_create",
    "gold_",
    "rank_report",
    "serving_",
    "full_run_",
    "knowledge_index_build",
)
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


def assert_scalable_plan(df) -> None:
    plan = get_executed_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def run_selected_jobs(spark, request, data_dir: str) -> dict[str, Future]:
    def run_job(name: str) -> pa.Table:
        result = JOBS[name](spark, data_dir)
        assert_scalable_plan(result)
        return result.toArrow()

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def on_given_tables(spark, request):
    """Run the selected jobs on the sample data, also checking the query plan of every Parquet write."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **options):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        return run_selected_jobs(spark, request, get_test_data_dir("sf0.01"))


@pytest.fixture(scope="module")
def on_awkward_tables(spark, request, awkward_dir):
    with large_scale_routes(spark), session_settings(
        spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}
    ):
        return run_selected_jobs(spark, request, awkward_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def on_empty_tables(spark, request, empty_dir):
    return run_selected_jobs(spark, request, empty_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_sample_data(on_given_tables, name):
    assert_matches_sql(
        on_given_tables[name].result(),
        get_reference_sql(JOBS[name]),
        get_test_data_dir("sf0.01"),
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_edge_cases_on_large_scale_code_paths(
    on_awkward_tables, awkward_dir, name
):
    result = on_awkward_tables[name].result()
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result, get_reference_sql(JOBS[name]), awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_raises_or_returns_no_data_on_empty_tables(
    on_empty_tables, empty_dir, name
):
    future = on_empty_tables[name]
    if name.startswith(FAIL_ON_EMPTY_PREFIXES):
        assert isinstance(future.exception(), EmptyInputError)
    elif name in JOBS_WITH_SQL:
        assert_matches_sql(future.result(), get_reference_sql(JOBS[name]), empty_dir)
    else:
        assert future.result().num_rows == 0
