"""Check that every job with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chartloom.plans.definitions import has_definition
from chartloom.plans.registry import JOBS
from chartloom.toolkit.skew import HOT_KEY_ROWS, HOT_KEY_SETTING
from tests.support import assert_same_rows, run_sql_definition, collect_records, setting

JOBS_WITH_DEFINITIONS = [name for name in JOBS if has_definition(name)]

# Test datasets and the hot-key row threshold for each.
HOT_KEY_LIMITS = {"sample": HOT_KEY_ROWS, "awkward": 3, "empty": HOT_KEY_ROWS}


def both_results(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    nondeterministic_columns = [
        column
        for column, dtype in result_df.dtypes
        if dtype == "timestamp" or column == "attempt"
    ]
    return collect_records(
        result_df.drop(*nondeterministic_columns)
    ), run_sql_definition(data_dir, name)


@pytest.fixture(scope="module", params=HOT_KEY_LIMITS)
def started_jobs(request, spark):
    """Run the selected jobs concurrently, since a single job leaves most cores idle on small tables."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "started_jobs" in item.fixturenames
    )
    job_names = [
        params["name"]
        for params in selected_params
        if params["started_jobs"] == request.param
    ]
    with setting(
        spark, HOT_KEY_SETTING, HOT_KEY_LIMITS[request.param]
    ), ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(both_results, spark, data_dir, name) for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_output_matches_sql_definition(started_jobs, name):
    assert_same_rows(*started_jobs[name].result())


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_DEFINITIONS]
)
def test_jobs_without_definitions_return_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert JOBS[name](spark, empty_dir).collect() == []
