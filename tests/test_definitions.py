"""Every deterministic job must match its SQL definition."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tallymill.cli import JOBS
from tallymill.definitions import load_definition
from tallymill.sources.schemas import SCHEMAS
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_data_equal,
    append_input_file,
    make_df,
    query,
    settings,
)

# The sample has no holdings, so the returns tests check these jobs using their own holdings data.
JOBS_REQUIRING_HOLDINGS = {"portfolio_weights", "portfolio_performance"}


def run_selected_jobs(
    request: pytest.FixtureRequest, spark, folder: str
) -> dict[str, Future]:
    """Run the jobs whose tests use the requesting fixture and return their futures by job name.

    Each job uses only one core on inputs this small, so batch jobs run concurrently.
    """

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, folder).drop("last_run").toArrow()

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        return {
            name: (stream_pool if name.startswith("stream_") else batch_pool).submit(
                run_job, name
            )
            for name in job_names
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, sample) -> dict[str, Future]:
    return run_selected_jobs(request, spark, sample)


@pytest.fixture(scope="module")
def on_rough_sample(request, spark, rough_sample) -> dict[str, Future]:
    with settings(spark, NO_BROADCAST_SETTINGS):
        return run_selected_jobs(request, spark, rough_sample)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory) -> dict[str, Future]:
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_input_file(folder, name, [])
    return run_selected_jobs(request, spark, str(folder))


@pytest.mark.parametrize("name", [name for name in JOBS if name != "crawl_reviews"])
def test_job_on_empty_tables(on_empty_tables, name):
    rows = on_empty_tables[name].result().to_pylist()
    if table_count := {"marketplace_refresh": 4, "marketing_refresh": 9}.get(name):
        assert [(row["row_count"], row["total"]) for row in rows] == [
            (0, None)
        ] * table_count
    else:
        assert rows == []


@pytest.mark.parametrize(
    ("columns", "rows"),
    [
        ("key int, value double", [(1, 1.0), (2, 2.000001)]),
        ("key int, value double", [(1, 1.0), (2, None)]),
        ("key int, value double", [(1, 1.0), (2, 2.0), (2, 2.0)]),
        ("key bigint, value double", [(1, 1.0), (2, 2.0)]),
    ],
)
def test_assert_data_equal_detects_differences(columns, rows):
    with pytest.raises(AssertionError):
        assert_data_equal(
            make_df("key int, value double", [(1, 1.0), (2, 2.0)]),
            make_df(columns, rows),
        )
