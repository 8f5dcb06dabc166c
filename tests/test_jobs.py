"""Tests comparing built-in jobs with reference SQL on sample, edge-case and empty warehouses."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallywatch.jobs import all_jobs
from tallywatch.plain_sql import plain_sql
from tests.support import assert_matches_plain_sql, collect_rows

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if plain_sql(job)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def comparisons(request, spark, harsh_spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons in a thread pool, since small jobs leave most cores idle."""
    warehouses = {
        "sample": (spark, sample_dir),
        "awkward": (harsh_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare_with_sql(warehouse: str, name: str) -> int:
        session, data_dir = warehouses[warehouse]
        return assert_matches_plain_sql(
            JOBS[name](session, data_dir), JOBS[name], data_dir
        )

    selected_cases = [
        (item.callspec.params["warehouse"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("warehouse", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, warehouse, name):
    row_count = comparisons[warehouse, name].result()
    assert (
        row_count > 0 or warehouse == "empty"
    ), "two empty results would agree for no reason"


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_accepts_empty_tables(spark, empty_dir, name):
    expected = [(0, 0, 0, 0)] if name == "approx_report_preview" else []
    assert collect_rows(JOBS[name](spark, empty_dir)) == expected


def test_every_job_has_docstring():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []
