"""Test every job against its reference SQL and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from haulcast.cli import discover_jobs
from haulcast.operators.skew import MAX_GROUP_ROWS
from haulcast.plans.sql import list_sql_jobs, get_job_sql
from tests.support import (
    TINY_GROUP_ROWS,
    assert_same_table,
    run_query,
    collect_sorted_rows,
    run_sql,
)

JOBS = discover_jobs()
EMPTY_INPUT_ROW_COUNTS = {"key_integrity_audit": 6, "compare_baseline_forecasts": 2}


@pytest.fixture(scope="module")
def results(request, spark):
    """Provide a future for each selected test. Jobs this small barely use one core, so they run concurrently."""

    def run_job(job, tables, folder):
        session = spark.newSession()
        if tables == "awkward":
            session.conf.set(MAX_GROUP_ROWS, TINY_GROUP_ROWS)
        return JOBS[job](session, folder).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["job"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(5)
    yield {
        (job, tables): pool.submit(
            run_job, job, tables, request.getfixturevalue(tables)
        )
        for job, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_reference_sql(request, results, job, tables):
    assert_same_table(
        results[job, tables].result(),
        run_sql(request.getfixturevalue(tables), get_job_sql(job)),
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", sorted(set(JOBS) - {"load_dataset_folder"}))
def test_job_handles_empty_tables(results, job, tables):
    assert len(results[job, tables].result()) == EMPTY_INPUT_ROW_COUNTS.get(job, 0)


@pytest.mark.parametrize("tables", ["only_mapping"])
@pytest.mark.parametrize("job", [name for name in JOBS if name.endswith("_submission")])
def test_forecasts_zero_for_all_ids_when_history_is_empty(
    results, only_mapping, job, tables
):
    expected = run_query(
        only_mapping, "SELECT id, 0 FROM prediction_mapping ORDER BY id"
    )
    assert (
        collect_sorted_rows(results[job, tables].result(), "id", "predicted_weight")
        == expected
    )
