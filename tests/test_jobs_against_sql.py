"""Test that every job with a SQL equivalent matches its reference query on both sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.plans import equivalent_sql
from tallyhouse.plans.catalog import all_jobs
from tests.support.comparing import assert_rows, run_sql
from tests.support.odd_tables import write_edge_case_tables

REFERENCE_SQL = equivalent_sql()


@pytest.fixture(scope="module")
def folders(data_root, data_dir, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("spoiled")
    write_edge_case_tables(data_root / "sf0.001", edge_case_dir)
    return {"ordinary": data_dir, "spoiled": str(edge_case_dir)}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected test's job. Jobs run concurrently because one job leaves most cores idle."""

    def run_job(name, tables):
        result_df = all_jobs()[name](spark, folders[tables])
        return result_df.columns, result_df.collect()

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_job, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "spoiled"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(folders, results, name, tables):
    expected_columns, expected_rows = run_sql(folders[tables], REFERENCE_SQL[name])
    columns, rows = results[name, tables].result()
    assert columns == expected_columns
    assert_rows(rows, expected_rows)
