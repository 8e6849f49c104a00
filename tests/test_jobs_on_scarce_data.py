"""Test that every job completes on empty and single-row tables and returns its documented schema."""

import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.catalog import all_jobs
from tallyhouse.runtime import run_concurrently

# Expected row counts for jobs that return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "run_log_audit": 1,
    "daily_monitoring_run": 6,
    "table_freshness": 3,
    "monthly_index_audit": 4,
    "missing_value_profile": 10,
    "descriptive_study": 4,
    "mean_confidence_intervals": 4,
    "ks_normality": 2,
    "two_region_comparison": 4,
    "bmi_anova_study": 6,
    "order_value_anova": 1,
    "pearson_correlations": 6,
    "naive_bayes_study": 6,
    "svm_kernel_search": 4,
    "knn_grid_search": 12,
}


def read_documented_columns():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    return dict(
        re.findall(
            r"^### `(\w+)`.*?^- Returns: `(.*?)`", text, re.MULTILINE | re.DOTALL
        )
    )


@pytest.mark.parametrize("rows", [0, 1])
def test_all_jobs_handle_empty_and_single_row_input(spark, data_root, tmp_path, rows):
    for path in Path(data_root, "sf0.001").glob("*.parquet"):
        pq.write_table(pq.read_table(path).slice(0, rows), tmp_path / path.name)

    def run_job(job):
        result_df = job(spark, str(tmp_path))
        return ", ".join(map(" ".join, result_df.dtypes)), len(result_df.collect())

    results = run_concurrently(
        spark, {name: partial(run_job, job) for name, job in all_jobs().items()}
    )
    assert {
        name: schema for name, (schema, _) in results.items()
    } == read_documented_columns()
    if rows == 0:
        assert {
            name: count for name, (_, count) in results.items() if count
        } == EMPTY_INPUT_ROW_COUNTS
