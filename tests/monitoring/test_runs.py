"""Tests for the reports and log entries written by the daily and monthly runs, including on failure."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, expr, raise_error

from tallyhouse.monitoring import daily, indexes
from tallyhouse.plans import equivalent_sql
from tallyhouse.plans.monitoring.daily import biggest_tables, daily_monitoring_run
from tallyhouse.plans.monitoring.storage import cold_large_tables, monthly_index_audit
from tallyhouse.sources.run_log import LOG_TABLE
from tallyhouse.sources.tables import read_table
from tests.support.comparing import assert_rows, run_sql
from tests.support.files import NOW


def logged_names(warehouse):
    entries = warehouse.read(LOG_TABLE).orderBy("id").collect()
    assert [entry.id for entry in entries] == list(range(1, len(entries) + 1))
    return [entry.name_pr for entry in entries]


def failing(df, *_):
    return df.select(raise_error("made to fail").cast("int").alias("table_id"))


def test_failed_daily_run_keeps_completed_reports_and_can_be_rerun(
    spark, data_dir, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        patch.setattr(daily, "biggest_tables", failing)
        daily_monitoring_run(spark, data_dir, warehouse.root)
    failed_run_entries = [
        "delta_start",
        "delta_end",
        "check_vrb_start",
        "check_vrb_end",
        "mon_top_biggest_tab_start",
    ]
    assert logged_names(warehouse) == failed_run_entries
    assert {"row_count_delta", "table_freshness", "process_log_anomalies"} <= set(
        warehouse.tables()
    )
    assert "campaign_responses" not in warehouse.tables()

    summary = (
        daily_monitoring_run(spark, data_dir, warehouse.root)
        .orderBy("step_no")
        .collect()
    )
    assert logged_names(warehouse) == [
        *failed_run_entries,
        *failed_run_entries,
        "mon_top_biggest_tab_end",
    ]
    assert [name for row in summary for name in row.log_entries] == logged_names(
        warehouse
    )[5:]
    assert [row.report for row in summary if not row.log_entries] == [
        "process_log_anomalies",
        "campaign_responses",
        "stale_sessions",
    ]
    for row in summary[:5]:
        expected = run_sql(data_dir, equivalent_sql()[row.report])[1]
        assert row.rows_written == len(expected)
        assert_rows(warehouse.read(row.report), expected)


def test_row_count_delta_uses_stored_baseline_when_snapshot_is_missing(
    spark, data_dir, warehouse
):
    snapshots_df = read_table(spark, data_dir, "catalog_snapshots")
    for run_date in (NOW.date() - timedelta(days=1), NOW.date(), NOW.date()):
        daily.refresh_row_count_delta(
            snapshots_df.where(col("snapshot_date") == run_date), run_date, warehouse
        )
    assert_rows(
        warehouse.read(daily.DELTA_TABLE),
        run_sql(data_dir, equivalent_sql()["row_count_delta"])[1],
    )


def test_monthly_audit_replaces_reports_atomically(
    spark, data_dir, warehouse, monkeypatch
):
    summary = (
        monthly_index_audit(spark, data_dir, warehouse.root)
        .orderBy("step_no")
        .collect()
    )
    monkeypatch.setattr(
        indexes, "AUDITS", [*indexes.AUDITS[:3], (*indexes.AUDITS[3][:2], failing)]
    )
    with pytest.raises(Exception, match="made to fail"):
        monthly_index_audit(
            spark, data_dir, warehouse.root, as_of=NOW - timedelta(days=1)
        )

    assert len(summary) == 4
    assert logged_names(warehouse) == [
        name for row in summary for name in row.log_entries
    ]
    for row in summary:
        expected = run_sql(data_dir, equivalent_sql()[row.report])[1]
        assert (row.rows_written, row.tables_affected) == (
            len(expected),
            len({record[0] for record in expected}),
        )
        assert_rows(warehouse.read(row.report), expected)


def test_each_audit_runs_between_its_start_and_end_log_entries(
    spark, data_dir, warehouse
):
    monthly_index_audit(spark, data_dir, warehouse.root)
    timestamps = [
        entry.created_at for entry in warehouse.read(LOG_TABLE).orderBy("id").collect()
    ]
    assert timestamps == sorted(timestamps)
    assert all(
        end - start > timedelta(milliseconds=20)
        for start, end in zip(timestamps[::2], timestamps[1::2])
    )


def test_biggest_tables_report_is_written_in_rank_order(spark, data_dir, warehouse):
    biggest_tables(spark, data_dir, warehouse.root)
    report_df = warehouse.read("biggest_tables").orderBy(
        "_metadata.file_name", "_metadata.row_index"
    )
    assert [row.size_rank for row in report_df.collect()] == list(
        range(1, report_df.count() + 1)
    )


def test_statistics_age_threshold_is_relative_to_run_time(spark, data_dir, tmp_path):
    snapshots_df = read_table(spark, data_dir, "catalog_snapshots")
    date_columns = ("snapshot_date", "last_analyze", "last_autoanalyze")
    shifted_df = snapshots_df.withColumns(
        {name: expr(f"{name} + INTERVAL 1 YEAR") for name in date_columns}
    )
    shifted_df.write.parquet(str(tmp_path / "catalog_snapshots.parquet"))
    report_df = cold_large_tables(spark, str(tmp_path), NOW.replace(year=NOW.year + 1))
    assert_rows(
        report_df.drop("last_stat_upd"),
        cold_large_tables(spark, data_dir).drop("last_stat_upd"),
    )
