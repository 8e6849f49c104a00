"""The daily monitoring run and its individual reports. Each report job overwrites and returns its table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.ingestion.feeds import read_sessions
from tallyhouse.monitoring import (
    campaigns,
    catalog,
    daily,
    freshness,
    processes,
    sessions,
)
from tallyhouse.monitoring.freshness import MonitoredTable
from tallyhouse.plans import DEFAULT_AS_OF
from tallyhouse.sources.inbox import read_inbox
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse

# Maps each monitored table to its (update time, creation time, business date) columns.
MONITORED_TIME_COLUMNS = {
    "contact_history": ("record_updated_at", "record_created_at", "create_dttm"),
    "contact_responses": ("record_updated_at", "record_created_at", "create_dttm"),
    "task_runs": ("end_dttm", "queued_dttm", None),
}


def _read_monitored_tables(spark: SparkSession, data_dir: str) -> list[MonitoredTable]:
    return [
        MonitoredTable(name, read_table(spark, data_dir, name), *columns)
        for name, columns in MONITORED_TIME_COLUMNS.items()
    ]


def daily_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the six daily reports in order, log each step and return a summary of the writes.

    If a step fails, earlier reports are retained and the step has a start log entry but no end entry.
    """
    inputs = daily.DailyInputs(
        snapshots=read_table(spark, data_dir, "catalog_snapshots"),
        watched=_read_monitored_tables(spark, data_dir),
        process_log=read_table(spark, data_dir, "process_log"),
        contacts=read_table(spark, data_dir, "contact_history"),
        responses=read_table(spark, data_dir, "contact_responses"),
        sessions=read_sessions(read_inbox(spark, data_dir, "sessions")),
    )
    return daily.run_daily_check(inputs, Warehouse(spark, output_dir), as_of)


def row_count_delta(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Report each table's row count change since yesterday, including new and dropped tables.

    Tables are matched by name, so a dropped and recreated table keeps its history. Scratch schemas are
    excluded.
    """
    warehouse = Warehouse(spark, output_dir)
    daily.refresh_row_count_delta(
        read_table(spark, data_dir, "catalog_snapshots"), as_of.date(), warehouse
    )
    return warehouse.read(daily.DELTA_TABLE)


def table_freshness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Report data freshness for each monitored table.

    A label such as ``t-1`` gives the lag in whole days between the latest business date and the run time.
    """
    report_df = freshness.table_freshness(
        _read_monitored_tables(spark, data_dir), as_of
    )
    return Warehouse(spark, output_dir).replace("table_freshness", report_df)


def process_log_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Processes of the last 30 days that never finished, took over an hour, or are still running.

    Each start is judged by the next row of its process in id order, because times can tie or run backwards.
    """
    report_df = processes.process_anomalies(
        read_table(spark, data_dir, "process_log"), as_of
    )
    return Warehouse(spark, output_dir).replace("process_log_anomalies", report_df)


def biggest_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rank all user tables from largest to smallest, with human-readable sizes.

    Tables are ranked across all databases. Index size is the total size minus the table size.
    """
    report_df = catalog.biggest_tables(
        read_table(spark, data_dir, "catalog_snapshots"), as_of.date()
    )
    return Warehouse(spark, output_dir).replace("biggest_tables", report_df)


def campaign_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Count contacts from the last seven days and their responses by campaign, day and channel.

    Each task counts once per group, with all its responses regardless of their time or channel.
    """
    contacts_df = read_table(spark, data_dir, "contact_history")
    report_df = campaigns.campaign_responses(
        contacts_df, read_table(spark, data_dir, "contact_responses"), as_of
    )
    return Warehouse(spark, output_dir).replace("campaign_responses", report_df)


def stale_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Find stale editor sessions, and dataset inserts that are long-running or started at night.

    The report is advisory and intended for an administrator. A session that violates both rules appears twice.
    """
    report_df = sessions.stale_sessions(
        read_sessions(read_inbox(spark, data_dir, "sessions")), as_of
    )
    return Warehouse(spark, output_dir).replace("stale_sessions", report_df)
