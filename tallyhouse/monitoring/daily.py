"""The daily warehouse check, which rebuilds six reports in order."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.monitoring.campaigns import campaign_responses
from tallyhouse.monitoring.catalog import biggest_tables, row_count_delta, row_counts
from tallyhouse.monitoring.freshness import MonitoredTable, table_freshness
from tallyhouse.monitoring.processes import process_anomalies
from tallyhouse.monitoring.sessions import stale_sessions
from tallyhouse.monitoring.summary import build_run_summary
from tallyhouse.sources.run_log import RunLog, step_names
from tallyhouse.sources.warehouse import Warehouse

DELTA_TABLE = "row_count_delta"
BASELINE_TABLE = "row_count_baseline"

# Maps each logged report to its step name in the run log.
LOGGED_STEPS = {
    DELTA_TABLE: "delta",
    "table_freshness": "check_vrb",
    "biggest_tables": "mon_top_biggest_tab",
}


@dataclass(frozen=True)
class DailyInputs:
    """Input datasets for the daily check."""

    snapshots: DataFrame
    watched: Sequence[MonitoredTable]
    process_log: DataFrame
    contacts: DataFrame
    responses: DataFrame
    sessions: DataFrame


def refresh_row_count_delta(
    snapshots: DataFrame, today: date, warehouse: Warehouse
) -> None:
    """Overwrite the row count delta report and save today's counts as tomorrow's baseline.

    Yesterday's counts are read from the baseline if available, falling back to yesterday's snapshot.
    They are retained in today's baseline so that reruns are idempotent.
    """
    yesterday = today - timedelta(days=1)
    previous_counts = row_counts(snapshots, yesterday)
    current_counts = row_counts(snapshots, today)
    if yesterday.isoformat() in (warehouse.progress(BASELINE_TABLE) or ()):
        previous_counts = warehouse.read(BASELINE_TABLE).where(
            col("snapshot_date") == yesterday
        )
    warehouse.commit(
        replace={
            DELTA_TABLE: row_count_delta(previous_counts, current_counts),
            BASELINE_TABLE: previous_counts.unionByName(current_counts),
        },
        progress={BASELINE_TABLE: [yesterday.isoformat(), today.isoformat()]},
    )


def run_daily_check(
    inputs: DailyInputs, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Rebuild the reports sequentially and return a summary of what was written.

    Each report is committed separately. If a step fails, earlier reports remain committed and the
    log has a start entry but no end entry for that step.
    """
    log = RunLog(warehouse, as_of)
    with log.step(LOGGED_STEPS[DELTA_TABLE]):
        refresh_row_count_delta(inputs.snapshots, as_of.date(), warehouse)
    reports = {
        "table_freshness": lambda: table_freshness(inputs.watched, as_of),
        "process_log_anomalies": lambda: process_anomalies(inputs.process_log, as_of),
        "biggest_tables": lambda: biggest_tables(inputs.snapshots, as_of.date()),
        "campaign_responses": lambda: campaign_responses(
            inputs.contacts, inputs.responses, as_of
        ),
        "stale_sessions": lambda: stale_sessions(inputs.sessions, as_of),
    }
    for name, build_report in reports.items():
        with log.step(LOGGED_STEPS[name]) if name in LOGGED_STEPS else nullcontext():
            warehouse.commit(replace={name: build_report()})
    log_steps = {
        name: step_names(LOGGED_STEPS[name]) if name in LOGGED_STEPS else []
        for name in (DELTA_TABLE, *reports)
    }
    return build_run_summary(warehouse, log_steps)
