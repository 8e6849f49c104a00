"""Detect failed and slow runs by pairing each start entry in the process log with the next entry."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    regexp_replace,
    when,
)

from tallyhouse.functions.times import start_of_day, timestamp_lit
from tallyhouse.operators.ordering import with_next_row
from tallyhouse.runtime import materialize

SLOW_THRESHOLD = timedelta(hours=1)
LOOK_BACK_DAYS = 30


def process_name() -> Column:
    """Return ``name_pr`` with one trailing ``_start`` or ``_end`` suffix removed."""
    return regexp_replace("name_pr", r"_(?:start|end)\z", "")


def classify_log_entries(
    log: DataFrame, slow_threshold: timedelta = SLOW_THRESHOLD
) -> DataFrame:
    """Return entries with a non-null name, adding ``next_id`` (within the same process) and ``problem``.

    Only start entries can have a problem. A start is unfinished if it has no successor or is followed
    by another start, and slow if its end is logged more than ``slow_threshold`` later.
    """
    entries = log.where("name_pr IS NOT NULL").withColumn("process", process_name())
    paired = with_next_row(
        entries, ["id", "name_pr", "created_at"], ["id"], ["process"]
    )
    is_unfinished = expr("successor IS NULL OR endswith(successor.name_pr, 'start')")
    is_slow = col("successor.name_pr").endswith("end") & (
        expr("successor.created_at - created_at") > slow_threshold
    )
    problem = when(
        col("name_pr").endswith("start"),
        when(is_unfinished, "unfinished").when(is_slow, "slow"),
    )
    return paired.select(
        *log.columns, col("successor.id").alias("next_id"), problem.alias("problem")
    )


def audit_run_log(
    log: DataFrame, slow_threshold: timedelta = SLOW_THRESHOLD
) -> DataFrame:
    """Return one row per started step in the jobs' own run log, with ``finished`` and ``slow`` flags.

    A step is finished if the next entry for the same process and folder is an end entry.
    """
    entries = log.withColumn("process", process_name())
    paired = with_next_row(
        entries, ["name_pr", "created_at"], ["id"], ["process", "folder"]
    )
    is_finished = expr("endswith(successor.name_pr, '_end') IS TRUE")
    return paired.where("endswith(name_pr, '_start')").select(
        "process",
        "folder",
        is_finished.alias("finished"),
        (
            is_finished & (expr("successor.created_at - created_at") > slow_threshold)
        ).alias("slow"),
        col("created_at").alias("started_at"),
        when(is_finished, col("successor.created_at")).alias("ended_at"),
    )


def process_anomalies(
    log: DataFrame,
    as_of: datetime,
    days: int = LOOK_BACK_DAYS,
    slow_threshold: timedelta = SLOW_THRESHOLD,
    open_starts_are_running: bool = False,
) -> DataFrame:
    """Starts of the last ``days`` calendar days that are unfinished, slow or still running, newest first.

    A start that is neither unfinished nor slow is still running if it is the newest row of the whole
    log and already overdue. With ``open_starts_are_running``, a start that nothing follows is not
    called unfinished either: it is reported as still running once it is overdue.
    """
    is_recent = col("created_at") >= start_of_day(as_of.date(), days_later=1 - days)
    min_id, latest_created_at = (
        log.where(is_recent).agg(F.min("id"), F.max("created_at")).first()
    )
    is_overdue = col("created_at") < timestamp_lit(as_of - slow_threshold)
    is_latest = col("created_at") == timestamp_lit(latest_created_at or as_of)
    problem = coalesce("problem", when(is_latest & is_overdue, "still running"))
    if open_starts_are_running:
        problem = when(isnotnull("next_id"), problem).when(is_overdue, "still running")
    # Filter by id to avoid sorting older entries: a successor may have any date but never a smaller id.
    classified = classify_log_entries(log.where(col("id") >= min_id), slow_threshold)
    starts = classified.where(is_recent & col("name_pr").endswith("start"))
    anomalies = starts.select(*log.columns, problem.alias("problem")).where(
        "problem IS NOT NULL"
    )
    # Materialize first: orderBy samples its input, which would recompute the pairing.
    return materialize(anomalies).orderBy(desc("created_at"), desc("id"))
