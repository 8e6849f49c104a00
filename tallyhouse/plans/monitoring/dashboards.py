"""On-demand reports on data marts, scheduler tasks and campaigns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.monitoring import campaigns, datamarts
from tallyhouse.plans import DEFAULT_AS_OF
from tallyhouse.sources.tables import read_table, read_tables


def datamart_status(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the latest load since yesterday for each data mart and each of its sources.

    Only direct sources are included, and tables with no load in that window are omitted. A status that needs
    attention ends in ``TO DAY``.
    """
    return datamarts.datamart_status(
        *read_tables(spark, data_dir, "table_loads", "mart_sources"), as_of.date()
    )


def datamart_readiness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per data mart indicating whether the mart and all its sources are loaded.

    Unlike the status report, this also counts tables with no load since yesterday.
    """
    return datamarts.datamart_readiness(
        *read_tables(spark, data_dir, "table_loads", "mart_sources"), as_of.date()
    )


def datamart_eta(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List each data mart's tasks with their status and estimated start and end times.

    Estimates apply the task's mean queue time and mean duration, taken from successful runs in the last four
    days, to its current run.
    """
    return datamarts.datamart_eta(
        *read_tables(spark, data_dir, "task_runs", "mart_sources"), as_of.date()
    )


def failed_load_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find all data marts affected by a failed load, directly or transitively.

    A table has failed if its latest load since yesterday is neither running nor successful. Use
    ``marts_affected`` to prioritise fixes.
    """
    return datamarts.failed_load_impact(
        *read_tables(spark, data_dir, "table_loads", "mart_sources"), as_of.date()
    )


def unknown_mart_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries in the manually maintained source list that match no load and so never appear on a dashboard.

    Suggests a loaded table if its name differs only in case or in leading or trailing spaces.
    """
    return datamarts.unknown_mart_sources(
        *read_tables(spark, data_dir, "table_loads", "mart_sources")
    )


def daily_load_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Summarise load counts, failures and durations by day and loader, for the last week by default."""
    return datamarts.daily_load_summary(
        read_table(spark, data_dir, "table_loads"), as_of.date(), days
    )


def task_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each task's mean queue time, typical duration and number of slow outliers.

    Only successful runs are included. A run is a slow outlier if its duration exceeds Q3 + 1.5 * IQR.
    """
    return datamarts.task_duration_profile(read_table(spark, data_dir, "task_runs"))


def channel_response_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each campaign's response rate depends on the contact channel.

    Runs a chi-square test of independence between channel and response status, counting each contact once.
    """
    return campaigns.channel_response_test(
        *read_tables(spark, data_dir, "contact_history", "contact_responses")
    )


def unmatched_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses with no matching contact by day and channel.

    Campaign reports exclude these responses, so an increase here indicates missing data in the contact feed.
    """
    return campaigns.unmatched_responses(
        *read_tables(spark, data_dir, "contact_history", "contact_responses")
    )
