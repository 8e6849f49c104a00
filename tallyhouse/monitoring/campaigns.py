"""Campaign response reports."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.columns import named_exprs
from tallyhouse.functions.times import timestamp_lit
from tallyhouse.operators.contingency import outcome_independence

GROUP_KEYS = ["campaign_cd", "contact_date", "channel"]
LOOK_BACK = timedelta(days=7)


def contacted_tasks(contacts: DataFrame) -> DataFrame:
    """Return the distinct contacted tasks per campaign, contact date and channel."""
    dated_contacts = contacts.where("create_dttm IS NOT NULL").withColumn(
        "contact_date", col("create_dttm").cast("date")
    )
    return dated_contacts.select(*GROUP_KEYS, "task_id").distinct()


def count_responses_per_task(responses: DataFrame) -> DataFrame:
    """Count ``responses`` per task. Aggregating before the join avoids fan-out for tasks with many responses."""
    return (
        responses.where("task_id IS NOT NULL")
        .groupBy("task_id")
        .agg(*named_exprs(responses="count(*)"))
    )


def campaign_responses(
    contacts: DataFrame,
    responses: DataFrame,
    as_of: datetime,
    look_back: timedelta = LOOK_BACK,
) -> DataFrame:
    """Count recent contacts and all their responses by campaign, contact date and contact channel."""
    recent_contacts = contacts.where(
        col("create_dttm") > timestamp_lit(as_of - look_back)
    )
    return (
        contacted_tasks(recent_contacts)
        .join(count_responses_per_task(responses), "task_id", "left")
        .groupBy(*GROUP_KEYS)
        .agg(
            *named_exprs(
                communication_amount="count(task_id)",
                response_amount="coalesce(sum(responses), 0)",
            )
        )
    )


def channel_response_test(contacts: DataFrame, responses: DataFrame) -> DataFrame:
    """Run a chi-square test per campaign of whether the response rate depends on the channel."""
    distinct_contacts = (
        contacts.select("campaign_cd", "channel", "task_id").dropna().distinct()
    )
    channel_counts = (
        distinct_contacts.join(count_responses_per_task(responses), "task_id", "left")
        .groupBy("campaign_cd", "channel")
        .agg(*named_exprs(trials="count(*)", successes="count(responses)"))
    )
    results = outcome_independence(channel_counts, ["campaign_cd"])
    return results.withColumnsRenamed(
        {"trials": "n_contacts", "successes": "n_answered"}
    )


def unmatched_responses(contacts: DataFrame, responses: DataFrame) -> DataFrame:
    """Count responses with a null or unknown task by date and channel. The other reports exclude these."""
    date_columns = named_exprs(response_date="date(create_dttm)")
    task_counts = responses.groupBy(*date_columns, "channel", "task_id").agg(
        *named_exprs(responses="count(*)")
    )
    return (
        task_counts.join(contacts.select("task_id").distinct(), "task_id", "left_anti")
        .groupBy("response_date", "channel")
        .agg(
            *named_exprs(
                n_without_task="sum(if(task_id IS NULL, responses, 0))",
                n_unknown_task="sum(if(task_id IS NULL, 0, responses))",
                unknown_tasks="count(task_id)",
            )
        )
    )
