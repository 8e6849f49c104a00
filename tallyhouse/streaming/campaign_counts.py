"""Streaming contact and response counts per campaign, day and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import named_exprs
from tallyhouse.monitoring.campaigns import (
    GROUP_KEYS,
    contacted_tasks,
    count_responses_per_task,
)
from tallyhouse.operators.joins import join_null_safe, lookup_join
from tallyhouse.runtime import materialize, materialize_with_metrics
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import Progress, day_partition_expr, start_stream

COUNTS_TABLE = "campaign_counts"
COUNTS_SCHEMA = """campaign_cd string, contact_date date, channel string,
    communication_amount bigint, response_amount bigint"""
CONTACTS_TABLE = "seen_contacts"
RESPONSES_TABLE = "seen_responses"


def start_campaign_counts_stream(
    contacts: DataFrame,
    responses: DataFrame,
    warehouse: Warehouse,
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Maintain campaign counts from both streams. Events may arrive out of order, even a response before its contact.

    A stream-stream join would hold all responses for a task in one state partition. Instead, each micro-batch
    is reduced to distinct contacts and per-task response counts, and only the delta is added to the report.
    """
    events = contacts.select(
        "task_id",
        "campaign_cd",
        "channel",
        "create_dttm",
        *named_exprs(is_contact="true"),
    ).unionByName(
        responses.select("task_id", *named_exprs(is_contact="false")),
        allowMissingColumns=True,
    )
    return start_stream(events, warehouse, COUNTS_TABLE, _update_counts, interval)


def _read_seen_events(events: DataFrame, warehouse: Warehouse) -> list[DataFrame]:
    """Read the stored contacts and response counts for the tasks in this micro-batch."""
    task_ids, bounds = materialize_with_metrics(
        events.select("task_id").distinct(), low="min(task_id)", high="max(task_id)"
    )
    # Task IDs increase over time, so this range filter lets the scan skip most of the history.
    range_filter = isnull("task_id") | col("task_id").between(
        bounds["low"], bounds["high"]
    )
    return [
        lookup_join(
            warehouse.read(table).where(range_filter),
            task_ids,
            ["task_id"],
            "left_semi",
        )
        for table in (CONTACTS_TABLE, RESPONSES_TABLE)
    ]


def _update_counts(events: DataFrame, warehouse: Warehouse, progress: Progress) -> None:
    new_contacts = contacted_tasks(events.where("is_contact"))
    new_responses = materialize(
        count_responses_per_task(events.where("NOT is_contact"))
    )
    seen_contacts = new_contacts.limit(0)
    seen_responses = new_responses.limit(0)
    if CONTACTS_TABLE in warehouse.tables():
        seen_contacts, seen_responses = _read_seen_events(events, warehouse)
    new_contacts = materialize(
        join_null_safe(new_contacts, seen_contacts, new_contacts.columns, "left_anti")
    )

    # New contacts count all responses to their task so far; previously seen contacts add only the new responses.
    all_responses = (
        seen_responses.unionByName(new_responses)
        .groupBy("task_id")
        .agg(*named_exprs(responses="sum(responses)"))
    )
    new_contact_deltas = new_contacts.join(all_responses, "task_id", "left").select(
        *GROUP_KEYS,
        *named_exprs(
            communication_amount="bigint(task_id IS NOT NULL)",
            response_amount="coalesce(responses, 0)",
        ),
    )
    seen_contact_deltas = seen_contacts.join(new_responses, "task_id").select(
        *GROUP_KEYS,
        *named_exprs(communication_amount="0L", response_amount="responses"),
    )
    staged_counts = warehouse.stage_merge(
        COUNTS_TABLE,
        _merge_counts(new_contact_deltas, seen_contact_deltas),
        day_partition_expr("contact_date"),
        _merge_counts,
    )
    warehouse.commit(
        replace={COUNTS_TABLE: staged_counts},
        append={CONTACTS_TABLE: new_contacts, RESPONSES_TABLE: new_responses},
        progress=progress,
    )


def _merge_counts(counts: DataFrame, more: DataFrame) -> DataFrame:
    aggregations = named_exprs(
        communication_amount="sum(communication_amount)",
        response_amount="sum(response_amount)",
    )
    return counts.unionByName(more).groupBy(*GROUP_KEYS).agg(*aggregations)
