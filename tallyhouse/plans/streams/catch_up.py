"""Streaming jobs that process all available data, stop, and return their output table.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. For long-running streams,
use :mod:`tallyhouse.streaming` with a trigger interval.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.ingestion.offers import RECEIPTS_TABLE
from tallyhouse.plans import DEFAULT_AS_OF
from tallyhouse.sources.inbox import filter_by_inbox
from tallyhouse.sources.tables import stream_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.campaign_counts import (
    COUNTS_SCHEMA,
    COUNTS_TABLE,
    start_campaign_counts_stream,
)
from tallyhouse.streaming.load_status import (
    STATUS_SCHEMA,
    STATUS_TABLE,
    start_load_status_stream,
)
from tallyhouse.streaming.offer_inbox import watch_offer_directory, watch_offer_inbox
from tallyhouse.streaming.process_alerts import (
    ALERTS_SCHEMA,
    ALERTS_TABLE,
    start_process_alerts_stream,
)


def load_offers_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Load and archive each new offer workbook exactly once, and return each file's load status.

    Files are processed the same way as in ``load_offers``. If ``inbox_dir`` is set, they are read from that directory.
    """
    warehouse = Warehouse(spark, output_dir)
    if inbox_dir:
        watch_offer_directory(
            spark, inbox_dir, warehouse, clock=lambda: as_of, interval=None
        ).awaitTermination()
    else:
        offer_files_df = filter_by_inbox(
            stream_table(spark, data_dir, "landed_files"), "offers"
        )
        watch_offer_inbox(
            offer_files_df, warehouse, clock=lambda: as_of, interval=None
        ).awaitTermination()
    return warehouse.read(RECEIPTS_TABLE).drop("modified_at")


def process_log_alerts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the process log and maintain the alerts table of unfinished and slow runs.

    A run is unfinished until its end event arrives. An alert is retracted if a later row invalidates it.
    """
    warehouse = Warehouse(spark, output_dir)
    start_process_alerts_stream(
        stream_table(spark, data_dir, "process_log"), warehouse, interval=None
    ).awaitTermination()
    return warehouse.read(ALERTS_TABLE, ALERTS_SCHEMA)


def campaign_responses_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream contacts and responses and maintain their counts by campaign, day and channel.

    All days are retained. A response that arrives before its contact is counted once the contact arrives.
    """
    warehouse = Warehouse(spark, output_dir)
    contacts_df = stream_table(spark, data_dir, "contact_history")
    responses_df = stream_table(spark, data_dir, "contact_responses")
    start_campaign_counts_stream(
        contacts_df, responses_df, warehouse, interval=None
    ).awaitTermination()
    return warehouse.read(COUNTS_TABLE, COUNTS_SCHEMA)


def latest_load_upsert_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream load records and upsert the latest load for each warehouse table.

    A late-arriving record increments ``n_loads`` but never overwrites a more recent load.
    """
    warehouse = Warehouse(spark, output_dir)
    start_load_status_stream(
        stream_table(spark, data_dir, "table_loads"), warehouse, interval=None
    ).awaitTermination()
    return warehouse.read(STATUS_TABLE, STATUS_SCHEMA)
