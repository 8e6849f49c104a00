"""Streaming ingestion of workbooks from the offer inbox."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.ingestion.offers import load_offers
from tallyhouse.runtime import new_scratch_path
from tallyhouse.sources.inbox import scan_directory
from tallyhouse.sources.targets import Target
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import Progress, start_stream, trigger_settings

POLL_INTERVAL = "10 minutes"


def watch_offer_inbox(
    file_stream: DataFrame,
    warehouse: Warehouse,
    clock: Callable[[], datetime] = datetime.now,
    interval: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Load, archive or reject each workbook in the stream once. ``clock`` supplies each batch's run timestamp."""

    def load_batch(files: DataFrame, target: Warehouse, _: Progress) -> None:
        # The load tracks processed files itself, so replaying a batch is already idempotent.
        load_offers(files, target, clock())

    return start_stream(file_stream, warehouse, "offer_inbox", load_batch, interval)


def watch_offer_directory(
    spark: SparkSession,
    path: str,
    target: Target,
    clock: Callable[[], datetime] = datetime.now,
    interval: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Poll a directory and load unprocessed workbooks, identified by path and modification time.

    Spark's file source tracks only paths, so it would miss a workbook re-uploaded under the same name.
    The stream therefore acts only as a timer, and the processed-file records are the only state.
    """

    def poll(*_: object) -> None:
        load_offers(scan_directory(spark, path), target, clock())

    timer_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = timer_stream.writeStream.option(
        "checkpointLocation", new_scratch_path(spark, "ticks")
    ).foreachBatch(poll)
    return writer.trigger(**trigger_settings(interval)).start()
