"""Helpers for writing a stream to a warehouse with exactly-once micro-batch semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.warehouse import Warehouse

# Number of hash buckets in a keyed table. A micro-batch rewrites only the buckets it touches.
KEY_BUCKETS = 32

Progress = Mapping[str, int]
BatchJob = Callable[[DataFrame, Warehouse, Progress], None]


def key_bucket_expr(key: str) -> str:
    """Return the SQL expression that assigns a row to a hash bucket by ``key``."""
    return f"pmod(xxhash64({key}), {KEY_BUCKETS})"


def day_partition_expr(timestamp_column: str) -> str:
    """Return the SQL expression that assigns a row to a daily partition. Null timestamps go to partition 0."""
    return f"coalesce(unix_date(date({timestamp_column})), 0)"


def trigger_settings(interval: str | None) -> dict[str, str | bool]:
    """Return options for a ``processingTime`` trigger, or for ``availableNow`` if ``interval`` is None."""
    return {"processingTime": interval} if interval else {"availableNow": True}


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    job: BatchJob,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``job`` on each micro-batch at the given interval or, if None, until the available data is processed.

    The job must commit once and pass the progress it receives to that commit, so that batches replayed
    after a restart are detected and skipped. The checkpoint is stored under the warehouse root.
    """
    root = warehouse.root

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch uses the stream's own SparkSession, so tables joined to it must use that session too.
        batch_warehouse = Warehouse(batch.sparkSession, root)
        last_committed_id = batch_warehouse.progress(name)
        if last_committed_id is None or batch_id > last_committed_id:
            job(batch, batch_warehouse, {name: batch_id})
        else:
            # Stateful operators save their state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{root}/_streams/{name}"
    )
    return (
        writer.foreachBatch(process_batch).trigger(**trigger_settings(interval)).start()
    )
