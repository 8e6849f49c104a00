"""Streaming job that tracks the latest load status of each warehouse table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import named_exprs
from tallyhouse.operators.joins import upserted
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import Progress, key_bucket_expr, start_stream

STATUS_TABLE = "latest_loads"
STATUS_SCHEMA = """name_table string, id bigint, start_dttm timestamp_ntz, end_dttm timestamp_ntz,
    status string, error_desc string, n_loads bigint"""


def start_load_status_stream(
    loads: DataFrame, warehouse: Warehouse, interval: str | None = "1 minute"
) -> StreamingQuery:
    """Maintain the latest load and the load count for each table. Streaming state is one row per table."""
    latest_load_expr = "max_by(struct(id, start_dttm, end_dttm, status, error_desc), struct(start_dttm, id))"
    latest_loads = (
        loads.where("name_table IS NOT NULL")
        .groupBy("name_table")
        .agg(*named_exprs(latest=latest_load_expr, n_loads="count(*)"))
        .select("name_table", "latest.*", "n_loads")
    )
    return start_stream(
        latest_loads, warehouse, STATUS_TABLE, _upsert, interval, output_mode="update"
    )


def _upsert(changed: DataFrame, warehouse: Warehouse, progress: Progress) -> None:
    upsert_by_table_name = partial(upserted, keys=["name_table"])
    staged_status = warehouse.stage_merge(
        STATUS_TABLE, changed, key_bucket_expr("name_table"), upsert_by_table_name
    )
    warehouse.commit(replace={STATUS_TABLE: staged_status}, progress=progress)
