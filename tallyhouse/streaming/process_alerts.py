"""Streaming alerts for process runs that never finished or took too long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import named_exprs
from tallyhouse.monitoring.processes import classify_log_entries, process_name
from tallyhouse.operators.joins import (
    lookup_join,
    materialize_with_stats,
    union_all,
    upserted,
)
from tallyhouse.runtime import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import (
    Progress,
    day_partition_expr,
    key_bucket_expr,
    start_stream,
)

ALERTS_TABLE = "process_alerts"
ALERTS_SCHEMA = "id bigint, name_pr string, created_at timestamp_ntz, next_id bigint, problem string"
MARKERS_TABLE = "process_marks"
# One row per process: its latest marker, minimum ID and the largest gap ever seen between consecutive IDs.
EXTENTS_TABLE = "process_extents"

_MARKER_COLUMNS = ("id", "name_pr", "created_at")


def start_process_alerts_stream(
    log: DataFrame, warehouse: Warehouse, interval: str | None = "1 minute"
) -> StreamingQuery:
    """Create, update and retract alerts as log rows arrive, possibly out of order.

    A late row can fall between any two earlier rows, so all markers are retained. They are stored in a table
    rather than in keyed state, where a high-volume process would skew the state into a single task.
    """
    markers = log.where("name_pr IS NOT NULL").select(
        process_name().alias("process"), *_MARKER_COLUMNS
    )
    return start_stream(markers, warehouse, ALERTS_TABLE, _update_alerts, interval)


def _update_alerts(
    arrivals: DataFrame, warehouse: Warehouse, progress: Progress
) -> None:
    markers = arrivals.withColumn("affected", lit(True))
    if MARKERS_TABLE in warehouse.tables():
        id_ranges = arrivals.groupBy("process").agg(
            *named_exprs(first_id="min(id)", last_id="max(id)")
        )
        known_processes = materialize(
            id_ranges.join(warehouse.read(EXTENTS_TABLE), "process")
        )
        # A process with in-order rows needs only its latest marker. History is read only for late rows.
        latest_markers = known_processes.where("last.id < first_id").select(
            "process", "last.*", *named_exprs(affected="true")
        )
        late_ranges = known_processes.where("last.id > first_id").drop("last")
        markers = markers.unionByName(latest_markers).unionByName(
            _get_surrounding_markers(warehouse.read(MARKERS_TABLE), late_ranges)
        )
    classified = materialize(classify_log_entries(markers).where("affected"))
    starts = classified.where("endswith(name_pr, 'start')").select(
        *_MARKER_COLUMNS, "next_id", "problem"
    )
    extents = classified.select(
        "process",
        struct(*_MARKER_COLUMNS).alias("last"),
        *named_exprs(smallest_id="id", gap="CAST(next_id AS decimal(20)) - id"),
    )
    warehouse.commit(
        replace={
            ALERTS_TABLE: warehouse.stage_merge(
                ALERTS_TABLE, starts, day_partition_expr("created_at"), _merge_alerts
            ),
            EXTENTS_TABLE: warehouse.stage_merge(
                EXTENTS_TABLE,
                _merge_extents(extents),
                key_bucket_expr("process"),
                _merge_extents,
            ),
        },
        append={MARKERS_TABLE: arrivals},
        progress=progress,
    )


def _merge_alerts(alerts: DataFrame, starts: DataFrame) -> DataFrame:
    return upserted(alerts, starts, ["id"]).where("problem IS NOT NULL")


def _merge_extents(*extents: DataFrame) -> DataFrame:
    aggregations = named_exprs(
        last="max(last)", smallest_id="min(smallest_id)", gap="coalesce(max(gap), 0)"
    )
    return union_all(extents).groupBy("process").agg(*aggregations)


def _get_surrounding_markers(
    stored_markers: DataFrame, id_ranges: DataFrame
) -> DataFrame:
    """Return the stored markers within each process's range of new IDs, plus the nearest one on either side.

    Only these markers are re-sorted. The one after the range is context only, as its successor cannot have changed.
    Each neighbour is within the process's largest ID gap or is its first marker, which bounds the IDs to scan.
    """
    id_ranges = materialize_with_stats(
        id_ranges,
        low="bigint(min(greatest(first_id - gap, smallest_id)))",
        high=f"bigint(max(least(greatest(last_id + gap, smallest_id), {2**63 - 1})))",
    )
    candidates = stored_markers.where(
        col("id").between(id_ranges.facts["low"], id_ranges.facts["high"])
    )
    joined = lookup_join(candidates, id_ranges, ["process"], "inner")
    in_range = joined.where("id BETWEEN first_id AND last_id").select(
        "process", *_MARKER_COLUMNS, *named_exprs(affected="true")
    )
    boundary_markers = (
        joined.where("id NOT BETWEEN first_id AND last_id")
        .groupBy("process", *named_exprs(affected="id < first_id"))
        .agg(
            max_by(struct(*_MARKER_COLUMNS), expr("if(id < first_id, id, -id)")).alias(
                "mark"
            )
        )
    )
    return in_range.unionByName(
        boundary_markers.select("process", "mark.*", "affected")
    )
