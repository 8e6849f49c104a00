"""Table size and growth reports, built from daily catalog snapshots of multiple databases."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, expr, isnull

from tallyhouse.functions.columns import named_exprs
from tallyhouse.functions.numbers import pretty_size
from tallyhouse.functions.times import start_of_day
from tallyhouse.operators.ordering import with_row_numbers

TABLE_NAME_COLUMNS = ["db_name", "schema_name", "table_name"]

# Relation kinds: ordinary tables and materialized views store data; partitioned tables only report totals.
STORED_KINDS = ("r", "m")
TABLE_KINDS = (*STORED_KINDS, "p")
# System schemas, and working schemas that are excluded from growth tracking.
SYSTEM_SCHEMAS = ("information_schema", "pg_catalog")
WORKING_SCHEMAS = ("dataset", "public", "stage", "store", "work")
# Name prefix of the monitoring tables.
MONITORING_PREFIX = "mon"

LARGE_TABLE_BYTES = 13 * 1024**3
WRITE_OPERATIONS = "inserts + updates + deletes"


def user_tables(
    snapshots: DataFrame, day: date, excluded_schemas: Sequence[str] = ()
) -> DataFrame:
    """Return the tables in the snapshot for ``day``, excluding views, TOAST tables and system schemas."""
    schema = col("schema_name")
    return snapshots.where(
        (col("snapshot_date") == day)
        & col("kind").isin(*TABLE_KINDS)
        & ~schema.isin(*SYSTEM_SCHEMAS, *excluded_schemas)
        & ~schema.startswith("pg_toast")
    )


def row_counts(
    snapshots: DataFrame, day: date, excluded_schemas: Sequence[str] = WORKING_SCHEMAS
) -> DataFrame:
    """Return ``live_rows`` per table name on ``day``. Duplicate names resolve to the highest table id."""
    tracked_tables = user_tables(snapshots, day, excluded_schemas).where(
        ~col("table_name").startswith(MONITORING_PREFIX)
    )
    return tracked_tables.groupBy("snapshot_date", *TABLE_NAME_COLUMNS).agg(
        *named_exprs(live_rows="max_by(live_rows, table_id)")
    )


def row_count_delta(previous_counts: DataFrame, current_counts: DataFrame) -> DataFrame:
    """Compute the change between two days' :func:`row_counts`, including created and dropped tables."""
    return (
        previous_counts.selectExpr(*TABLE_NAME_COLUMNS, "live_rows AS rows_yesterday")
        .join(
            current_counts.selectExpr(*TABLE_NAME_COLUMNS, "live_rows AS rows_today"),
            TABLE_NAME_COLUMNS,
            "full",
        )
        .withColumn("delta", expr("rows_today - rows_yesterday"))
    )


def _formatted_size_columns() -> list[Column]:
    return [
        pretty_size("table_bytes").alias("table_size"),
        pretty_size("total_bytes - table_bytes").alias("index_size"),
        pretty_size("total_bytes").alias("total_size"),
    ]


def biggest_tables(
    snapshots: DataFrame, day: date, excluded_schemas: Sequence[str] = ()
) -> DataFrame:
    """Rank and sort the user tables of all databases by total size, largest first."""
    tables = user_tables(snapshots, day, excluded_schemas)
    ranked = with_row_numbers(
        tables.select(
            "table_id", *TABLE_NAME_COLUMNS, "table_bytes", "total_bytes", "live_rows"
        ),
        [desc_nulls_last("total_bytes"), "table_id"],
        number="size_rank",
    )
    return ranked.select(
        "table_id",
        "size_rank",
        *TABLE_NAME_COLUMNS,
        *_formatted_size_columns(),
        "live_rows",
    )


def cold_large_tables(
    snapshots: DataFrame,
    day: date,
    stats_cutoff: date,
    min_bytes: int = LARGE_TABLE_BYTES,
    max_use_percent: float = 1.0,
    excluded_schemas: Sequence[str] = (),
) -> DataFrame:
    """Find candidates for removal: large tables with few writes per row, not analysed after ``stats_cutoff``."""
    large_tables = user_tables(snapshots, day, excluded_schemas).where(
        col("kind").isin(*STORED_KINDS)
        & ~col("schema_name").startswith("pg_")
        & (col("total_bytes") >= min_bytes)
    )
    usage_columns = named_exprs(
        operations=WRITE_OPERATIONS,
        last_stat_upd="greatest(last_analyze, last_autoanalyze)",
        use_coef=f"if({WRITE_OPERATIONS} = 0, 0D, try_divide(100D * ({WRITE_OPERATIONS}), live_rows))",
    )
    has_stale_stats = isnull("last_stat_upd") | (
        col("last_stat_upd") < start_of_day(stats_cutoff, days_later=1)
    )
    table_usage = large_tables.select(
        "table_id",
        *TABLE_NAME_COLUMNS,
        *_formatted_size_columns(),
        "live_rows",
        *usage_columns,
    )
    return table_usage.where(has_stale_stats & (col("use_coef") < max_use_percent))
