"""Jobs that find reclaimable storage: the monthly index audit, its individual reports and cold table detection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.monitoring import catalog, indexes
from tallyhouse.plans import DEFAULT_AS_OF
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse


def _run_and_save_audit(
    audit: Callable[[DataFrame], DataFrame],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    as_of: datetime,
) -> DataFrame:
    tables_df = indexes.audited_tables(
        read_table(spark, data_dir, "catalog_snapshots"), as_of.date()
    )
    return Warehouse(spark, output_dir).replace(audit.__name__, audit(tables_df))


def monthly_index_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    schemas: Sequence[str] = indexes.AUDITED_SCHEMAS,
) -> DataFrame:
    """Rebuild the four index audit reports atomically, log each step and return a summary of the writes.

    A failed run leaves the previous reports and the log unchanged.
    """
    snapshots_df = read_table(spark, data_dir, "catalog_snapshots")
    return indexes.run_index_audit(
        snapshots_df, as_of.date(), Warehouse(spark, output_dir), as_of, schemas
    )


def rarely_used_indexes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Find indexes with fewer than 50 scans that back no foreign key, and flag those that look safe to drop.

    Unique indexes are excluded because they enforce a constraint, except for primary keys, which are included
    and marked as such.
    """
    return _run_and_save_audit(
        indexes.rarely_used_indexes, spark, data_dir, output_dir, as_of
    )


def nullable_indexes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Find non-partial, non-unique indexes whose leading column is nullable.

    A partial index that excludes nulls would be smaller. Results are sorted by index size, descending.
    """
    return _run_and_save_audit(
        indexes.nullable_indexes, spark, data_dir, output_dir, as_of
    )


def overlapping_indexes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Find indexes whose columns are all contained in a later index on the same table.

    Column order is ignored, so each pair needs manual review: an overlap does not prove that an index is
    redundant.
    """
    return _run_and_save_audit(
        indexes.overlapping_indexes, spark, data_dir, output_dir, as_of
    )


def duplicate_indexes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Find groups of indexes with the same columns, operator classes and collations.

    Column order matters but flags are ignored, so a unique index can duplicate a non-unique one.
    """
    return _run_and_save_audit(
        indexes.duplicate_indexes, spark, data_dir, output_dir, as_of
    )


def unindexed_foreign_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Find foreign keys that are not covered by an index.

    Without an index, each change to a parent row requires a full scan of the child table.
    """
    return _run_and_save_audit(
        indexes.unindexed_foreign_keys, spark, data_dir, output_dir, as_of
    )


def cold_large_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find large, rarely written tables that have not been analysed since the first day of last month.

    A table qualifies if it is at least 13 GB and its write count is below 1% of its row count.
    """
    analyze_cutoff = (as_of.date().replace(day=1) - timedelta(days=1)).replace(day=1)
    return catalog.cold_large_tables(
        read_table(spark, data_dir, "catalog_snapshots"), as_of.date(), analyze_cutoff
    )
