"""Monthly audit for rarely used, redundant and oversized indexes.

Each snapshot row stores its table's indexes, columns and constraints as arrays. Single-index audits operate
within that row. Audits that compare indexes use a join or aggregation, avoiding a per-table cross join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    explode,
    explode_outer,
    expr,
    inline,
    inline_outer,
)

from tallyhouse.functions.columns import named_exprs
from tallyhouse.monitoring.catalog import WRITE_OPERATIONS
from tallyhouse.monitoring.summary import build_run_summary
from tallyhouse.operators.joins import join_null_safe, union_all
from tallyhouse.sources.run_log import LOG_TABLE, RunLog, step_names
from tallyhouse.sources.warehouse import Warehouse

# Schemas audited by default.
AUDITED_SCHEMAS = ("cdm", "cmdm", "gate")
LOW_SCAN_THRESHOLD = 50

_COMPLETE_INDEXES = """
    transform(table_indexes, i -> struct(
        i.index_id AS index_id, i.index_name AS index_name, i.scans AS scans, i.index_bytes AS index_bytes,
        coalesce(i.cols, array()) AS cols,
        coalesce(i.op_classes, array()) AS op_classes, coalesce(i.collations, array()) AS collations,
        i.is_unique IS TRUE AS is_unique, i.is_primary IS TRUE AS is_primary, i.is_partial IS TRUE AS is_partial))"""


def audited_tables(
    snapshots: DataFrame, day: date, schemas: Sequence[str] = AUDITED_SCHEMAS
) -> DataFrame:
    """Prepare one day's tables as input for the audits, defaulting null arrays to empty and null flags to false."""
    tables = snapshots.where(
        (col("snapshot_date") == day) & col("schema_name").isin(*schemas)
    )
    return tables.select(
        "table_id",
        "table_name",
        "table_bytes",
        *named_exprs(
            operations=WRITE_OPERATIONS,
            indexes=_COMPLETE_INDEXES,
            columns_by_no="map_from_arrays(table_columns.col_no, table_columns)",
            foreign_keys="coalesce(filter(table_constraints, c -> c.kind = 'f' AND size(c.cols) > 0).cols, array())",
        ),
    )


def _column_names_sql(column_numbers: str) -> str:
    return f"""array_join(transform({column_numbers},
        no -> if(columns_by_no[no] IS NULL, 'expression', columns_by_no[no].col_name)), ', ')"""


def _contains_all_sql(outer: str, inner: str) -> str:
    return f"size(array_except({inner}, {outer})) = 0"


def rarely_used_indexes(
    tables: DataFrame, max_scans: int = LOW_SCAN_THRESHOLD
) -> DataFrame:
    """Find primary or non-unique indexes that have fewer than ``max_scans`` scans and cover no foreign key.

    They are flagged ``deletable`` if the table is empty or has no writes, or if two of them have the same columns.
    """
    rare_indexes_sql = f"""filter(indexes, i -> i.scans < {max_scans:d} AND (i.is_primary OR NOT i.is_unique)
        AND NOT exists(foreign_keys, key -> {_contains_all_sql("i.cols", "key")}))"""
    with_counts = tables.withColumn("rare", expr(rare_indexes_sql)).select(
        "*",
        *named_exprs(
            index_count="bigint(size(rare))",
            distinct_index_cols="bigint(size(array_distinct(rare.cols)))",
        ),
    )
    return with_counts.select("*", inline("rare")).select(
        "table_id",
        "index_id",
        "table_name",
        "index_name",
        "is_primary",
        "scans",
        "index_bytes",
        "table_bytes",
        "operations",
        "index_count",
        "distinct_index_cols",
        *named_exprs(
            deletable="(table_bytes = 0 OR operations = 0 OR index_count != distinct_index_cols) IS TRUE"
        ),
    )


def nullable_indexes(tables: DataFrame) -> DataFrame:
    """Find non-partial, non-unique indexes with a nullable leading column, largest first.

    A partial index that excludes nulls would be smaller.
    """
    return (
        tables.select("*", inline("indexes"))
        .withColumn("leading", expr("columns_by_no[get(cols, 0)]"))
        .where(
            "NOT is_unique AND NOT is_partial AND leading IS NOT NULL AND leading.not_null IS NOT TRUE"
        )
        .select(
            "table_id",
            "index_id",
            "table_name",
            "index_name",
            *named_exprs(nullable_field="leading.col_name"),
            "index_bytes",
        )
        .orderBy(desc_nulls_last("index_bytes"), "table_id", "index_id")
    )


def overlapping_indexes(tables: DataFrame, both_directions: bool = False) -> DataFrame:
    """Find indexes whose columns are a subset of those of a higher-id index on the same table.

    With ``both_directions``, also report indexes that are a strict subset of a lower-id index.
    """
    indexes = tables.select("*", explode_outer("indexes").alias("index")).where(
        "index IS NOT NULL"
    )
    # The wider index contains every column of the narrower one, so any of those columns works as the join key.
    # An index with no columns is a subset of every other index, and matches them on a null join key.
    narrow = indexes.select(
        "table_id",
        "table_name",
        *named_exprs(
            narrow="index",
            col_no="array_max(index.cols)",
            intersected_cols=_column_names_sql("index.cols"),
        ),
    )
    wide = indexes.select(
        "table_id",
        *named_exprs(
            wide="index", col_no="explode(array_union(index.cols, array(NULL)))"
        ),
    )
    pair_condition = "wide.index_id > narrow.index_id"
    if both_directions:
        pair_condition += f" OR NOT {_contains_all_sql('narrow.cols', 'wide.cols')}"
    label_exprs = (
        f"concat('idx=', {side}.index_name, ' , size=', {side}.index_bytes)"
        for side in ("narrow", "wide")
    )
    return (
        join_null_safe(narrow, wide.hint("merge"), ["table_id", "col_no"])
        .where(
            f"({pair_condition}) AND {_contains_all_sql('wide.cols', 'narrow.cols')}"
        )
        .select(
            "table_id",
            *named_exprs(index_id="narrow.index_id", covering_index_id="wide.index_id"),
            "table_name",
            "intersected_cols",
            *named_exprs(intersected_indexes=" || '; ' || ".join(label_exprs)),
        )
    )


def duplicate_indexes(tables: DataFrame) -> DataFrame:
    """Find groups of indexes on the same table with identical columns, operator classes and collations."""
    aggregations = named_exprs(
        first_index_id="min(index_id)",
        index_count="count(*)",
        group_bytes="sum(index_bytes)",
        duplicated_indexes="""listagg(concat('idx=', index_name, ', size=', index_bytes), '; ')
            WITHIN GROUP (ORDER BY index_id)""",
    )
    return (
        tables.select("table_id", "table_name", inline_outer("indexes"))
        .groupBy("table_id", "table_name", "cols", "op_classes", "collations")
        .agg(*aggregations)
        .where("index_count > 1")
        .select(
            "table_id",
            "first_index_id",
            "table_name",
            "index_count",
            "group_bytes",
            "duplicated_indexes",
        )
    )


def unindexed_foreign_keys(tables: DataFrame) -> DataFrame:
    """Find foreign keys not covered by any index. These force a full table scan whenever a parent row changes."""
    is_covered_sql = f"exists(indexes, i -> {_contains_all_sql('i.cols', 'key')})"
    uncovered_keys_sql = (
        f"filter(array_distinct(foreign_keys), key -> {is_covered_sql} IS NOT TRUE)"
    )
    return tables.withColumn("key_cols", explode(expr(uncovered_keys_sql))).select(
        "table_id",
        "key_cols",
        "table_name",
        *named_exprs(key_fields=_column_names_sql("key_cols")),
        "table_bytes",
    )


# (report table, run log step name, audit function) for each audit.
AUDITS = (
    ("rarely_used_indexes", "mm_rare_used_indxs", rarely_used_indexes),
    ("nullable_indexes", "mm_nulls_in_indxs", nullable_indexes),
    ("overlapping_indexes", "mm_intersected_indxs", overlapping_indexes),
    ("duplicate_indexes", "mm_duplicated_indxs", duplicate_indexes),
)


def run_index_audit(
    snapshots: DataFrame,
    day: date,
    warehouse: Warehouse,
    as_of: datetime,
    schemas: Sequence[str] = AUDITED_SCHEMAS,
) -> DataFrame:
    """Run the four audits in order, publish their reports in a single commit and return a run summary.

    The start and end of each audit are recorded in the run log.
    """
    tables = audited_tables(snapshots, day, schemas)
    log = RunLog(warehouse, as_of)
    log_steps = {report: step_names(step) for report, step, _ in AUDITS}
    staged, log_entries = {}, []
    for report, _, audit in AUDITS:
        start, end = log_steps[report]
        log_entries.append(log.entries(start))
        staged[report] = warehouse.stage(report, audit(tables))
        log_entries.append(log.entries(end))
    warehouse.commit(
        replace=staged, append={LOG_TABLE: union_all(log_entries).coalesce(1)}
    )
    return build_run_summary(warehouse, log_steps, tables_affected="table_id")
