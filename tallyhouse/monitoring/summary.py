"""Build the summary that a monitoring run returns to its scheduler."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from tallyhouse.functions.columns import named_exprs
from tallyhouse.operators.joins import union_all
from tallyhouse.runtime import create_literal_df
from tallyhouse.sources.warehouse import Warehouse


def build_run_summary(
    warehouse: Warehouse, report_logs: Mapping[str, list[str]], **distinct_columns: str
) -> DataFrame:
    """Read back each report and return its row count, distinct counts of ``distinct_columns`` and log entries."""
    # One placeholder row per report keeps empty reports in the summary, so a single aggregation covers them all.
    placeholders = create_literal_df(
        warehouse.spark,
        "step_no int",
        [(step_no,) for step_no in range(1, len(report_logs) + 1)],
    )
    report_dfs = (
        warehouse.read(report).select(
            lit(step_no).alias("step_no"), *distinct_columns.values()
        )
        for step_no, report in enumerate(report_logs, start=1)
    )
    count_exprs = named_exprs(
        rows_written="count(*) - 1",
        **{
            name: f"count(DISTINCT {column})"
            for name, column in distinct_columns.items()
        },
    )
    log_entries = array(
        *(lit(names).cast("array<string>") for names in report_logs.values())
    )
    counts = (
        union_all([placeholders.coalesce(1), *report_dfs])
        .groupBy("step_no")
        .agg(*count_exprs)
    )
    index = col("step_no") - 1
    return counts.select(
        lit(list(report_logs))[index].alias("report"),
        "*",
        log_entries[index].alias("log_entries"),
    )
