"""Data freshness report for monitored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, extract, lit

from tallyhouse.functions.times import timestamp_lit
from tallyhouse.operators.joins import union_all


@dataclass(frozen=True)
class MonitoredTable:
    """A table to monitor, with the names of its update time, creation time and business date columns."""

    name: str
    rows: DataFrame
    updated: str
    created: str
    business_date: str | None = None


def table_freshness(tables: Sequence[MonitoredTable], as_of: datetime) -> DataFrame:
    """Return each table's latest timestamps and its business date lag in whole days, as a label such as ``t-1``."""

    def max_timestamp(column: str | None) -> Column:
        return (F.max(column) if column else lit(None)).cast("timestamp_ntz")

    table_summaries = (
        table.rows.agg(
            lit(table.name).alias("name_of_table"),
            max_timestamp(table.updated).alias("last_updated"),
            max_timestamp(table.created).alias("last_created"),
            max_timestamp(table.business_date).alias("max_business_date"),
        )
        for table in tables
    )
    lag_days = extract(lit("DAY"), timestamp_lit(as_of) - col("max_business_date"))
    return union_all(table_summaries).withColumn(
        "lag_label", concat(lit("t-"), lag_days)
    )
