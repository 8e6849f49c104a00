"""Cleaning and aggregation of daily epidemic case reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from tallyhouse.functions.columns import named_exprs
from tallyhouse.functions.times import parse_date
from tallyhouse.operators.cleaning import (
    deduplicate,
    duplicate_report,
    impute,
    unpivot_measures,
    nullify_non_finite,
    numeric_columns,
)
from tallyhouse.operators.joins import with_totals
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.operators.profiling import missing_profile
from tallyhouse.operators.quantiles import describe
from tallyhouse.runtime import materialize, materialize_with_metrics
from tallyhouse.sources.warehouse import Warehouse

CLEAN_TABLE = "clean_case_reports"

# The two columns with the most missing values. Hard-coded to keep the cleaned table's schema stable.
SPARSE_COLUMNS = ("geo_id", "rate_14d")
UNKNOWN_CATEGORY = "other"
CATEGORY_COLUMNS = ("territory", "territory_code")
MEDIAN_COLUMNS = ("cases", "deaths", "population")
DATE_COLUMNS = ("report_year", "report_month", "report_day")
HIGH_DEATHS_THRESHOLD = 3000


def clean_case_reports(
    reports: DataFrame,
    warehouse: Warehouse,
    drop_columns: Sequence[str] = SPARSE_COLUMNS,
) -> DataFrame:
    """Drop sparse columns, impute missing values and deduplicate the reports.

    Writes the input's missing-value profile, the duplicate count, the cleaned table and summary statistics
    for its numeric columns. Returns the cleaned table.
    """
    imputed = impute(
        reports.drop(*drop_columns),
        dict.fromkeys(CATEGORY_COLUMNS, UNKNOWN_CATEGORY),
        MEDIAN_COLUMNS,
    )
    # An all-null column has no median, so it is the only case where nulls may remain.
    null_checks = {
        name: f"count({name}) IN (0, count(*))"
        for name in (*CATEGORY_COLUMNS, *MEDIAN_COLUMNS)
    }
    deduplicated, check_results = materialize_with_metrics(
        deduplicate(imputed), **null_checks
    )
    if columns_with_nulls := [
        name for name, passed in check_results.items() if not passed
    ]:
        raise RuntimeError(f"gaps remain in {', '.join(columns_with_nulls)}")

    cleaned = deduplicated.drop("copies")
    summary = describe(unpivot_measures(cleaned, numeric_columns(cleaned)), ["measure"])
    warehouse.commit(
        replace={
            "missing_values": missing_profile(nullify_non_finite(reports)),
            "duplicate_report": duplicate_report(deduplicated),
            CLEAN_TABLE: cleaned,
            "summary": summary.drop("mode_value", "value_range", "iqr_midpoint"),
        }
    )
    return warehouse.read(CLEAN_TABLE)


def count_high_death_days(
    reports: DataFrame, threshold: int = HIGH_DEATHS_THRESHOLD
) -> DataFrame:
    """Count the days with more than ``threshold`` reported deaths for each territory that has any."""
    high_death_reports = reports.where(col("deaths") > threshold).fillna(
        UNKNOWN_CATEGORY, ["territory"]
    )
    day_count_expr = f"count(DISTINCT struct({', '.join(DATE_COLUMNS)}))"
    territory_counts = materialize(
        high_death_reports.groupBy("territory").agg(
            *named_exprs(n_reports="count(*)", n_days=day_count_expr)
        )
    )
    return with_totals(
        territory_counts, territory_counts.agg(*named_exprs(total_days="sum(n_days)"))
    )


def compute_cumulative_cases(reports: DataFrame) -> DataFrame:
    """Return daily cases and deaths per territory, with running totals.

    Uses the maximum values when a day has multiple reports, so duplicates are not double-counted.
    Reports without a valid date are dropped.
    """
    report_date = parse_date(concat_ws(".", *reversed(DATE_COLUMNS)))
    daily_counts = (
        reports.fillna(UNKNOWN_CATEGORY, ["territory"])
        .withColumn("report_date", report_date)
        .where("report_date IS NOT NULL")
        .groupBy("territory", "report_date")
        .agg(*named_exprs(cases="max(cases)", deaths="max(deaths)"))
    )
    totals = with_running_totals(
        daily_counts,
        {"cases": "cases", "deaths": "deaths"},
        ["report_date"],
        ["territory"],
    )
    return totals.select(*daily_counts.columns, "running_cases", "running_deaths")
