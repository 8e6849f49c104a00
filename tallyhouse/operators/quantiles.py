"""Exact order statistics for groups of any size, and a cheaper approximate alternative.

Spark's exact ``percentile`` and ``mode`` hold all distinct values of a group in one task's memory.
This module builds a frequency table and computes cumulative counts across tasks instead, so every
statistic becomes an ordinary aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import named_exprs
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_running_totals

WHISKER_IQR_MULTIPLIER = 1.5


def ranked_frequencies(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct ``value``, with its frequency (``copies``) and running and total sums."""
    frequencies = df.groupBy(*by, "value").agg(*named_exprs(copies="count(*)"))
    return with_running_totals(
        frequencies, {"copies": "copies", "value": "copies * value"}, ["value"], by
    )


def row_weight_sql(df: DataFrame) -> str:
    """Return the SQL expression for a row's weight: ``copies`` in a frequency table, otherwise 1."""
    return "copies" if "copies" in df.columns else "1"


def _quantile_bounds_sql(p: float) -> tuple[str, str, str]:
    """Return aggregates for the sorted values on either side of position (n - 1)p, and the interpolation fraction."""
    position = f"(total_copies - 1) * {p!r}D"
    lower, upper = (
        f"max(if(running_copies - copies <= {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return lower, upper, f"max({position} - floor({position}))"


def interpolated_quantile_sql(p: float) -> str:
    """Return a SQL aggregate over :func:`ranked_frequencies` for the quantile with linear interpolation."""
    lower, upper, fraction = _quantile_bounds_sql(p)
    return f"({lower} + ({upper} - {lower}) * {fraction})"


def midpoint_quantile_sql(p: float) -> str:
    """Return a SQL aggregate over :func:`ranked_frequencies` for the quantile with midpoint interpolation."""
    lower, upper, _ = _quantile_bounds_sql(p)
    return f"(({lower} + {upper}) / 2)"


def describe(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact summary statistics of ``value`` per group. Unused output columns are not computed.

    ``std`` is the sample standard deviation, and ``mode_value`` is the smallest of the most frequent values.
    """
    return describe_frequencies(ranked_frequencies(df, by), by)


def describe_frequencies(frequencies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the :func:`describe` statistics from precomputed :func:`ranked_frequencies`."""
    sum_sq = "if(min(value) = max(value), 0, sum(copies * pow(value - total_value / total_copies, 2)))"
    aggregates = named_exprs(
        n="coalesce(sum(copies), 0)",
        mean="max(total_value / total_copies)",
        std=f"sqrt(try_divide({sum_sq}, sum(copies) - 1))",
        min_value="min(value)",
        q1=interpolated_quantile_sql(0.25),
        median=interpolated_quantile_sql(0.5),
        q3=interpolated_quantile_sql(0.75),
        max_value="max(value)",
        mode_value="min_by(value, struct(-copies, value))",
        value_range="max(value) - min(value)",
        iqr_midpoint=f"{midpoint_quantile_sql(0.75)} - {midpoint_quantile_sql(0.25)}",
    )
    return frequencies.groupBy(*by).agg(*aggregates)


def box_summary(
    df: DataFrame, by: Sequence[str] = (), summary: DataFrame | None = None
) -> DataFrame:
    """Compute quartiles, Tukey fences (1.5 * IQR), whiskers and outlier counts per group.

    Pass a precomputed :func:`describe` result as ``summary`` to reuse it; ``df`` may then be a frequency table.
    """
    fences = (describe(df, by) if summary is None else summary).select(
        *by,
        "n",
        "q1",
        "median",
        "q3",
        *named_exprs(
            fence_low=f"q1 - {WHISKER_IQR_MULTIPLIER}D * (q3 - q1)",
            fence_high=f"q3 + {WHISKER_IQR_MULTIPLIER}D * (q3 - q1)",
        ),
    )
    aggregates = named_exprs(
        whisker_low="min(if(value >= fence_low, value, NULL))",
        whisker_high="max(if(value <= fence_high, value, NULL))",
        outliers_low=f"sum(if(value < fence_low, {row_weight_sql(df)}, 0))",
        outliers_high=f"sum(if(value > fence_high, {row_weight_sql(df)}, 0))",
    )
    return (
        lookup_join(df, fences, by, "inner").groupBy(*fences.columns).agg(*aggregates)
    )


def approximate_quartiles(
    df: DataFrame, by: Sequence[str] = (), rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles in one pass with a mergeable sketch, each within ``rank_error * n`` of its exact rank."""
    # Use a higher accuracy than requested to allow for the error added by merging sketches.
    accuracy = round(5 / rank_error)
    summary = df.groupBy(*by).agg(
        *named_exprs(
            n="count(*)",
            min_value="min(value)",
            quartiles=f"percentile_approx(value, array(0.25D, 0.5D, 0.75D), {accuracy})",
            max_value="max(value)",
        )
    )
    quartiles = named_exprs(q1="quartiles[0]", median="quartiles[1]", q3="quartiles[2]")
    return summary.select(*by, "n", "min_value", *quartiles, "max_value")
