"""Correlation, least-squares regression, and forecasts from a shifted series."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, inline, lit, row_number, struct

from tallyhouse.functions.columns import named_exprs, quoted
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_running_totals, with_lead_value
from tallyhouse.runtime import materialize

FORECAST_HORIZON = 14


def pearson_correlations(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's ``r`` for every pair of measures in one pass, using the ``n`` rows where both are finite."""

    def correlate_pair(col_a: str, col_b: str) -> Column:
        pair = f"{quoted(col_a)}, {quoted(col_b)}"
        r = f"try_divide(regr_sxy({pair}), sqrt(regr_sxx({pair})) * sqrt(regr_syy({pair})))"
        names = lit(col_a).alias("measure_a"), lit(col_b).alias("measure_b")
        return struct(
            *names,
            *named_exprs(
                n=f"regr_count({pair})", r=f"if(abs({r}) > 1, sign({r}), {r})"
            ),
        )

    entries = array(
        *(correlate_pair(*pair) for pair in combinations(sorted(measures), 2))
    )
    finite_df = df.select(*by, *(finite_or_null(name).alias(name) for name in measures))
    return (
        finite_df.groupBy(*by)
        .agg(entries.alias("entries"))
        .select(*by, inline("entries"))
    )


def with_linear_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Add each group's least-squares fit (``n_fit``, ``slope``, ``intercept``) and the row's ``fitted`` value.

    The fit uses the rows where both columns are finite, and is null with fewer than two distinct ``x`` values.
    """
    pairs = df.select(*by, finite_or_null(x).alias("x"), finite_or_null(y).alias("y"))
    coefficients = pairs.groupBy(*by).agg(
        *named_exprs(
            n_fit="regr_count(y, x)",
            slope="regr_slope(y, x)",
            intercept="regr_intercept(y, x)",
        )
    )
    return lookup_join(df, coefficients, by).withColumn(
        "fitted", col("intercept") + col("slope") * finite_or_null(x)
    )


def shift_forecast(
    series: DataFrame, by: Sequence[str] = (), horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Regress the ``value`` from ``horizon`` rows later on the current value, per series.

    Rows are ordered by ``row_no``. Adds ``value_ahead``, the fit columns and ``predicted``. The
    predictions on the last ``horizon`` rows of a series are its forecast.
    """
    shifted = materialize(with_lead_value(series, horizon, by))
    return with_linear_fit(shifted, "value", "value_ahead", by).withColumnRenamed(
        "fitted", "predicted"
    )


def backtest_shift_forecast(
    series: DataFrame, by: Sequence[str], horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Run a walk-forward backtest of :func:`shift_forecast`, using only the data available at each row.

    A row counts as a trial once its fit has ``horizon`` distinct earlier values. Errors are reported alongside
    those of a naive no-change baseline. All fits come from one set of running sums, so the cost is linear.
    """
    shifted = with_lead_value(series, horizon, by).select(
        *by, "row_no", *named_exprs(x="value", value="value_ahead")
    )
    with_outcomes = with_lead_value(shifted, horizon, by).withColumnsRenamed(
        {"value": "y", "value_ahead": "outcome"}
    )
    observations = materialize(with_outcomes.where("y IS NOT NULL"))
    first_occurrences = (
        observations.where("x IS NOT NULL")
        .groupBy(*by, "x")
        .agg(*named_exprs(row_no="min(row_no)"))
    )
    trial_starts = (
        first_occurrences.withColumn(
            "nth", row_number().over(Window.partitionBy(*by).orderBy("row_no"))
        )
        .where(col("nth") == horizon)
        .select(*by, *named_exprs(first_trial="row_no", origin="x"))
    )
    # Centre on an early value of the series to avoid losing precision in the sums when values are large.
    dx, dy = "(x - origin)", "(y - origin)"
    sum_exprs = {
        "n": "nvl2(x, 1, 0)",
        "x": dx,
        "y": f"nvl2(x, {dy}, 0)",
        "xx": f"{dx} * {dx}",
        "xy": f"{dx} * {dy}",
    }
    sums = with_running_totals(
        lookup_join(observations, trial_starts, by, "inner"), sum_exprs, ["row_no"], by
    )
    slope = "try_divide(running_n * running_xy - running_x * running_y, running_n * running_xx - running_x * running_x)"
    forecast = (
        f"origin + running_y / running_n + {slope} * ({dy} - running_x / running_n)"
    )
    trials = sums.where("row_no >= first_trial").select(
        *by, *named_exprs(error=f"{forecast} - outcome", naive="y - outcome")
    )
    metrics = named_exprs(
        n_trials="count(naive)",
        mae="avg(abs(error))",
        rmse="sqrt(avg(error * error))",
        naive_mae="avg(abs(naive))",
        naive_rmse="sqrt(avg(naive * naive))",
    )
    return (
        series.select(*by)
        .unionByName(trials, allowMissingColumns=True)
        .groupBy(*by)
        .agg(*metrics)
    )
