"""Chi-square tests on counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from tallyhouse.functions.columns import as_column, named_exprs
from tallyhouse.functions.tails import SIGNIFICANCE_LEVEL, chi_square_p
from tallyhouse.operators.joins import join_summaries
from tallyhouse.runtime import materialize


def _chi_square_term_sql(observed: str, expected: str) -> str:
    """Build SQL for a cell's contribution to the statistic, with Yates' correction at one degree of freedom."""
    return f"if(df = 0, 0, pow(greatest(abs({observed} - {expected}) - if(df = 1, 0.5D, 0), 0), 2) / ({expected}))"


def goodness_of_fit(
    df: DataFrame,
    column: str,
    expected: Mapping[Any, float] | Sequence[Any],
    by: Sequence[str] = (),
    weight: str = "1",
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Test in each group whether the levels of ``column`` occur in the expected proportions.

    ``expected`` maps levels to proportions, or lists equally likely levels. Rows with any other level are
    excluded. For pre-aggregated input, ``weight`` names the count column.
    """
    proportions = (
        dict(expected)
        if isinstance(expected, Mapping)
        else dict.fromkeys(expected, 1.0)
    )
    if not proportions or min(proportions.values()) <= 0:
        raise ValueError("every expected share must be positive")
    level = as_column(column)
    row_weight = expr(weight)
    observed = array(
        *(F.sum(when(level == name, row_weight).otherwise(0)) for name in proportions)
    )
    counts = (
        df.where(level.isin(*proportions))
        .groupBy(*by)
        .agg(F.sum(row_weight).alias("n"), observed.alias("observed"))
    )
    expected_counts = [
        f"(n * {proportion / sum(proportions.values())!r}D)"
        for proportion in proportions.values()
    ]
    statistic = " + ".join(
        f"pow(observed[{i}] - {count}, 2) / {count}"
        for i, count in enumerate(expected_counts)
    )
    return (
        counts.select(
            *by, "n", *named_exprs(statistic=statistic, df=f"{len(proportions) - 1}L")
        )
        .withColumn("p_value", chi_square_p("statistic", "df"))
        .withColumn("rejected", col("p_value") < alpha)
    )


def independence_tests(
    df: DataFrame,
    pairs: Mapping[str, tuple[Column | str, Column | str]],
    weight: str = "1",
) -> DataFrame:
    """Test named pairs of categorical columns for independence, in one pass over ``df``.

    Returns each test's full contingency table of observed and expected counts, including empty cells, with
    its statistic, degrees of freedom and p-value on each row. Each test skips rows with a null in its pair.
    """
    cell_structs = (
        struct(
            lit(name).alias("test_name"),
            as_column(row_variable).cast("string").alias("row_level"),
            as_column(col_variable).cast("string").alias("col_level"),
        )
        for name, (row_variable, col_variable) in pairs.items()
    )
    cell_keys = ["test_name", "row_level", "col_level"]
    observations = (
        df.select(inline(array(*cell_structs)), *named_exprs(amount=weight))
        .dropna()
        .where("amount > 0")
    )
    counts = materialize(
        observations.groupBy(*cell_keys).agg(*named_exprs(observed="sum(amount)"))
    )

    row_totals = counts.groupBy("test_name", "row_level").agg(
        *named_exprs(row_total="sum(observed)")
    )
    col_totals = counts.groupBy("test_name", "col_level").agg(
        *named_exprs(col_total="sum(observed)")
    )
    test_totals = counts.groupBy("test_name").agg(
        *named_exprs(
            total="sum(observed)",
            df="(count(DISTINCT row_level) - 1) * (count(DISTINCT col_level) - 1)",
        )
    )
    contingency_table = (
        row_totals.join(test_totals, "test_name")
        .join(col_totals, "test_name")
        .join(counts, cell_keys, "left")
        .select(
            *cell_keys,
            "df",
            *named_exprs(
                observed="coalesce(observed, 0)",
                expected="double(row_total) * col_total / total",
            ),
        )
    )
    results = (
        contingency_table.groupBy("test_name", "df")
        .agg(
            *named_exprs(
                statistic=f"sum({_chi_square_term_sql('observed', 'expected')})"
            )
        )
        .select(
            "test_name",
            "statistic",
            "df",
            chi_square_p("statistic", "df").alias("p_value"),
        )
    )
    return contingency_table.drop("df").join(results, "test_name")


def outcome_independence(level_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Test in each group whether the success rate differs between levels.

    ``level_counts`` has one row per group and level, with its ``trials`` and ``successes`` counts.
    """
    level_counts = materialize(level_counts)
    totals = level_counts.groupBy(*by).agg(
        *named_exprs(
            rate="sum(successes) / sum(trials)",
            df="if(sum(successes) IN (0, sum(trials)), 0, count(*) - 1)",
        )
    )
    success_term = _chi_square_term_sql("successes", "trials * rate")
    failure_term = _chi_square_term_sql("trials - successes", "trials * (1 - rate)")
    agg_exprs = named_exprs(
        trials="sum(trials)",
        successes="sum(successes)",
        statistic=f"sum({success_term} + {failure_term})",
    )
    return (
        join_summaries(level_counts, totals, by)
        .groupBy(*by)
        .agg(*agg_exprs, *named_exprs(df="max(df)"))
        .withColumn("p_value", chi_square_p("statistic", "df"))
    )
