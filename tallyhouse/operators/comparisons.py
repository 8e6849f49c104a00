"""Pairwise tests between groups. They use aggregated group moments, so individual rows are never paired."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from tallyhouse.functions.columns import named_exprs
from tallyhouse.functions.tails import (
    SIGNIFICANCE_LEVEL,
    student_p,
    studentized_range_critical_value,
    studentized_range_p,
)
from tallyhouse.operators.joins import join_null_safe, join_summaries
from tallyhouse.operators.ordering import with_row_numbers

_PAIR_DEGREES = "a.n + b.n - 2"
_POOLED_VARIANCE = f"try_divide(a.squares + b.squares, {_PAIR_DEGREES})"
_POOLED_T = (
    f"try_divide(a.mean - b.mean, sqrt({_POOLED_VARIANCE} * (1 / a.n + 1 / b.n)))"
)


def student_t_test(
    moments: DataFrame,
    group_column: str,
    group_a: Any,
    group_b: Any,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a two-sided, pooled-variance Student's t-test on the mean of ``group_a`` minus that of ``group_b``."""
    a, b = (
        F.max(when(col(group_column) == level, struct("n", "mean", "squares")))
        for level in (group_a, group_b)
    )
    return (
        moments.groupBy(*by)
        .agg(a.alias("a"), b.alias("b"))
        .select(
            *by,
            *named_exprs(n="coalesce(a.n, 0) + coalesce(b.n, 0)", statistic=_POOLED_T),
        )
        .withColumn("p_value", student_p("statistic", "n - 2"))
    )


def _group_pairs(moments: DataFrame, group_column: str, by: Sequence[str]) -> DataFrame:
    """Return the moments ``a`` and ``b`` for each pair of a segment's ``k`` groups, where ``a`` sorts first by name."""
    moment_structs = moments.select(
        *by, struct(col(group_column).alias("name"), "n", "mean", "squares").alias("a")
    )
    numbered = with_row_numbers(moment_structs, ["a.name"], by)
    left = numbered.where("row_no < n_rows").select(
        *by,
        "a",
        *named_exprs(k="n_rows", partner="explode(sequence(row_no + 1, n_rows))"),
    )
    return join_null_safe(
        left,
        numbered.select(*by, *named_exprs(b="a", partner="row_no")),
        [*by, "partner"],
    )


def bonferroni_pairs(
    moments: DataFrame,
    group_column: str,
    by: Sequence[str] = (),
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run Student's t-test on every pair of groups, with Bonferroni-adjusted p-values."""
    pair_stats = _group_pairs(moments, group_column, by).withColumn(
        "t_value", expr(_POOLED_T)
    )
    return pair_stats.withColumn("p_value", student_p("t_value", _PAIR_DEGREES)).select(
        *by,
        *named_exprs(group_a="a.name", group_b="b.name", n_a="a.n", n_b="b.n"),
        "t_value",
        "p_value",
        *named_exprs(
            p_adjusted="nvl2(p_value, least(p_value * k * (k - 1) / 2, 1), NULL)",
            rejected=f"p_adjusted <= {alpha!r}D",
        ),
    )


def tukey_pairs(
    moments: DataFrame,
    group_column: str,
    by: Sequence[str] = (),
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run pairwise Tukey-Kramer tests with simultaneous confidence intervals, pooling variance over all groups."""
    pooled_variance = moments.groupBy(*by).agg(
        *named_exprs(
            degrees="sum(n - 1)", mse="nullif(try_divide(sum(squares), sum(n - 1)), 0)"
        )
    )
    pair_stats = join_summaries(
        _group_pairs(moments, group_column, by), pooled_variance, by
    ).select(
        "*",
        *named_exprs(
            mean_diff="b.mean - a.mean",
            error="sqrt(mse / 2 * (1 / a.n + 1 / b.n))",
            q_value="abs(mean_diff) / error",
        ),
    )
    significance_columns = {
        "p_adjusted": studentized_range_p("q_value", "k", "degrees"),
        "critical": studentized_range_critical_value(alpha, "k", "nullif(degrees, 0)"),
    }
    return pair_stats.withColumns(significance_columns).select(
        *by,
        *named_exprs(group_a="a.name", group_b="b.name", n_a="a.n", n_b="b.n"),
        "mean_diff",
        "q_value",
        "p_adjusted",
        *named_exprs(
            ci_low="mean_diff - critical * error",
            ci_high="mean_diff + critical * error",
            rejected=f"p_adjusted < {alpha!r}D",
        ),
    )
