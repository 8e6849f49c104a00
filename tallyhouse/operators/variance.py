"""Analysis of variance (ANOVA). The data is scanned once and reduced to three sufficient statistics per group."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.functions.columns import named_exprs
from tallyhouse.functions.tails import chi_square_p, f_p
from tallyhouse.operators.joins import join_summaries
from tallyhouse.runtime import collect_bounded, create_literal_df, materialize

MAX_DESIGN_CELLS = 1_000_000


def group_moments(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's ``n``, ``mean`` and ``squares`` (sum of squared deviations) for mean and variance tests."""
    return materialize(partial_moments(df, by))


def partial_moments(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pre-aggregate moments at a finer grain, such as per join key, for :func:`pooled_moments`."""
    moments = named_exprs(
        n="count(value)", mean="avg(value)", squares="var_pop(value) * count(value)"
    )
    return df.groupBy(*by).agg(*moments)


def pooled_moments(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial moments into :func:`group_moments`, avoiding catastrophic cancellation."""
    # Subgroups of equal size have equal weight, so the built-in variance applies. There are few distinct sizes.
    by_size = partials.groupBy(*by, "n").agg(
        *named_exprs(
            rows="sum(n)",
            centre="avg(mean)",
            scatter="sum(squares) + var_pop(mean) * sum(n)",
        )
    )
    window = Window.partitionBy(*by)
    with_mean = by_size.withColumn(
        "overall", expr("sum(rows * centre)").over(window) / F.sum("rows").over(window)
    )
    moments = named_exprs(
        n="sum(rows)",
        mean="if(min(centre) = max(centre), min(centre), max(overall))",
        squares="sum(scatter) + if(min(centre) = max(centre), 0, sum(rows * pow(centre - overall, 2)))",
    )
    return materialize(with_mean.groupBy(*by).agg(*moments))


def one_way_anova(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run the F-test for equal group means within each ``by`` segment. The result is null where undefined."""
    grand_means = moments.groupBy(*by).agg(
        *named_exprs(grand_mean="sum(n * mean) / sum(n)")
    )
    aggregates = named_exprs(
        n="coalesce(sum(n), 0)",
        n_groups="count(*)",
        ss_between="if(max(mean) > min(mean), sum(n * pow(mean - grand_mean, 2)), 0)",
        ss_within="coalesce(sum(squares), 0)",
    )
    f_value = "try_divide(try_divide(ss_between, n_groups - 1), try_divide(ss_within, n - n_groups))"
    return (
        join_summaries(moments, grand_means, by)
        .groupBy(*by)
        .agg(*aggregates)
        .select("*", *named_exprs(f_value=f_value))
        .withColumn("p_value", f_p("f_value", "n_groups - 1", "n - n_groups"))
    )


def one_way_anova_table(moments: DataFrame, factor: str) -> DataFrame:
    """Format :func:`one_way_anova` as an ANOVA table with a factor row and a residual row."""
    return one_way_anova(moments).selectExpr(
        f"""
        stack(2, '{factor}', ss_between, greatest(n_groups - 1, 0), f_value, p_value,
                 'residual', ss_within, n - n_groups, NULL, NULL) AS (term, sum_sq, df, f_value, p_value)"""
    )


def bartlett_test(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run Bartlett's test for equal group variances per segment. The result is null if any group is constant."""
    dof = "sum(n - 1)"
    uncorrected = f"{dof} * ln(sum(squares) / {dof}) - sum((n - 1) * ln(try_divide(squares, n - 1)))"
    correction = f"1 + (sum(try_divide(1, n - 1)) - 1 / {dof}) / (3 * (count(*) - 1))"
    is_testable = "count(*) > 1 AND every((squares > 0) IS TRUE)"
    statistic = (
        f"CASE WHEN {is_testable} THEN greatest({uncorrected}, 0) / ({correction}) END"
    )
    result = moments.groupBy(*by).agg(
        *named_exprs(n="coalesce(sum(n), 0)", n_groups="count(*)", statistic=statistic)
    )
    return result.withColumn("p_value", chi_square_p("statistic", "n_groups - 1"))


def two_way_anova_table(moments: DataFrame, factor_a: str, factor_b: str) -> DataFrame:
    """Compute the Type II ANOVA table for two factors and their interaction from per-cell moments.

    The design may be unbalanced and have empty cells. Fitting the additive model solves a small linear
    system with one unknown per level of the lower-cardinality factor, regardless of the row count.
    """
    columns = [factor_a, factor_b, "n", "mean", "squares"]
    design = pd.DataFrame(
        collect_bounded(moments.select(*columns), MAX_DESIGN_CELLS, "design cells"),
        columns=columns,
    )
    if design[factor_a].nunique() * design[factor_b].nunique() > MAX_DESIGN_CELLS:
        raise ValueError(
            f"more than {MAX_DESIGN_CELLS} design cells, counting the empty ones"
        )
    ss_residual = float(design["squares"].sum())
    residual_dof = int(design["n"].sum()) - len(design)
    rows = [("residual", ss_residual, residual_dof, None)]
    for term, (sum_sq, dof) in _type_two_sums_of_squares(
        design, factor_a, factor_b
    ).items():
        sum_sq = max(float(sum_sq), 0.0) if dof else 0.0
        f_value = (
            sum_sq / dof / (ss_residual / residual_dof)
            if dof and residual_dof and ss_residual
            else None
        )
        rows.append((term, sum_sq, int(dof), f_value))
    table = create_literal_df(
        moments.sparkSession,
        "term string, sum_sq double, df bigint, f_value double",
        rows,
    )
    return table.coalesce(1).withColumn(
        "p_value", f_p("f_value", "df", str(residual_dof))
    )


def _type_two_sums_of_squares(
    design: pd.DataFrame, factor_a: str, factor_b: str
) -> dict[str, tuple[float, int]]:
    """Return each term's sum of squares and degrees of freedom."""
    interaction = f"{factor_a}:{factor_b}"
    if design.empty:
        return dict.fromkeys((factor_a, factor_b, interaction), (0.0, 0))
    row_factor, col_factor = sorted(
        (factor_a, factor_b), key=lambda factor: design[factor].nunique()
    )
    counts = (
        design.pivot(index=row_factor, columns=col_factor, values="n")
        .fillna(0)
        .to_numpy(float)
    )
    means = (
        design.pivot(index=row_factor, columns=col_factor, values="mean")
        .fillna(0)
        .to_numpy(float)
    )
    totals = counts * (means - np.average(means, weights=counts))
    ss_cols, ss_rows = (
        (totals.sum(axis) ** 2 / counts.sum(axis)).sum() for axis in (0, 1)
    )
    ss_cells = (totals[counts > 0] ** 2 / counts[counts > 0]).sum()

    # Solve the normal equations for the row factor, which has fewer levels, after absorbing the column factor.
    weights = counts / counts.sum(0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.diag(counts.sum(1)) - weights @ counts.T
    )
    estimable = eigenvalues > 8 * np.finfo(float).eps * counts.sum()
    ss_rows_adj = (
        ((totals.sum(1) - weights @ totals.sum(0)) @ eigenvectors[:, estimable]) ** 2
        / eigenvalues[estimable]
    ).sum()

    additive_rank = counts.shape[1] + estimable.sum()
    return {
        row_factor: (ss_rows_adj, estimable.sum()),
        col_factor: (ss_cols + ss_rows_adj - ss_rows, additive_rank - counts.shape[0]),
        interaction: (ss_cells - ss_cols - ss_rows_adj, len(design) - additive_rank),
    }
