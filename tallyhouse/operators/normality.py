"""Q-Q plots and normality tests, built on distributed ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.columns import named_exprs
from tallyhouse.functions.normal import (
    polynomial_sql,
    with_normal_cdf,
    with_normal_quantile,
)
from tallyhouse.functions.tails import (
    SIGNIFICANCE_LEVEL,
    kolmogorov_p,
    zero_if_negligible,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_row_numbers

# Polynomial coefficients, highest power first, from Royston (1992), "Approximating the Shapiro-Wilk W-test
# for non-normality": corrections to the two outermost weights in 1/sqrt(n), and the transformation of W
# to a normal score, in n for n <= 11 and in ln(n) for n >= 12.
_OUTER_WEIGHT_COEFFS = (-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0.0)
_INNER_WEIGHT_COEFFS = (-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0.0)
_SMALL_N_BOUND_COEFFS = (0.459, -2.273)
_SMALL_N_MEAN_COEFFS = (-0.0006714, 0.025054, -0.39978, 0.5440)
_SMALL_N_LOG_STD_COEFFS = (-0.0020322, 0.062767, -0.77857, 1.3822)
_LARGE_N_MEAN_COEFFS = (0.0038915, -0.083751, -0.31082, -1.5861)
_LARGE_N_LOG_STD_COEFFS = (0.0030302, -0.082676, -0.4803)
SHAPIRO_P_VALUE_MAX_N = 5000
# The ranks of a repeated value are distributed across tasks in chunks of this size.
RANKS_PER_RUN = 100_000


def ranked_scores(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each value's ``rank_no``, group size ``n_rows`` and ``z_score`` (null for a constant group)."""
    group_stats = values.groupBy(*by).agg(
        *named_exprs(mean="avg(value)", std="stddev_samp(value)")
    )
    ranked = with_row_numbers(values.select(*by, "value"), ["value"], by, "rank_no")
    return lookup_join(ranked, group_stats, by).select(
        *by, "rank_no", "n_rows", *named_exprs(z_score="try_divide(value - mean, std)")
    )


def scores_from_frequencies(
    ranked_frequencies: DataFrame,
    group_stats: DataFrame,
    by: Sequence[str],
    n_tasks: int,
) -> DataFrame:
    """Derive :func:`ranked_scores` from ranked frequencies and each group's ``mean`` and ``std``, avoiding a second sort."""
    rank_chunks = lookup_join(ranked_frequencies, group_stats, by).select(
        *by,
        *named_exprs(
            n_rows="total_copies",
            z_score="try_divide(value - mean, std)",
            last="running_copies",
            first=f"explode(sequence(running_copies - copies + 1, running_copies, {RANKS_PER_RUN}))",
        ),
    )
    ranks = named_exprs(
        rank_no=f"explode(sequence(first, least(first + {RANKS_PER_RUN - 1}, last)))"
    )
    return rank_chunks.repartition(n_tasks, *by, "first").select(
        *by, *ranks, "n_rows", "z_score"
    )


def qq_points(scores: DataFrame) -> DataFrame:
    """Compute the points of a normal Q-Q plot from :func:`ranked_scores`."""
    valid_scores = scores.where("z_score IS NOT NULL")
    return with_normal_quantile(
        valid_scores, "normal_quantile", "rank_no / (n_rows + 1)"
    ).drop("n_rows")


def kolmogorov_smirnov(
    scores: DataFrame, by: Sequence[str] = (), alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run a two-sided Kolmogorov-Smirnov test of :func:`ranked_scores` against the standard normal distribution."""
    return (
        with_normal_cdf(scores, "expected", "z_score")
        .groupBy(*by)
        .agg(
            *named_exprs(
                n="count(*)",
                statistic="max(greatest(rank_no / n_rows - expected, expected - (rank_no - 1) / n_rows))",
            )
        )
        .withColumn("p_value", kolmogorov_p("statistic * sqrt(n)"))
        .withColumn("rejected", col("p_value") < alpha)
    )


def shapiro_wilk(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run the Shapiro-Wilk test on each group, returning ``n``, the W ``statistic`` and ``p_value``.

    The statistic and p-value are null for constant groups or fewer than three values. The p-value is also
    null above 5000 values, the limit of its approximation. All weights except the two outermost pairs are
    proportional to the normal scores, so one aggregation is enough and those pairs are corrected afterwards.
    """
    ranked = with_row_numbers(values.select(*by, "value"), ["value"], by)
    scored = with_normal_quantile(
        ranked, "score", "(row_no - 0.375D) / (n_rows + 0.25D)"
    )
    group_stats = scored.groupBy(*by).agg(
        *named_exprs(
            n="count(*)",
            squares="regr_syy(value, score)",
            products="regr_sxy(value, score)",
            score_squares="sum(score * score)",
            outer_score="max(score)",
            outer_range="max(value) - min(value)",
            inner_score="max(if(n_rows > 5 AND row_no < n_rows, score, 0))",
            inner_range="max(if(row_no < n_rows, value, NULL)) - min(if(row_no > 1, value, NULL))",
        )
    )

    def corrected_weight_sql(score: str, coefficients: Sequence[float]) -> str:
        return f"try_divide({score}, sqrt(score_squares)) + {polynomial_sql(coefficients, 'pow(n, -0.5)')}"

    test_stats = group_stats.select(
        *by,
        "n",
        *named_exprs(
            outer_weight=f"if(n = 3, sqrt(0.5), {corrected_weight_sql('outer_score', _OUTER_WEIGHT_COEFFS)})",
            inner_weight=f"if(n > 5, {corrected_weight_sql('inner_score', _INNER_WEIGHT_COEFFS)}, 0)",
            rest_scale="""if(n > 3, sqrt((1 - 2 * pow(outer_weight, 2) - 2 * pow(inner_weight, 2))
                / (score_squares - 2 * pow(outer_score, 2) - 2 * pow(inner_score, 2))), 0)""",
            weighted_sum="""outer_weight * outer_range + inner_weight * inner_range
                + rest_scale * (products - outer_score * outer_range - inner_score * inner_range)""",
            statistic="CASE WHEN n >= 3 AND squares > 0 THEN least(pow(weighted_sum, 2) / squares, 1) END",
            z=f"""if(n <= 11,
                (-ln({polynomial_sql(_SMALL_N_BOUND_COEFFS, "n")} - ln(1 - statistic)) - {polynomial_sql(_SMALL_N_MEAN_COEFFS, "n")})
                    / exp({polynomial_sql(_SMALL_N_LOG_STD_COEFFS, "n")}),
                (ln(1 - statistic) - {polynomial_sql(_LARGE_N_MEAN_COEFFS, "ln(n)")})
                    / exp({polynomial_sql(_LARGE_N_LOG_STD_COEFFS, "ln(n)")}))""",
        ),
    )
    p_value = expr(f"""
        CASE WHEN statistic IS NULL OR n > {SHAPIRO_P_VALUE_MAX_N} THEN NULL
             WHEN statistic = 1 THEN 1D
             WHEN n = 3 THEN 6 / pi() * (asin(sqrt(statistic)) - asin(sqrt(0.75)))
             ELSE coalesce(tail, 0) END""")
    tail_probabilities = with_normal_cdf(test_stats, "tail", "-z")
    return tail_probabilities.select(
        *by, "n", "statistic", zero_if_negligible(p_value).alias("p_value")
    )
