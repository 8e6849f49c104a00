"""Tests for statistical inference against reference values and textbook formulas, including degenerate groups."""

import numpy as np
import pytest

from tallyhouse.operators import (
    comparisons,
    contingency,
    normality,
    regression,
    variance,
)
from tallyhouse.runtime import create_literal_df
from tests.support import statistics
from tests.support.comparing import assert_rows


def make_values_df(spark, groups):
    rows = [(name, float(value)) for name, group in groups.items() for value in group]
    return create_literal_df(spark, "name string, value double", rows)


def compute_moments(spark, groups):
    return variance.group_moments(make_values_df(spark, groups), ["name"])


def test_shapiro_wilk_matches_original_paper_example(spark):
    weights = {"men": [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]}
    assert_rows(
        normality.shapiro_wilk(make_values_df(spark, weights)),
        [(11, 0.788815, 0.006704)],
        1e-4,
    )


@pytest.mark.usefixtures("many_partitions")
def test_shapiro_wilk_across_sample_sizes(spark):
    rng = np.random.default_rng(2)
    groups = {
        f"n{n}": rng.normal(50, 5, n).round(1)
        for n in (3, 4, 5, 6, 11, 12, 200, 5000, 5001)
    }
    expected = [
        (name, len(group), *statistics.shapiro_wilk(group))
        for name, group in groups.items()
    ]
    degenerate_groups = {"one": [1], "two": [1, 2], "constant": [0.1] * 9}
    expected += [
        (name, len(group), None, None) for name, group in degenerate_groups.items()
    ]
    assert_rows(
        normality.shapiro_wilk(
            make_values_df(spark, groups | degenerate_groups), ["name"]
        ),
        expected,
        1e-7,
    )


def test_t_test_anova_and_tukey_agree_for_two_groups(spark):
    groups = {"a": [1, 2, 4, 7], "b": [5, 6, 9]}
    moments_df = compute_moments(spark, groups)
    t, p_value = statistics.student(*groups.values())
    assert_rows(
        comparisons.student_t_test(moments_df, "name", "a", "b"), [(7, t, p_value)]
    )
    assert_rows(
        variance.one_way_anova(moments_df).select("f_value", "p_value"),
        [(t * t, p_value)],
    )
    assert_rows(
        comparisons.tukey_pairs(moments_df, "name").select("mean_diff", "p_adjusted"),
        [(20 / 3 - 3.5, p_value)],
        1e-6,
    )


def test_bonferroni_correction_counts_untestable_pairs(spark):
    groups = {"a": [1], "b": [3], "c": [5, 6, 7, 9]}
    pairs_df = comparisons.bonferroni_pairs(
        compute_moments(spark, groups), "name"
    ).select("group_a", "group_b", "p_adjusted")
    testable_pairs = [
        (name, "c", 3 * statistics.student(groups[name], groups["c"])[1])
        for name in "ab"
    ]
    assert_rows(pairs_df, [("a", "b", None), *testable_pairs])


def test_constant_groups_produce_null_statistics(spark):
    moments_df = compute_moments(spark, {"a": [0.1] * 3, "b": [0.7] * 5})
    assert_rows(variance.bartlett_test(moments_df), [(8, 2, None, None)])
    assert_rows(variance.one_way_anova(moments_df), [(8, 2, 0.675, 0.0, None, None)])
    assert_rows(
        comparisons.tukey_pairs(moments_df, "name"),
        [("a", "b", 3, 5, 0.6, *[None] * 5)],
    )


@pytest.mark.parametrize(
    "cells",
    [
        pytest.param("ax ay az bx by bz", id="full"),
        pytest.param("ax ay bx by bz cx cz dx dy", id="empty cells"),
        pytest.param("ax ay bx by cz dz", id="disconnected"),
        pytest.param("ax by", id="confounded"),
        pytest.param("ax ay", id="one level"),
    ],
)
def test_two_way_anova_handles_unbalanced_designs(spark, cells):
    rng = np.random.default_rng(3)
    rows = [
        (*cell, rng.normal(i % 3))
        for i, cell in enumerate(cells.split())
        for _ in range(rng.integers(2, 9))
    ]
    factor_a, factor_b, values = map(np.array, zip(*rows))
    moments_df = variance.group_moments(
        create_literal_df(spark, "a string, b string, value double", rows), ["a", "b"]
    )
    expected = zip(
        ["a", "b", "a:b", "residual"],
        statistics.type_two_anova(values, factor_a, factor_b),
    )
    assert_rows(
        variance.two_way_anova_table(moments_df, "a", "b"),
        [(term, *row) for term, row in expected],
        1e-8,
    )


def test_goodness_of_fit_does_not_reject_fair_die(spark):
    # Observed frequency of each face in 600 rolls.
    counts_df = create_literal_df(
        spark, "face int, n int", list(enumerate([97, 98, 109, 95, 97, 104], start=1))
    )
    result_df = contingency.goodness_of_fit(counts_df, "face", range(1, 7), weight="n")
    assert_rows(result_df, [(600, 1.44, 5, 0.919888, False)], 1e-6)


def test_goodness_of_fit_with_custom_proportions_and_unobserved_level(spark):
    counts_df = create_literal_df(
        spark, "level string, n int", [("a", 70), ("b", 30), ("ignored", 5)]
    )
    result_df = contingency.goodness_of_fit(
        counts_df, "level", {"a": 0.6, "b": 0.3, "c": 0.1}, weight="n"
    )
    statistic = 100 / 60 + 10
    assert_rows(result_df, [(100, statistic, 2, np.exp(-statistic / 2), True)])


def test_yates_correction_applies_only_with_one_degree_of_freedom(spark):
    rows = [("a", "x", 1, 12), ("a", "y", 1, 5), ("b", "x", 1, 3), ("b", "y", 1, 10)]
    counts_df = create_literal_df(
        spark, "first string, second string, same int, n int", rows
    )
    result_df = contingency.independence_tests(
        counts_df,
        {"square": ("first", "second"), "flat": ("first", "same")},
        weight="n",
    )
    yates_statistic = 30 * (abs(12 * 10 - 5 * 3) - 15) ** 2 / (17 * 13 * 15 * 15)
    expected = [
        (
            "square",
            yates_statistic,
            1,
            statistics.chi_square_p_value(yates_statistic, 1),
        ),
        ("flat", 0.0, 0, 1.0),
    ]
    assert_rows(
        result_df.select("test_name", "statistic", "df", "p_value").distinct(), expected
    )


def test_correlation_is_null_for_constant_column(spark):
    rows = [(1.0, 6.0, 0.1), (2.0, 4.0, 0.1), (4.0, 0.0, 0.1), (np.inf, 9.0, None)]
    correlations_df = regression.pearson_correlations(
        create_literal_df(spark, "a double, b double, c double", rows), ["c", "b", "a"]
    )
    assert_rows(
        correlations_df, [("a", "b", 3, -1.0), ("a", "c", 3, None), ("b", "c", 3, None)]
    )


def test_linear_fit_requires_two_distinct_x_values_among_complete_pairs(spark):
    rows = [
        (None, 0.0, 1.0),
        (None, 2.0, 5.0),
        (None, 5.0, None),
        ("flat", 0.1, 1.0),
        ("flat", 0.1, 2.0),
        ("flat", 3.0, np.nan),
    ]
    fitted_df = regression.with_linear_fit(
        create_literal_df(spark, "name string, x double, y double", rows),
        "x",
        "y",
        ["name"],
    )
    expected = [
        (None, 2, 1.0),
        (None, 2, 5.0),
        (None, 2, 11.0),
        *[("flat", 2, None)] * 3,
    ]
    assert_rows(fitted_df.select("name", "n_fit", "fitted"), expected)
