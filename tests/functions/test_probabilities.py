"""Check tail probabilities and quantiles against closed forms, published tables and numerical integration."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions import tails
from tallyhouse.functions.normal import with_normal_cdf, with_normal_quantile
from tallyhouse.runtime import create_literal_df
from tests.support import statistics
from tests.support.comparing import assert_rows

deterministic_settings = settings(
    derandomize=True, database=None, deadline=None, max_examples=60
)


@deterministic_settings
@given(st.floats(0.01, 4), st.integers(1, 500))
def test_chi_square_tail(ratio, dof):
    assert tails.chi_square_tail(ratio * dof, dof) == pytest.approx(
        statistics.chi_square_p_value(ratio * dof, dof), abs=2e-9
    )


@deterministic_settings
@given(st.floats(0.001, 30), st.integers(1, 40), st.integers(1, 20_000))
def test_f_tail(statistic, numerator_dof, denominator_dof):
    assert tails.f_tail(statistic, numerator_dof, denominator_dof) == pytest.approx(
        statistics.f_p_value(statistic, numerator_dof, denominator_dof), abs=2e-9
    )


@pytest.mark.parametrize("degrees", [10**7, 10**8, 10**9, 10**13])
def test_student_t_converges_to_normal_for_large_dof(degrees):
    assert tails.f_tail(1.96**2, 1, degrees) == pytest.approx(
        math.erfc(1.96 / math.sqrt(2)), rel=1e-5
    )


@pytest.mark.parametrize(
    ("groups", "degrees", "printed"),
    [
        (2, 1, 17.97),
        (3, 10, 3.877),
        (4, 20, 3.958),
        (10, 5, 6.995),
        (20, 120, 5.126),
        (5, 1e12, 3.858),
    ],
)
def test_studentized_range_matches_published_five_percent_critical_values(
    groups, degrees, printed
):
    assert tails.studentized_range_critical(0.05, groups, degrees) == pytest.approx(
        printed, rel=2e-4
    )


@pytest.mark.parametrize("degrees", [1, 2, 7, 1000])
def test_studentized_range_matches_t_test_for_two_groups(degrees):
    assert tails.studentized_range_tail(3.0, 2, degrees) == pytest.approx(
        tails.f_tail(4.5, 1, degrees), abs=1e-8
    )


def test_p_value_is_null_when_undefined_and_zero_when_negligible(spark):
    statistics_df = create_literal_df(
        spark, "statistic double", [(None,), (math.nan,), (0.0,), (2.0,), (100.0,)]
    )
    assert_rows(
        statistics_df.select(tails.chi_square_p("statistic", "2")),
        [(None,), (None,), (1.0,), (math.exp(-1),), (0.0,)],
    )


def test_kolmogorov_tail(spark):
    expected = [
        (None, None),
        (0.0, 1.0),
        (0.2, 1.0),
        (0.5, 0.96395),
        (1.3581, 0.05),
        (5.0, 0.0),
    ]
    assert_rows(
        create_literal_df(spark, "x double, p double", expected).select(
            "x", tails.kolmogorov_p("x")
        ),
        expected,
        1e-4,
    )


def test_normal_cdf(spark):
    expected = [
        (z, math.erfc(-z / math.sqrt(2)) / 2)
        for z in [*np.linspace(-9, 9, 181).tolist(), -1e200, 1e200]
    ]
    actual_df = with_normal_cdf(
        create_literal_df(spark, "z double, p double", expected).drop("p"), "p", "z"
    )
    assert_rows(actual_df, expected, 1e-13)


def test_normal_quantile(spark):
    probabilities = [
        *np.linspace(0.01, 0.99, 99).tolist(),
        0.5,
        *(10.0**-power for power in range(3, 40)),
    ]
    expected = [(p, statistics.NORMAL.inv_cdf(p)) for p in probabilities]
    actual_df = with_normal_quantile(
        create_literal_df(spark, "p double, z double", expected).drop("z"), "z", "p"
    )
    assert_rows(actual_df, expected, 1e-14)
