"""P-value functions, applied to result rows after Spark has aggregated the data to a test statistic.

Spark has no gamma function, so the chi-square, F and studentized range tail probabilities are
implemented in Python. P-values below :data:`MIN_P_VALUE` are reported as 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, when
from pyspark.sql.types import DoubleType

MIN_P_VALUE = 1e-9
SIGNIFICANCE_LEVEL = 0.05

_TOLERANCE = 1e-15
_TINY = 1e-300
# Above this ratio of degrees of freedom, a scaled chi-square approximates F more accurately than lgamma allows.
_ASYMPTOTIC_DOF = 1e8


def _continued_fraction(b0: float, terms: Iterable[tuple[float, float]]) -> float:
    """Evaluate ``b0 + a1 / (b1 + a2 / (b2 + ...))`` using Lentz's method."""
    value = c = b0 or _TINY
    d = 0.0
    for a, b in terms:
        d = 1 / (b + a * d or _TINY)
        c = b + a / c or _TINY
        value *= c * d
        if abs(c * d - 1) < _TOLERANCE:
            break
    return value


def chi_square_tail(statistic: float, degrees: float) -> float:
    """Return the upper-tail probability of the chi-square distribution at ``statistic``."""
    if statistic <= 0 or degrees <= 0:
        return 1.0
    shape, x = degrees / 2, statistic / 2
    scale = math.exp(shape * math.log(x) - x - math.lgamma(shape))
    if x > shape + 1:
        return scale / _continued_fraction(
            x + 1 - shape, ((i * (shape - i), x + 2 * i + 1 - shape) for i in count(1))
        )
    total = term = 1 / shape
    while term > total * _TOLERANCE:
        shape += 1
        term *= x / shape
        total += term
    return 1 - scale * total


def _incomplete_beta(x: float, one_minus_x: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function. ``one_minus_x`` is passed in to avoid cancellation."""

    def terms() -> Iterable[tuple[float, float]]:
        for m in count():
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
            yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0

    log_scale = (
        math.lgamma(a + b)
        - math.lgamma(a)
        - math.lgamma(b)
        + a * math.log(x)
        + b * math.log(one_minus_x)
    )
    return math.exp(log_scale) / (a * _continued_fraction(1.0, terms()))


def f_tail(statistic: float, upper_degrees: float, lower_degrees: float) -> float:
    """Return the upper-tail probability of the F distribution at ``statistic``."""
    scaled = statistic * upper_degrees
    if scaled <= _TINY or lower_degrees > _ASYMPTOTIC_DOF * upper_degrees:
        return chi_square_tail(scaled, upper_degrees)
    x = lower_degrees / (lower_degrees + scaled)
    one_minus_x = scaled / (lower_degrees + scaled)
    a, b = lower_degrees / 2, upper_degrees / 2
    return (
        _incomplete_beta(x, one_minus_x, a, b)
        if x < (a + 1) / (a + b + 2)
        else 1 - _incomplete_beta(one_minus_x, x, b, a)
    )


def studentized_range_tail(statistic: float, groups: int, degrees: float) -> float:
    """Return the probability that the studentized range of ``groups`` normal means exceeds ``statistic``.

    Integrates over the maximum mean and the log of the estimated standard error. Both integrands
    are smooth and vanish at the endpoints, so quadrature on a uniform grid converges fastest.
    """
    normal_cdf = np.vectorize(lambda z: math.erfc(-z / math.sqrt(2)) / 2)
    sigma = 1 / math.sqrt(2 * degrees)
    log_se = np.arange(
        -9 * sigma - 20 / degrees, min(9 * sigma, 2.5), min(sigma / 2, 0.06)
    )
    se_weights = np.exp(degrees * (log_se - np.expm1(2 * log_se) / 2))
    z_max, step = np.linspace(-8, 8, 129, retstep=True)
    p_in_range = (
        normal_cdf(z_max) - normal_cdf(z_max - statistic * np.exp(log_se)[:, None])
    ) ** (groups - 1)
    range_cdf = (
        p_in_range @ np.exp(-(z_max**2) / 2) * groups * step / math.sqrt(2 * math.pi)
    )
    return float(np.clip(1 - np.average(range_cdf, weights=se_weights), 0, 1))


def studentized_range_critical(alpha: float, groups: int, degrees: float) -> float:
    """Find the critical value where :func:`studentized_range_tail` equals ``alpha``, using bisection."""
    low, high = 1e-3, 1e6
    while high / low > 1 + 1e-8:
        middle = math.sqrt(low * high)
        low, high = (
            (middle, high)
            if studentized_range_tail(middle, groups, degrees) > alpha
            else (low, middle)
        )
    return high


def _apply_cached_udf(func: Callable[..., float], *exprs: str) -> Column:
    """Apply ``func`` once per distinct argument tuple in each batch. Null or non-finite arguments yield null."""

    def evaluate(*columns: pa.Array) -> pa.Array:
        rows = list(zip(*(column.to_pylist() for column in columns)))
        results = {
            row: func(*row)
            for row in set(rows)
            if None not in row and all(map(math.isfinite, row))
        }
        thresholded = {
            row: result if result >= MIN_P_VALUE else 0.0
            for row, result in results.items()
        }
        return pa.array(map(thresholded.get, rows), pa.float64())

    return arrow_udf(evaluate, DoubleType())(*map(expr, exprs))


def zero_if_negligible(p_value: Column) -> Column:
    """Replace a natively computed p-value with 0 if it is below :data:`MIN_P_VALUE`."""
    return when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def chi_square_p(statistic: str, degrees: str) -> Column:
    """Return the upper-tail chi-square p-value, or 1 for zero degrees of freedom. Arguments are SQL expressions."""
    return _apply_cached_udf(chi_square_tail, statistic, degrees)


def f_p(statistic: str, upper_degrees: str, lower_degrees: str) -> Column:
    """Return the upper-tail p-value of an F statistic."""
    return _apply_cached_udf(f_tail, statistic, upper_degrees, lower_degrees)


def student_p(statistic: str, degrees: str) -> Column:
    """Return the two-sided p-value of a Student's t statistic."""
    return f_p(f"pow({statistic}, 2)", "1", degrees)


def studentized_range_p(statistic: str, groups: str, degrees: str) -> Column:
    """Return the upper-tail p-value of a studentized range statistic."""
    return _apply_cached_udf(studentized_range_tail, statistic, groups, degrees)


def studentized_range_critical_value(alpha: float, groups: str, degrees: str) -> Column:
    """Return the studentized range critical value at significance level ``alpha``."""
    return _apply_cached_udf(studentized_range_critical, f"{alpha!r}D", groups, degrees)


def kolmogorov_p(scaled_statistic: str) -> Column:
    """Return the asymptotic Kolmogorov p-value, which is 1 to double precision for statistics below 0.15."""
    term = f"2 * pow(-1, k - 1) * exp(-2 * pow(k * ({scaled_statistic}), 2))"
    return zero_if_negligible(
        expr(
            f"if(({scaled_statistic}) < 0.15, 1D, aggregate(sequence(1, 40), 0D, (p, k) -> p + {term}))"
        )
    )
