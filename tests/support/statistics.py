"""Reference implementations of statistical tests for small arrays. Tail probabilities use numerical integration."""

import math
from statistics import NormalDist

import numpy as np

NORMAL = NormalDist()


def _integrate(integrand, low, high, num_nodes=400):
    points, weights = np.polynomial.legendre.leggauss(num_nodes)
    return float(
        integrand(low + (points + 1) * (high - low) / 2) @ weights * (high - low) / 2
    )


def zero_small_p_value(p_value):
    return 0.0 if p_value < 1e-9 else float(p_value)


def chi_square_p_value(statistic, dof):
    def chi_pdf(x):
        return np.exp(
            (dof - 1) * np.log(x)
            - x * x / 2
            - (dof / 2 - 1) * math.log(2)
            - math.lgamma(dof / 2)
        )

    return zero_small_p_value(
        _integrate(chi_pdf, math.sqrt(statistic), math.sqrt(statistic + dof) + 10)
    )


def f_p_value(statistic, dof_num, dof_den):
    log_beta = (
        math.lgamma(dof_num / 2)
        + math.lgamma(dof_den / 2)
        - math.lgamma((dof_num + dof_den) / 2)
    )

    def angle_pdf(angle):
        return 2 * np.exp(
            (dof_num - 1) * np.log(np.sin(angle))
            + (dof_den - 1) * np.log(np.cos(angle))
            - log_beta
        )

    return zero_small_p_value(
        _integrate(
            angle_pdf, math.atan(math.sqrt(statistic * dof_num / dof_den)), math.pi / 2
        )
    )


def student(sample_a, sample_b):
    dof = len(sample_a) + len(sample_b) - 2
    pooled_var = (
        np.var(sample_a) * len(sample_a) + np.var(sample_b) * len(sample_b)
    ) / dof
    t = float(
        (np.mean(sample_a) - np.mean(sample_b))
        / math.sqrt(pooled_var * (1 / len(sample_a) + 1 / len(sample_b)))
    )
    return t, f_p_value(t * t, 1, dof)


def bartlett_test(groups):
    dofs, variances = np.array(
        [(len(group) - 1, np.var(group, ddof=1)) for group in groups]
    ).T
    numerator = dofs @ np.log(np.average(variances, weights=dofs) / variances)
    statistic = float(
        numerator / (1 + ((1 / dofs).sum() - 1 / dofs.sum()) / (3 * (len(groups) - 1)))
    )
    return statistic, chi_square_p_value(statistic, len(groups) - 1)


def one_way(groups):
    """Return the between-group and within-group sums of squares, the F statistic and the p-value."""
    all_values = np.concatenate(groups)
    ss_between = float(
        sum(len(group) * (np.mean(group) - all_values.mean()) ** 2 for group in groups)
    )
    ss_within = float(sum(len(group) * np.var(group) for group in groups))
    dof_between = len(groups) - 1
    dof_within = len(all_values) - len(groups)
    f_value = ss_between / dof_between / (ss_within / dof_within)
    return ss_between, ss_within, f_value, f_p_value(f_value, dof_between, dof_within)


def type_two_anova(values, factor_a, factor_b):
    """Return least-squares ANOVA rows (sum of squares, dof, F, p) for both factors, the interaction and the residual."""

    def fit(*factors):
        dummies = np.hstack(
            [np.equal.outer(factor, np.unique(factor)) for factor in factors]
        ).astype(float)
        coefficients, _, rank, _ = np.linalg.lstsq(dummies, values)
        return dummies @ coefficients, int(rank)

    additive = fit(factor_a, factor_b)
    full = fit(np.char.add(np.char.add(factor_a, "|"), factor_b))
    model_pairs = [
        (fit(factor_b), additive),
        (fit(factor_a), additive),
        (additive, full),
        (full, (values, len(values))),
    ]
    *terms, (ss_residual, dof_residual) = [
        (float(((extended[0] - reduced[0]) ** 2).sum()), extended[1] - reduced[1])
        for reduced, extended in model_pairs
    ]
    f_values = [
        ss / dof / (ss_residual / dof_residual) if dof else None for ss, dof in terms
    ]
    rows = [
        (*term, f_value, f_value and f_p_value(f_value, term[1], dof_residual))
        for term, f_value in zip(terms, f_values)
    ]
    return [*rows, (ss_residual, dof_residual, None, None)]


def shapiro_wilk(values):
    """Return the W statistic and p-value, computing every weight explicitly as in Royston (1992)."""
    values, n = np.sort(values), len(values)
    scores = np.array(
        [NORMAL.inv_cdf((rank - 0.375) / (n + 0.25)) for rank in range(1, n + 1)]
    )
    corrections = [
        (-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0),
        (-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0),
    ][: 1 + (n > 5)]
    tail_weights = [
        -score / np.linalg.norm(scores) + np.polyval(coeffs, n**-0.5)
        for score, coeffs in zip(scores, corrections)
    ]
    if n == 3:
        weights = np.array([-1, 0, 1]) / math.sqrt(2)
    else:
        inner_weights = scores[len(tail_weights) : -len(tail_weights)]
        inner_weights = (
            inner_weights
            / np.linalg.norm(inner_weights)
            * math.sqrt(1 - 2 * np.dot(tail_weights, tail_weights))
        )
        weights = np.r_[-np.array(tail_weights), inner_weights, tail_weights[::-1]]
    w = float((weights @ values) ** 2 / (n * values.var()))
    if n == 3:
        return w, 6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3)
    if n <= 11:
        y = -math.log(0.459 * n - 2.273 - math.log(1 - w))
        x = n
        mean_coeffs = (-0.0006714, 0.025054, -0.39978, 0.5440)
        log_std_coeffs = (-0.0020322, 0.062767, -0.77857, 1.3822)
    else:
        y = math.log(1 - w)
        x = math.log(n)
        mean_coeffs = (0.0038915, -0.083751, -0.31082, -1.5861)
        log_std_coeffs = (0.0030302, -0.082676, -0.4803)
    return w, (
        None
        if n > 5000
        else zero_small_p_value(
            NORMAL.cdf(
                (np.polyval(mean_coeffs, x) - y)
                / math.exp(np.polyval(log_std_coeffs, x))
            )
        )
    )
