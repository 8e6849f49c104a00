"""Tests that order statistics and chart statistics match NumPy on edge case distributions."""

import numpy as np
import pytest

from tallyhouse.operators import charts, quantiles, sampling
from tallyhouse.runtime import create_literal_df
from tests.support.comparing import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

RNG = np.random.default_rng(1)
GROUPS = {
    "single": np.array([3.0]),
    "pair": np.array([-1.0, 2.0]),
    "constant": np.full(7, 0.1),
    "mostly one value": np.r_[np.zeros(900), RNG.normal(size=1100)],
    "far from zero": 1e6 + RNG.integers(0, 50, 501) / 4,
    None: RNG.lognormal(size=402),
}


@pytest.fixture
def values(spark):
    rows = [(name, value) for name, group in GROUPS.items() for value in group]
    return create_literal_df(spark, "name string, value double", rows)


def test_describe(values):
    def compute_expected_stats(group):
        unique_values, counts = np.unique(group, return_counts=True)
        q1, q3 = np.quantile(group, [0.25, 0.75], method="midpoint")
        std = group.std(ddof=1) if len(group) > 1 else None
        five_number_summary = np.quantile(group, [0, 0.25, 0.5, 0.75, 1])
        return (
            len(group),
            group.mean(),
            std,
            *five_number_summary,
            unique_values[counts.argmax()],
            np.ptp(group),
            q3 - q1,
        )

    assert_rows(
        quantiles.describe(values, ["name"]),
        [(name, *compute_expected_stats(group)) for name, group in GROUPS.items()],
    )
    assert_rows(
        quantiles.describe(values),
        [compute_expected_stats(np.concatenate(list(GROUPS.values())))],
    )


def test_box_plot_stats(values):
    expected = []
    for name, group in GROUPS.items():
        q1, q3 = np.quantile(group, [0.25, 0.75])
        is_low_outlier = group < q1 - 1.5 * (q3 - q1)
        is_high_outlier = group > q3 + 1.5 * (q3 - q1)
        expected.append(
            (
                name,
                group[~is_low_outlier].min(),
                group[~is_high_outlier].max(),
                int(is_low_outlier.sum()),
                int(is_high_outlier.sum()),
            )
        )
    stats_df = quantiles.box_summary(values, ["name"])
    assert_rows(
        stats_df.select(
            "name", "whisker_low", "whisker_high", "outliers_low", "outliers_high"
        ),
        expected,
    )


def test_histogram(values):
    expected = []
    for name, group in GROUPS.items():
        counts, edges = np.histogram(group, 5)
        densities = np.histogram(group, 5, density=True)[0]
        expected += [
            (name, i + 1, edges[i], edges[i + 1], int(counts[i]), densities[i])
            for i in range(5)
        ]
    assert_rows(charts.histogram(values, 5, ["name"]), expected)


def test_violin_plot_stats_skips_constant_groups(values):
    expected = []
    for name, group in GROUPS.items():
        if np.ptp(group):
            bandwidth = group.std(ddof=1) * len(group) ** -0.2
            grid = np.linspace(group.min(), group.max(), 20)
            density = (
                np.exp(-0.5 * ((grid[:, None] - group) / bandwidth) ** 2).mean(axis=1)
                / bandwidth
                / np.sqrt(2 * np.pi)
            )
            expected += [(name, i + 1, grid[i], density[i]) for i in range(20)]
    assert_rows(
        charts.violin_plot_stats(values, ["name"], 20).select(
            "name", "point_no", "x", "density"
        ),
        expected,
        1e-8,
    )


def test_samples_overlap_for_small_population_and_are_empty_below_sample_size(spark):
    population_df = spark.range(13).selectExpr("id", "double(id) AS value")
    samples = sampling.sampling_distribution(
        population_df, "id", size=12, draws=200
    ).collect()
    assert {len(set(sample.row_ids)) for sample in samples} == {12}
    assert len({tuple(sample.row_ids) for sample in samples}) == 13
    assert sampling.sampling_distribution(
        population_df.where("id < 11"), "id", size=12, draws=200
    ).isEmpty()
