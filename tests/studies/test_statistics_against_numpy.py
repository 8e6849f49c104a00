"""Tests for statistical jobs with no SQL equivalent, using single-machine references on the sample tables."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tallyhouse.plans import equivalent_sql
from tallyhouse.plans.statistics import description, inference, preparation
from tallyhouse.sources.warehouse import Warehouse
from tests.support import statistics
from tests.support.comparing import assert_rows, run_sql
from tests.support.specimens import Specimens

MEASURES = ("bmi", "charges")


@pytest.fixture(scope="module")
def people(data_dir):
    return pd.read_parquet(f"{data_dir}/insured_people.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def group_bmi_by(people, column):
    return {
        name: group.to_numpy()
        for name, group in people.dropna(subset="bmi").groupby(column)["bmi"]
    }


def sorted_z_scores(people, measure):
    values = np.sort(people[measure].dropna())
    return (values - values.mean()) / values.std(ddof=1)


def test_qq_points(spark, data_dir, people):
    expected = []
    for measure in MEASURES:
        z_scores = sorted_z_scores(people, measure)
        quantiles = (
            statistics.NORMAL.inv_cdf(rank / (len(z_scores) + 1))
            for rank in range(1, len(z_scores) + 1)
        )
        expected += [
            (measure, rank, *point)
            for rank, point in enumerate(zip(z_scores, quantiles), start=1)
        ]
    assert_rows(description.qq_points(spark, data_dir), expected)


def test_ks_normality(spark, data_dir, people):
    expected = []
    for measure in MEASURES:
        cdf = np.array(
            [statistics.NORMAL.cdf(z) for z in sorted_z_scores(people, measure)]
        )
        ecdf = np.arange(len(cdf) + 1) / len(cdf)
        ks_stat = max((ecdf[1:] - cdf).max(), (cdf - ecdf[:-1]).max())
        p_value = 2 * sum(
            (-1) ** (k - 1) * math.exp(-2 * k * k * ks_stat**2 * len(cdf))
            for k in range(1, 100)
        )
        expected.append(
            (
                measure,
                len(cdf),
                ks_stat,
                statistics.zero_small_p_value(p_value),
                p_value < 0.05,
            )
        )
    assert_rows(inference.ks_normality(spark, data_dir), expected)


def test_two_region_comparison(spark, data_dir, people):
    northwest, southwest = (
        group_bmi_by(people, "region")[region] for region in ("northwest", "southwest")
    )
    tests = [
        ("shapiro_northwest", len(northwest), *statistics.shapiro_wilk(northwest)),
        ("shapiro_southwest", len(southwest), *statistics.shapiro_wilk(southwest)),
        (
            "bartlett",
            len(northwest) + len(southwest),
            *statistics.bartlett_test([northwest, southwest]),
        ),
        (
            "student",
            len(northwest) + len(southwest),
            *statistics.student(northwest, southwest),
        ),
    ]
    expected = [
        (*test, None if test[-1] is None else test[-1] < 0.05) for test in tests
    ]
    assert_rows(inference.two_region_comparison(spark, data_dir), expected, 1e-7)


def test_segment_assumption_checks(spark, data_dir, people):
    expected = []
    for age, segment in people.groupby("age"):
        groups = [
            group for group in group_bmi_by(segment, "region").values() if np.ptp(group)
        ]
        if len(groups) > 1:
            values = np.concatenate(groups)
            tests = (
                *statistics.shapiro_wilk(values),
                *statistics.bartlett_test(groups),
                *statistics.one_way(groups)[2:],
            )
            expected.append((int(age), len(values), len(groups), *tests))
    assert_rows(inference.segment_assumption_checks(spark, data_dir), expected, 1e-7)


def test_bonferroni_pairs(spark, data_dir, people):
    pairs = list(combinations(sorted(group_bmi_by(people, "region").items()), 2))
    expected = []
    for (name_a, a), (name_b, b) in pairs:
        t, p_value = statistics.student(a, b)
        expected.append(
            (
                name_a,
                name_b,
                len(a),
                len(b),
                t,
                p_value,
                min(p_value * len(pairs), 1.0),
                p_value * len(pairs) <= 0.05,
            )
        )
    assert_rows(inference.bonferroni_pairs(spark, data_dir), expected, 1e-7)


def test_tukey_pairs_match_simulated_studentized_range(spark, data_dir, people):
    result = inference.tukey_pairs(spark, data_dir).collect()
    rng = np.random.default_rng(4)
    for factor in ("region", "sex_region"):
        groups = group_bmi_by(
            people.assign(sex_region=people["sex"] + " / " + people["region"]), factor
        )
        dof = sum(len(group) - 1 for group in groups.values())
        mse = sum(len(group) * group.var() for group in groups.values()) / dof
        simulated_q = np.ptp(rng.normal(size=(len(groups), 10**6)), axis=0) / np.sqrt(
            rng.chisquare(dof, 10**6) / dof
        )
        critical_q = np.quantile(simulated_q, 0.95)
        rows = {
            (row.group_a, row.group_b): row for row in result if row.factor == factor
        }
        assert sorted(rows) == list(combinations(sorted(groups), 2))
        for (a, b), row in rows.items():
            mean_diff = groups[b].mean() - groups[a].mean()
            std_error = math.sqrt(mse / 2 * (1 / len(groups[a]) + 1 / len(groups[b])))
            assert (row.mean_diff, row.q_value) == pytest.approx(
                (mean_diff, abs(mean_diff) / std_error)
            )
            assert row.p_adjusted == pytest.approx(
                (simulated_q > row.q_value).mean(), abs=0.002
            )
            assert (row.ci_high - mean_diff, mean_diff - row.ci_low) == pytest.approx(
                [critical_q * std_error] * 2, rel=0.003
            )
            assert row.rejected == (row.p_adjusted < 0.05)


def test_bmi_anova_study(spark, data_dir, warehouse):
    columns, rows = run_sql(data_dir, equivalent_sql()["prepare_insured_people"])
    prepared = pd.DataFrame(rows, columns=columns).dropna(subset=["bmi", "region"])
    regions = list(group_bmi_by(prepared, "region").values())
    ss_between, ss_within, *f_test = statistics.one_way(regions)
    expected = [
        ("one_way", "region", ss_between, len(regions) - 1, *f_test),
        ("one_way", "residual", ss_within, len(prepared) - len(regions), None, None),
    ]
    complete_cases = prepared.dropna(subset="sex")
    anova = statistics.type_two_anova(
        complete_cases["bmi"].to_numpy(),
        complete_cases["sex"].to_numpy(str),
        complete_cases["region"].to_numpy(str),
    )
    expected += [
        ("two_way", term, *row)
        for term, row in zip(["sex", "region", "sex:region", "residual"], anova)
    ]

    assert_rows(
        inference.bmi_anova_study(spark, data_dir, warehouse.root), expected, 1e-7
    )
    assert warehouse.read("regions").count() == len(regions)
    assert warehouse.read("bonferroni_pairs").count() == math.comb(len(regions), 2)
    assert_rows(
        warehouse.read("tukey_pairs").select("factor").distinct(),
        [("region",), ("sex_region",)],
    )


def test_order_value_anova(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        """SELECT list(o_totalprice) FROM orders, customer, nation, region
           WHERE o_custkey = c_custkey AND c_nationkey = n_nationkey AND n_regionkey = r_regionkey
             AND isfinite(o_totalprice)
           GROUP BY r_name""",
    )
    groups = [np.array(prices) for (prices,) in rows]
    expected = [(sum(map(len, groups)), len(groups), *statistics.one_way(groups))]
    assert_rows(inference.order_value_anova(spark, data_dir), expected, 1e-7)


def test_approximate_quartiles_are_within_rank_error(spark, data_dir, people):
    result = description.approximate_quartiles(spark, data_dir).collect()
    assert len(result) == sum(
        people.dropna(subset=measure)["region"].nunique(dropna=False)
        for measure in MEASURES
    )
    for row in result:
        region_mask = (
            people["region"].isna()
            if row.region is None
            else people["region"] == row.region
        )
        values = np.sort(people.loc[region_mask, row.measure].dropna())
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for p, quartile in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (
                np.abs(np.flatnonzero(values == quartile) + 1 - p * row.n).min()
                <= 0.001 * row.n + 1
            )


def test_sampling_distribution(spark, data_dir, people):
    charges = people.set_index("row_id")["charges"].dropna()
    draws = (
        description.sampling_distribution(spark, data_dir).orderBy("draw_no").collect()
    )
    means = np.array([charges[draw.row_ids].mean() for draw in draws])
    summary_stats = (means.mean(), means.std(ddof=1), charges.mean(), charges.std())
    assert_rows(
        draws,
        [
            (i + 1, sorted(set(draws[i].row_ids)), means[i], *summary_stats)
            for i in range(300)
        ],
    )
    assert_rows(description.sampling_distribution(spark, data_dir), draws)
    assert {len(draw.row_ids) for draw in draws} == {12}
    assert abs(means.mean() - charges.mean()) < charges.std() / 12
    assert means.std(ddof=1) == pytest.approx(charges.std() / math.sqrt(12), rel=0.3)


def test_class_density_curves(spark, data_dir):
    specimens = Specimens.read(data_dir).labelled()
    curves = (
        description.class_density_curves(spark, data_dir)
        .toPandas()
        .sort_values("point_no")
    )
    assert len(curves) == len(set(specimens.labels)) * 12 * 1000
    for (label, feature_no), curve in curves.groupby(["label", "feature_no"]):
        values = specimens.features[specimens.labels == label, feature_no - 1]
        grid = np.linspace(values.min(), values.max(), 1000)
        bandwidth = np.ptp(values) / 5
        exact_kde = (
            np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(axis=1)
            / bandwidth
            / math.sqrt(2 * math.pi)
        )
        normal_pdf = (
            np.exp(-0.5 * ((grid - values.mean()) / values.std()) ** 2)
            / values.std()
            / math.sqrt(2 * math.pi)
        )
        np.testing.assert_allclose(
            curve[["x", "normal_pdf", "normal_logpdf"]].T,
            [grid, normal_pdf, np.log(normal_pdf)],
            rtol=1e-8,
        )
        assert np.abs(curve["kernel_pdf"] - exact_kde).max() <= 0.0005 * exact_kde.max()


def test_descriptive_study_writes_chart_and_test_tables(spark, data_dir, tmp_path):
    description.descriptive_study(spark, data_dir, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    for name in ("numeric_histograms", "mean_confidence_intervals"):
        assert_rows(warehouse.read(name), run_sql(data_dir, equivalent_sql()[name])[1])
    counts = {
        name: warehouse.read(name).count()
        for name in ("box_summary", "sampling_distribution", "ks_normality")
    }
    assert counts == {"box_summary": 4, "sampling_distribution": 300, "ks_normality": 2}
    assert warehouse.read("qq_points").count() == sum(
        row.n for row in warehouse.read("ks_normality").collect()
    )


def test_clean_case_reports_reconciles_row_counts(spark, data_dir, warehouse):
    output_count = preparation.clean_case_reports(
        spark, data_dir, warehouse.root
    ).count()
    input_count = len(pd.read_parquet(f"{data_dir}/case_reports.parquet"))
    assert_rows(
        warehouse.read("duplicate_report"),
        [(input_count, output_count, input_count - output_count)],
    )
    assert (
        warehouse.read("missing_values").count(),
        warehouse.read("summary").count(),
    ) == (10, 6)
