"""Tests on small inputs with hand-calculated expected results. The case reports are synthetic."""

import math
from datetime import date

from tallyhouse.operators.charts import density_curves
from tallyhouse.plans.statistics.preparation import complete_case_reports
from tallyhouse.runtime import create_literal_df
from tallyhouse.studies.epidemic import compute_cumulative_cases
from tests.support.comparing import assert_rows

REPORTS_SCHEMA = "territory string, report_day int, report_month int, report_year int, cases bigint, deaths bigint"


def test_cumulative_cases_count_each_date_once(spark):
    rows = [
        ("A", 1, 3, 2024, 5, None),
        ("A", 29, 2, 2024, 10, 1),
        ("A", 29, 2, 2024, 7, 2),
        ("A", 30, 2, 2024, 99, 9),
    ]
    expected = [
        ("A", date(2024, 2, 29), 10, 2, 10, 2),
        ("A", date(2024, 3, 1), 5, None, 15, 2),
    ]
    assert_rows(
        compute_cumulative_cases(create_literal_df(spark, REPORTS_SCHEMA, rows)),
        expected,
    )


def test_complete_case_reports_ignores_nulls_in_dropped_columns(spark, tmp_path):
    rows = [("A", 1.0, None), ("A", 1.0, "x"), ("B", math.nan, "x"), (None, 2.0, "x")]
    reports_df = create_literal_df(
        spark, "territory string, population double, geo_id string", rows
    )
    reports_df.write.parquet(str(tmp_path / "case_reports.parquet"))
    assert_rows(complete_case_reports(spark, str(tmp_path)), [("A", 1.0)])


def test_kde_of_two_values_uses_scotts_rule(spark):
    bandwidth = math.sqrt(2) * 2**-0.2

    def kernel(distance):
        return math.exp(-((distance / bandwidth) ** 2) / 2) / (
            bandwidth * math.sqrt(2 * math.pi)
        )

    curve_df = density_curves(
        create_literal_df(spark, "value double", [(0.0,), (2.0,)]), points=3
    )
    endpoint_density = (kernel(0) + kernel(2)) / 2
    assert_rows(
        curve_df.select("x", "density"),
        [(0.0, endpoint_density), (1.0, kernel(1)), (2.0, endpoint_density)],
    )
