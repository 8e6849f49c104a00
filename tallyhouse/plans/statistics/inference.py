"""Jobs for hypothesis testing, correlation and linear regression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, when

from tallyhouse.functions.numbers import finite_or_null, is_finite
from tallyhouse.operators import contingency, regression
from tallyhouse.operators.cleaning import numeric_columns
from tallyhouse.operators.ordering import with_row_numbers
from tallyhouse.operators.variance import one_way_anova, partial_moments, pooled_moments
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.studies import insurance

MAIN_REGIONS = ("northeast", "northwest", "southeast", "southwest")


def ks_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Kolmogorov-Smirnov normality tests on BMI and charges.

    Each measure is standardised by its own mean and standard deviation. P-values are asymptotic.
    """
    return insurance.ks_normality(
        insurance.compute_ranks_and_z_scores(
            read_table(spark, data_dir, "insured_people")
        )
    )


def two_region_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare BMI between two regions with Student's t-test, and check normality and equal variances.

    All four tests are reported even if the assumptions fail. Shapiro-Wilk has no p-value above 5000 observations.
    """
    return insurance.two_region_comparison(
        read_table(spark, data_dir, "insured_people")
    )


def segment_assumption_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test BMI within each age for normality and for equal variances and means across regions.

    Regions with a single distinct value are excluded, as are ages with fewer than two remaining regions.
    """
    return insurance.check_segment_assumptions(
        read_table(spark, data_dir, "insured_people")
    )


def bmi_anova_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run an ANOVA of BMI on region, sex and their interaction, and save the pairwise test results.

    Uses the cleaned, deduplicated records. The two-way ANOVA uses Type II sums of squares, which suit unbalanced
    groups.
    """
    return insurance.bmi_anova_study(
        read_table(spark, data_dir, "insured_people"), Warehouse(spark, output_dir)
    )


def bonferroni_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise Student's t-tests of BMI between regions, with the Bonferroni correction.

    Each test pools the variance of its two regions only.
    """
    return insurance.run_region_bonferroni_tests(
        read_table(spark, data_dir, "insured_people")
    )


def tukey_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Tukey's HSD test on BMI between regions and between combinations of sex and region.

    The variance is pooled over all groups, and the confidence intervals have 95% simultaneous coverage.
    """
    return insurance.tukey_pairs(read_table(spark, data_dir, "insured_people"))


def chi_square_fit(
    spark: SparkSession,
    data_dir: str,
    expected: Mapping[str, float] | Sequence[str] = MAIN_REGIONS,
) -> DataFrame:
    """Run a chi-square goodness-of-fit test on region counts per age, against a uniform distribution by default.

    Regions not in ``expected`` are excluded. An expected region with no records has an observed count of 0.
    """
    people_df = read_table(spark, data_dir, "insured_people").where("age IS NOT NULL")
    return contingency.goodness_of_fit(people_df, "region", expected, ["age"])


def chi_square_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square independence tests for region vs. number of children and for sex vs. smoking status.

    Reports observed and expected counts for each cell. Yates' correction is applied to 2x2 tables.
    """
    valid_smoker = when(col("smoker").isin(*insurance.SMOKER_CODES), col("smoker"))
    column_pairs = {
        "region_children": ("region", "children"),
        "sex_smoker": ("sex", valid_smoker),
    }
    return contingency.independence_tests(
        read_table(spark, data_dir, "insured_people"), column_pairs
    )


def order_value_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of order value by customer region.

    Orders that cannot be joined to a region are excluded.
    """
    orders_df, customers_df, nations_df, regions_df = read_tables(
        spark, data_dir, "orders", "customer", "nation", "region"
    )
    customer_regions_df = (
        customers_df.join(nations_df, expr("c_nationkey = n_nationkey"))
        .join(regions_df, expr("n_regionkey = r_regionkey"))
        .selectExpr("c_custkey AS o_custkey", "r_name")
    )
    values_df = orders_df.select(
        "o_custkey", finite_or_null("o_totalprice").alias("value")
    ).dropna()
    # Pre-aggregate to one row per customer so that customers with many orders do not skew the join.
    moments_df = pooled_moments(
        partial_moments(values_df, ["o_custkey"]).join(
            customer_regions_df, "o_custkey"
        ),
        ["r_name"],
    )
    return one_way_anova(moments_df).withColumnRenamed("n", "n_orders")


def pearson_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns in the insurance data.

    Each pair uses all rows in which both values are finite.
    """
    people_df = read_table(spark, data_dir, "insured_people")
    return regression.pearson_correlations(
        people_df, numeric_columns(people_df, exclude=[insurance.ID_COLUMN])
    )


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of charges on BMI per smoker group and return each record's fitted value.

    Records with missing charges are excluded from the fit but still get a fitted value.
    """
    fitted_df = regression.with_linear_fit(
        read_table(spark, data_dir, "insured_people"), "bmi", "charges", ["smoker"]
    )
    return fitted_df.select(
        insurance.ID_COLUMN, "smoker", "n_fit", "slope", "intercept", "fitted"
    )


def long_series_forecast(
    spark: SparkSession, data_dir: str, horizon: int = regression.FORECAST_HORIZON
) -> DataFrame:
    """Treat all events as a single time series and predict the value ``horizon`` rows ahead.

    Future values are regressed on current values, so the last ``horizon`` rows contain the forecast.
    """
    events_df = read_table(spark, data_dir, "events").select("ts", "event_id", "value")
    series_df = with_row_numbers(
        events_df.where(isnotnull("ts") & is_finite("value")), events_df.columns
    )
    forecast_df = regression.shift_forecast(
        series_df.select("row_no", "value"), horizon=horizon
    )
    return forecast_df.select("row_no", "value", "value_ahead", "predicted")
