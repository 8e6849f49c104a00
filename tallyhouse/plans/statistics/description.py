"""Jobs that compute descriptive statistics and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.learning.points import explode_features
from tallyhouse.operators import charts, normality, quantiles
from tallyhouse.operators.cleaning import unpivot_measures, numeric_columns
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.studies import epidemic, insurance, specimens

_REGION_AND_MEASURE = ["region", "measure"]


def _read_regional_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_measures(
        read_table(spark, data_dir, "insured_people"),
        insurance.MAIN_MEASURES,
        keep=["region"],
    )


def descriptive_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise each numeric column of the insurance data and save the study's chart data and test results.

    Non-finite values are excluded per column, and all quantiles are exact.
    """
    return insurance.descriptive_study(
        read_table(spark, data_dir, "insured_people"), Warehouse(spark, output_dir)
    )


def group_center_and_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute central tendency and dispersion of BMI and charges by region.

    Records with a null region form their own group. Medians and modes are exact.
    """
    summary_df = quantiles.describe(
        _read_regional_measures(spark, data_dir), _REGION_AND_MEASURE
    )
    return summary_df.select(
        *_REGION_AND_MEASURE,
        "n",
        "mean",
        "median",
        "mode_value",
        "value_range",
        "std",
        "iqr_midpoint",
    )


def approximate_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quartiles of BMI and charges by region in a single pass.

    This avoids a sort, so use it when exact quartiles are too expensive.
    """
    return quantiles.approximate_quartiles(
        _read_regional_measures(spark, data_dir), _REGION_AND_MEASURE, rank_error
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each numeric column of the insurance data.

    Empty bins are included, and the maximum value falls in the last bin.
    """
    return insurance.numeric_histograms(read_table(spark, data_dir, "insured_people"))


def measure_density_curves(
    spark: SparkSession, data_dir: str, points: int = 100
) -> DataFrame:
    """Compute a density curve to overlay on the histogram of each numeric column of the insurance data."""
    people_df = read_table(spark, data_dir, "insured_people")
    measures_df = unpivot_measures(
        people_df, numeric_columns(people_df, exclude=[insurance.ID_COLUMN])
    )
    return charts.density_curves(measures_df, ["measure"], points)


def stacked_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bar chart data for mean charges by region, stacked by sex, with error bars."""
    people_df = read_table(spark, data_dir, "insured_people")
    return charts.stacked_bars(
        people_df.select(
            "region", "sex", finite_or_null("charges").alias("value")
        ).dropna(),
        "region",
        "sex",
    )


def mean_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence intervals for mean BMI and charges from a sample and from the full dataset.

    The intervals extend 1.96 and 3 standard errors on either side of the mean. The sample size is 140.
    """
    return insurance.mean_confidence_intervals(
        read_table(spark, data_dir, "insured_people")
    )


def sampling_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sampling distribution of mean charges from 300 random samples of size 12.

    Illustrates the central limit theorem: the sample means are approximately normal although charges are skewed.
    """
    return insurance.compute_charges_sampling_distribution(
        read_table(spark, data_dir, "insured_people")
    )


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for BMI and charges.

    Returns one point per value. Normally distributed data lies along the diagonal.
    """
    return normality.qq_points(
        insurance.compute_ranks_and_z_scores(
            read_table(spark, data_dir, "insured_people")
        )
    )


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for the case report measures.

    Whiskers end at the most extreme values within 1.5 * IQR of the box.
    """
    measures_df = unpivot_measures(
        read_table(spark, data_dir, "case_reports"),
        ["cases", "deaths", "population", "rate_14d"],
    )
    return quantiles.box_summary(measures_df, ["measure"]).drop(
        "fence_low", "fence_high"
    )


def high_death_days(
    spark: SparkSession, data_dir: str, threshold: int = epidemic.HIGH_DEATHS_THRESHOLD
) -> DataFrame:
    """List territories where daily deaths exceeded the threshold, with the number of such days.

    A day with multiple reports counts once, and its reports are not summed.
    """
    return epidemic.count_high_death_days(
        read_table(spark, data_dir, "case_reports"), threshold
    )


def cumulative_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cases and deaths by territory, with running totals."""
    return epidemic.compute_cumulative_cases(
        read_table(spark, data_dir, "case_reports")
    )


def class_density_histograms(
    spark: SparkSession, data_dir: str, bins: int = 7
) -> DataFrame:
    """Compute a density histogram for each specimen class and feature.

    Each histogram is normalised to unit area over its class's range, so classes of different sizes are comparable.
    """
    features_df = explode_features(
        specimens.labelled(read_table(spark, data_dir, "specimens"))
    )
    return charts.histogram(features_df, bins, ["label", "feature_no"])


def class_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the kernel density estimate with the fitted normal density for each class and feature.

    A large difference means the normality assumption of Gaussian Naive Bayes is violated.
    """
    features_df = explode_features(
        specimens.labelled(read_table(spark, data_dir, "specimens"))
    )
    return charts.compare_density_to_normal(features_df, ["label", "feature_no"])


def violin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute violin plot data for each feature: density curve, minimum, maximum and median.

    The bandwidth follows Scott's rule. Constant features have no curve.
    """
    features_df = explode_features(
        specimens.complete(read_table(spark, data_dir, "specimens"))
    )
    return charts.violin_plot_stats(features_df, ["feature_no"])
