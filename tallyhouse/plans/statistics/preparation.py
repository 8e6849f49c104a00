"""Jobs that preview, profile and clean tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators import cleaning, ordering, profiling, sampling
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.studies import epidemic, insurance
from tallyhouse.studies.insurance import ID_COLUMN, MAIN_MEASURES, SAMPLE_SIZE


def first_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows of the insurance data, ordered by id."""
    return ordering.first_rows(
        read_table(spark, data_dir, "insured_people"), n, [ID_COLUMN]
    )


def exact_size_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample of exactly ``size`` rows from the insurance data.

    Rows are selected by a hash of the seed and their id, so a smaller sample is a prefix of a larger one.
    """
    people_df = read_table(spark, data_dir, "insured_people")
    return sampling.exact_sample(people_df, size, ID_COLUMN, seed).select(
        ID_COLUMN, "draw_no", *people_df.drop(ID_COLUMN).columns
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts and proportions for the categorical columns of the insurance data.

    Strings are compared exactly, which exposes inconsistent values such as ``No`` and ``no``.
    """
    return profiling.value_counts(
        read_table(spark, data_dir, "insured_people"), ["sex", "smoker", "region"]
    )


def rescale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores and unit-norm scaled values for BMI and charges.

    All rows are retained. Results are null where the value is missing or its column is constant.
    """
    people_df = read_table(spark, data_dir, "insured_people")
    measures_df = cleaning.unpivot_measures(
        people_df, MAIN_MEASURES, keep=[ID_COLUMN], keep_missing=True
    )
    return cleaning.rescale(measures_df, ["measure"]).drop("value")


def prepare_insured_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round decimal values, encode the smoker flag and deduplicate records.

    Records are compared after rounding to three decimal places. Each output record has the smallest id and
    the row count of its duplicate group.
    """
    return insurance.prepare_people(
        read_table(spark, data_dir, "insured_people"), Warehouse(spark, output_dir)
    )


def missing_value_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 2
) -> DataFrame:
    """Profile missing values in the case reports and save the reports without their ``k`` sparsest columns.

    Null and NaN count as missing; empty strings and zeros do not.
    """
    warehouse = Warehouse(spark, output_dir)
    reports_df = read_table(spark, data_dir, "case_reports")
    profile_df = warehouse.replace(
        "missing_values", profiling.missing_profile(reports_df)
    )
    warehouse.replace(
        "dense_case_reports", profiling.drop_sparsest_columns(reports_df, profile_df, k)
    )
    return profile_df.withColumn("dropped", col("sparsity_rank") <= k).drop(
        "data_type", "sparsity_rank"
    )


def complete_case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct case reports that need no imputation, for analyses that require observed values only."""
    return cleaning.drop_missing(
        read_table(spark, data_dir, "case_reports").drop(*epidemic.SPARSE_COLUMNS)
    ).distinct()


def clean_case_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop the sparsest columns from the case reports, impute remaining missing values and deduplicate.

    Missing names are filled with ``other`` and missing numbers with the column median. Negative counts are
    retained because they represent corrections.
    """
    return epidemic.clean_case_reports(
        read_table(spark, data_dir, "case_reports"), Warehouse(spark, output_dir)
    )


def _extract_error_pattern(message: str) -> str:
    """Return the message's first line with numbers masked, so that similar errors share a pattern."""
    return re.sub("[0-9]+", "#", message.partition("\n")[0])


def apply_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pattern from each task run's error message with a Python UDF.

    Errors that differ only in their numbers get the same pattern, so they can be grouped and counted.
    """
    error_pattern = cleaning.apply_function(
        "error_desc", _extract_error_pattern, "string"
    )
    return read_table(spark, data_dir, "task_runs").select(
        "task_run_id", error_pattern.alias("error_pattern")
    )
