"""Insurance dataset analyses: descriptive statistics and tests for group differences in body mass index (BMI)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, col, expr, lit

from tallyhouse.functions.columns import named_exprs
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.functions.tails import SIGNIFICANCE_LEVEL
from tallyhouse.operators import comparisons, normality, sampling
from tallyhouse.operators.charts import histogram
from tallyhouse.operators.cleaning import (
    deduplicate,
    duplicate_report,
    encode_flag,
    unpivot_measures,
    numeric_columns,
)
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.quantiles import (
    box_summary,
    describe_frequencies,
    ranked_frequencies,
)
from tallyhouse.operators.variance import (
    bartlett_test,
    group_moments,
    one_way_anova,
    one_way_anova_table,
    two_way_anova_table,
)
from tallyhouse.runtime import (
    create_literal_df,
    materialize,
    estimate_num_tasks,
    run_concurrently,
)
from tallyhouse.sources.warehouse import StagedWrite, Warehouse

ID_COLUMN = "row_id"
MAIN_MEASURES = ("bmi", "charges")
SMOKER_CODES = {"yes": 1, "no": 0}
DECIMALS = 3
HISTOGRAM_BINS = 10
SAMPLE_SIZE = 140
DRAWS = 300
DRAW_SIZE = 12

PREPARED_TABLE = "prepared_people"
SUMMARY_TABLE = "summary"

_BY_MEASURE = ["measure"]


def _fill_missing_groups(results: DataFrame, **levels: Sequence[str]) -> DataFrame:
    """Add a row with ``n = 0`` for each combination of levels missing from ``results``."""
    schema = ", ".join(f"{column} string" for column in levels)
    expected_groups = create_literal_df(
        results.sparkSession, schema, list(product(*levels.values()))
    ).coalesce(1)
    return expected_groups.join(results, list(levels), "left").fillna(0, ["n"])


def get_bmi_values(people: DataFrame, *factors: str) -> DataFrame:
    """Select ``factors`` and BMI (as ``value``), dropping rows with a missing factor or a null or non-finite BMI."""
    return people.select(*factors, finite_or_null("bmi").alias("value")).dropna()


def numeric_histograms(people: DataFrame) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each numeric column."""
    values = unpivot_measures(people, numeric_columns(people, exclude=[ID_COLUMN]))
    return histogram(values, HISTOGRAM_BINS, _BY_MEASURE).drop("density")


def mean_confidence_intervals(people: DataFrame) -> DataFrame:
    """Compute confidence intervals for each main measure's mean, on all rows and on a sample of non-missing values."""
    scoped_values = [
        unpivot_measures(people, MAIN_MEASURES).withColumn("scope", lit("all"))
    ]
    for measure in MAIN_MEASURES:
        sample = sampling.exact_sample(
            unpivot_measures(people, [measure], keep=[ID_COLUMN]),
            SAMPLE_SIZE,
            ID_COLUMN,
        )
        scoped_values.append(
            sample.select("measure", "value", lit("sample").alias("scope"))
        )
    intervals = sampling.mean_intervals(union_all(scoped_values), ["measure", "scope"])
    return _fill_missing_groups(
        intervals, measure=MAIN_MEASURES, scope=("all", "sample")
    )


def compute_charges_sampling_distribution(people: DataFrame) -> DataFrame:
    """Compute mean charges for many small samples. The means are approximately normal even though charges are not."""
    return sampling.sampling_distribution(
        unpivot_measures(people, ["charges"], keep=[ID_COLUMN]),
        ID_COLUMN,
        DRAW_SIZE,
        DRAWS,
    )


def compute_ranks_and_z_scores(people: DataFrame) -> DataFrame:
    """Compute ranks and z-scores of the main measures for Q-Q plots and normality tests."""
    return normality.ranked_scores(unpivot_measures(people, MAIN_MEASURES), _BY_MEASURE)


def ks_normality(scores: DataFrame) -> DataFrame:
    """Run the Kolmogorov-Smirnov test per measure on the output of :func:`compute_ranks_and_z_scores`."""
    return _fill_missing_groups(
        normality.kolmogorov_smirnov(scores, _BY_MEASURE), measure=MAIN_MEASURES
    )


def descriptive_study(people: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write descriptive statistics for each numeric column, along with the chart and test tables.

    All outputs except the sampling-based ones reuse a single frequency table. Returns the summary table.
    """
    measures = numeric_columns(people, exclude=[ID_COLUMN])
    values = unpivot_measures(people, measures)

    def stage_tables(**builders: Callable[[], DataFrame]) -> dict[str, StagedWrite]:
        def stage_table(name: str) -> StagedWrite:
            return warehouse.stage(name, builders[name]())

        return run_concurrently(
            people.sparkSession, {name: partial(stage_table, name) for name in builders}
        )

    def stage_distribution_tables() -> dict[str, StagedWrite]:
        frequencies = ranked_frequencies(values, _BY_MEASURE)
        summary = materialize(describe_frequencies(frequencies, _BY_MEASURE))
        main_frequencies = frequencies.where(col("measure").isin(*MAIN_MEASURES))
        scores = normality.scores_from_frequencies(
            main_frequencies, summary, _BY_MEASURE, estimate_num_tasks(values)
        )
        return stage_tables(
            summary=lambda: _fill_missing_groups(summary, measure=measures),
            box_summary=lambda: box_summary(frequencies, _BY_MEASURE, summary),
            numeric_histograms=lambda: histogram(
                frequencies, HISTOGRAM_BINS, _BY_MEASURE
            ).drop("density"),
            qq_points=lambda: normality.qq_points(scores),
            ks_normality=lambda: ks_normality(scores),
        )

    def stage_sampling_tables() -> dict[str, StagedWrite]:
        return stage_tables(
            mean_confidence_intervals=lambda: mean_confidence_intervals(people),
            sampling_distribution=lambda: compute_charges_sampling_distribution(people),
        )

    staged_writes = run_concurrently(
        people.sparkSession,
        {"shape": stage_distribution_tables, "means": stage_sampling_tables},
    )
    warehouse.commit(replace=staged_writes["shape"] | staged_writes["means"])
    return warehouse.read(SUMMARY_TABLE)


def prepare_people(people: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Round the main measures, encode the smoker flag and deduplicate the resulting records.

    Writes the prepared table and a duplicate report. Returns the prepared table.
    """
    rounded = people.withColumns(
        {name: bround(finite_or_null(name), DECIMALS) for name in MAIN_MEASURES}
    )
    prepared = materialize(
        deduplicate(
            rounded.withColumn("smoker", encode_flag("smoker", SMOKER_CODES)), ID_COLUMN
        )
    )
    if (
        not deduplicate(prepared.drop(ID_COLUMN, "copies"))
        .where("copies > 1")
        .isEmpty()
    ):
        raise RuntimeError("duplicate records remain after preparation")
    warehouse.commit(
        replace={
            PREPARED_TABLE: prepared,
            "duplicate_report": duplicate_report(prepared),
        }
    )
    return warehouse.read(PREPARED_TABLE)


def run_region_bonferroni_tests(people: DataFrame) -> DataFrame:
    """Run Bonferroni-corrected tests of mean BMI for every pair of regions."""
    pairs = comparisons.bonferroni_pairs(
        group_moments(get_bmi_values(people, "region"), ["region"]), "region"
    )
    return pairs.withColumnsRenamed({"group_a": "region_a", "group_b": "region_b"})


def tukey_pairs(people: DataFrame) -> DataFrame:
    """Run Tukey's test on BMI between regions and between combinations of sex and region."""
    factors = expr(
        "stack(2, 'region', region, 'sex_region', concat(sex, ' / ', region)) AS (factor, level)"
    )
    values = get_bmi_values(people.select("bmi", factors), "factor", "level")
    return comparisons.tukey_pairs(
        group_moments(values, ["factor", "level"]), "level", ["factor"]
    )


def bmi_anova_study(people: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Prepare the records and use ANOVA to test whether region, sex and their interaction affect BMI.

    Writes the one-way and two-way ANOVA tables, the distinct regions and the pairwise tests. Returns the ANOVA tables.
    """
    prepared = prepare_people(people, warehouse)

    def compute_moments(*factors: str) -> DataFrame:
        return group_moments(get_bmi_values(prepared, *factors), factors)

    builders = {
        "regions": lambda: prepared.select("region").dropna().distinct(),
        "one_way": lambda: one_way_anova_table(compute_moments("region"), "region"),
        "two_way": lambda: two_way_anova_table(
            compute_moments("sex", "region"), "sex", "region"
        ),
        "bonferroni_pairs": lambda: run_region_bonferroni_tests(prepared),
        "tukey_pairs": lambda: tukey_pairs(prepared),
    }
    warehouse.commit(replace=run_concurrently(people.sparkSession, builders))
    anova_tables = (
        warehouse.read(model).select(lit(model).alias("model"), "*")
        for model in ("one_way", "two_way")
    )
    return union_all(anova_tables)


def two_region_comparison(
    people: DataFrame, region_a: str = "northwest", region_b: str = "southwest"
) -> DataFrame:
    """Compare mean BMI in two regions with Student's t-test, and test its normality and equal-variance assumptions.

    A test has no result if one of its samples is constant or has fewer than three values.
    """
    values = get_bmi_values(people, "region").where(
        col("region").isin(region_a, region_b)
    )
    moments = group_moments(values, ["region"])
    testable_moments = moments.withColumn(
        "squares", expr("if(n >= 3 AND squares > 0, squares, NULL)")
    )
    tests = (
        normality.shapiro_wilk(values, ["region"]).withColumn(
            "test_name", expr("concat('shapiro_', region)")
        ),
        bartlett_test(testable_moments).withColumn("test_name", lit("bartlett")),
        comparisons.student_t_test(
            testable_moments, "region", region_a, region_b
        ).withColumn("test_name", lit("student")),
    )
    results = union_all(
        test.select("test_name", "n", "statistic", "p_value") for test in tests
    )
    test_names = (f"shapiro_{region_a}", f"shapiro_{region_b}", "bartlett", "student")
    return _fill_missing_groups(results, test_name=test_names).withColumn(
        "rejected", col("p_value") < SIGNIFICANCE_LEVEL
    )


def check_segment_assumptions(
    people: DataFrame, segment: str = "age", group: str = "region"
) -> DataFrame:
    """Test BMI within each segment for normality, and for equal variances and means across groups.

    Zero-variance groups are excluded, as are segments with fewer than two remaining groups.
    """
    values = get_bmi_values(people, segment, group)
    moments = group_moments(values, [segment, group]).where("squares > 0")
    valid_values = lookup_join(
        values, moments.select(segment, group), [segment, group], "left_semi"
    )
    shapiro = normality.shapiro_wilk(valid_values, [segment])
    shapiro = shapiro.select(
        segment, *named_exprs(shapiro_w="statistic", shapiro_p="p_value")
    )
    bartlett = bartlett_test(moments, [segment]).select(
        segment, *named_exprs(bartlett="statistic", bartlett_p="p_value")
    )
    anova = (
        one_way_anova(moments, [segment])
        .where("n_groups > 1")
        .withColumnRenamed("p_value", "f_p")
    )
    joined = anova.join(bartlett, segment).join(shapiro, segment)
    return joined.select(
        segment,
        "n",
        "n_groups",
        "shapiro_w",
        "shapiro_p",
        "bartlett",
        "bartlett_p",
        "f_value",
        "f_p",
    )
