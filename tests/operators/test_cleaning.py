"""Edge case tests for data cleaning and profiling."""

import math

from tallyhouse.operators import cleaning, profiling
from tallyhouse.runtime import create_literal_df
from tests.support.comparing import assert_rows


def test_impute_uses_exact_median_and_leaves_all_null_column_unchanged(spark):
    rows = [
        (None, 1.0, None),
        ("a", 4.0, None),
        ("b", math.nan, None),
        ("", math.inf, None),
    ]
    imputed_df = cleaning.impute(
        create_literal_df(spark, "name string, x double, empty int", rows),
        {"name": "other"},
        ["x", "empty"],
    )
    assert_rows(
        imputed_df,
        [("other", 1.0, None), ("a", 4.0, None), ("b", 2.5, None), ("", 2.5, None)],
    )


def test_deduplicate_keeps_smallest_id_and_treats_nulls_as_equal(spark):
    deduplicated_df = cleaning.deduplicate(
        create_literal_df(
            spark, "id int, x string", [(3, None), (2, None), (1, "a"), (4, "A")]
        ),
        "id",
    )
    assert_rows(deduplicated_df, [(2, None, 2), (1, "a", 1), (4, "A", 1)])
    assert_rows(cleaning.duplicate_report(deduplicated_df), [(4, 3, 1)])


def test_apply_function_supports_custom_return_type_and_skips_nulls(spark):
    input_df = create_literal_df(spark, "x bigint", [(2**60 + 1,), (None,)])
    result_df = input_df.select(
        cleaning.apply_function("x", lambda x: [x, x + 1], "array<bigint>")
    )
    assert_rows(result_df, [([2**60 + 1, 2**60 + 2],), (None,)])


def test_rescale_returns_null_for_zero_or_undefined_divisor(spark):
    rows = [("constant", 0.1)] * 4 + [("single", -2.0), ("zero", 0.0), ("zero", None)]
    rescaled_df = (
        cleaning.rescale(
            create_literal_df(spark, "name string, value double", rows), ["name"]
        )
        .drop("value")
        .distinct()
    )
    assert_rows(
        rescaled_df,
        [
            ("constant", None, None, 0.5),
            ("single", None, None, -1.0),
            ("zero", None, None, None),
        ],
    )


def test_missing_profile_rounds_half_to_even_and_breaks_ties_by_name(spark):
    input_df = spark.range(2000).selectExpr(
        "if(id < 3, double('nan'), 0) AS `b.c`",
        "if(id < 3, NULL, '') AS a",
        "nullif(id, 0) AS d",
    )
    profile_df = profiling.missing_profile(input_df)
    assert_rows(
        profile_df.select("column_name", "missing_percent", "sparsity_rank"),
        [("a", 0.2, 1), ("b.c", 0.2, 2), ("d", 0.0, 3)],
    )
    assert profiling.drop_sparsest_columns(input_df, profile_df).columns == ["d"]
