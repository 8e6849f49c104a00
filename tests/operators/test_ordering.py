"""Tests that range-partitioned operators match window functions without sending a large group to a single task."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from tallyhouse.operators import ordering
from tests.support.comparing import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")
parametrize_groupings = pytest.mark.parametrize("by", [[], ["key"]])


@pytest.fixture
def skewed(spark):
    """Return skewed data: half the rows share a hot key, a quarter have a null key, and most values repeat."""
    return spark.range(0, 4000, 1, 8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id % 97) END AS key",
        "nullif(pmod(hash(id), 5), 0) AS value",
    )


@parametrize_groupings
def test_row_numbers(skewed, by):
    order = [desc("value"), "id"]
    window = Window.partitionBy(*by)
    expected = skewed.select(
        "id", row_number().over(window.orderBy(*order)), count("*").over(window)
    )
    assert_rows(
        ordering.with_row_numbers(skewed, order, by).select("id", "row_no", "n_rows"),
        expected,
    )


@parametrize_groupings
def test_running_totals(skewed, by):
    value_sum = expr("sum(coalesce(value, 0))")
    window = Window.partitionBy(*by)
    totals_df = ordering.with_running_totals(skewed, {"value": "value"}, ["id"], by)
    expected = skewed.select(
        "id", value_sum.over(window.orderBy("id")), value_sum.over(window)
    )
    assert_rows(totals_df.select("id", "running_value", "total_value"), expected)


@parametrize_groupings
def test_next_row(skewed, by):
    expected = skewed.select(
        "id", lead(struct("id", "value")).over(Window.partitionBy(*by).orderBy("id"))
    )
    assert_rows(
        ordering.with_next_row(skewed, ["id", "value"], ["id"], by).select(
            "id", "successor"
        ),
        expected,
    )


@pytest.mark.parametrize("steps", [1, 14, 50])
def test_lead_value_across_block_boundaries(skewed, monkeypatch, steps):
    monkeypatch.setattr(ordering, "SHIFT_BLOCK_ROWS", 32)
    window = Window.partitionBy("key").orderBy("id")
    shifted_df = ordering.with_lead_value(
        skewed.withColumn("row_no", row_number().over(window)), steps, ["key"]
    )
    assert_rows(
        shifted_df.select("id", "value_ahead"),
        skewed.select("id", lead("value", steps).over(window)),
    )


def test_row_numbers_distribute_identical_rows_across_partitions(skewed):
    numbered_df = ordering.with_row_numbers(
        skewed.selectExpr("id * 0 AS same"), ["same"]
    )
    assert_rows(numbered_df.select("row_no"), [(row_no,) for row_no in range(1, 4001)])
    assert (
        numbered_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 1000
    )


def test_latest_per_key_ranks_nulls_last(skewed):
    rank = row_number().over(
        Window.partitionBy("key").orderBy(desc_nulls_last("value"), desc("id"))
    )
    expected = (
        skewed.withColumn("rank", rank).where("rank = 1").select("key", "id", "value")
    )
    assert_rows(ordering.latest_per_key(skewed, ["key"], ["value", "id"]), expected)


def test_first_rows_when_limit_exceeds_row_count(skewed):
    assert_rows(
        ordering.first_rows(skewed.where("id < 2").select("id"), 5, [-col("id")]),
        [(1, 1), (2, 0)],
    )
