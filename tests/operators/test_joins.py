"""Tests that broadcast and salted lookup joins return the same rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tallyhouse.operators import joins
from tests.support.comparing import assert_rows


@pytest.fixture
def rows(spark):
    return spark.range(0, 6000, 1, 4).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(-1, 3000).selectExpr(
        "nullif(id, -1) AS key", "id * 10 AS detail"
    )


@pytest.fixture
def too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)


@pytest.mark.parametrize("salted", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join(request, rows, table, how, salted):
    if salted:
        request.getfixturevalue("too_large_to_broadcast")
    expected_df = rows.join(
        table.toDF("other", "detail"), expr("key <=> other"), how
    ).drop("other")
    assert_rows(joins.lookup_join(rows, table, ["key"], how), expected_df)


@pytest.mark.usefixtures("too_large_to_broadcast", "many_partitions")
def test_salting_distributes_hot_keys_across_partitions(rows, table):
    joined_df = joins.lookup_join(rows, table, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    for hot_key_filter in ("key = 0", "key IS NULL"):
        assert (
            joined_df.where(hot_key_filter)
            .groupBy("task")
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 700
        )


def test_table_size_estimate_includes_nested_values(spark):
    for value_expr in (
        "array(repeat('x', 5000))",
        "map(1, repeat('x', 5000))",
        "struct(array_repeat(id, 625))",
    ):
        assert (
            10_000
            <= joins.materialize_with_stats(
                spark.range(2).selectExpr(f"{value_expr} AS `odd.name`")
            ).n_bytes
            < 10_500
        )
