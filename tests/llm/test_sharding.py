"""Tests that shards are balanced, contain each row exactly once, and rebalance with little data movement."""

import zlib

import numpy as np
import pytest
from tallyhouse.llm.sharding import (
    ShardMap,
    assign_shards,
    plan_shards,
    rebalance,
    write_shards,
)
from tests.llm.support import documents, make_edge_case_rows, with_clashing_columns
from tests.support.comparing import assert_rows


def make_skewed_documents(spark, n_docs):
    """Create a DataFrame in which a third of the documents have identical text."""
    text_expr = "if(id % 3 = 0, repeat('x', 900), id || repeat('é', id * id % 997))"
    return spark.range(n_docs).selectExpr("id AS doc_id", f"{text_expr} AS text")


def assert_contiguous_positions(rows):
    for shard in {shard for shard, _ in rows}:
        positions = sorted(
            position for row_shard, position in rows if row_shard == shard
        )
        assert positions == list(range(len(positions)))


def test_shard_sizes_differ_by_less_than_one_document(spark):
    assert (
        np.ptp(plan_shards(make_skewed_documents(spark, 50_000), 24).shard_bytes())
        < 2000
    )


def test_duplicates_are_colocated_unless_they_overflow_a_shard(spark):
    docs_df = make_skewed_documents(spark, 3000).selectExpr(
        "explode(array(doc_id, -doc_id)) AS doc_id", "text"
    )
    shards_per_text = (
        assign_shards(docs_df, plan_shards(docs_df, 24))
        .select("text", "shard")
        .distinct()
        .groupBy("text")
    )
    assert_rows(shards_per_text.count().where("count > 1"), [("x" * 900, 24)])


def test_adding_or_removing_a_shard_moves_about_one_shard_of_data(spark):
    docs_df = make_skewed_documents(spark, 50_000)
    initial_map = plan_shards(docs_df, 24)
    assert (rebalance(initial_map, docs_df).shards == initial_map.shards).all()
    for n_shards in (25, 23):
        rebalanced_map = rebalance(initial_map, docs_df, n_shards)
        assert (
            np.ptp(rebalanced_map.shard_bytes())
            <= 0.01 * rebalanced_map.shard_bytes().mean()
        )
        assert (
            rebalanced_map.slot_bytes[rebalanced_map.shards != initial_map.shards].sum()
            < 1.1 * initial_map.shard_bytes().mean()
        )


def test_shard_map_versions_are_saved_sequentially(spark, warehouse):
    assert ShardMap.load(warehouse) is None
    map_v1 = plan_shards(make_skewed_documents(spark, 500), 3, n_slots=64)
    map_v2 = rebalance(map_v1, make_skewed_documents(spark, 900), 4)
    map_v1.save(warehouse)
    map_v2.save(warehouse)
    for loaded, original in (
        (ShardMap.load(warehouse), map_v2),
        (ShardMap.load(warehouse, 1), map_v1),
    ):
        np.testing.assert_equal(vars(loaded), vars(original))
    with pytest.raises(ValueError, match="does not follow"):
        map_v2.save(warehouse)


def test_edge_case_rows_round_trip_and_duplicates_span_files(spark, tmp_path):
    rows = [*make_edge_case_rows(), *[(77, "again " * 20)] * 2000]
    docs_df = with_clashing_columns(documents(spark, rows).repartition(8)).selectExpr(
        "*", "0 shard", "0 position"
    )
    sharded_df = write_shards(
        docs_df, plan_shards(docs_df, 3), str(tmp_path / "shards"), file_bytes=100_000
    )
    assert_rows(
        sharded_df.drop("shard", "virtual_slot", "position"),
        docs_df.drop("shard", "position"),
    )
    assert_contiguous_positions(sharded_df.select("shard", "position").collect())
    hot_shard = sharded_df.where("doc_id = 77").first().shard
    assert len(list(tmp_path.glob(f"shards/shard={hot_shard}/*.parquet"))) > 2


def test_empty_input_distributes_slots_evenly(spark, tmp_path):
    docs_df = documents(spark, [])
    shard_map = plan_shards(docs_df, 4)
    assert np.bincount(shard_map.shards).tolist() == [1024] * 4
    assert write_shards(docs_df, shard_map, str(tmp_path / "shards")).collect() == []
