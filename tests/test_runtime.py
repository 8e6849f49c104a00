"""Tests for checkpoint locations, bounded collection, recovery from lost shuffle files and task count estimates."""

from types import SimpleNamespace

import pytest

from tallyhouse import runtime
from tallyhouse.operators.ordering import with_row_numbers
from tests.support.comparing import assert_rows


def make_fake_cluster_session(conf):
    """Return a fake cluster SparkSession that records the checkpoint directory set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_fake_cluster_session({}))


def test_collect_bounded_raises_when_row_limit_exceeded(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        runtime.collect_bounded(spark.range(4), 3, "things")


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_for_ties_are_stable_after_shuffle_output_loss(spark):
    numbered_df = with_row_numbers(
        spark.range(0, 2000, 1, 4).selectExpr("id", "id % 3 AS tied"), ["tied"]
    ).orderBy("id")
    expected_rows = numbered_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(numbered_df, expected_rows)


def test_task_count_uses_materialized_size_not_join_estimate(spark, monkeypatch):
    materialized_df = runtime.materialize(
        spark.range(200_000).selectExpr("xxhash64(id) AS id")
    )
    joined_df = runtime.materialize(
        materialized_df.join(materialized_df, "id").join(materialized_df, "id")
    )
    assert runtime.estimate_num_tasks(joined_df) <= max(runtime.core_count(spark), 8)
    monkeypatch.setattr(runtime, "MIN_BYTES_PER_TASK", 1)
    monkeypatch.setattr(runtime, "MAX_BYTES_PER_TASK", 1000)
    assert 1000 < runtime.estimate_num_tasks(joined_df) < 10_000
