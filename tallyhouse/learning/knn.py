"""Exact k-nearest-neighbour classification, with cross-validation to select k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array_distinct, col, expr, lit, row_number

from tallyhouse.functions.columns import named_exprs
from tallyhouse.learning.neighbors import nearest_neighbors
from tallyhouse.learning.points import FINGERPRINT, Points, with_fingerprint
from tallyhouse.learning.tuning import TuningResult, score_settings
from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime import materialize


def _majority_vote_sql(k: int) -> str:
    """Build SQL for the most frequent of the first ``k`` ``neighbor_labels``, breaking ties by smallest label."""
    mismatch_count_sql = f"size(array_remove(slice(neighbor_labels, 1, {k:d}), choice))"
    return f"array_min(transform(choices, choice -> struct({mismatch_count_sql} AS dissent, choice AS label))).label"


def _with_neighbor_results(
    queries: DataFrame, train: DataFrame, k: int, result_cols: Sequence[Column]
) -> DataFrame:
    """Add ``result_cols``, which may reference ``neighbor_ids``, ``neighbor_labels`` and ``choices`` (distinct labels).

    If there is a ``fold`` column, neighbours in the query's own fold are excluded. Query vectors are deduplicated
    before the search. Among duplicate training vectors, only the ``k`` with the smallest ids can be neighbours.
    """
    fold_cols = [name for name in train.columns if name == "fold"]
    train, queries = with_fingerprint(train, *fold_cols), with_fingerprint(
        queries, *fold_cols
    )
    # Spark also applies this window limit before the shuffle, so no task receives a whole group of duplicates.
    ranked_df = train.withColumn(
        "copy_no", row_number().over(Window.partitionBy(*FINGERPRINT).orderBy("id"))
    )
    candidates = Points.of(
        ranked_df.where(col("copy_no") <= k).drop("copy_no", *FINGERPRINT)
    )
    unique_queries = Points.of(
        queries.groupBy(*FINGERPRINT, "features", *fold_cols).agg(
            *named_exprs(id="min(id)")
        )
    )
    neighbors_df = nearest_neighbors(
        candidates,
        k,
        unique_queries,
        carry=["label"],
        apart="fold" if fold_cols else None,
    )
    results_df = neighbors_df.withColumn(
        "choices", array_distinct("neighbor_labels")
    ).select("id", *result_cols)
    lookup_df = (
        unique_queries.rows.select("id", *FINGERPRINT).join(results_df, "id").drop("id")
    )
    return lookup_join(queries, lookup_df, FINGERPRINT).drop(*FINGERPRINT)


def knn_classify(train: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Add the majority-vote label ``predicted`` and the ``neighbor_ids`` used in the vote, nearest first."""
    result_cols = named_exprs(
        predicted=_majority_vote_sql(k), neighbor_ids="neighbor_ids"
    )
    predictions_df = _with_neighbor_results(
        queries, train.select("id", "features", "label"), k, result_cols
    )
    return predictions_df.withColumn(
        "neighbor_ids", expr("coalesce(neighbor_ids, array())")
    )


def knn_search(
    train_with_folds: DataFrame, test: DataFrame, ks: Sequence[int]
) -> TuningResult:
    """Select ``k`` by cross-validation over the ``fold`` column, and use it to predict ``test``.

    A single neighbour search with the largest ``k`` is reused for every ``k``, every fold and the test rows.
    """
    columns = ["id", "features", "label"]
    train = train_with_folds.select(*columns, "fold")
    queries = train.unionByName(test.select(*columns, lit(0).alias("fold")))
    unanimous_sql = f"array_repeat(choices[0], {len(ks)})"
    vote_cols = named_exprs(
        predictions=f"if(size(choices) = 1, {unanimous_sql}, array({', '.join(map(_majority_vote_sql, ks))}))"
    )
    predictions_df = materialize(
        _with_neighbor_results(queries, train, max(ks), vote_cols).drop("features")
    )
    scores = score_settings(predictions_df.where("fold > 0"), ks)
    prediction = col("predictions")[list(ks).index(scores.best)]
    return TuningResult(
        scores,
        predictions_df.where("fold = 0").select(
            "id", "label", prediction.alias("predicted")
        ),
    )
