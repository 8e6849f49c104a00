"""Classification metrics for any DataFrame with true and predicted label columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit

from tallyhouse.functions.columns import as_column, named_exprs
from tallyhouse.learning.points import MAX_CLASSES
from tallyhouse.operators.joins import with_totals
from tallyhouse.runtime import collect_bounded, materialize

_SCORES = ("precision_score", "recall_score", "f1_score")


def _count_label_pairs(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    grouped = predictions.groupBy(
        as_column(label_col).alias("label"),
        as_column(prediction_col).alias("predicted"),
    )
    return grouped.agg(*named_exprs(n_rows="count(*)")).dropna()


def confusion_matrix(
    predictions: DataFrame,
    label_col: str = "label",
    prediction_col: str = "predicted",
    classes: Sequence | None = None,
) -> DataFrame:
    """Return ``n_rows`` for every pair of true and predicted class, including zero counts.

    ``classes`` defaults to the distinct values found in either column.
    """
    counts_df = materialize(_count_label_pairs(predictions, label_col, prediction_col))
    if classes is None:
        observed_classes_df = counts_df.select(
            explode(array("label", "predicted"))
        ).distinct()
        classes = [
            row[0]
            for row in collect_bounded(observed_classes_df, MAX_CLASSES, "classes")
        ]
    exploded_classes = explode(
        lit(list(classes)).cast(f"array<{dict(counts_df.dtypes)['label']}>")
    )
    labels_df = predictions.sparkSession.range(0, 1, 1, 1).select(
        exploded_classes.alias("label")
    )
    zero_counts_df = labels_df.select(
        "label", exploded_classes.alias("predicted"), *named_exprs(n_rows="0L")
    )
    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy("label", "predicted")
        .agg(*named_exprs(n_rows="sum(n_rows)"))
    )


def classification_report(
    predictions: DataFrame, label_col: str = "label", prediction_col: str = "predicted"
) -> DataFrame:
    """Return per-class precision, recall, F1 and support, with macro and weighted averages and overall accuracy."""
    # Unpivot each confusion matrix cell into one row for its true class and one for its predicted class.
    unpivot_sql = """stack(2, label, n_rows, 0L, if(label = predicted, n_rows, 0),
        predicted, 0L, n_rows, 0L) AS (class, actual, claimed, correct)"""
    metric_cols = named_exprs(
        precision_score="coalesce(try_divide(sum(correct), sum(claimed)), 0)",
        recall_score="coalesce(try_divide(sum(correct), sum(actual)), 0)",
        f1_score="2 * sum(correct) / sum(actual + claimed)",
        support="sum(actual)",
        correct="sum(correct)",
    )
    counts_df = _count_label_pairs(predictions, label_col, prediction_col).selectExpr(
        unpivot_sql
    )
    per_class_df = materialize(
        counts_df.groupBy(*named_exprs(entry="string(class)")).agg(*metric_cols)
    )
    report_df = per_class_df.drop("correct")
    for entry, weight in (("macro avg", "1"), ("weighted avg", "support")):
        averages = {
            metric: f"sum({weight} * {metric}) / sum({weight})" for metric in _SCORES
        }
        report_df = report_df.unionByName(
            per_class_df.groupBy(lit(entry).alias("entry")).agg(
                *named_exprs(**averages, support="sum(support)")
            )
        )
    return with_totals(
        report_df,
        per_class_df.agg(*named_exprs(accuracy="sum(correct) / sum(support)")),
    )


def accuracy(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``n_rows`` and the fraction of rows where ``predicted`` equals ``label``."""
    return predictions.groupBy(*group_cols).agg(
        *named_exprs(
            n_rows="count(*)",
            accuracy="try_divide(count_if(predicted = label), count(*))",
        )
    )
