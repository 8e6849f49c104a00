"""Scores and results for cross-validated hyperparameter search."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from statistics import mean
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr

from tallyhouse.functions.columns import named_exprs
from tallyhouse.learning.metrics import accuracy
from tallyhouse.operators.joins import with_totals
from tallyhouse.runtime import collect_bounded, create_literal_df

MAX_FOLDS = 100


@dataclass(frozen=True)
class CrossValidationScores:
    """Each setting's accuracies on the non-empty folds, stored as fractions so rounding cannot break ties."""

    fold_accuracies: Mapping[Any, list[Fraction]]

    @property
    def best(self) -> Any:
        """The setting with the highest mean accuracy. Ties go to the first setting."""
        return max(
            self.fold_accuracies, key=lambda setting: sum(self.fold_accuracies[setting])
        )


@dataclass(frozen=True)
class TuningResult:
    """Cross-validation scores for all settings, and test predictions from the best one."""

    scores: CrossValidationScores
    predictions: DataFrame

    def table(self, setting_ddl: str) -> DataFrame:
        """Return one summary row per setting. ``setting_ddl`` defines the first column, e.g. ``"k int"``."""
        rows = [
            (
                setting,
                list(map(float, accuracies)),
                float(mean(accuracies)) if accuracies else None,
                setting == self.scores.best,
            )
            for setting, accuracies in self.scores.fold_accuracies.items()
        ]
        schema = f"{setting_ddl}, fold_accuracies array<double>, cv_accuracy double, is_best boolean"
        settings_df = create_literal_df(
            self.predictions.sparkSession, schema, rows
        ).coalesce(1)
        scored_df = with_totals(settings_df, accuracy(self.predictions))
        return scored_df.select(
            *settings_df.columns,
            *named_exprs(test_accuracy="if(is_best, accuracy, NULL)"),
        )


def score_settings(
    held_out_df: DataFrame, settings: Sequence[Any]
) -> CrossValidationScores:
    """Compute per-fold accuracy from ``fold``, ``label`` and ``predictions`` (one per setting, in order)."""
    correct_counts = array(
        *(
            expr(f"count_if(predictions[{position}] = label)")
            for position in range(len(settings))
        )
    )
    counts_df = held_out_df.groupBy("fold").agg(
        count("*").alias("size"), correct_counts.alias("hits")
    )
    folds = sorted(collect_bounded(counts_df, MAX_FOLDS, "folds"))
    return CrossValidationScores(
        {
            setting: [Fraction(fold.hits[position], fold.size) for fold in folds]
            for position, setting in enumerate(settings)
        }
    )
