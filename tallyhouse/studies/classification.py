"""Classifier comparisons on the specimens dataset."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.columns import named_exprs
from tallyhouse.learning import metrics
from tallyhouse.learning.distributions import Gaussian, KernelDensity
from tallyhouse.learning.knn import knn_classify, knn_search
from tallyhouse.learning.logistic import logistic_regression
from tallyhouse.learning.naive_bayes import NaiveBayes
from tallyhouse.learning.points import Points, class_sizes
from tallyhouse.learning.splits import train_test_split, with_folds
from tallyhouse.learning.svm import svm_search
from tallyhouse.learning.tuning import TuningResult
from tallyhouse.operators.joins import union_all
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.studies.specimens import (
    FEATURE_COUNT,
    labelled,
    build_completeness_report,
)

FOLDS = 6
NEIGHBOR_GRID = tuple(range(4, 27, 2))
BASELINE_NEIGHBORS = 3


@dataclass(frozen=True)
class Holdout:
    """Train/test split configuration for the labelled specimens."""

    train_share: float
    seed: int


COMPARISON_HOLDOUT = Holdout(0.8, 271)
BAYES_HOLDOUT = Holdout(0.75, 24)


@dataclass(frozen=True)
class Split:
    """Labelled specimens with a fixed train/test ``subset`` assignment, so all models use the same rows."""

    rows: DataFrame
    seed: int

    @classmethod
    def of(cls, specimens: DataFrame, holdout: Holdout) -> Split:
        valid_rows = Points.of(labelled(specimens)).rows
        return cls(
            train_test_split(valid_rows, holdout.train_share, holdout.seed),
            holdout.seed,
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.where("subset = 'train'").drop("subset")

    @property
    def test(self) -> DataFrame:
        return self.rows.where("subset = 'test'").drop("subset")

    def folded_train(self) -> DataFrame:
        """Return the training rows with a stratified cross-validation ``fold`` column."""
        return with_folds(self.train, FOLDS, self.seed)


def compare_classifiers(
    specimens: DataFrame, warehouse: Warehouse, holdout: Holdout = COMPARISON_HOLDOUT
) -> DataFrame:
    """Train logistic regression, a tuned SVM and a tuned k-NN classifier on the same split.

    Writes the class balance and each model's test predictions and classification report. Returns the
    confusion matrices with each model's best hyperparameters and accuracy.
    """
    split = Split.of(specimens, holdout)
    train_folds = split.folded_train()

    def unpack_tuning_result(result: TuningResult) -> tuple[DataFrame, str]:
        return result.predictions, str(result.scores.best)

    models = {
        "logistic": lambda: (logistic_regression(split.train, split.test), None),
        "svm": lambda: unpack_tuning_result(svm_search(train_folds, split.test)),
        "knn": lambda: unpack_tuning_result(
            knn_search(train_folds, split.test, NEIGHBOR_GRID)
        ),
    }
    classes = list(class_sizes(split.rows))

    def evaluate(model_name: str) -> DataFrame:
        predictions, best_params = models[model_name]()
        stored_predictions = warehouse.replace(
            f"{model_name}_predictions", predictions.select("id", "label", "predicted")
        )
        warehouse.replace(
            f"{model_name}_report", metrics.classification_report(stored_predictions)
        )
        matrix = metrics.confusion_matrix(stored_predictions, classes=classes)
        return matrix.select(
            lit(model_name).alias("model"),
            "*",
            lit(best_params).cast("string").alias("setting"),
        )

    warehouse.replace("class_balance", build_completeness_report(specimens))
    matrices = run_concurrently(
        specimens.sparkSession, {name: partial(evaluate, name) for name in models}
    )
    correct_count_expr = (
        "sum(if(label = predicted, n_rows, 0)) OVER (PARTITION BY model)"
    )
    return union_all(matrices.values()).select(
        "model",
        "label",
        "predicted",
        "n_rows",
        *named_exprs(support="sum(n_rows) OVER (PARTITION BY model, label)"),
        "setting",
        *named_exprs(
            accuracy=f"try_divide({correct_count_expr}, sum(n_rows) OVER (PARTITION BY model))"
        ),
    )


def naive_bayes_study(
    specimens: DataFrame, warehouse: Warehouse, holdout: Holdout = BAYES_HOLDOUT
) -> DataFrame:
    """Compare Gaussian and kernel-density Naive Bayes against a 3-NN baseline on the same split.

    Writes the priors, the Gaussian parameters and each model's predictions. Returns each model's
    train and test accuracy.
    """
    split = Split.of(specimens, holdout)

    def fit_predict_gaussian() -> DataFrame:
        model = NaiveBayes.fit(split.train, [Gaussian()] * FEATURE_COUNT)
        warehouse.replace("gaussian_parameters", model.parameter_table(Gaussian()))
        return model.predict(split.rows)

    models = {
        "gaussian": fit_predict_gaussian,
        "kde": lambda: NaiveBayes.fit(
            split.train, [KernelDensity()] * FEATURE_COUNT
        ).predict(split.rows),
        "knn": lambda: knn_classify(split.train, split.rows, BASELINE_NEIGHBORS),
    }

    def evaluate(model_name: str) -> DataFrame:
        predictions = warehouse.replace(
            f"{model_name}_predictions",
            models[model_name]().select("id", "subset", "label", "predicted"),
        )
        subset_accuracies = (
            metrics.accuracy(predictions.where(col("subset") == subset)).withColumn(
                "subset", lit(subset)
            )
            for subset in ("train", "test")
        )
        return union_all(subset_accuracies).select(
            lit(model_name).alias("model"), "subset", "n_rows", "accuracy"
        )

    scores = run_concurrently(
        specimens.sparkSession, {name: partial(evaluate, name) for name in models}
    )
    return union_all(scores.values())
