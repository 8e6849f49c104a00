"""Jobs that train classifiers on the specimens table and evaluate them on a held-out test set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning import knn, logistic, metrics, splits, svm
from tallyhouse.learning.distributions import Distribution, Gaussian, KernelDensity
from tallyhouse.learning.naive_bayes import NaiveBayes
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.studies import classification
from tallyhouse.studies.classification import (
    BASELINE_NEIGHBORS,
    BAYES_HOLDOUT,
    COMPARISON_HOLDOUT,
    Holdout,
    Split,
)
from tallyhouse.studies.specimens import FEATURE_COUNT, complete, labelled

ALL_GAUSSIAN = (Gaussian(),) * FEATURE_COUNT
FIRST_FOUR_KDE = (KernelDensity(0.3),) * 4 + ALL_GAUSSIAN[4:]

_SPECIMEN_ID = "id AS specimen_id"


def _load_split(spark: SparkSession, data_dir: str, holdout: Holdout) -> Split:
    return Split.of(read_table(spark, data_dir, "specimens"), holdout)


def classifier_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare logistic regression, a tuned SVM and a tuned k-NN classifier.

    All three use the same 80% split for training and tuning. Returns their confusion matrices on the test set.
    """
    return classification.compare_classifiers(
        read_table(spark, data_dir, "specimens"), Warehouse(spark, output_dir)
    )


def naive_bayes_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare Gaussian and KDE Naive Bayes against a k-NN baseline with k=3.

    Accuracy is reported on both the 75% training split and the test set to show how much each model
    overfits.
    """
    return classification.naive_bayes_study(
        read_table(spark, data_dir, "specimens"), Warehouse(spark, output_dir)
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    train_share: float = COMPARISON_HOLDOUT.train_share,
    seed: int = COMPARISON_HOLDOUT.seed,
) -> DataFrame:
    """Split all specimens into training and test sets of exact sizes.

    The split is shuffled but not stratified, and depends only on the ids and the seed.
    """
    specimens_df = read_table(spark, data_dir, "specimens").select(
        "specimen_id", "label"
    )
    return splits.train_test_split(specimens_df, train_share, seed, "specimen_id")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for the test set with regularised logistic regression.

    The model is trained on 80% of the complete, labelled specimens, with unscaled features.
    """
    split = _load_split(spark, data_dir, COMPARISON_HOLDOUT)
    return logistic.logistic_regression(split.train, split.test).selectExpr(
        _SPECIMEN_ID, "label", "predicted", "probabilities"
    )


def svm_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set with a linear SVM.

    The model is trained on 80% of the complete, labelled specimens and predicts by one-vs-one voting.
    """
    split = _load_split(spark, data_dir, COMPARISON_HOLDOUT)
    return svm.svm_classify(split.train, split.test, "linear").selectExpr(
        _SPECIMEN_ID, "label", "predicted"
    )


def svm_rbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set with an RBF-kernel SVM.

    The kernel is approximated with landmark points to keep the cost linear in the number of rows.
    """
    split = _load_split(spark, data_dir, COMPARISON_HOLDOUT)
    return svm.svm_classify(split.train, split.test, "rbf").selectExpr(
        _SPECIMEN_ID, "label", "predicted"
    )


def svm_kernel_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best SVM kernel by stratified cross-validation and evaluate it on the test set.

    Compares linear, RBF, cubic polynomial and sigmoid kernels over six folds.
    """
    split = _load_split(spark, data_dir, COMPARISON_HOLDOUT)
    return svm.svm_search(split.folded_train(), split.test).table("kernel string")


def knn_classify(
    spark: SparkSession, data_dir: str, k: int = BASELINE_NEIGHBORS
) -> DataFrame:
    """Classify the test set with exact k-nearest neighbours.

    Distance ties are broken by the smaller id, and voting ties by the smaller label.
    """
    split = _load_split(spark, data_dir, BAYES_HOLDOUT)
    return knn.knn_classify(split.train, split.test, k).selectExpr(
        _SPECIMEN_ID, "label", "predicted", "neighbor_ids"
    )


def knn_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best k for k-NN by stratified cross-validation and evaluate it on the test set.

    Searches even values from 4 to 26 over six folds. Ties are broken by the smallest k.
    """
    split = _load_split(spark, data_dir, COMPARISON_HOLDOUT)
    search_result = knn.knn_search(
        split.folded_train(), split.test, classification.NEIGHBOR_GRID
    )
    return search_result.table("k int").drop("fold_accuracies")


def _predict_gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _load_split(spark, data_dir, COMPARISON_HOLDOUT)
    return NaiveBayes.fit(split.train, ALL_GAUSSIAN).predict(split.test)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for Gaussian Naive Bayes on the test set."""
    return metrics.confusion_matrix(_predict_gaussian_nb(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall and F1 for Gaussian Naive Bayes, with accuracy and averages."""
    return metrics.classification_report(_predict_gaussian_nb(spark, data_dir))


def naive_bayes_gaussian(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit Gaussian Naive Bayes, save its parameters and predict class probabilities for the test set."""
    split = _load_split(spark, data_dir, BAYES_HOLDOUT)
    model = NaiveBayes.fit(split.train, ALL_GAUSSIAN)
    Warehouse(spark, output_dir).replace(
        "gaussian_parameters", model.parameter_table(Gaussian())
    )
    return model.probabilities(split.test).withColumnRenamed("id", "specimen_id")


def score_with_stored_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit Gaussian Naive Bayes on all labelled specimens, save it, and score complete specimens with the saved model.

    Returns normalised log-probabilities, including for unlabelled specimens. Pass a previous run's ``output_dir`` as
    ``model_dir`` to skip training, in which case no labels are needed.
    """
    specimens_df = read_table(spark, data_dir, "specimens")
    warehouse = Warehouse(spark, model_dir or output_dir)
    if not model_dir:
        fitted_model = NaiveBayes.fit(labelled(specimens_df), ALL_GAUSSIAN)
        warehouse.commit(
            replace={"gaussian_parameters": fitted_model.parameter_table(Gaussian())}
        )
    model = NaiveBayes.from_parameter_table(
        warehouse.read("gaussian_parameters"), Gaussian()
    )
    scored_df = model.log_probabilities(complete(specimens_df))
    return scored_df.selectExpr(
        _SPECIMEN_ID, "class_label", "label", "log_probability", "predicted"
    )


def naive_bayes_mixed(
    spark: SparkSession,
    data_dir: str,
    distributions: Sequence[Distribution] = FIRST_FOUR_KDE,
) -> DataFrame:
    """Predict class probabilities for the test set using Naive Bayes with a configurable distribution per feature.

    By default, the first four features use kernel density estimates and the rest use Gaussians.
    """
    split = _load_split(spark, data_dir, BAYES_HOLDOUT)
    scored_df = NaiveBayes.fit(split.train, distributions).probabilities(split.test)
    return scored_df.selectExpr(_SPECIMEN_ID, "class_label", "probability", "predicted")


def naive_bayes_kde(
    spark: SparkSession, data_dir: str, bandwidth: float = 1.0
) -> DataFrame:
    """Predict class probabilities for the test set using Naive Bayes with kernel density estimates.

    Unlike the Gaussian model, it can fit multimodal class distributions.
    """
    return naive_bayes_mixed(
        spark, data_dir, [KernelDensity(bandwidth)] * FEATURE_COUNT
    )
