"""Tests for splits, metrics and models on small inputs with unusual labels and extreme values."""

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse import runtime
from tallyhouse.learning import dbscan, kernels, kmeans, metrics, newton, svm
from tallyhouse.learning import points as points_module
from tallyhouse.learning.distributions import (
    Gaussian,
    KernelDensity,
    ParametricDistribution,
)
from tallyhouse.learning.kmeans import fit_kmeans
from tallyhouse.learning.logistic import logistic_regression
from tallyhouse.learning.naive_bayes import NaiveBayes
from tallyhouse.learning.neighbors import SearchBudget, neighbor_table
from tallyhouse.learning.points import Points
from tallyhouse.learning.splits import train_test_split
from tallyhouse.learning.svm import fit_svms, svm_classify
from tallyhouse.learning.vectors import from_matrix
from tallyhouse.learning.ward import ward_clusters
from tallyhouse.plans.learning.classifiers import score_with_stored_model
from tallyhouse.runtime import create_literal_df
from tests.support.comparing import assert_rows
from tests.support.specimens import Specimens


def make_blobs(labels, size=40):
    rng = np.random.default_rng(9)
    return Specimens.of(
        np.vstack([rng.normal(10 * i, 1, (size, 2)) for i in range(len(labels))]),
        np.repeat(labels, size),
    )


@pytest.mark.parametrize(
    ("rows", "percent"), [(1, 80), (100, 29), (100, 0), (100, 100), (30_000, 75)]
)
def test_split_sizes_are_exact(spark, rows, percent):
    dataset = Specimens.of(np.zeros((rows, 1)))
    split = train_test_split(dataset.frame(spark), percent / 100, seed=3)
    assert_rows(
        split.where("subset = 'train'").select("id"),
        zip(dataset.split(percent, 3)[0].ids.tolist()),
    )


def test_split_rejects_duplicate_ids_at_boundary(spark):
    with pytest.raises(ValueError, match="not unique"):
        train_test_split(create_literal_df(spark, "id int", [(1,), (1,)]), 0.5, seed=3)


def test_metrics_include_classes_missing_from_labels_or_predictions(spark):
    rows = [("cat", "cat"), ("cat", "cat"), ("cat", "owl"), ("dog", "cat")]
    predictions = create_literal_df(spark, "truth string, guess string", rows)
    matrix = metrics.confusion_matrix(predictions, "truth", "guess")
    assert_rows(
        matrix,
        [
            (a, b, rows.count((a, b)))
            for a in ("cat", "dog", "owl")
            for b in ("cat", "dog", "owl")
        ],
    )
    scores = {
        "cat": (2 / 3, 3),
        "dog": (0.0, 1),
        "owl": (0.0, 0),
        "macro avg": (2 / 9, 4),
        "weighted avg": (0.5, 4),
    }
    expected = [
        (entry, score, score, score, support, 0.5)
        for entry, (score, support) in scores.items()
    ]
    assert_rows(metrics.classification_report(predictions, "truth", "guess"), expected)


@pytest.mark.parametrize("labels", [[7], [-3, 1000], [50, -1, 8, 2]])
@pytest.mark.parametrize("classify", [logistic_regression, svm_classify])
def test_linear_models_accept_arbitrary_labels(spark, classify, labels):
    df = make_blobs(labels).frame(spark)
    assert_rows(classify(df, df).select("id", "predicted"), df.select("id", "label"))


def test_logistic_regression_converges_with_outliers(spark):
    rng = np.random.default_rng(12)
    labels = rng.integers(3, size=10_000)
    features = 20 + rng.normal(size=(10_000, 3)) + np.eye(3)[labels]
    features[:4] *= 1000
    train_df = Specimens.of(features, labels).frame(spark)
    probabilities = np.stack(
        logistic_regression(train_df, train_df)
        .orderBy("id")
        .toPandas()["probabilities"]
    )

    # At the minimum, each class's weights are the sum of its residuals times the features.
    residuals = np.eye(3)[labels] - probabilities
    log_odds = np.log(probabilities[4:]) - np.log(probabilities[4:]).mean(
        axis=1, keepdims=True
    )
    weights = np.linalg.lstsq(np.column_stack([features[4:], np.ones(9996)]), log_odds)[
        0
    ][:3]
    np.testing.assert_allclose(residuals.sum(axis=0), 0, atol=0.05)
    assert (
        np.abs(
            (features.T @ residuals - weights) / np.abs(features).sum(axis=0)[:, None]
        ).max()
        < 1e-4
    )


def test_rbf_kernel_separates_disc_from_ring(spark):
    rng = np.random.default_rng(10)
    labels = rng.integers(2, size=600)
    positions = (3 * labels + rng.random(600)) * np.exp(2j * np.pi * rng.random(600))
    rings = Specimens.of(np.column_stack([positions.real, positions.imag]), labels)
    predictions = svm_classify(
        rings[:400].frame(spark), rings[400:].frame(spark), "rbf"
    )
    assert metrics.accuracy(predictions).first().accuracy == 1


def test_kernel_density_is_accurate_in_gaps_and_tails(spark):
    train = Specimens.of(
        [
            [-40.0, 1],
            [-40.004, 2],
            [0, 1.5],
            [400, 1],
            [-40.002, 1],
            [90, 2],
            [400.001, 3],
        ],
        [0] * 4 + [5] * 3,
    )
    queries = Specimens.of(
        [[x, 1.5] for x in (-1e6, -300, -40, -20.01, 44.999, 45.001, 245, 500, 1e4)]
    )
    model = NaiveBayes.fit(train.frame(spark), [KernelDensity(0.5), Gaussian()])
    actual = (
        model.probabilities(queries.frame(spark))
        .orderBy("id", "class_label")
        .toPandas()["probability"]
    )
    np.testing.assert_allclose(
        actual,
        train.bayes_probabilities(queries.features, [0.5, None]).ravel(),
        atol=1e-4,
    )


def test_naive_bayes_supports_custom_distribution(spark):
    class Exponential(ParametricDistribution):
        estimates = {"scale": "avg(value)"}
        log_density = "-ln({scale}) - {value} / {scale}"

    model = NaiveBayes.fit(
        Specimens.of([[1], [3], [10]], [0, 0, 1]).frame(spark), [Exponential()]
    )
    log_joints = model.probabilities(Specimens.of([[4]]).frame(spark)).select(
        "class_label", "log_joint"
    )
    assert_rows(log_joints, [(0, np.log(2 / 3 / 2) - 2), (1, np.log(1 / 3 / 10) - 0.4)])


def test_naive_bayes_requires_one_distribution_per_feature(spark):
    with pytest.raises(ValueError, match="exactly one"):
        NaiveBayes.fit(make_blobs([0, 1]).frame(spark), [Gaussian()])


def test_kmeans_finds_single_outlier_missed_by_uniform_sampling(spark):
    features = np.vstack(
        [np.random.default_rng(11).normal(size=(40_000, 2)), [[1e5, 0]]]
    )
    model = fit_kmeans(Points.of(Specimens.of(features).frame(spark)), [2], seed=1)[2]
    assert sorted(model.sizes) == [1, 40_000]


def test_tree_aggregation_combines_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(points_module, "FAN_IN", 3)
    points = Points.of(
        spark.range(0, 20, 1, 25).selectExpr("id", "array(double(id)) AS features")
    )
    assert points.total(
        lambda batch: np.array([len(batch), sum(batch["id"].to_pylist())]), ["id"]
    ).tolist() == [20, 190]


def make_overlapping_classes(size):
    rng = np.random.default_rng(13)
    labels = rng.integers(2, size=size)
    return Specimens.of(
        rng.normal(size=(size, 4)) * [1, 3, 0.2, 1] + labels[:, None] * [1, 2, 0.2, 0],
        labels,
    )


def solve_svm_dual_smo(features, signs):
    """Solve the SVM dual with SMO (maximal violating pair) and return the weights and objective value."""
    dual_coefs = np.zeros(len(signs))
    weights = np.zeros(features.shape[1])
    while True:
        grad = signs - features @ weights
        up = np.maximum(signs, 0) - dual_coefs
        down = dual_coefs - np.minimum(signs, 0)
        i = np.where(up > 0, grad, -np.inf).argmax()
        j = np.where(down > 0, grad, np.inf).argmin()
        if grad[i] - grad[j] < 1e-7:
            return weights, dual_coefs @ signs - weights @ weights / 2
        direction = features[i] - features[j]
        step = min(up[i], down[j], (grad[i] - grad[j]) / (direction @ direction))
        dual_coefs[[i, j]] += step, -step
        weights += step * direction


def test_linear_svm_minimizes_unsmoothed_hinge_loss(spark):
    dataset = make_overlapping_classes(400)
    train = Points.of(dataset.frame(spark).selectExpr("*", "1 AS fold"))
    signs = 1.0 - 2 * dataset.labels
    model = fit_svms(train, ["linear"], [svm.NO_FOLD], svm.SvmSettings(start_rows=50))[
        "linear", svm.NO_FOLD
    ]
    weights = model.separators[0, 1].solver.weights
    loss = np.maximum(
        1 - signs * (model.feature_map(dataset.features) @ weights), 0
    ).sum()
    expected_weights, objective = solve_svm_dual_smo(dataset.features, signs)
    assert loss + weights[:-1] @ weights[:-1] / 2 == pytest.approx(objective, rel=2e-5)
    assert np.linalg.norm(weights[:-1] - expected_weights) < 0.01 * np.linalg.norm(
        expected_weights
    )


def test_held_out_fold_does_not_leak_into_model(spark):
    def fit_and_score(dataset):
        train = Points.of(
            dataset.frame(spark).selectExpr("*", "int(1 + pmod(id, 2)) AS fold")
        )
        models = fit_svms(train, ["linear", "rbf", "sigmoid"], [1]).values()
        return [
            model.feature_map(original.features) @ model.separators[0, 1].solver.weights
            for model in models
        ]

    original = make_overlapping_classes(300)
    held_out = original.ids % 2 == 0
    perturbed = Specimens.of(
        original.features + 50 * held_out[:, None],
        np.where(held_out, 7, original.labels),
    )
    np.testing.assert_allclose(
        fit_and_score(perturbed), fit_and_score(original), atol=1e-6
    )


def test_fit_raises_when_not_converged(spark, monkeypatch):
    df = make_overlapping_classes(12_000).frame(spark)
    for module, limit_name in (
        (newton, "MAX_STEPS"),
        (svm, "MAX_PASSES"),
        (kmeans, "MAX_PASSES"),
    ):
        monkeypatch.setattr(module, limit_name, 1)
    for fit in (
        logistic_regression,
        svm_classify,
        lambda train_df, _: fit_kmeans(Points.of(train_df), [5], seed=1),
    ):
        with pytest.raises(RuntimeError, match="not converged"):
            fit(df, df)


def test_clusters_and_approximate_neighbors_are_independent_of_core_count(
    spark, monkeypatch
):
    def run_with_cores(n_cores):
        for module in (runtime, points_module):
            monkeypatch.setattr(module, "core_count", lambda _: n_cores)
        points = Points.of(make_overlapping_classes(12_000).frame(spark).coalesce(1))
        neighbors = neighbor_table(points, 3, SearchBudget(cells=2, leaves=1)).collect()
        return sorted(neighbors), sorted(ward_clusters(points, 2, seed=1)[0].collect())

    assert run_with_cores(1) == run_with_cores(4)


def test_stored_model_scores_unlabeled_rows_with_finite_log_probabilities(
    spark, data_dir, tmp_path
):
    dataset = Specimens.read(data_dir)
    scored = (
        score_with_stored_model(spark, data_dir, str(tmp_path))
        .orderBy("specimen_id", "class_label")
        .toPandas()
    )
    expected = (
        dataset.labelled().bayes_probabilities(dataset.features, [None] * 12).ravel()
    )
    np.testing.assert_allclose(
        np.exp(scored["log_probability"]), expected, rtol=1e-7, atol=1e-300
    )

    outlier_df = spark.sql(
        "SELECT 1L AS specimen_id, array_repeat(1e4, 12) AS features, int(NULL) AS label"
    )
    outlier_df.write.parquet(str(tmp_path / "specimens.parquet"))
    log_probs = score_with_stored_model(
        spark, str(tmp_path), model_dir=str(tmp_path)
    ).toPandas()["log_probability"]
    assert log_probs.max() == 0 and -np.inf < log_probs.min() < -1000


def test_dbscan_avoids_all_pairs_comparison_in_dense_cell(monkeypatch):
    def spy_pairs_within(queries, points, radius):
        pair_counts.append(len(queries) * len(points))
        return pairs_within(queries, points, radius)

    pair_counts = []
    pairs_within = dbscan.pairs_within
    size = 16_000
    monkeypatch.setattr(dbscan, "pairs_within", spy_pairs_within)
    cell = pa.table(
        {
            "id": np.arange(size),
            "features": from_matrix(np.random.default_rng(18).random((size, 4))),
        }
    )
    assert (
        dbscan._assign_local_clusters(0.25, cell)["cluster_id"].to_pylist()
        == [0] * size
    )
    assert sum(pair_counts) < size**2 / 4
    assert min(dbscan._count_local_neighbors(0.25, 5, cell)["at_home"].to_pylist()) >= 5
    assert sum(pair_counts) < size**2 / 3


@pytest.mark.parametrize("kernel", kernels.KERNELS)
def test_kernel_coordinates_are_computed_only_near_margin(monkeypatch, kernel):
    def spy_coordinates(design, indices):
        row_counts.append(len(indices))
        return compute_coordinates(design, indices)

    dataset = make_overlapping_classes(3000)
    row_counts = []
    compute_coordinates = kernels.DesignMatrix.coordinates
    feature_map = kernels.FeatureMap.fit(dataset.features[:16], kernel, 0.1)
    signs = 1.0 - 2 * dataset.labels
    coordinates = feature_map(dataset.features)
    design = feature_map.design(dataset.features)
    weights = 4 * np.linalg.lstsq(coordinates, signs)[0]
    monkeypatch.setattr(kernels.DesignMatrix, "coordinates", spy_coordinates)
    actual = svm._hinge_statistics(
        design, design.scores(np.array([weights, weights])), signs, 1.0, 0.25
    )

    margins = signs * (coordinates @ weights)
    gradient = -(np.clip((1.25 - margins) / 0.5, 0, 1) * signs) @ coordinates
    near_margin = coordinates[np.abs(1 - margins) < 0.25]
    expected = np.r_[gradient, (near_margin.T @ near_margin / 0.5).ravel()]
    np.testing.assert_allclose(
        actual[len(newton.LINE_SEARCH_STEPS) : -1], expected, rtol=1e-8, atol=1e-8
    )
    assert row_counts == [len(near_margin)] and len(near_margin) < len(dataset) / 4
