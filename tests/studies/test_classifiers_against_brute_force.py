"""Tests for classification jobs on the sample specimens, using brute-force references or held-out accuracy."""

from itertools import combinations

import numpy as np
import pytest

from tallyhouse.plans.learning import classifiers
from tests.support.comparing import assert_rows
from tests.support.specimens import Specimens, pairwise_distances, majority_vote

K_VALUES = range(4, 27, 2)


@pytest.fixture(scope="module")
def specimens(data_dir):
    return Specimens.read(data_dir).labelled()


@pytest.fixture(scope="module")
def knn_grid(specimens):
    """Return the cross-validated accuracy for each k, the best k, and its test set predictions."""
    train, test = specimens.split(80, 271)
    folds = train.folds(271)
    scores = {k: [] for k in K_VALUES}
    for fold in set(folds):
        fold_train = train[folds != fold]
        fold_val = train[folds == fold]
        votes = fold_train.labels[fold_train.nearest(fold_val.features, max(K_VALUES))]
        for k in K_VALUES:
            scores[k].append(
                np.mean([majority_vote(row[:k]) for row in votes] == fold_val.labels)
            )
    cv_scores = {k: float(np.mean(accuracies)) for k, accuracies in scores.items()}
    best_k = max(K_VALUES, key=lambda k: round(cv_scores[k], 12))
    return (
        cv_scores,
        best_k,
        np.array(
            [
                majority_vote(row)
                for row in train.labels[train.nearest(test.features, best_k)]
            ]
        ),
    )


def collect_sorted_by_specimen(df, *extra_sort_columns):
    return df.toPandas().sort_values(["specimen_id", *extra_sort_columns])


def exact_logistic(train, query_features):
    """Fit L2-regularised multinomial logistic regression by Newton's method and predict class probabilities."""
    design = np.column_stack([train.features, np.ones(len(train))])
    targets = train.labels[:, None] == np.unique(train.labels)
    ridge = np.tile(np.r_[np.ones(12), 1e-9], targets.shape[1])
    weights = np.zeros((targets.shape[1], 13))

    def predict_proba(features):
        logits = features @ weights.T
        return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))

    for _ in range(25):
        p = predict_proba(design)
        jacobian = np.einsum("nc,cd->ncd", p, np.eye(p.shape[1])) - np.einsum(
            "nc,nd->ncd", p, p
        )
        hessian = np.einsum(
            "ncd,ni,nj->cidj", jacobian, design, design, optimize=True
        ).reshape(weights.size, -1)
        gradient = ((p - targets).T @ design).ravel() + ridge * weights.ravel()
        weights -= np.linalg.solve(hessian + np.diag(ridge), gradient).reshape(
            weights.shape
        )
    return predict_proba(
        np.column_stack([query_features, np.ones(len(query_features))])
    )


def exact_kernel_accuracy(train, test):
    """Return the test accuracy of one-vs-one SVMs fitted on the full RBF kernel matrix by dual coordinate ascent."""
    gamma = 1 / (12 * train.features.var())
    votes = []
    for class_a, class_b in combinations(np.unique(train.labels), 2):
        subset = train[np.isin(train.labels, [class_a, class_b])]
        signs = np.where(subset.labels == class_a, 1.0, -1.0)
        kernel = np.exp(
            -gamma * pairwise_distances(subset.features, subset.features) ** 2
        )
        duals = np.zeros(len(subset))
        margins = np.zeros(len(subset))
        for i in np.random.default_rng(0).integers(len(subset), size=60 * len(subset)):
            delta = np.clip(duals[i] + 1 - signs[i] * margins[i], 0, 1) - duals[i]
            if delta:
                duals[i] += delta
                margins += delta * signs[i] * kernel[i]
        scores = np.exp(
            -gamma * pairwise_distances(test.features, subset.features) ** 2
        ) @ (duals * signs)
        votes.append(np.where(scores >= 0, class_a, class_b))
    return np.mean([majority_vote(row) for row in np.transpose(votes)] == test.labels)


def test_logistic_regression(spark, data_dir, specimens):
    train, test = specimens.split(80, 271)
    result = collect_sorted_by_specimen(
        classifiers.logistic_regression(spark, data_dir)
    )
    probabilities = np.stack(result["probabilities"])
    assert result["specimen_id"].tolist() == test.ids.tolist()
    np.testing.assert_allclose(
        probabilities, exact_logistic(train, test.features), atol=0.005
    )
    assert (
        result["predicted"] == np.unique(train.labels)[probabilities.argmax(axis=1)]
    ).all()


def test_linear_svm_meets_nearest_centroid_baseline(spark, data_dir, specimens):
    train, test = specimens.split(80, 271)
    result = collect_sorted_by_specimen(classifiers.svm_linear(spark, data_dir))
    assert (result["predicted"] == test.labels).mean() >= train.nearest_mean_accuracy(
        test
    ) - 0.03


def test_rbf_svm_meets_exact_kernel_baseline(spark, data_dir, specimens):
    train, test = specimens.split(80, 271)
    accuracy = (
        collect_sorted_by_specimen(classifiers.svm_rbf(spark, data_dir))["predicted"]
        == test.labels
    ).mean()
    assert (
        accuracy
        >= max(exact_kernel_accuracy(train, test), train.nearest_mean_accuracy(test))
        - 0.03
    )


def test_svm_kernel_search(spark, data_dir, specimens):
    train, test = specimens.split(80, 271)
    folds = train.folds(271)
    baseline = np.mean(
        [
            train[folds != fold].nearest_mean_accuracy(train[folds == fold])
            for fold in set(folds)
        ]
    )
    rows = {
        row.kernel: row
        for row in classifiers.svm_kernel_search(spark, data_dir).collect()
    }
    best_kernel = max(
        ("linear", "rbf", "poly", "sigmoid"),
        key=lambda kernel: rows[kernel].cv_accuracy,
    )
    for kernel, row in rows.items():
        assert len(row.fold_accuracies) == 6
        assert row.cv_accuracy == pytest.approx(np.mean(row.fold_accuracies))
        assert row.is_best == (kernel == best_kernel) == (row.test_accuracy is not None)
        assert kernel == "sigmoid" or row.cv_accuracy >= baseline - 0.03
    assert rows[best_kernel].test_accuracy >= train.nearest_mean_accuracy(test) - 0.03


def test_knn_classify(spark, data_dir, specimens):
    train, test = specimens.split(75, 24)
    expected = [
        (
            specimen_id,
            label,
            majority_vote(train.labels[neighbours]),
            train.ids[neighbours].tolist(),
        )
        for specimen_id, label, neighbours in zip(
            test.ids.tolist(), test.labels.tolist(), train.nearest(test.features, 3)
        )
    ]
    assert_rows(classifiers.knn_classify(spark, data_dir), expected)


def test_knn_grid_search(spark, data_dir, specimens, knn_grid):
    cv_scores, best_k, predicted = knn_grid
    accuracy = np.mean(predicted == specimens.split(80, 271)[1].labels)
    expected = [
        (k, cv_scores[k], k == best_k, accuracy if k == best_k else None)
        for k in K_VALUES
    ]
    assert_rows(classifiers.knn_grid_search(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "bandwidths"),
    [
        (classifiers.naive_bayes_kde, [1.0] * 12),
        (classifiers.naive_bayes_mixed, [0.3] * 4 + [None] * 8),
    ],
)
def test_naive_bayes_with_kernel_densities(spark, data_dir, specimens, job, bandwidths):
    train, test = specimens.split(75, 24)
    result = collect_sorted_by_specimen(job(spark, data_dir), "class_label")
    probabilities = result["probability"].to_numpy().reshape(len(test), -1)
    np.testing.assert_allclose(
        probabilities, train.bayes_probabilities(test.features, bandwidths), atol=0.001
    )
    expected_labels = np.unique(train.labels)[probabilities.argmax(axis=1)]
    assert (
        result["predicted"].to_numpy().reshape(len(test), -1)
        == expected_labels[:, None]
    ).all()


def test_naive_bayes_study(spark, data_dir, specimens, warehouse):
    train, test = specimens.split(75, 24)
    classes = np.unique(train.labels)
    result = {
        (row.model, row.subset): row
        for row in classifiers.naive_bayes_study(
            spark, data_dir, warehouse.root
        ).collect()
    }
    assert len(result) == 6
    for subset, rows in (("train", train), ("test", test)):
        predictions = {
            "gaussian": classes[
                train.bayes_probabilities(rows.features, [None] * 12).argmax(axis=1)
            ],
            "kde": classes[
                train.bayes_probabilities(rows.features, [1.0] * 12).argmax(axis=1)
            ],
            "knn": [
                majority_vote(votes)
                for votes in train.labels[train.nearest(rows.features, 3)]
            ],
        }
        for model, predicted in predictions.items():
            accuracy = pytest.approx(
                np.mean(predicted == rows.labels),
                abs=1.5 / len(rows) if model == "kde" else 1e-12,
            )
            assert tuple(result[model, subset]) == (model, subset, len(rows), accuracy)
    assert warehouse.tables() == [
        "gaussian_parameters",
        "gaussian_predictions",
        "kde_predictions",
        "knn_predictions",
    ]


def test_classifier_comparison(spark, data_dir, specimens, knn_grid, warehouse):
    train, test = specimens.split(80, 271)
    _, best_k, predicted = knn_grid
    classes = np.unique(specimens.labels).tolist()
    result = classifiers.classifier_comparison(
        spark, data_dir, warehouse.root
    ).collect()

    accuracy = np.mean(predicted == test.labels)
    expected = [
        (
            "knn",
            label,
            pred,
            int((predicted[test.labels == label] == pred).sum()),
            int((test.labels == label).sum()),
        )
        for label in classes
        for pred in classes
    ]
    assert_rows(
        [row for row in result if row.model == "knn"],
        [(*row, str(best_k), accuracy) for row in expected],
    )
    assert len(result) == 3 * len(expected)
    assert (
        min(row.accuracy for row in result) >= train.nearest_mean_accuracy(test) - 0.03
    )
    for model in ("logistic", "svm", "knn"):
        assert warehouse.read(f"{model}_predictions").count() == len(test)
        assert warehouse.read(f"{model}_report").count() == len(classes) + 2
