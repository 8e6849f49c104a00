"""Support vector classifiers that train on the full dataset in a few passes.

Multiclass prediction uses one-vs-one voting, with each binary classifier trained in the primal (Chapelle 2007).
The classifiers for all kernels, folds and class pairs share each pass. MLlib has no kernel support, and
would scan the data up to a hundred times per classifier.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, explode

from tallyhouse.functions.columns import named_exprs
from tallyhouse.learning.kernels import KERNELS, DesignMatrix, FeatureMap
from tallyhouse.learning.newton import (
    LINE_SEARCH_STEPS,
    WARM_START_ROWS,
    NewtonSolver,
    warm_start,
)
from tallyhouse.learning.points import MAX_CLASSES, Points
from tallyhouse.learning.tuning import (
    MAX_FOLDS,
    CrossValidationScores,
    TuningResult,
    score_settings,
)
from tallyhouse.learning.vectors import from_matrix, to_matrix
from tallyhouse.runtime import collect_bounded

# Each stage divides the hinge loss smoothing width by this factor.
SMOOTHING_DECAY_FACTOR = 8
INITIAL_SMOOTHING = 0.25
MAX_PASSES = 500
SOLVERS_PER_BATCH = 16
# Rows just outside the quadratic region get up to this fraction of its curvature, so Newton steps do not overshoot.
SHOULDER = 0.06

# Folds are 1-based, so holding out fold 0 trains on all rows.
NO_FOLD = 0

LabelPair = tuple[int, int]


@dataclass(frozen=True)
class SvmSettings:
    """SVM hyperparameters. The objective is ``penalty`` times the total hinge loss, plus half the squared weight norm.

    Kernels are approximated from ``landmarks`` random training rows. Training is warm-started on a sample of
    ``start_rows`` rows. Newton's method needs curvature, so the hinge loss is smoothed, and the smoothing decays in
    stages until its relative effect on the objective is below ``tolerance``. The landmark approximation error is
    much larger than that, so non-linear kernels stop at ``kernel_tolerance``.
    """

    penalty: float = 1.0
    landmarks: int = 96
    start_rows: int = WARM_START_ROWS
    tolerance: float = 1e-5
    kernel_tolerance: float = 1e-3


class BinarySvm:
    """A binary classifier for one class pair, holding its solver and current hinge loss ``smoothing``."""

    def __init__(self, start: np.ndarray, tolerance: float):
        self.smoothing = INITIAL_SMOOTHING
        self.solver = NewtonSolver(start, tolerance)
        self.finished = False
        self._earlier: np.ndarray | None = None

    def advance(self, statistics: np.ndarray) -> None:
        """Take one solver step, reducing the smoothing once the expected gain is small relative to the duality gap."""
        duality_gap = statistics[-1]
        previous_weights = self.solver.weights
        self.solver.advance(statistics[:-1])
        if self.solver.weights is previous_weights:
            return
        if duality_gap <= self.solver.tolerance * self.solver.objective + 1e-12:
            self.finished = self.solver.converged
        elif self.solver.expected_gain <= duality_gap / SMOOTHING_DECAY_FACTOR**2:
            # The solution is nearly linear in the smoothing, so extrapolate the next step from the previous stage.
            self.smoothing /= SMOOTHING_DECAY_FACTOR
            self.solver.step = (
                0.0
                if self._earlier is None
                else (self.solver.weights - self._earlier) / SMOOTHING_DECAY_FACTOR
            )
            self._earlier = self.solver.weights


@dataclass(frozen=True)
class SvmModel:
    """A feature map and one binary classifier per pair of ``labels``, trained without ``held_out_fold``."""

    feature_map: FeatureMap | None
    held_out_fold: int
    labels: Sequence[int]
    separators: Mapping[LabelPair, BinarySvm]

    def classify(self, points: np.ndarray) -> np.ndarray:
        """Predict by one-vs-one voting; ties go to the smallest label. An empty model returns a sentinel label."""
        if not self.labels:
            return np.full(len(points), np.iinfo(np.int32).min)
        design = self.feature_map.design(points)
        votes = {label: np.zeros(len(points)) for label in self.labels}
        for (first, second), classifier in self.separators.items():
            first_wins = design.scores(classifier.solver.weights[None])[0] >= 0
            votes[first] += first_wins
            votes[second] += ~first_wins
        return np.array(self.labels, np.int32)[np.argmax(list(votes.values()), axis=0)]

    def predict(self, queries: DataFrame) -> DataFrame:
        """Add a ``predicted`` label column to ``queries``."""

        def classify(features: pa.Array) -> pa.Array:
            return pa.array(self.classify(to_matrix(features)))

        return queries.withColumn("predicted", arrow_udf(classify, "int")("features"))


def svm_classify(
    train: DataFrame,
    queries: DataFrame,
    kernel: str = "linear",
    settings: SvmSettings = SvmSettings(),
) -> DataFrame:
    """Fit an SVM and add ``predicted`` to ``queries``. Kernel gamma is ``1 / (n_features * pooled variance)``."""
    points = Points.of(train.select("id", "features", "label", *named_exprs(fold="1")))
    if not points.count:
        return queries.select("*", *named_exprs(predicted="int(NULL)"))
    return fit_svms(points, [kernel], [NO_FOLD], settings)[kernel, NO_FOLD].predict(
        queries
    )


def svm_search(
    folds_df: DataFrame,
    test_df: DataFrame,
    kernels: Sequence[str] = KERNELS,
    settings: SvmSettings = SvmSettings(),
) -> TuningResult:
    """Select the kernel by cross-validation over the ``fold`` column, and use it to predict ``test_df``.

    Every kernel is also fitted on all folds during the same passes, so the best one needs no separate refit.
    """
    train = Points.of(folds_df.select("id", "features", "label", "fold"))
    if not train.count:
        null_predictions_df = test_df.select(
            "id", "label", *named_exprs(predicted="int(NULL)")
        )
        return TuningResult(
            CrossValidationScores({kernel: [] for kernel in kernels}),
            null_predictions_df,
        )
    folds = [
        row.fold
        for row in collect_bounded(
            train.rows.select("fold").distinct(), MAX_FOLDS, "folds"
        )
    ]
    models = fit_svms(train, kernels, [NO_FOLD, *folds], settings)

    def classify_held_out(features: pa.Array, fold_ids: pa.Array) -> pa.Array:
        points = to_matrix(features)
        predictions = np.empty((len(points), len(kernels)), np.int32)
        for fold in np.unique(fold_ids):
            in_fold = fold_ids.to_numpy() == fold
            predictions[in_fold] = np.column_stack(
                [models[kernel, fold].classify(points[in_fold]) for kernel in kernels]
            )
        return from_matrix(predictions)

    held_out_df = train.rows.withColumn(
        "predictions", arrow_udf(classify_held_out, "array<int>")("features", "fold")
    )
    scores = score_settings(held_out_df, kernels)
    return TuningResult(
        scores,
        models[scores.best, NO_FOLD]
        .predict(test_df)
        .select("id", "label", "predicted"),
    )


def fit_svms(
    train: Points,
    kernels: Sequence[str],
    folds: Sequence[int],
    settings: SvmSettings = SvmSettings(),
) -> dict[tuple[str, int], SvmModel]:
    """Fit one model per kernel and held-out fold, with no leakage from that fold's features or labels."""
    values_df = train.rows.select("fold", "label", explode("features").alias("value"))
    moments_df = values_df.groupBy("fold", "label").agg(
        *named_exprs(n="count(*)", mean="avg(value)", variance="var_pop(value)")
    )
    group_stats = sorted(
        collect_bounded(moments_df, MAX_FOLDS * MAX_CLASSES, "classes in folds")
    )
    sample = train.sample(max(settings.start_rows, 2 * settings.landmarks), seed=0)

    models = {}
    for fold in folds:
        train_stats = [group for group in group_stats if group.fold != fold]
        train_sample = sample.filter(sample["fold"].to_numpy() != fold)
        models |= {
            (kernel, fold): _start(kernel, fold, train_stats, train_sample, settings)
            for kernel in kernels
        }
    for _ in range(MAX_PASSES):
        classifiers = (
            (model, pair, classifier)
            for model in models.values()
            for pair, classifier in model.separators.items()
        )
        if not (
            unconverged := [
                (model, pair)
                for model, pair, classifier in classifiers
                if not classifier.finished
            ]
        ):
            return models
        _step_classifiers(train, unconverged, settings.penalty)
    raise RuntimeError(f"the separators have not converged in {MAX_PASSES} passes")


def _start(
    kernel: str,
    fold: int,
    group_stats: Sequence[Row],
    sample: pa.Table,
    settings: SvmSettings,
) -> SvmModel:
    """Initialize a model, with gamma from ``group_stats`` and landmarks and warm-start weights from ``sample``."""
    if not len(sample):
        return SvmModel(None, fold, [], {})
    _, labels, counts, means, variances = map(np.array, zip(*group_stats))
    variance = np.average(
        variances + (means - np.average(means, weights=counts)) ** 2, weights=counts
    )
    points = to_matrix(sample["features"])
    gamma = 1 / (points.shape[1] * variance) if variance else 1.0
    feature_map = FeatureMap.fit(points[: settings.landmarks], kernel, gamma)

    design = feature_map.design(points)
    labels = np.unique(labels).tolist()
    classifiers = {}

    def compute_sample_stats(signs: np.ndarray, solver: NewtonSolver) -> np.ndarray:
        [scores] = _step_scores(design, [solver])
        return _hinge_statistics(
            design, scores, signs, settings.penalty, INITIAL_SMOOTHING
        )[:-1]

    for pair in combinations(labels, 2):
        signs = _signed_labels(sample["label"].to_numpy(), pair)
        initial_weights = warm_start(
            np.zeros(design.basis.shape[1] + 1),
            1e-3,
            partial(compute_sample_stats, signs),
        )
        classifiers[pair] = BinarySvm(
            initial_weights,
            settings.tolerance if kernel == "linear" else settings.kernel_tolerance,
        )
    return SvmModel(feature_map, fold, labels, classifiers)


def _step_classifiers(
    train: Points, unconverged: Sequence[tuple[SvmModel, LabelPair]], penalty: float
) -> None:
    """Advance each unconverged classifier by one step, in a single pass over the training rows."""

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        points = to_matrix(batch["features"]).reshape(-1, dimensions)
        labels = batch["label"].to_numpy()
        folds = batch["fold"].to_numpy()
        batch_stats = []
        for _, entries in groupby(unconverged, key=lambda entry: id(entry[0])):
            (model, *_), pairs = zip(*entries)
            rows = np.flatnonzero(folds != model.held_out_fold)
            design = model.feature_map.design(points.take(rows, axis=0))
            for pair, scores in zip(
                pairs,
                _step_scores(design, [model.separators[pair].solver for pair in pairs]),
            ):
                signs = _signed_labels(labels[rows], pair)
                smoothing = model.separators[pair].smoothing
                batch_stats.append(
                    _hinge_statistics(design, scores, signs, penalty, smoothing)
                )
        return np.concatenate(batch_stats)

    dimensions = train.dimensions
    classifiers = [model.separators[pair] for model, pair in unconverged]
    end_offsets = np.cumsum(
        [classifier.solver.statistics_size + 1 for classifier in classifiers]
    )
    totals = train.total(compute_batch_stats, ["features", "label", "fold"])
    for classifier, statistics in zip(classifiers, np.split(totals, end_offsets[:-1])):
        classifier.advance(statistics)


def _signed_labels(labels: np.ndarray, pair: LabelPair) -> np.ndarray:
    """Encode the pair's first label as 1, its second as -1, and all other labels as 0."""
    return (labels == pair[0]).astype(float) - (labels == pair[1])


def _step_scores(
    design: DesignMatrix, solvers: Sequence[NewtonSolver]
) -> Iterator[np.ndarray]:
    """Yield each solver's decision scores for all rows, before and after its step."""
    for batch in batched(solvers, SOLVERS_PER_BATCH):
        endpoints = [
            weights
            for solver in batch
            for weights in (solver.weights, solver.weights + solver.step)
        ]
        yield from np.split(design.scores(np.array(endpoints)), len(batch))


def _hinge_statistics(
    design: DesignMatrix,
    scores: np.ndarray,
    signs: np.ndarray,
    penalty: float,
    smoothing: float,
) -> np.ndarray:
    """Return the smoothed hinge's line search losses, gradient, Hessian and duality gap as one flat array.

    The loss is quadratic within ``smoothing`` of the hinge point. The last value equals the duality gap of the
    unsmoothed problem at the smoothed optimum, where it bounds the suboptimality of the true objective.
    """
    margins = signs * scores
    band_width = min(SMOOTHING_DECAY_FACTOR * smoothing, INITIAL_SMOOTHING)
    active_rows = np.flatnonzero((signs != 0) & (margins.min(axis=0) < 1 + band_width))
    old_margins, new_margins = margins[:, active_rows]

    violations = (
        1
        + smoothing
        - old_margins
        - LINE_SEARCH_STEPS[:, None] * (new_margins - old_margins)
    )
    slopes = np.clip(violations / (2 * smoothing), 0, 1)
    losses = (slopes * (violations - smoothing * slopes)).sum(axis=1)
    gradient = design.total(active_rows, -slopes[0] * signs[active_rows])
    near_hinge = np.abs(1 - new_margins) < band_width
    widths = np.maximum(np.abs(1 - new_margins[near_hinge]) / smoothing, 1)
    weighted_design = (
        design.coordinates(active_rows[near_hinge])
        * np.where(widths > 1, SHOULDER**0.5 / widths, 1)[:, None]
    )
    hessian = weighted_design.T @ weighted_design / (2 * smoothing)
    duality_gap = (np.maximum(1 - new_margins, 0) - slopes[0] * (1 - new_margins)).sum()
    return penalty * np.concatenate([losses, gradient, hessian.ravel(), [duality_gap]])
