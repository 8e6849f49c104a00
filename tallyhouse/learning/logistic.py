"""Multinomial logistic regression with a ridge penalty.

Uses :mod:`tallyhouse.learning.newton` because MLlib's quasi-Newton solver takes dozens of passes over
unscaled features, and stops before reaching the minimum when the data has a few extreme outliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.learning.newton import (
    LINE_SEARCH_STEPS,
    WARM_START_ROWS,
    NewtonSolver,
    minimise,
    warm_start,
)
from tallyhouse.learning.points import Points, class_sizes
from tallyhouse.learning.scoring import argmax_label, linear_sql, with_softmax
from tallyhouse.learning.vectors import to_matrix

TOLERANCE = 1e-10
# Every task accumulates a Hessian, whose size is quadratic in the number of weights.
MAX_WEIGHTS = 2000


@dataclass(frozen=True)
class _LogLoss:
    """Log loss on features centred on ``origin``. Centring only shifts the intercepts."""

    labels: Sequence[int]
    origin: np.ndarray
    penalty: float

    def statistics(
        self, solver: NewtonSolver, rows: pa.RecordBatch | pa.Table
    ) -> np.ndarray:
        design = np.column_stack(
            [to_matrix(rows["features"]) - self.origin, np.ones(len(rows))]
        )
        targets = np.equal.outer(self.labels, rows["label"].to_numpy())

        def compute_log_probabilities(step_size: float) -> np.ndarray:
            logits = (solver.weights + step_size * solver.step) @ design.T
            logits -= logits.max(axis=0)
            return logits - np.log(np.exp(logits).sum(axis=0))

        losses = [
            -compute_log_probabilities(step_size).sum(where=targets)
            for step_size in LINE_SEARCH_STEPS
        ]
        probabilities = np.exp(compute_log_probabilities(1))
        gradient = (probabilities - targets) @ design
        weighted_design = np.hstack(
            [class_probs[:, None] * design for class_probs in probabilities]
        )
        hessian = -weighted_design.T @ weighted_design
        for class_block in np.split(np.arange(len(hessian)), len(self.labels)):
            hessian[np.ix_(class_block, class_block)] += (
                design.T @ weighted_design[:, class_block]
            )
        return self.penalty * np.concatenate(
            [losses, gradient.ravel(), hessian.ravel()]
        )


def logistic_regression(
    train: DataFrame,
    queries: DataFrame,
    penalty: float = 1.0,
    start_rows: int = WARM_START_ROWS,
) -> DataFrame:
    """Fit on ``train`` and add ``predicted`` and ``probabilities`` (in ascending label order) to ``queries``.

    The model minimises ``penalty`` times the summed log loss plus half the squared L2 norm of the weights.
    Features are not scaled and intercepts are not regularised. The solver is warm-started on a sample of
    ``start_rows`` rows, which affects only the number of passes over the full dataset.
    """
    points = Points.of(train.select("id", "features", "label"))
    labels = list(class_sizes(points.rows))
    score_exprs = _fit(points, labels, penalty, start_rows) if labels else []
    scores = expr(f"CAST(array({', '.join(score_exprs)}) AS array<double>)")
    scored_df = with_softmax(queries.withColumn("scores", scores), "scores")
    return scored_df.select(
        *queries.columns,
        argmax_label(labels, "probabilities").alias("predicted"),
        "probabilities",
    )


def _fit(
    train: Points, labels: Sequence[int], penalty: float, start_rows: int
) -> list[str]:
    """Fit the model and return each class's score as a SQL expression over ``features``."""
    zero_weights = np.zeros((len(labels), train.dimensions + 1))
    if zero_weights.size > MAX_WEIGHTS:
        raise ValueError(f"more than {MAX_WEIGHTS} weights; use MLlib for wide models")
    sample = train.sample(start_rows, seed=0)
    loss = _LogLoss(labels, np.median(to_matrix(sample["features"]), axis=0), penalty)

    def aggregate_stats(solver: NewtonSolver) -> np.ndarray:
        return train.total(partial(loss.statistics, solver), ["features", "label"])

    initial_weights = warm_start(
        zero_weights, TOLERANCE, partial(loss.statistics, rows=sample)
    )
    weights = minimise(initial_weights, TOLERANCE, aggregate_stats)
    return [linear_sql(row[:-1], row[-1] - row[:-1] @ loss.origin) for row in weights]
