"""K-means clustering for several values of k at once.

Candidate initial centres are fitted on a small weighted sample. The full dataset is then used to select
the best restart and run Lloyd's iterations. All values of k share each pass, whereas MLlib would rescan
the data for each k and restart.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, desc

from tallyhouse.functions.columns import named_exprs
from tallyhouse.learning.points import Points
from tallyhouse.learning.vectors import (
    group_sums,
    nearest_centre,
    squared_norms,
    to_matrix,
)

SAMPLE_SIZE = 4096
RESTARTS = 6
SAMPLE_ITERATIONS = 30
MAX_PASSES = 300


@dataclass(frozen=True)
class Clustering:
    """Centres and their statistics over all points: ``sizes``, ``means`` and ``inertia`` (sum of squared distances)."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float

    @property
    def within(self) -> float:
        """The within-cluster sum of squares, measured from the cluster means."""
        return self.inertia - self.sizes @ squared_norms(self.means - self.centres)

    def nearest(self) -> Column:
        """Return the index of the centre nearest to each row's ``features``."""
        centres = self.centres

        def assign_clusters(features: pa.Array) -> pa.Array:
            return pa.array(nearest_centre(to_matrix(features), centres), pa.int32())

        return arrow_udf(assign_clusters, "int")("features")


@dataclass(frozen=True)
class WeightedSample:
    """A coreset: a small sample in which each point is weighted by the number of points it represents."""

    points: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, points: Points, seed: int, size: int = SAMPLE_SIZE) -> WeightedSample:
        """Oversample points far from the mean, which are rare but strongly affect the centres (Bachem et al. 2018)."""
        moments = points.moments()
        total_variance = sum(std**2 for _, std in moments)
        sq_distance_sql = " + ".join(
            f"pow(features[{i}] - ({mean!r}D), 2)"
            for i, (mean, _) in enumerate(moments)
        )
        priority_df = points.rows.select(
            "features",
            *named_exprs(
                importance=f"1 + ({sq_distance_sql}) / {total_variance or 1.0!r}D",
                priority=f"importance / ((shiftrightunsigned(xxhash64(id, {seed:d}), 11) + 1) / pow(2, 53))",
            ),
        )
        # Prefilter to keep the sort small. At least twice the sample size is expected to pass, so no top row is lost.
        candidates_df = priority_df.where(col("priority") >= points.count / (2 * size))
        top_rows = candidates_df.orderBy(desc("priority")).limit(size + 1).toArrow()
        threshold = top_rows["priority"][size].as_py() if len(top_rows) > size else 0.0
        sample = top_rows.slice(0, size)
        return cls(
            to_matrix(sample["features"]),
            np.maximum(threshold / sample["importance"].to_numpy(), 1),
        )

    def centres(
        self, k: int, rng: np.random.Generator, iterations: int = SAMPLE_ITERATIONS
    ) -> np.ndarray:
        """Return the centres of up to ``k`` non-empty clusters, using k-means++ seeding and Lloyd's iterations."""
        seed_indices = [
            rng.choice(len(self.points), p=self.weights / self.weights.sum())
        ]
        sq_distances = squared_norms(self.points - self.points[seed_indices[0]])
        while len(seed_indices) < k and sq_distances.any():
            seed_indices.append(
                rng.choice(
                    len(sq_distances),
                    p=self.weights * sq_distances / (self.weights @ sq_distances),
                )
            )
            sq_distances = np.minimum(
                sq_distances, squared_norms(self.points - self.points[seed_indices[-1]])
            )
        centres = self.points[seed_indices]
        assignments = nearest_centre(self.points, centres)
        weighted = np.column_stack([self.weights, self.points * self.weights[:, None]])
        for _ in range(iterations):
            sums = group_sums(assignments, weighted, len(centres))
            new_centres = np.divide(
                sums[:, 1:], sums[:, :1], out=centres.copy(), where=sums[:, :1] > 0
            )
            previous_assignments = assignments
            assignments = nearest_centre(self.points, new_centres)
            if not np.bincount(assignments, minlength=len(new_centres)).all():
                break
            centres = new_centres
            if (previous_assignments == assignments).all():
                break
        return centres


def evaluate_centres(
    points: Points, centre_sets: Sequence[np.ndarray]
) -> list[Clustering]:
    """Compute cluster statistics for each set of centres in a single pass over all points."""

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        features = to_matrix(batch["features"])
        return np.vstack([_cluster_sums(features, centres) for centres in centre_sets])

    totals = points.total(compute_batch_stats, ["features"]).reshape(
        -1, points.dimensions + 2
    )
    end_indices = np.cumsum([len(centres) for centres in centre_sets])
    clusterings = []
    for centres, sums in zip(centre_sets, np.split(totals, end_indices[:-1])):
        sizes, inertias, offset_sums = np.hsplit(sums, [1, 2])
        means = centres + offset_sums / np.maximum(sizes, 1)
        clusterings.append(
            Clustering(centres, sizes.ravel().astype(int), means, float(inertias.sum()))
        )
    return clusterings


def _cluster_sums(features: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return one row per centre: its point count, and the sums of squared distances and offsets from it."""
    labels = nearest_centre(features, centres)
    offsets = features - centres[labels]
    return group_sums(
        labels,
        np.column_stack([np.ones(len(offsets)), squared_norms(offsets), offsets]),
        len(centres),
    )


def fit_kmeans(
    points: Points,
    k_values: Sequence[int],
    seed: int,
    max_shift: float = 0.005,
    min_gain: float = 0.0,
    sample_size: int = SAMPLE_SIZE,
) -> dict[int, Clustering]:
    """Fit a clustering with no empty clusters for each ``k``. Requires at least one point.

    A fit has converged once no centre coordinate is more than ``max_shift`` from its cluster mean, or once
    updating the centres would reduce the inertia by at most the fraction ``min_gain``. An error is raised
    if that takes more than ``MAX_PASSES``. Initial centres are fitted on ``sample_size`` points.
    """
    sample = WeightedSample.of(points, seed, sample_size)
    rng = np.random.default_rng(seed)
    restarts = evaluate_centres(
        points, [sample.centres(k, rng) for k in k_values for _ in range(RESTARTS)]
    )
    fitted = {
        k: min(runs, key=lambda run: run.within)
        for k, runs in zip(k_values, batched(restarts, RESTARTS))
    }

    def needs_update(clustering: Clustering) -> bool:
        shift = np.abs(clustering.means - clustering.centres).max()
        return (
            shift > max_shift
            and clustering.within < (1 - min_gain) * clustering.inertia
        )

    active_ks = list(k_values)
    for _ in range(MAX_PASSES):
        if not (active_ks := [k for k in active_ks if needs_update(fitted[k])]):
            return fitted
        updated = zip(
            active_ks, evaluate_centres(points, [fitted[k].means for k in active_ks])
        )
        improved = {
            k: clustering for k, clustering in updated if clustering.sizes.all()
        }
        fitted, active_ks = fitted | improved, list(improved)
    raise RuntimeError(f"k-means has not converged in {MAX_PASSES} passes")
