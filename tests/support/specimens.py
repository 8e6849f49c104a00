"""The specimens dataset as NumPy arrays, with brute-force reference implementations of the ML algorithms."""

import hashlib
import math
from dataclasses import dataclass

import numpy as np

from tallyhouse.runtime import create_literal_df
from tests.support.comparing import read_table_rows

UNLABELLED = -999


def pairwise_distances(left, right):
    squared_distances = np.zeros((len(left), len(right)))
    for left_column, right_column in zip(left.T, right.T):
        squared_distances += np.subtract.outer(left_column, right_column) ** 2
    return np.sqrt(squared_distances)


def iter_blocks(features, block_size=256):
    return (
        features[start : start + block_size]
        for start in range(0, len(features), block_size)
    )


def majority_vote(labels):
    values, counts = np.unique(labels, return_counts=True)
    return int(values[counts.argmax()])


@dataclass(frozen=True)
class Specimens:
    """Specimen ids, features and labels, sorted by ascending id."""

    ids: np.ndarray
    features: np.ndarray
    labels: np.ndarray

    @classmethod
    def read(cls, data_dir):
        rows = sorted(
            (
                row["specimen_id"],
                row["features"],
                UNLABELLED if row["label"] is None else row["label"],
            )
            for row in read_table_rows(data_dir, "specimens")
            if len(row["features"] or []) == 12
            and all(x is not None and math.isfinite(x) for x in row["features"])
        )
        return cls(*map(np.array, zip(*rows)))

    @classmethod
    def of(cls, features, labels=None):
        ids = np.arange(len(features)) * 3 - 50
        return cls(
            ids,
            np.array(features, float),
            np.zeros(len(ids), int) if labels is None else np.array(labels),
        )

    def __len__(self):
        return len(self.ids)

    def __getitem__(self, index):
        return Specimens(self.ids[index], self.features[index], self.labels[index])

    def frame(self, spark):
        rows = zip(self.ids.tolist(), self.features.tolist(), self.labels.tolist())
        return create_literal_df(
            spark, "id bigint, features array<double>, label int", list(rows)
        )

    def labelled(self):
        return self[self.labels != UNLABELLED]

    def distinct(self):
        return self[np.sort(np.unique(self.features, axis=0, return_index=True)[1])]

    def shuffled_ranks(self, seed):
        return np.argsort(
            [
                hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest()
                for row_id in self.ids
            ]
        ).argsort()

    def split(self, train_percent, seed):
        train_mask = self.shuffled_ranks(seed) < len(self) * train_percent // 100
        return self[train_mask], self[~train_mask]

    def folds(self, seed):
        folds = np.zeros(len(self), int)
        for label in set(self.labels):
            folds[self.labels == label] = (
                self[self.labels == label].shuffled_ranks(seed) % 6 + 1
            )
        return folds

    def nearest(self, queries, k):
        """Return the row indices of the k nearest neighbours of each query."""
        return np.vstack(
            [
                pairwise_distances(block, self.features).argsort(kind="stable")[:, :k]
                for block in iter_blocks(queries)
            ]
        )

    def nearest_mean_accuracy(self, test):
        classes = np.unique(self.labels)
        centroids = np.array(
            [self.features[self.labels == label].mean(axis=0) for label in classes]
        )
        return (
            classes[pairwise_distances(test.features, centroids).argmin(axis=1)]
            == test.labels
        ).mean()

    def bayes_probabilities(self, queries, bandwidths):
        """Return naive Bayes class probabilities, using KDE for features with a bandwidth and a Gaussian otherwise."""
        log_joints = []
        for label in np.unique(self.labels):
            class_features = self.features[self.labels == label]
            log_joint = np.log(len(class_features) / len(self))
            for values, query_values, bandwidth in zip(
                class_features.T, queries.T, bandwidths
            ):
                centres = values if bandwidth else values.mean(keepdims=True)
                bandwidth = bandwidth or math.sqrt(max(values.var(), 1e-9))
                log_kernel_sums = [
                    np.logaddexp.reduce(
                        -0.5 * ((block - centres[:, None]) / bandwidth) ** 2
                    )
                    for block in iter_blocks(query_values)
                ]
                log_joint = (
                    log_joint
                    + np.concatenate(log_kernel_sums)
                    - np.log(len(centres) * bandwidth)
                )
            log_joints.append(log_joint)
        unnormalized_probs = np.exp(log_joints - np.max(log_joints, axis=0))
        return (unnormalized_probs / unnormalized_probs.sum(axis=0)).T

    def silhouettes(self, cluster_labels):
        membership = cluster_labels[:, None] == np.unique(cluster_labels)
        distance_sums = np.vstack(
            [
                pairwise_distances(block, self.features) @ membership
                for block in iter_blocks(self.features)
            ]
        )
        sizes_excluding_self = membership.sum(axis=0) - membership
        mean_distances = distance_sums / np.maximum(sizes_excluding_self, 1)
        a = mean_distances[membership]
        b = np.where(membership, np.inf, mean_distances).min(axis=1)
        return np.where(
            sizes_excluding_self[membership] > 0,
            (b - a) / np.maximum(np.maximum(a, b), 1e-300),
            0,
        )

    def dbscan(self, radius, min_points):
        neighbours = [
            np.flatnonzero(distances <= radius)
            for block in iter_blocks(self.features)
            for distances in pairwise_distances(block, self.features)
        ]
        is_core = np.array([len(indices) >= min_points for indices in neighbours])
        cluster_by_point = {}
        for seed in np.flatnonzero(is_core):
            frontier = [seed]
            while frontier:
                if (point := frontier.pop()) not in cluster_by_point:
                    cluster_by_point[point] = int(self.ids[seed])
                    frontier += neighbours[point][is_core[neighbours[point]]].tolist()
        for point, point_id in enumerate(self.ids.tolist()):
            adjacent_clusters = [
                cluster_by_point[neighbour]
                for neighbour in neighbours[point]
                if is_core[neighbour]
            ]
            yield point_id, (
                "core" if is_core[point] else "border" if adjacent_clusters else "noise"
            ), min(adjacent_clusters, default=-1)


def ward_two_cluster_labels(centroids, sizes):
    """Assign each leaf to one of two clusters using Ward linkage and the nearest-neighbour chain algorithm."""
    centroids, sizes, cluster_labels = (
        np.array(centroids, float),
        np.array(sizes, float),
        np.arange(len(sizes)),
    )
    is_active = np.ones(len(sizes), bool)
    chain = []
    max_cost_merge = (-1.0, None)
    while is_active.sum() > 1:
        chain = chain or [int(is_active.argmax())]
        current = chain[-1]
        costs = np.where(
            is_active,
            sizes
            * sizes[current]
            / (sizes + sizes[current])
            * ((centroids - centroids[current]) ** 2).sum(axis=1),
            np.inf,
        )
        costs[current] = np.inf
        if len(chain) == 1 or costs[chain[-2]] > costs.min():
            chain.append(int(costs.argmin()))
            continue
        pair, chain = chain[-2:], chain[:-2]
        if costs.min() >= max_cost_merge[0]:
            max_cost_merge = costs.min(), cluster_labels == current
        centroids[current] = np.average(centroids[pair], axis=0, weights=sizes[pair])
        sizes[current] = sizes[pair].sum()
        cluster_labels[cluster_labels == pair[0]] = current
        is_active[pair[0]] = False
    return max_cost_merge[1]
