"""Two-stage hierarchical clustering with Ward linkage.

Merging individual points needs the full distance matrix on one machine, so Spark first preclusters the
points into a few hundred compact leaves. Merge cost depends only on cluster sizes and means, so the
hierarchy above the leaves is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallyhouse.functions.columns import named_exprs
from tallyhouse.learning.kmeans import Clustering, WeightedSample, evaluate_centres
from tallyhouse.learning.points import Points
from tallyhouse.learning.vectors import squared_norms
from tallyhouse.runtime import create_literal_df, materialize

LEAVES = 256
# Greedy merging is sensitive to the initial leaves, so try several preclusterings and keep the best.
PRECLUSTERING_RUNS = 6
# Leaves are initialized from a sample, then refined by this many Lloyd iterations over all points.
PRECLUSTERING_ITERATIONS = 3

_MERGES_SCHEMA = (
    "merge_no int, leaf_a bigint, leaf_b bigint, distance double, size bigint"
)


@dataclass(frozen=True)
class Merge:
    """A merge of the cluster of leaf ``absorbed`` into that of ``kept``, raising the sum of squares by ``cost``."""

    kept: int
    absorbed: int
    cost: float
    size: int


def merge_leaves(sizes: np.ndarray, means: np.ndarray) -> list[Merge]:
    """Greedily merge the non-empty leaves into one cluster, taking the lowest-cost pair at each step."""
    sizes = sizes.astype(float)
    means = means.copy()

    def compute_merge_costs(leaf: int) -> np.ndarray:
        cost = (
            sizes
            * sizes[leaf]
            / np.maximum(sizes + sizes[leaf], 1)
            * squared_norms(means - means[leaf])
        )
        return np.where(
            (sizes * sizes[leaf] > 0) & (np.arange(len(sizes)) != leaf), cost, np.inf
        )

    costs = np.array([compute_merge_costs(leaf) for leaf in range(len(sizes))])
    merges = []
    for _ in range(np.count_nonzero(sizes) - 1):
        pair = list(divmod(int(costs.argmin()), len(sizes)))
        merges.append(
            Merge(*pair, float(costs[pair[0], pair[1]]), int(sizes[pair].sum()))
        )
        means[pair[0]] = np.average(means[pair], axis=0, weights=sizes[pair])
        sizes[pair] = merges[-1].size, 0
        for leaf in pair:
            costs[leaf] = costs[:, leaf] = compute_merge_costs(leaf)
    return merges


def ward_clusters(
    points: Points, k: int, seed: int, n_leaves: int = LEAVES
) -> tuple[DataFrame, DataFrame]:
    """Return each point's ``leaf_id`` and ``cluster_id``, and the ordered merge history.

    A leaf's id is its smallest point id, and clusters are numbered in order of their smallest point id. Each
    merge references one leaf from each of its two clusters; ``distance`` is its standard dendrogram height.
    """
    if not points.count:
        empty_df = create_literal_df(
            points.spark, "id bigint, leaf_id bigint, cluster_id int", []
        )
        return empty_df, create_literal_df(points.spark, _MERGES_SCHEMA, [])
    preclustering, merges = _find_best_hierarchy(points, k, seed, n_leaves)
    preclustered_df = materialize(
        points.rows.select("id", preclustering.nearest().alias("leaf"))
    )
    leaf_ids = dict(
        preclustered_df.groupBy("leaf")
        .agg(*named_exprs(leaf_id="min(id)"))
        .take(n_leaves)
    )

    leaf_clusters = np.arange(len(preclustering.sizes))
    for merge in _merges_below_cut(merges, k):
        leaf_clusters[leaf_clusters == merge.absorbed] = merge.kept
    cluster_order = list(
        dict.fromkeys(
            leaf_clusters[leaf] for leaf in sorted(leaf_ids, key=leaf_ids.get)
        )
    )
    leaf_rows = [
        (leaf, leaf_id, cluster_order.index(leaf_clusters[leaf]))
        for leaf, leaf_id in leaf_ids.items()
    ]
    leaf_lookup_df = create_literal_df(
        points.spark, "leaf int, leaf_id bigint, cluster_id int", leaf_rows
    )
    merge_rows = [
        (
            merge_no,
            leaf_ids[merge.kept],
            leaf_ids[merge.absorbed],
            (2 * merge.cost) ** 0.5,
            merge.size,
        )
        for merge_no, merge in enumerate(merges, start=1)
    ]
    # Safe to broadcast: the lookup table has at most ``n_leaves`` rows regardless of input size.
    assignments_df = preclustered_df.join(broadcast(leaf_lookup_df), "leaf").drop(
        "leaf"
    )
    return assignments_df, create_literal_df(
        points.spark, _MERGES_SCHEMA, merge_rows
    ).coalesce(1)


def _merges_below_cut(merges: list[Merge], k: int) -> list[Merge]:
    return merges[: max(len(merges) + 1 - k, 0)]


def _find_best_hierarchy(
    points: Points, k: int, seed: int, n_leaves: int
) -> tuple[Clustering, list[Merge]]:
    """Return the preclustering and merges with the lowest within-cluster sum of squares (WCSS) at ``k`` clusters."""
    sample = WeightedSample.of(points, seed)
    rng = np.random.default_rng(seed)
    candidates = evaluate_centres(
        points,
        [
            sample.centres(n_leaves, rng, iterations=0)
            for _ in range(PRECLUSTERING_RUNS)
        ],
    )
    for _ in range(PRECLUSTERING_ITERATIONS):
        candidates = evaluate_centres(
            points, [candidate.means for candidate in candidates]
        )

    def compute_wcss(hierarchy: tuple[Clustering, list[Merge]]) -> float:
        preclustering, merges = hierarchy
        return preclustering.within + sum(
            merge.cost for merge in _merges_below_cut(merges, k)
        )

    return min(
        (
            (candidate, merge_leaves(candidate.sizes, candidate.means))
            for candidate in candidates
        ),
        key=compute_wcss,
    )
