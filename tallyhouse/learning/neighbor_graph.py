"""The weighted nearest-neighbour graph used by UMAP (McInnes et al. 2018)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.learning.cells import map_cells, parcels
from tallyhouse.learning.neighbors import nearest_neighbors
from tallyhouse.learning.points import MIN_POINTS_PER_TASK, Points
from tallyhouse.learning.vectors import flatten_lists, to_matrix
from tallyhouse.runtime import num_tasks_for_rows

# The neighbourhood size includes the point itself.
NEIGHBORHOOD = 60
EDGES_PER_PARTITION = 1_000_000

_EDGES_SCHEMA = (
    "cell int, ids array<bigint>, others array<bigint>, weights array<double>"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def directed_weights(distances: np.ndarray, neighborhood: int) -> np.ndarray:
    """Convert each row of ascending distances to weights that decay from 1 and sum to ``log2(neighborhood)``.

    If no exponential decay rate gives that sum, weights are 1 at the minimum distance and 0 elsewhere.
    """
    target_sum = math.log2(neighborhood)
    shifted_distances = distances - distances[:, :1]
    weights = (shifted_distances == 0).astype(float)
    solvable = (weights.sum(axis=1) < target_sum) & (
        target_sum < shifted_distances.shape[1]
    )
    shifted_distances = shifted_distances[solvable]
    decay_rate = np.zeros((len(shifted_distances), 1))
    # The logarithm of the sum is convex in the decay rate, so Newton's method from 0 never overshoots.
    while True:
        trial_weights = np.exp(-decay_rate * shifted_distances)
        sums = trial_weights.sum(axis=1, keepdims=True)
        if not (sums > target_sum * (1 + 1e-13)).any():
            weights[solvable] = trial_weights
            return weights
        decay_rate += (
            np.log(sums / target_sum)
            * sums
            / (trial_weights * shifted_distances).sum(axis=1, keepdims=True)
        )


def build_fuzzy_graph(points: Points, neighborhood: int = NEIGHBORHOOD) -> DataFrame:
    """Return one undirected edge for each pair in which either point is a neighbour of the other.

    The edge ``weight`` is the fuzzy union ``a + b - a * b`` of the two directed weights.
    """
    n_partitions = num_tasks_for_rows(
        points.spark, points.count * neighborhood, EDGES_PER_PARTITION
    )
    n_partitions = min(n_partitions, points.count // MIN_POINTS_PER_TASK + 1)
    edges_df = nearest_neighbors(points, neighborhood - 1).mapInArrow(
        partial(_partition_edges, neighborhood, n_partitions), _EDGES_SCHEMA
    )
    return map_cells(
        edges_df,
        n_partitions,
        _symmetrize_edges,
        "id_a bigint, id_b bigint, weight double",
    )


def _partition_edges(
    neighborhood: int, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition weighted edges by their smaller id, so that both directions of a pair are co-located."""
    for batch in filter(len, batches):
        weights = directed_weights(to_matrix(batch["distances"]), neighborhood)
        src_ids = np.repeat(batch["id"].to_numpy(), weights.shape[1])
        dst_ids = flatten_lists(batch["neighbor_ids"])
        hashes = (np.minimum(src_ids, dst_ids).view(np.uint64) * _HASH_MULTIPLIER) >> 32
        yield parcels(
            (hashes.view(np.int64) * parts) >> 32,
            ids=src_ids,
            others=dst_ids,
            weights=weights.ravel(),
        )


def _symmetrize_edges(edges: pa.Table) -> pa.Table:
    src_ids, dst_ids, weights = (
        flatten_lists(edges[name]) for name in ("ids", "others", "weights")
    )
    directed = pa.table(
        {
            "id_a": np.minimum(src_ids, dst_ids),
            "id_b": np.maximum(src_ids, dst_ids),
            "weight": weights,
        }
    )
    aggregations = ("sum", "product", "count")
    pairs = directed.group_by(["id_a", "id_b"], use_threads=False).aggregate(
        [("weight", agg) for agg in aggregations]
    )
    sums, products, counts = (pairs[f"weight_{agg}"].to_numpy() for agg in aggregations)
    return pairs.select(["id_a", "id_b"]).append_column(
        "weight", pa.array(sums - np.where(counts == 2, products, 0))
    )
