"""NN-descent (Dong, Charikar and Li 2011) for approximating the graph of all pairs above a cosine threshold.

Signatures provide each vector's initial neighbours. Each iteration then compares a vector with its neighbours'
neighbours. Vectors that select the same neighbour as their hub merge their lists, so a dense region shuffles each
candidate once per hub instead of once per vector. An iteration has a bounded cost per unconverged vector.

A graph is a DataFrame with the columns ``node``, ``neighbors`` (nearest first), ``n_linked`` (the number of neighbours
that meet the threshold) and ``dense`` (whether the node has more links than a list can hold). Nodes without neighbours
have no row and appear in no list.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from tallyhouse.functions.columns import named_exprs
from tallyhouse.learning.vectors import to_lists
from tallyhouse.llm.grouping import apply_to_groups, split_large_groups
from tallyhouse.llm.signatures import (
    estimate_hamming_distance,
    compare_in_windows,
    compute_hamming_distances,
    random_tiebreakers,
    normalize_embeddings,
)
from tallyhouse.llm.slabs import mix64
from tallyhouse.operators.joins import (
    MaterializedTable,
    lookup_join,
    materialize_with_stats,
)

MEMBERS_PER_HUB = 64

_MERGED_NEIGHBORS_SQL = "array_distinct(flatten(collect_list(neighbors)))"
_NEIGHBOR_LIST_SCHEMA = "node bigint, neighbors array<bigint>, dense boolean"


@dataclass(frozen=True)
class NNDescentConfig:
    """Settings for finding pairs with a cosine similarity of at least ``threshold``.

    A neighbour list holds ``n_neighbors`` entries. Its capacity doubles, up to ``max_neighbors``, as long as it is
    full of links. The search stops once the fraction of lists that gain a link in an iteration is at most ``tolerance``.
    """

    threshold: float = 0.95
    n_neighbors: int = 16
    max_neighbors: int = 256
    tolerance: float = 1e-4

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 1 <= self.n_neighbors <= self.max_neighbors
        ):
            raise ValueError(
                "threshold must lie between 0 and 1, and n_neighbors between 1 and max_neighbors"
            )

    @property
    def angle(self) -> float:
        """The maximum angle between linked vectors, in radians."""
        return math.acos(self.threshold)

    @property
    def floor(self) -> float:
        """The minimum cosine similarity of a neighbour. Nodes beyond three times ``angle`` are not worth exploring."""
        return math.cos(min(3 * self.angle, math.pi))


def init_neighbor_lists(
    signatures: MaterializedTable,
    descent: NNDescentConfig,
    seed: int,
    graph: DataFrame | None = None,
) -> DataFrame:
    """Return unverified ``neighbors`` for each ``node`` with a signature match, merged with ``graph`` if given."""
    candidates = compare_in_windows(
        signatures,
        descent.angle,
        seed,
        partial(_propose_candidates, descent),
        _NEIGHBOR_LIST_SCHEMA,
    )
    neighbor_lists = candidates.groupBy("node").agg(
        *named_exprs(
            neighbors=f"if(any(dense), collect_set(neighbors[0]), {_MERGED_NEIGHBORS_SQL})",
            dense="any(dense)",
        )
    )
    if graph is not None:
        combined = neighbor_lists.union(graph.select(neighbor_lists.columns))
        neighbor_lists = combined.groupBy("node").agg(
            *named_exprs(neighbors=_MERGED_NEIGHBORS_SQL, dense="any(dense)")
        )
    return materialize_with_stats(neighbor_lists).frame


def run_nn_descent(
    neighbor_lists: DataFrame,
    vectors: MaterializedTable,
    descent: NNDescentConfig,
    seed: int,
) -> DataFrame:
    """Refine the initial lists until convergence, using exact cosines of ``vectors`` (``node``, ``embedding``)."""
    graph = neighbor_lists.select("*", *named_exprs(n_linked="0L", settled="false"))
    for iteration in count():
        converged = graph.where("settled").withColumn("gained", lit(False))
        updated = _run_iteration(
            graph, vectors, descent, f"{seed}, {iteration}"
        ).unionByName(converged)
        refined = materialize_with_stats(
            updated, gained="count_if(gained)", open="count_if(NOT settled)"
        )
        graph = refined.frame.drop("gained")
        if (
            not refined.facts["open"]
            or refined.facts["gained"] <= descent.tolerance * refined.n_rows
        ):
            return graph.drop("settled")


def links(graph: DataFrame) -> DataFrame:
    """Return the edges (``a``, ``b``) that meet the similarity threshold."""
    return graph.select(
        *named_exprs(a="node", b="explode(slice(neighbors, 1, int(n_linked)))")
    )


def _propose_candidates(
    descent: NNDescentConfig, window: pa.Table, own: np.ndarray
) -> pa.Table:
    """Select the nearest signatures, ordering those within a link's expected Hamming distance at random.

    Each node uses its own tiebreaker, so that its lists from several hash tables cover a cluster. Dense nodes only
    need to be connected to their cluster, so they take one neighbour each and share the same tiebreaker.
    """
    expected_distance, max_distance = estimate_hamming_distance(descent.angle)
    nodes = window["node"].to_numpy()
    distances = compute_hamming_distances(window, own)
    has_candidates = distances.min(axis=1) <= max_distance
    own = own[has_candidates]
    distances = distances[has_candidates]
    is_dense = (distances <= expected_distance).sum(axis=1) >= descent.max_neighbors
    tiebreakers = (
        mix64(
            nodes.view(np.uint64)
            ^ np.where(is_dense, 0, random_tiebreakers(window)[own])[:, None]
        )
        / 2.0**64
    )
    ranks = np.where(
        distances <= max_distance,
        np.maximum(distances, expected_distance // 1) + tiebreakers,
        np.inf,
    )
    neighbors = _select_top_neighbors(
        ranks, nodes, np.where(is_dense, 1, descent.n_neighbors)
    )
    return pa.table({"node": nodes[own], "neighbors": neighbors, "dense": is_dense})


def _run_iteration(
    graph: DataFrame, vectors: MaterializedTable, descent: NNDescentConfig, salt: str
) -> DataFrame:
    """Compare each unconverged node with its hub, the hub's other members, and all of their neighbours."""
    hub_expr = f"array_min(transform(array_append(neighbors, node), id -> struct(xxhash64(id, {salt}), id))).id"
    hub_assignments = (
        graph.where("NOT settled")
        .withColumn("hub", expr(hub_expr))
        .withColumn("group", col("hub"))
    )
    members = split_large_groups(hub_assignments, col("node"), MEMBERS_PER_HUB)
    hub_lists = (
        members.select("group", "hub")
        .distinct()
        .join(graph.select(*named_exprs(hub="node"), "neighbors"), "hub")
    )
    neighbor_lists = members.select("group", "neighbors").union(
        hub_lists.select("group", "neighbors")
    )
    candidates = neighbor_lists.groupBy("group").agg(
        *named_exprs(neighbors=_MERGED_NEIGHBORS_SQL)
    )
    group_nodes = (
        candidates.select(
            "group",
            explode("neighbors").alias("node"),
            *named_exprs(n_linked="NULL", dense="false"),
        )
        .union(members.select("group", "node", "n_linked", "dense"))
        .groupBy("group", "node")
        .agg(*named_exprs(n_linked="max(n_linked)", dense="any(dense)"))
    )
    group_vectors = lookup_join(group_nodes, vectors, ["node"], "inner")
    schema = (
        f"{_NEIGHBOR_LIST_SCHEMA}, n_linked bigint, settled boolean, gained boolean"
    )
    return apply_to_groups(
        group_vectors, ["group"], partial(_refine_neighbor_lists, descent), schema
    )


def _refine_neighbor_lists(descent: NNDescentConfig, group: pa.Table) -> pa.Table:
    """Recompute the neighbour lists of a group's members, which are the rows with a non-null ``n_linked``.

    Members are marked ``settled`` (converged) if no list references a non-member. A dense node is also settled as
    soon as a link connects it to a component.
    """
    group = group.sort_by("node")
    nodes = group["node"].to_numpy()
    vectors = normalize_embeddings(group["embedding"])
    members = np.flatnonzero(group["n_linked"].is_valid().to_numpy())
    similarities = vectors[members] @ vectors.T
    similarities[np.arange(len(members)), members] = -np.inf
    n_matches = (similarities >= descent.threshold).sum(axis=1)
    was_dense = group["dense"].to_numpy()[members]
    capacity = np.full(len(members), descent.n_neighbors)
    while (
        saturated := (n_matches >= capacity)
        & (capacity < descent.max_neighbors)
        & ~was_dense
    ).any():
        capacity[saturated] = np.minimum(2 * capacity[saturated], descent.max_neighbors)
    n_linked = np.minimum(n_matches, capacity)
    is_dense = was_dense | (n_matches >= descent.max_neighbors)
    return pa.table(
        {
            "node": nodes[members],
            "neighbors": _select_top_neighbors(
                np.where(similarities >= descent.floor, -similarities, np.inf),
                nodes,
                capacity,
            ),
            "dense": is_dense,
            "n_linked": n_linked,
            "settled": (len(members) == len(nodes)) | is_dense & (n_matches > 0),
            "gained": n_linked > group["n_linked"].take(members).to_numpy(),
        }
    )


def _select_top_neighbors(
    ranks: np.ndarray, nodes: np.ndarray, capacity: np.ndarray
) -> pa.ListArray:
    """Return up to ``capacity`` nodes with a finite rank for each row, in ascending rank order."""
    lengths = np.minimum(np.isfinite(ranks).sum(axis=1), capacity)
    order = np.argsort(ranks, axis=1)[:, : lengths.max(initial=0)]
    return to_lists(nodes[order[np.arange(order.shape[1]) < lengths[:, None]]], lengths)
