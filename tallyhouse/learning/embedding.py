"""A two-dimensional map of the neighbour graph, after UMAP (McInnes et al. 2018).

UMAP moves one point at a time in shared memory. Here the graph is cut into cells. Every cell moves
its own points for a number of epochs while the rest of the map stands still, and the cells then
exchange positions through a shuffle. The graph itself stays where it is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from tallyhouse.functions.columns import named_exprs
from tallyhouse.learning.cells import (
    Cells,
    group_cells,
    map_cells,
    parcels,
    spread_cells,
)
from tallyhouse.learning.neighbor_graph import NEIGHBORHOOD, directed_weights
from tallyhouse.learning.neighbors import EXACT, SearchBudget, nearest_neighbors
from tallyhouse.learning.points import Points
from tallyhouse.learning.scoring import linear_sql
from tallyhouse.learning.vectors import flatten_lists, to_lists, to_matrix
from tallyhouse.runtime import materialize

EPOCHS = 80
SYNC_ROUNDS = 4
INITIAL_LEARNING_RATE = 2.5
# The starting map is the principal plane, scaled to this deviation along its first axis.
INITIAL_SPREAD = 5.0
# In each epoch a point is pushed by this many random points, in all this many times as hard as it is pulled.
NEGATIVE_SAMPLES = 16
REPULSION_STRENGTH = 5.0
GRADIENT_CLIP = 4.0
EDGES_PER_ROW = 65_536

_POSITIONS_SCHEMA = "id bigint, x double, y double"
_EDGES_SCHEMA = (
    "cell int, ids array<bigint>, others array<bigint>, weights array<float>"
)
_ADJACENCY_SCHEMA = (
    "cell int, part int, own array<bigint>, watched array<bigint>, "
    "counts array<int>, tails array<int>, weights array<float>"
)


def embed(
    points: Points,
    seed: int,
    neighborhood: int = NEIGHBORHOOD,
    min_distance: float = 0.6,
    effort: SearchBudget = EXACT,
) -> DataFrame:
    """Coordinates ``x`` and ``y`` for every point that keep its neighbours close."""
    if points.count < 2:
        return points.rows.select("id", *named_exprs(x="0D", y="0D"))
    cells = Cells.around(points)
    placed = replace(
        points,
        rows=materialize(
            cells.with_home(points.rows).withColumnRenamed("cell", "home")
        ),
    )
    # A cell gets its points' own edges and those that lead to them, and geometry limits how many can.
    lists = nearest_neighbors(
        placed, neighborhood - 1, carry=["home"], effort=effort, keep=["home"]
    )
    edges = lists.mapInArrow(
        partial(_route_edges_to_cells, neighborhood), _EDGES_SCHEMA
    )
    # Unlike a checkpoint, a cached table is known to be dealt by cell, once it has been computed.
    ties = spread_cells(
        map_cells(edges, cells.count, _pack_adjacency, _ADJACENCY_SCHEMA), cells.count
    ).persist(StorageLevel.DISK_ONLY)
    try:
        ties.count()
        return _optimize_layout(
            ties,
            cells.count,
            _project_pca_2d(points),
            _LayoutGradients.fit(min_distance),
            seed,
        )
    finally:
        ties.unpersist()


def _optimize_layout(
    ties: DataFrame,
    n_cells: int,
    positions: DataFrame,
    forces: _LayoutGradients,
    seed: int,
) -> DataFrame:
    """The positions after all epochs."""
    watched = ties.select("cell", explode("watched").alias("id"))
    for exchange in range(SYNC_ROUNDS):
        epochs = range(
            exchange * EPOCHS // SYNC_ROUNDS, (exchange + 1) * EPOCHS // SYNC_ROUNDS
        )
        # Besides the points it watches, every cell is sent a fresh random share of all points as repellers.
        random_cell = f"int(pmod(xxhash64(id, {seed:d}, {exchange}), {n_cells}))"
        repellers = positions.select("*", *named_exprs(cell=random_cell, repels="true"))
        sent = repellers.unionByName(
            watched.join(positions, "id", "left").select(
                "*", *named_exprs(repels="false")
            )
        )
        by_cell = ties.groupBy("cell").cogroup(group_cells(sent, n_cells))
        positions = materialize(
            by_cell.applyInArrow(
                partial(_optimize_cell_layout, forces, seed, epochs), _POSITIONS_SCHEMA
            )
        )
    return positions


def _project_pca_2d(points: Points) -> DataFrame:
    """Each point's coordinates along the two directions of greatest variance."""

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        padded = np.column_stack([np.ones(len(batch)), to_matrix(batch["features"])])
        return padded.T @ padded

    products = (
        points.total(moments, ["features"]).reshape(points.dimensions + 1, -1)
        / points.count
    )
    mean = products[0, 1:]
    variances, directions = np.linalg.eigh(products[1:, 1:] - np.outer(mean, mean))
    axes = (
        np.eye(2, points.dimensions)
        @ directions.T[::-1]
        * INITIAL_SPREAD
        / math.sqrt(abs(variances[-1]) or 1)
    )
    x, y = (linear_sql(axis, -axis @ mean) for axis in axes)
    return points.rows.select("id", *named_exprs(x=x, y=y))


@dataclass(frozen=True)
class _LayoutGradients:
    """The gradients of the closeness ``1 / (1 + a * distance^2b)``. Offsets on the map are complex numbers."""

    a: float
    b: float

    @classmethod
    def fit(cls, min_distance: float) -> _LayoutGradients:
        """The least-squares curve that is 1 up to ``min_distance`` and decays exponentially beyond it."""
        distance = np.linspace(0.01, 3, 300)
        target = np.exp(-np.maximum(distance - min_distance, 0))
        basis = np.column_stack([np.ones(len(distance)), 2 * np.log(distance)])
        log_a_and_b = np.array([0.0, 1.0])
        for _ in range(50):
            curve = 1 / (1 + np.exp(basis @ log_a_and_b))
            log_a_and_b += np.linalg.lstsq(
                basis * (curve * (1 - curve))[:, None], curve - target
            )[0]
        return cls(math.exp(log_a_and_b[0]), float(log_a_and_b[1]))

    def pull(self, towards: np.ndarray) -> np.ndarray:
        squared = towards.real**2 + towards.imag**2 + 1e-12
        remoteness = self.a * squared**self.b
        return 2 * self.b * remoteness / (squared * (1 + remoteness)) * towards

    def push(self, away: np.ndarray) -> np.ndarray:
        squared = away.real**2 + away.imag**2 + 1e-3
        return (
            np.minimum(
                2 * self.b / (squared * (1 + self.a * squared**self.b)),
                GRADIENT_CLIP / np.sqrt(squared),
            )
            * away
        )


def _route_edges_to_cells(
    neighborhood: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Address every weighted edge to the cell of its start and, turned round, to that of its end if it is another."""
    for batch in filter(len, batches):
        weights = directed_weights(to_matrix(batch["distances"]), neighborhood).astype(
            np.float32
        )
        ids, homes = (
            np.repeat(batch[name].to_numpy(), weights.shape[1])
            for name in ("id", "home")
        )
        others = flatten_lists(batch["neighbor_ids"])
        other_homes = flatten_lists(batch["neighbor_homes"])
        leaving = np.flatnonzero(homes != other_homes)
        yield parcels(
            np.r_[homes, other_homes[leaving]],
            ids=np.r_[ids, others[leaving]],
            others=np.r_[others, ids[leaving]],
            weights=np.r_[weights.ravel(), weights.take(leaving)],
        )


def _pack_adjacency(edges: pa.Table) -> pa.Table:
    """A cell's whole share of the graph, numbered so that no exchange has to do it again.

    Each column is one list, continued from ``part`` to part. ``watched`` lists the ids that the cell involves. The
    ``own`` points have ``counts`` ties each. A tie leads to the ``tails``-th watched point, and its weight is the
    fuzzy union of the pair's two directions.
    """
    ids = pc.list_flatten(edges["ids"])
    others = pc.list_flatten(edges["others"])
    own = np.sort(ids.unique())
    watched = np.union1d(others.unique(), own)
    heads, tails = (
        pc.index_in(ends, pa.array(watched)).to_numpy() for ends in (ids, others)
    )
    is_own = np.isin(watched, own)
    size = np.int64(len(watched))
    inner = is_own[tails]
    untied = 1 - flatten_lists(edges["weights"])
    pairs = np.r_[heads * size + tails, tails[inner] * size + heads[inner]]
    untied = np.r_[untied, untied[inner]][pairs.argsort()]
    pairs.sort()
    firsts = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
    pairs = pairs[firsts]
    weights = 1 - np.multiply.reduceat(untied, firsts)
    counts = np.bincount(pairs // size, minlength=size)[is_own].astype(np.int32)
    tails = (pairs % size).astype(np.int32)

    parts = math.ceil(len(pairs) / EDGES_PER_ROW)
    lists = {
        "own": own,
        "watched": watched,
        "counts": counts,
        "tails": tails,
        "weights": weights,
    }
    cut = {
        name: to_lists(each, np.diff(np.arange(parts + 1) * len(each) // parts))
        for name, each in lists.items()
    }
    return pa.table(
        {
            "cell": pa.repeat(edges["cell"][0], parts),
            "part": np.arange(parts, dtype=np.int32),
            **cut,
        }
    )


def _optimize_cell_layout(
    forces: _LayoutGradients, seed: int, epochs: range, ties: pa.Table, sent: pa.Table
) -> pa.Table:
    """One cell's epochs between two exchanges: new positions for its points, given all that it was sent."""
    if not len(ties):
        return sent.select(["id", "x", "y"]).slice(0, 0)
    sent = sent.sort_by("id")
    places = (sent["x"].to_numpy() + 1j * sent["y"].to_numpy()).astype(np.complex64)
    repels = sent["repels"].to_numpy()
    positions = places[~repels]
    repellers = places[repels]

    ties = ties.sort_by("part")
    own_ids, counts, tails, weights = (
        flatten_lists(ties[name]) for name in ("own", "counts", "tails", "weights")
    )
    heads = np.repeat(np.arange(len(own_ids), dtype=np.int32), counts)
    own = np.searchsorted(flatten_lists(ties["watched"]), own_ids)
    degrees = np.bincount(heads, weights)
    chance = np.random.default_rng([seed, epochs.start, ties["cell"][0].as_py()])
    for epoch in epochs:
        active = np.flatnonzero(chance.random(len(weights), np.float32) < weights)
        pulls = np.zeros(len(own), np.complex64)
        np.add.at(
            pulls,
            heads[active],
            forces.pull(positions[tails[active]] - positions[own[heads[active]]]),
        )
        pushes = forces.push(
            positions[own, None]
            - chance.choice(repellers, (len(own), NEGATIVE_SAMPLES))
        ).mean(axis=1)
        step = INITIAL_LEARNING_RATE * (1 - epoch / EPOCHS)
        positions[own] += step * (pulls / degrees + REPULSION_STRENGTH * pushes)
    return pa.table(
        {
            "id": own_ids,
            "x": positions[own].real.astype(float),
            "y": positions[own].imag.astype(float),
        }
    )
