"""Compare neighbor searches over many small cells with brute force, on data with ties, duplicates and outliers."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.learning import neighbors, vectors
from tallyhouse.learning.components import connected_components
from tallyhouse.learning.dbscan import dbscan
from tallyhouse.learning.knn import knn_classify
from tallyhouse.learning.neighbor_graph import build_fuzzy_graph
from tallyhouse.learning.neighbors import neighbor_table
from tallyhouse.learning.points import Points
from tallyhouse.runtime import create_literal_df
from tests.support.comparing import assert_rows
from tests.support.specimens import Specimens, majority_vote

RNG = np.random.default_rng(5)
POINT_SETS = {
    "lattice": RNG.permutation(list(product(range(9), repeat=3)))[:500],
    "clumps and outliers": np.vstack(
        [
            RNG.normal(size=(250, 5)),
            RNG.normal(4, 1e-7, (200, 5)),
            RNG.normal(0, 1e7, (6, 5)),
        ]
    ),
    "line": np.outer(RNG.permutation(400)[:380], [0.6, 0.8]),
    "three points": np.eye(3),
}
parametrize_point_sets = pytest.mark.parametrize("shape", POINT_SETS)


@pytest.fixture(scope="module")
def with_copies():
    """Return a dataset in which a third of the rows are duplicates of one point, with mixed labels."""
    rng = np.random.default_rng(6)
    features = rng.permutation(
        np.vstack([rng.integers(0, 6, (400, 3)), np.full((200, 3), 2)])
    )
    return Specimens.of(features, rng.choice([-7, 0, 40], 600))


@parametrize_point_sets
def test_exact_neighbors_break_ties_by_id(spark, shape):
    points = Specimens.of(POINT_SETS[shape])
    nearest = points.ids[points.nearest(points.features, 8)[:, 1:]].tolist()
    expected = [
        (src, rank + 1, dst)
        for src, dst_ids in zip(points.ids.tolist(), nearest)
        for rank, dst in enumerate(dst_ids)
    ]
    assert_rows(
        neighbor_table(Points.of(points.frame(spark)), 7).drop("distance"), expected
    )


@pytest.mark.parametrize("train_size", [2, 450])
def test_knn_handles_duplicate_points_and_fewer_than_k_rows(
    spark, with_copies, train_size
):
    train = with_copies[:train_size]
    test = with_copies[450:]
    nearest = zip(test.ids.tolist(), train.nearest(test.features, 4))
    expected = [
        (query_id, majority_vote(train.labels[idx]), train.ids[idx].tolist())
        for query_id, idx in nearest
    ]
    assert_rows(
        knn_classify(train.frame(spark), test.frame(spark), 4).select(
            "id", "predicted", "neighbor_ids"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("shape", "radius", "min_points"),
    list(zip(POINT_SETS, [1.0, 1.1, 1.5, 1.0], [6, 5, 3, 2])),
)
def test_dbscan(spark, shape, radius, min_points):
    points = Specimens.of(POINT_SETS[shape])
    assert_rows(
        dbscan(Points.of(points.frame(spark)), radius, min_points),
        points.dbscan(radius, min_points),
    )


def test_constant_feature_is_standardized_to_zero(spark):
    points = Points.of(Specimens.of([[0.1, -3], [0.1, -1]]).frame(spark))
    assert_rows(
        points.standardized().rows.select("features"), [([0.0, -1.0],), ([0.0, 1.0],)]
    )


def test_connected_components_converge_on_chain_and_star_graphs(spark):
    nodes = np.random.default_rng(8).permutation(200).tolist()
    chain, star = nodes[:100], nodes[100:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    actual = connected_components(create_literal_df(spark, "a bigint, b bigint", edges))
    assert_rows(
        actual,
        [
            (node, min(group))
            for group in (chain, star)
            for node in group
            if node != min(group)
        ],
    )


def test_fuzzy_graph_falls_back_to_binary_weights_when_no_scale_fits(spark):
    points = Specimens.of([[0], [1], [3]])
    first, second, third = points.ids.tolist()
    assert_rows(
        build_fuzzy_graph(Points.of(points.frame(spark))),
        [(first, second, 1.0), (second, third, 1.0), (first, third, 0.0)],
    )


@pytest.mark.parametrize("scale", [1e-25, 1.0, 1e25])
def test_search_computes_about_k_exact_distances_per_query(monkeypatch, scale):
    def spy_exact_distances(left, right, pairs):
        pair_counts.append(len(pairs[0]))
        return exact_distances(left, right, pairs)

    pair_counts = []
    exact_distances = vectors.exact_distances
    for module in (neighbors, vectors):
        monkeypatch.setattr(module, "exact_distances", spy_exact_distances)
    points = Specimens.of(np.random.default_rng(7).normal(1000, 1, (3000, 12)) * scale)
    columns = dict.fromkeys(["id", "side", "neighbor_ids", "origin"], points.ids)
    batch = pa.record_batch(
        {
            **columns,
            "features": vectors.from_matrix(points.features),
            "radius": [np.inf] * 3000,
        }
    )
    config = neighbors._SearchConfig(
        20, neighbors.EXACT, ["neighbor_ids"], skips_own_side=True
    )
    actual = neighbors._search_remote_cell(
        config, neighbors._CellIndex(64, batch), batch[:300]
    )
    assert (
        actual["neighbor_ids"].to_pylist()
        == points.ids[points.nearest(points.features[:300], 21)[:, 1:]].tolist()
    )
    assert sum(pair_counts) <= 1.05 * 20 * 300


def test_radius_search_is_exact_beyond_float32_precision():
    rng = np.random.default_rng(14)
    directions = rng.normal(size=(2000, 12))
    is_inside = rng.random(2000) < 0.5
    scales = np.where(is_inside, 1 - 1e-12, 1 + 1e-12) / np.linalg.norm(
        directions, axis=1
    )
    pairs = vectors.pairs_within(
        np.full((1, 12), 3.0), 3 + directions * scales[:, None], 1.0
    )
    assert (
        sorted(np.concatenate([indices for _, indices in pairs]))
        == np.flatnonzero(is_inside).tolist()
    )


def get_shuffled_columns(plan):
    """Return the names of all columns shuffled by a physical plan, ignoring shuffles inside cached tables."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffled_columns(plan.initialPlan())
    columns = (
        set(plan.schema().fieldNames()) if plan.nodeName() == "Exchange" else set()
    )
    return columns.union(
        *(
            get_shuffled_columns(plan.children().apply(i))
            for i in range(plan.children().size())
        )
    )
