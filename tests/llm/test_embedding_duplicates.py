"""Tests that embedding similarity edges and duplicate groups match a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import dense_groups, embedding_duplicates, nn_descent, signatures
from tallyhouse.llm.embedding_duplicates import find_embedding_duplicates
from tallyhouse.llm.nn_descent import NNDescentConfig, run_nn_descent
from tallyhouse.operators.joins import materialize_with_stats
from tallyhouse.runtime import create_literal_df
from tests.llm.support import find_component_min_ids, with_clashing_columns
from tests.support.comparing import assert_rows


def make_embeddings_df(spark, rows):
    return create_literal_df(spark, "vec_id bigint, embedding array<float>", list(rows))


def make_clustered_vectors(sizes_and_spreads):
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal(size=32) + spread * rng.normal(size=(n, 32))
        for n, spread in sizes_and_spreads
    ]
    return rng.permutation(np.vstack(clusters)).astype(np.float32).astype(np.float64)


def brute_force_duplicates(matrix):
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.95
    min_ids = find_component_min_ids(np.argwhere(adjacency).tolist())
    return [
        (i, n - 1, min_ids.get(i, i), i not in min_ids)
        for i, n in enumerate(adjacency.sum(axis=1).tolist())
    ]


def run_duplicate_search(spark, matrix, *args):
    return find_embedding_duplicates(
        make_embeddings_df(spark, enumerate(matrix.tolist())), *args
    ).drop("audited_recall")


def test_handles_pairs_exact_duplicates_and_neighbor_list_growth(spark):
    matrix = make_clustered_vectors(
        [(3000, 50), *[(2, 0.1)] * 100, (150, 0.1), (40, 0), (5, 0.22)]
    )
    assert_rows(run_duplicate_search(spark, matrix), brute_force_duplicates(matrix))


def test_groups_exceeding_max_neighbors_have_exact_edge_counts(spark, monkeypatch):
    monkeypatch.setattr(dense_groups, "TILE_SIDE", 64)
    monkeypatch.setattr(signatures, "BUCKET_ROWS", 64)
    matrix = make_clustered_vectors([(300, 50), (600, 0.05), (200, 0.16)])
    matrix = np.vstack([matrix, matrix[:50]])
    assert_rows(
        run_duplicate_search(
            spark, matrix, NNDescentConfig(n_neighbors=4, max_neighbors=16)
        ),
        brute_force_duplicates(matrix),
    )


def test_dense_groups_merge_if_and_only_if_connected(spark):
    rng = np.random.default_rng(1)
    plane = np.linalg.qr(rng.normal(size=(32, 2))).Q.T
    # The threshold is 0.3176 radians: the first three groups form a chain; the last group and the pair stay separate.
    angles = np.repeat([0, 0.3, 0.6, 0.94, -0.33], [300, 300, 300, 300, 2])
    centers = np.column_stack([np.cos(angles), np.sin(angles)]) @ plane
    matrix = (
        (centers + 0.001 * rng.normal(size=centers.shape))
        .astype(np.float32)
        .astype(np.float64)
    )
    expected = brute_force_duplicates(matrix)
    assert {component for _, _, component, _ in expected} == {0, 900, 1200}
    assert_rows(
        run_duplicate_search(
            spark, matrix, NNDescentConfig(n_neighbors=4, max_neighbors=16)
        ),
        expected,
    )


def make_vectors_near_angle(angle, n_rows, spread, seed=0):
    center = np.r_[np.cos(angle), np.sin(angle), np.zeros(30)]
    return center + np.random.default_rng(seed).normal(0, spread, (n_rows, 32))


def assert_single_duplicate_group(spark, tmp_dir, clusters):
    matrix = np.vstack(clusters).astype(np.float32).astype(np.float64)
    path = str(tmp_dir / "embeddings.parquet")
    pq.write_table(
        pa.table({"vec_id": range(len(matrix)), "embedding": list(matrix)}), path
    )
    actual = (
        find_embedding_duplicates(spark.read.parquet(path)).toArrow().sort_by("vec_id")
    )
    assert np.flatnonzero(actual["kept"].to_numpy()).tolist() == [0]
    assert set(actual["component_id"].to_pylist()) == {0}
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    np.testing.assert_array_equal(
        actual["n_links"].to_numpy(),
        [(normalized @ v >= 0.95).sum() - 1 for v in normalized],
    )


def test_sparsely_connected_vectors_merge_into_dense_group(spark, tmp_path):
    group = make_vectors_near_angle(0, 6000, 0.015)
    center = make_vectors_near_angle(0, 1, 0)
    orthogonal = group[:20] * (1 - center)
    norms = np.linalg.norm(orthogonal, axis=1, keepdims=True)
    # Chain two vectors radially outward from each of 20 members, each step just within the similarity threshold.
    angles = [np.arctan2(norms, group[:20, :1]) + offset for offset in (0.317, 0.634)]
    outliers = [
        np.cos(angle) * center + np.sin(angle) * orthogonal / norms for angle in angles
    ]
    assert_single_duplicate_group(spark, tmp_path, [group, *outliers])


def test_single_edge_merges_two_dense_groups(spark, tmp_path):
    bridge = [
        make_vectors_near_angle(0.062, 1, 0),
        make_vectors_near_angle(0.378, 1, 0),
    ]
    assert_single_duplicate_group(
        spark,
        tmp_path,
        [
            make_vectors_near_angle(0, 5000, 0.015, seed=1),
            make_vectors_near_angle(0.44, 5000, 0.015, seed=2),
            *bridge,
        ],
    )


def test_nn_descent_skips_isolated_vectors_and_processes_large_group_once(
    spark, monkeypatch, tmp_path
):
    row_counts = []
    apply_to_groups = nn_descent.apply_to_groups

    def spy_apply_to_groups(rows, *args):
        row_counts.append(rows.count())
        return apply_to_groups(rows, *args)

    monkeypatch.setattr(nn_descent, "apply_to_groups", spy_apply_to_groups)
    matrix = make_clustered_vectors([(20_000, 50), (10_000, 0.03)])
    path = str(tmp_path / "embeddings.parquet")
    pq.write_table(
        pa.table({"vec_id": range(len(matrix)), "embedding": list(matrix)}), path
    )
    groups = (
        find_embedding_duplicates(spark.read.parquet(path))
        .groupBy("component_id", "n_links")
        .count()
    )
    assert_rows(groups.groupBy("n_links").count(), [(0, 20_000), (9_999, 1)])
    assert sum(row_counts) < 3 * 10_000


def test_nn_descent_recovers_complete_graph_from_chain(spark):
    matrix = make_clustered_vectors([(40, 0.05)])
    embeddings = materialize_with_stats(
        make_embeddings_df(spark, enumerate(matrix.tolist())).toDF("node", "embedding")
    )
    neighbors_expr = "array((id + 1) % 40, (id + 7) % 40)"
    chain = spark.range(40).selectExpr(
        "id AS node", f"{neighbors_expr} AS neighbors", "false AS dense"
    )
    graph = run_nn_descent(chain, embeddings, NNDescentConfig(n_neighbors=2), seed=0)
    assert_rows(graph.select("node", "n_linked"), [(node, 39) for node in range(40)])


def test_audit_triggers_reseeding_and_raises_on_low_recall(spark, monkeypatch):
    monkeypatch.setattr(signatures, "WINDOW_ROWS", 32)
    monkeypatch.setattr(signatures, "MISS_RATE", 0.9)
    matrix = make_clustered_vectors([(2, 0.2)] * 300)
    actual = sorted(
        run_duplicate_search(spark, matrix, NNDescentConfig(), 0.9).collect()
    )
    reference = brute_force_duplicates(matrix)
    assert all(row.n_links <= expected[1] for row, expected in zip(actual, reference))
    assert sum(row.n_links for row in actual) >= 0.9 * sum(
        expected[1] for expected in reference
    )
    monkeypatch.setattr(embedding_duplicates, "MAX_SEEDINGS", 1)
    with pytest.raises(RuntimeError, match="audited links"):
        run_duplicate_search(spark, matrix, NNDescentConfig(), 0.9)


@pytest.mark.parametrize(
    "others", [(3000, 50), (3000, 0.03)], ids=["lone vectors", "dense group"]
)
def test_audit_detects_rare_missed_pairs(spark, monkeypatch, others):
    monkeypatch.setattr(signatures, "WINDOW_ROWS", 32)
    monkeypatch.setattr(signatures, "MISS_RATE", 0.9)
    monkeypatch.setattr(signatures, "BUCKET_ROWS", 64)
    monkeypatch.setattr(embedding_duplicates, "MAX_SEEDINGS", 1)
    with pytest.raises(RuntimeError, match="audited links"):
        run_duplicate_search(
            spark,
            make_clustered_vectors([others, *[(2, 0.2)] * 20]),
            NNDescentConfig(n_neighbors=4, max_neighbors=16),
            0.98,
            16,
        )


def test_audited_recall_is_null_without_edges(spark):
    actual = find_embedding_duplicates(
        make_embeddings_df(spark, enumerate(np.eye(8).tolist()))
    )
    assert_rows(actual.select("audited_recall").distinct(), [(None,)])


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3e38, 0.0]),
        (22, [1e-44, 0.0]),
        (23, [1.0, 0.0, 0.0]),
    ]
    df = with_clashing_columns(
        make_embeddings_df(
            spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])]
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 23, None)
    ]
    duplicates = [(vec_id, 2, 20, vec_id == 20) for vec_id in (20, 20, 21, 22)]
    assert_rows(
        find_embedding_duplicates(df).drop("audited_recall"), singletons + duplicates
    )


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"n_neighbors": 0}, {"max_neighbors": 8}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError, match="must lie between"):
        NNDescentConfig(**settings)


def test_empty_input_returns_no_groups(spark):
    assert find_embedding_duplicates(make_embeddings_df(spark, [])).collect() == []
