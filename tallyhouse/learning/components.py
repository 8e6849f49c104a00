"""Connected components of an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.columns import named_exprs
from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime import materialize, materialize_with_count

# Each task contracts its edges in chunks of this size to bound memory usage.
EDGES_PER_CHUNK = 1_000_000


def union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest in which every node points directly to the smallest node of its tree."""
    while True:
        src, dst = roots[src], roots[dst]
        is_disjoint = src != dst
        if not is_disjoint.any():
            return roots
        src, dst = src[is_disjoint], dst[is_disjoint]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with its ``component``, the smallest node connected to it.

    The smallest node itself is omitted from the result. Small-star and large-star steps (Kiveris et al. 2014)
    alternate until every component is a star. The number of iterations is logarithmic in the longest path length.
    """
    oriented_edges = edges.where("a != b").select(
        *named_exprs(high="bigint(greatest(a, b))", low="bigint(least(a, b))")
    )
    while True:
        oriented_edges, n_edges = materialize_with_count(oriented_edges)
        n_partitions = n_edges // EDGES_PER_CHUNK + 1
        oriented_edges = materialize(
            _small_star(oriented_edges.coalesce(n_partitions), n_partitions)
        ).coalesce(n_partitions)
        if _is_star_forest(oriented_edges):
            return oriented_edges.toDF("node", "component")
        oriented_edges = _large_star(oriented_edges)


def _small_star(edges: DataFrame, n_partitions: int) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest node reachable within their task.

    Contracting before the shuffle as well reduces a high-degree node to one edge per chunk.
    """
    return _contract_edges(_contract_edges(edges).repartition(n_partitions, "high"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each chunk of edges into stars. Sorting keeps the chunks deterministic across task retries."""
    return edges.sortWithinPartitions("high", "low").mapInArrow(
        _contract_batches, "high bigint, low bigint"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbors = (
        edges.groupBy("high")
        .agg(*named_exprs(smallest="min(low)"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbors, ["low"]).select(
        "high", *named_exprs(low="coalesce(smallest, low)")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or has exactly one edge, to a centre."""
    endpoints = edges.selectExpr(
        "inline(array((high AS node, 1 AS outer), (low AS node, 0 AS outer)))"
    )
    degrees = endpoints.groupBy("node").agg(
        *named_exprs(edges="count(*)", outer="max(outer)")
    )
    return not degrees.where("outer = 1 AND edges > 1").count()


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(
            np.column_stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        )
        if sum(map(len, chunk)) >= EDGES_PER_CHUNK:
            yield _build_star_edges(np.vstack(chunk))
            chunk = []
    if chunk:
        yield _build_star_edges(np.vstack(chunk))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges, return_inverse=True)
    centres = nodes[union_roots(np.arange(len(nodes)), *node_indices.reshape(-1, 2).T)]
    return pa.record_batch({"high": nodes, "low": centres}).filter(nodes != centres)
