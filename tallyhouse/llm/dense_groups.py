"""Cross-component link search and exact link counts for vector groups too dense to fit in neighbour lists."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, posexplode, xxhash64

from tallyhouse.functions.columns import named_exprs
from tallyhouse.llm.grouping import TILE_KEYS, apply_to_groups, replicate_to_tiles
from tallyhouse.llm.nn_descent import NNDescentConfig
from tallyhouse.llm.signatures import group_by_dimension, normalize_embeddings
from tallyhouse.operators.joins import (
    MaterializedTable,
    lookup_join,
    materialize_with_stats,
    materialize_and_reset_estimate,
    union_all,
)
from tallyhouse.runtime import materialize

TILE_SIDE = 1024
# Approximate size of the shell data broadcast in each pass over the vectors.
SHELL_BYTES_PER_PASS = 16 * 1024 * 1024
# Tolerance added to every angular bound, chosen to exceed the rounding error of arccos.
ANGLE_SLACK = 1e-5

_SHELL = ("target", "shell")


def find_cross_component_links(
    members: MaterializedTable,
    all_nodes: DataFrame,
    vectors: DataFrame,
    descent: NNDescentConfig,
) -> DataFrame | None:
    """Return all component pairs ``a``, ``b`` with a link from ``members`` to ``all_nodes``, or None if there are none.

    Both inputs have ``node`` and ``component`` columns. Members are bucketed into shells by their angle to the
    component mean. By the triangle inequality, a vector can link to a shell only if its own angle to that mean is
    within the threshold angle of the shell's range. Each such candidate is compared with the whole shell in tiles.
    """
    member_vectors = lookup_join(vectors, members, ["node"], "inner")
    means = materialize_with_stats(_component_means(member_vectors))
    angle = arrow_udf(_angles_to_means, "double")("embedding", "mean")
    members_with_angles = lookup_join(member_vectors, means, ["component"]).withColumn(
        "angle", angle
    )
    shell_cols = named_exprs(
        target="component", shell=f"floor(angle / {descent.angle / 2 + ANGLE_SLACK}D)"
    )
    shell_members = materialize(
        members_with_angles.drop("mean").select("*", *shell_cols)
    )
    shell_stats = shell_members.groupBy(*_SHELL).agg(
        *named_exprs(nearest="min(angle)", furthest="max(angle)", n_right="count(*)")
    )
    shells = materialize_and_reset_estimate(
        shell_stats.join(means.for_join().toDF("target", "mean"), "target")
    )

    shell_matches = (
        _within_reach(vectors, shells, descent.angle)
        .join(all_nodes, "node")
        .where("component != target")
    )
    candidates = materialize_and_reset_estimate(
        shell_matches.select("node", "component", *_SHELL)
    )
    if not candidates.n_rows:
        return None
    candidate_counts = candidates.frame.groupBy(*_SHELL).agg(
        *named_exprs(n_left="count(*)")
    )
    sizes = materialize_with_stats(
        candidate_counts.join(shells.frame.select(*_SHELL, "n_right"), list(_SHELL))
    )
    sides = lookup_join(vectors, candidates, ["node"], "inner"), shell_members.drop(
        "angle"
    )
    left, right = replicate_to_tiles(
        *(lookup_join(side, sizes, _SHELL, "inner") for side in sides), TILE_SIDE
    )
    tiles = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False))
    )
    find_tile_links = partial(_link_tile, descent.threshold)
    component_pairs = materialize_and_reset_estimate(
        apply_to_groups(
            tiles, [*_SHELL, *TILE_KEYS], find_tile_links, "a bigint, b bigint"
        ).distinct()
    )
    return component_pairs.frame if component_pairs.n_rows else None


def count_links(members: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return the ``exact`` link count of each ``node`` within its ``component``, weighting neighbours by ``copies``.

    Core nodes lie within half the threshold angle of the component mean. By the triangle inequality they are all
    linked to each other, so a sum is enough. Non-core nodes are compared with the whole component in tiles.
    """
    means = _component_means(members)

    def dot_sql(left_col: str, right_col: str) -> str:
        return f"aggregate(zip_with({left_col}, {right_col}, (x, y) -> double(x) * y), 0D, (total, x) -> total + x)"

    cosine_sql = f"try_divide({dot_sql('embedding', 'mean')}, sqrt({dot_sql('embedding', 'embedding')} * {dot_sql('mean', 'mean')}))"
    in_core_sql = f"coalesce({cosine_sql} BETWEEN {math.cos(descent.angle / 2) + 1e-9}D AND 2, false)"
    flagged_members = materialize(
        lookup_join(members, means, ["component"])
        .withColumn("in_core", expr(in_core_sql))
        .drop("mean")
    )
    sizes = flagged_members.groupBy("component").agg(
        *named_exprs(
            n_left="count_if(NOT in_core)",
            n_right="count(*)",
            core="sum(if(in_core, copies, 0))",
        )
    )
    members_with_sizes = lookup_join(flagged_members, sizes, ["component"])
    non_core_members, all_members = replicate_to_tiles(
        members_with_sizes.where("NOT in_core"),
        members_with_sizes.where("n_left > 0"),
        TILE_SIDE,
    )
    tiles = non_core_members.withColumn("is_left", lit(True)).union(
        all_members.withColumn("is_left", lit(False))
    )
    count_tile_links = partial(_count_tile, descent.threshold)
    tile_counts = apply_to_groups(
        tiles, ["component", *TILE_KEYS], count_tile_links, "node bigint, links bigint"
    )
    core_counts = members_with_sizes.where("in_core").select(
        "node", *named_exprs(links="core - copies")
    )
    return (
        tile_counts.union(core_counts)
        .groupBy("node")
        .agg(*named_exprs(exact="sum(links)"))
    )


def _component_means(members: DataFrame) -> DataFrame:
    """Compute the ``mean`` vector of each ``component``.

    The angular bounds hold around any axis, so a zero or non-finite mean falls back to the all-ones vector.
    """
    coordinate_means = (
        members.select("component", posexplode("embedding"))
        .groupBy("component", "pos")
        .avg("col")
    )
    means = (
        coordinate_means.toDF("component", "pos", "x")
        .groupBy("component")
        .agg(*named_exprs(mean="sort_array(collect_list(struct(pos, x))).x"))
    )
    is_valid_sql = (
        "exists(mean, x -> x != 0) AND forall(mean, x -> abs(x) < double('inf'))"
    )
    return means.withColumn(
        "mean", expr(f"if({is_valid_sql}, mean, array_repeat(1D, size(mean)))")
    )


def _angles_to_means(embeddings: pa.Array, means: pa.Array) -> pa.Array:
    cosines = np.zeros(len(embeddings))
    for rows, matrix in group_by_dimension(embeddings):
        cosines[rows] = np.einsum(
            "ij,ij->i", matrix, normalize_embeddings(means.take(rows))
        )
    return pa.array(np.arccos(cosines.clip(-1, 1)))


def _within_reach(
    vectors: DataFrame, shells: MaterializedTable, angle: float
) -> DataFrame:
    """Pair each ``node`` with every shell it may link to. Shells are broadcast in size-limited shards, one per pass."""
    n_passes = shells.n_bytes // SHELL_BYTES_PER_PASS + 1
    search_radius = angle + ANGLE_SLACK
    matches = []
    cosine_bounds = named_exprs(
        lowest=f"if(furthest + {search_radius}D < pi(), cos(furthest + {search_radius}D), -2)",
        highest=f"if(nearest > {search_radius}D, cos(nearest - {search_radius}D), 2)",
    )
    for pass_idx in range(n_passes):
        shard = shells.frame.where(pmod(xxhash64(*_SHELL), lit(n_passes)) == pass_idx)
        table = shard.select(*_SHELL, "mean", *cosine_bounds).toArrow()
        shells_by_dim = {
            means.shape[1]: (
                means,
                *(
                    table[name].to_numpy()[rows]
                    for name in (*_SHELL, "lowest", "highest")
                ),
            )
            for rows, means in group_by_dimension(table["mean"])
        }
        match_shells = partial(
            _match_shells, vectors.sparkSession.sparkContext.broadcast(shells_by_dim)
        )
        matches.append(
            materialize(
                vectors.mapInArrow(
                    match_shells, "node bigint, target bigint, shell bigint"
                )
            )
        )
    return union_all(matches)


def _match_shells(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, matrix in group_by_dimension(batch["embedding"]):
            if matrix.shape[1] not in shared.value:
                continue
            means, targets, shells, min_cosines, max_cosines = shared.value[
                matrix.shape[1]
            ]
            nodes = batch["node"].to_numpy()[rows]
            block_size = TILE_SIDE**2 // len(means) + 1
            for start in range(0, len(nodes), block_size):
                cosines = matrix[start : start + block_size] @ means.T
                row_indices, shell_indices = np.nonzero(
                    (cosines >= min_cosines) & (cosines <= max_cosines)
                )
                yield pa.record_batch(
                    {
                        "node": nodes[start + row_indices],
                        "target": targets[shell_indices],
                        "shell": shells[shell_indices],
                    }
                )


def _link_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return the source and target component of each left row that links to at least one right row."""
    components, targets, is_left = (
        tile[name].to_numpy() for name in ("component", "target", "is_left")
    )
    vectors = normalize_embeddings(tile["embedding"])
    has_link = (vectors[is_left] @ vectors[~is_left].T >= threshold).any(axis=1)
    return pa.table(
        {"a": components[is_left][has_link], "b": targets[is_left][has_link]}
    )


def _count_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Count links from each left (non-core) row to all right rows, and from each right core row to the left rows."""
    nodes, copies, is_left, in_core = (
        tile[name].to_numpy() for name in ("node", "copies", "is_left", "in_core")
    )
    vectors = normalize_embeddings(tile["embedding"])
    adjacency = (vectors[is_left] @ vectors[~is_left].T >= threshold) & (
        nodes[is_left, None] != nodes[~is_left]
    )
    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[is_left] = adjacency @ copies[~is_left]
    link_counts[~is_left] = copies[is_left] @ adjacency * in_core[~is_left]
    return pa.table({"node": nodes, "links": link_counts})
