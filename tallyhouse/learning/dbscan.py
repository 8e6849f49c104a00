"""Exact DBSCAN without materializing all neighbour pairs, whose number grows quadratically with density.

Each cell (spatial partition) is processed locally first. Only unresolved points are replicated to nearby
cells, as queries that return a neighbour count or the ids of adjacent clusters. Cells are large, so that
few lie within the radius, and each task splits them into leaves to limit distance computations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.functions.columns import named_exprs
from tallyhouse.learning.boxes import LeafBoxes, squared_search_bounds
from tallyhouse.learning.cells import Cells, map_cells, visit_cells
from tallyhouse.learning.components import connected_components, union_roots
from tallyhouse.learning.points import Points
from tallyhouse.learning.vectors import pairs_within, to_matrix
from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime import create_literal_df, materialize

NOISE = -1
POINTS_PER_LEAF = 1024
# Above either threshold, an initial probe pass merges clusters using a sample of one in PROBE_STRIDE core points.
PROBE_MIN_CELLS = 16
PROBE_MIN_POINTS = 65_536
PROBE_STRIDE = 256


def dbscan(points: Points, radius: float, min_points: int) -> DataFrame:
    """Cluster the points and return each one's ``point_role`` and ``cluster_id``.

    A core point has at least ``min_points`` points within ``radius``, including itself. Connected core points
    form a cluster, identified by their smallest id. A border point takes the smallest cluster id among its
    core neighbours, and all other points are noise. Large groups of identical points must be deduplicated first.
    """
    if not points.count:
        return create_literal_df(
            points.spark, "id bigint, point_role string, cluster_id bigint", []
        )
    cells = Cells.around(points)
    flagged = materialize(_mark_core_points(points, cells, radius, min_points))
    cores = _assign_partial_clusters(
        flagged.where("is_core").select("id", "features", "cell"),
        cells,
        radius,
        points.count,
    )
    non_cores = flagged.where("NOT is_core")

    # A single final round of queries both completes the clusters and finds the border points.
    non_core_queries = non_cores.select(
        "features",
        *named_exprs(cell="explode(neighbor_cells)", source="id", is_core="false"),
    )
    queries = _route_to_larger_clusters(cores, cells, radius).unionByName(
        non_core_queries
    )
    cluster_edges = materialize(_find_cluster_edges(cores, queries, cells, radius))
    merges = materialize(_resolve_cluster_merges(cluster_edges))

    borders = (
        _relabel_clusters(cluster_edges.where("NOT is_core"), merges)
        .groupBy(*named_exprs(id="source"))
        .agg(*named_exprs(cluster_id="min(cluster_id)"))
    )
    non_core_labels = non_cores.join(borders, "id", "left").select(
        "id",
        *named_exprs(
            point_role="nvl2(cluster_id, 'border', 'noise')",
            cluster_id=f"coalesce(cluster_id, {NOISE})",
        ),
    )
    return (
        _relabel_clusters(cores, merges)
        .select("id", *named_exprs(point_role="'core'"), "cluster_id")
        .unionByName(non_core_labels)
    )


def _mark_core_points(
    points: Points, cells: Cells, radius: float, min_points: int
) -> DataFrame:
    """Add ``cell``, ``is_core`` and, for non-core points, the few ``neighbor_cells`` that contain their neighbours."""
    partitioned = cells.with_home(points.rows.select("id", "features"))
    count_local = partial(_count_local_neighbors, radius, min_points)
    partitioned = materialize(
        map_cells(
            partitioned,
            cells.count,
            count_local,
            _schema_with_long_field(partitioned, "at_home"),
        )
    )

    queries = _replicate_to_nearby_cells(
        partitioned.where(col("at_home") < min_points), cells, radius
    )
    schema = "id bigint, cell int, found bigint"
    remote_counts = (
        visit_cells(
            partitioned,
            queries,
            cells.count,
            partial(_count_remote_neighbors, radius),
            schema,
            _CellIndex,
        )
        .groupBy("id")
        .agg(*named_exprs(elsewhere="sum(found)", other_cells="collect_list(cell)"))
    )
    core_status_cols = named_exprs(
        is_core=f"at_home + coalesce(elsewhere, 0) >= {min_points:d}",
        neighbor_cells="if(is_core, NULL, array_append(coalesce(other_cells, array()), cell))",
    )
    return partitioned.join(remote_counts, "id", "left").select(
        "id", "features", "cell", *core_status_cols
    )


def _assign_partial_clusters(
    cores: DataFrame, cells: Cells, radius: float, n_points: int
) -> DataFrame:
    """Add a provisional ``cluster_id`` from the connected core points within each cell.

    For large inputs, a small sample of probe points then merges most of these partial clusters. This is
    only an optimization: the subsequent pass over all core points finds any merges that the probes miss.
    """
    clustered = materialize(
        map_cells(
            cores,
            cells.count,
            partial(_assign_local_clusters, radius),
            _schema_with_long_field(cores, "cluster_id"),
        )
    )
    if cells.count <= PROBE_MIN_CELLS and n_points <= PROBE_MIN_POINTS:
        return clustered
    probes = _replicate_to_nearby_cells(
        clustered.where(f"pmod(xxhash64(id), {PROBE_STRIDE}) = 0"), cells, radius
    )
    return materialize(
        _relabel_clusters(
            clustered,
            _resolve_cluster_merges(
                _find_cluster_edges(clustered, _as_core_queries(probes), cells, radius)
            ),
        )
    )


def _route_to_larger_clusters(
    cores: DataFrame, cells: Cells, radius: float
) -> DataFrame:
    """Build the cross-cell queries that could still merge two clusters.

    Of two adjacent clusters, only the smaller needs to find the other. A core point therefore skips
    cells that contain no larger cluster, and the largest cluster is never replicated.
    """
    cluster_sizes = cores.groupBy("cluster_id").agg(
        *named_exprs(standing="struct(count(*) AS size, cluster_id)")
    )
    ranked_cores = lookup_join(cores, cluster_sizes, ["cluster_id"])
    largest_per_cell = ranked_cores.groupBy("cell").agg(
        *named_exprs(leader="max(standing)")
    )
    candidates = ranked_cores.where(
        col("standing") < cluster_sizes.agg(F.max("standing")).scalar()
    )
    queries = lookup_join(
        _replicate_to_nearby_cells(candidates, cells, radius),
        largest_per_cell,
        ["cell"],
        "inner",
    )
    return _as_core_queries(queries.where("standing < leader"))


def _replicate_to_nearby_cells(
    points: DataFrame, cells: Cells, radius: float
) -> DataFrame:
    """Replicate each point to every ``cell`` within the radius, excluding its own."""
    return cells.with_visits(points.withColumn("radius", lit(float(radius)))).drop(
        "radius"
    )


def _as_core_queries(cores: DataFrame) -> DataFrame:
    return cores.select(
        "features", "cell", *named_exprs(source="cluster_id", is_core="true")
    )


def _find_cluster_edges(
    cores: DataFrame, queries: DataFrame, cells: Cells, radius: float
) -> DataFrame:
    """Find every ``cluster_id`` adjacent to each ``source`` (a core query's cluster id or a non-core query's point id)."""
    schema = "source bigint, is_core boolean, cluster_id bigint"
    return visit_cells(
        cores.drop("id"),
        queries,
        cells.count,
        partial(_find_edges_in_cell, radius),
        schema,
        _CellIndex,
    )


def _resolve_cluster_merges(contacts: DataFrame) -> DataFrame:
    """Map each provisional ``cluster_id`` to the ``component`` it merges into, omitting ids that do not change."""
    core_edges = contacts.where("is_core").select(
        *named_exprs(a="source", b="cluster_id")
    )
    return connected_components(core_edges).withColumnRenamed("node", "cluster_id")


def _relabel_clusters(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = lookup_join(df, merges, ["cluster_id"])
    return joined.withColumn("cluster_id", coalesce("component", "cluster_id")).drop(
        "component"
    )


def _schema_with_long_field(df: DataFrame, name: str) -> StructType:
    return StructType([*df.schema, StructField(name, LongType())])


class _CellIndex:
    """A spatial index over the ``rows`` of one cell. ``members`` holds the row indices of each leaf."""

    def __init__(self, rows: pa.RecordBatch | pa.Table):
        self.rows = rows
        self.points = to_matrix(rows["features"])
        self._leaves = LeafBoxes.of(self.points, POINTS_PER_LEAF) if len(rows) else None
        self.members = self._leaves.members if self._leaves else []

    def counts(self, queries: np.ndarray, radius: float) -> np.ndarray:
        """Count the indexed points within the radius of each query."""
        counts = np.zeros(len(queries), np.int64)
        for query_rows, members in self._within_reach(queries, radius):
            counts[query_rows] += _count_neighbors(
                queries[query_rows], self.points[members], radius
            )
        return counts

    def pairs_across(
        self,
        queries: np.ndarray,
        query_groups: np.ndarray,
        point_groups: np.ndarray,
        radius: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, point) index pairs within the radius: all cross-group pairs and some same-group pairs.

        The group arrays are re-read for every leaf, so the caller may merge groups in place while iterating.
        """
        for query_rows, members in self._within_reach(queries, radius):
            # Skip pairs within the dominant group: in dense regions nearly all pairs share a cluster and are redundant.
            group_ids, group_sizes = np.unique(
                query_groups[query_rows], return_counts=True
            )
            dominant_group = group_ids[group_sizes.argmax()]
            in_dominant = query_groups[query_rows] == dominant_group
            in_other_group = point_groups[members] != dominant_group
            for query_subset, point_subset in (
                (query_rows[in_dominant], members[in_other_group]),
                (query_rows[~in_dominant], members),
            ):
                for query_idx, point_idx in pairs_within(
                    queries[query_subset], self.points[point_subset], radius
                ):
                    yield query_subset[query_idx], point_subset[point_idx]

    def _within_reach(
        self, queries: np.ndarray, radius: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the matching query indices and member indices for each leaf whose box is within the radius of a query."""
        if self._leaves:
            rotated = queries @ self._leaves.rotation
            in_range = self._leaves.squared_gaps(rotated) <= squared_search_bounds(
                rotated, radius
            )
            yield from (
                (np.flatnonzero(mask), members)
                for mask, members in zip(in_range, self.members)
                if mask.any()
            )


def _count_neighbors(
    queries: np.ndarray, points: np.ndarray, radius: float
) -> np.ndarray:
    counts = np.zeros(len(queries), np.int64)
    for query_idx, _ in pairs_within(queries, points, radius):
        counts += np.bincount(query_idx, minlength=len(counts))
    return counts


def _count_local_neighbors(radius: float, enough: int, cell: pa.Table) -> pa.Table:
    """Add each point's in-cell neighbour count as ``at_home``, stopping early if its own leaf has ``enough`` neighbours."""
    index = _CellIndex(cell)
    counts = np.zeros(len(cell), np.int64)
    for members in index.members:
        counts[members] = _count_neighbors(
            index.points[members], index.points[members], radius
        )
    counts[counts < enough] = index.counts(index.points[counts < enough], radius)
    return cell.append_column("at_home", pa.array(counts))


def _count_remote_neighbors(
    radius: float, residents: _CellIndex, visitors: pa.RecordBatch
) -> pa.RecordBatch:
    counts = residents.counts(to_matrix(visitors["features"]), radius)
    return (
        visitors.select(["id", "cell"])
        .append_column("found", pa.array(counts))
        .filter(counts > 0)
    )


def _assign_local_clusters(radius: float, cell: pa.Table) -> pa.Table:
    cell = cell.sort_by("id")
    index = _CellIndex(cell)
    roots = np.arange(len(cell))
    for members in index.members:
        for src, dst in pairs_within(
            index.points[members], index.points[members], radius
        ):
            roots = union_roots(roots, members[src], members[dst])
    for src, dst in index.pairs_across(index.points, roots, roots, radius):
        roots[:] = union_roots(roots, src, dst)
    return cell.append_column("cluster_id", cell["id"].take(roots))


def _find_edges_in_cell(
    radius: float, cores: _CellIndex, visitors: pa.RecordBatch
) -> pa.RecordBatch:
    sources = visitors["source"].to_numpy()
    cluster_ids = cores.rows["cluster_id"].to_numpy()
    _, first_rows, source_codes = np.unique(
        sources, return_index=True, return_inverse=True
    )
    unique_clusters, cluster_codes = np.unique(cluster_ids, return_inverse=True)
    pairs = cores.pairs_across(
        to_matrix(visitors["features"]), sources, cluster_ids, radius
    )
    edge_keys = [
        np.unique(cluster_codes[core_idx] * len(sources) + source_codes[query_idx])
        for query_idx, core_idx in pairs
    ]
    cluster_idx, source_idx = np.divmod(
        np.unique(np.concatenate([np.empty(0, int), *edge_keys])), len(sources)
    )
    edges = visitors.select(["source", "is_core"]).take(first_rows[source_idx])
    return edges.append_column("cluster_id", pa.array(unique_clusters[cluster_idx]))
