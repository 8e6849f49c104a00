"""Exact or approximate k-nearest-neighbour join by Euclidean distance, over spatial partitions (cells).

The search has three stages, with one shuffle each (based on Lu et al. 2012):

1. Probe each query's local cell. The k-th distance found there is an upper bound on the true one.
2. Search the remote cells within that radius, returning at most k candidates from each.
3. Search the local cell and merge in the remote candidates. Most neighbours are local, and are never shuffled.

Cells are large, so the radius is tight and overlaps few of them. Within a task, each cell is split into leaves. A
query scans the nearest leaves first, shrinks its radius, and prunes leaves whose bounding boxes lie outside it.
Pruning uses distance bounds; exact distances are computed only for the few remaining candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from tallyhouse.functions.columns import named_exprs
from tallyhouse.learning.boxes import LeafBoxes, squared_search_bounds
from tallyhouse.learning.cells import Cells, visit_cells
from tallyhouse.learning.points import Points
from tallyhouse.learning.vectors import (
    Candidates,
    RadiusIndex,
    exact_distances,
    kth_distance_bound,
    to_lists,
    to_matrix,
)
from tallyhouse.runtime import core_count, materialize

POINTS_PER_SEARCH_CELL = 131_072
POINTS_PER_LEAF = 1024
# A query's search radius is tightened after scanning this many of its nearest leaves.
SEARCH_ROUND_LIMITS = (1, 4, 16)

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchBudget:
    """Limits on the cells searched per query and the leaves per cell, to bound the cost. None means unlimited."""

    cells: int | None = None
    leaves: int | None = None


EXACT = SearchBudget()
APPROXIMATE = SearchBudget(cells=6, leaves=16)


@dataclass(frozen=True)
class _SearchConfig:
    """Search settings passed to each task. ``details`` names the payload columns returned with each candidate."""

    k: int
    effort: SearchBudget
    details: Sequence[str]
    skips_own_side: bool


def nearest_neighbors(
    points: Points,
    k: int,
    queries: Points | None = None,
    carry: Sequence[str] = (),
    apart: str | None = None,
    effort: SearchBudget = EXACT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Find the ``k`` nearest ``points`` for each query ``id``, ordered by distance and then by id.

    Results are the array columns ``distances``, ``neighbor_ids`` and one ``neighbor_<column>s`` per ``carry``
    column. Points that match the query on the integer column ``apart`` are excluded. Without ``queries``, this is a
    self-join that excludes self-matches. Identical vectors cannot be split across partitions, so deduplicate large
    groups of them first. The query columns listed in ``keep`` are passed through to the output.
    """
    if queries is None:
        queries, apart = points, apart or "id"
    payload_cols = {f"neighbor_{column}s": column for column in ("id", *carry)}
    search = _SearchConfig(
        k, effort, list(payload_cols), skips_own_side=apart is not None
    )
    # Partitioning does not affect exact results, so halve the cell size if there are too few cells to use all cores.
    too_few_cells = (
        effort == EXACT
        and points.count < 2 * core_count(points.spark) * POINTS_PER_SEARCH_CELL
    )
    cells = Cells.around(
        points, POINTS_PER_SEARCH_CELL // 2 if too_few_cells else POINTS_PER_SEARCH_CELL
    )

    base_cols = ["id", "features", *named_exprs(side=f"bigint({apart or 0})")]
    passthrough_cols = keep if queries is points else ()
    points_df = materialize(
        cells.with_home(
            points.rows.select(
                *base_cols, *passthrough_cols, *named_exprs(**payload_cols)
            )
        )
    )
    queries_df = (
        points_df.drop(*payload_cols)
        if queries is points
        else cells.with_home(queries.rows.select(*base_cols, *keep))
    )
    query_fields = {
        name: f"{name} {data_type}" for name, data_type in queries_df.dtypes
    }
    element_types = {
        "distances": "double",
        **dict(points_df.select(*payload_cols).dtypes),
    }
    array_fields = [
        f"{name} array<{data_type}>" for name, data_type in element_types.items()
    ]
    build_index = partial(_CellIndex, POINTS_PER_LEAF)

    def run_stage(
        visitors: DataFrame,
        search_fn: partial,
        columns: list[str],
        group_col: str | None = None,
    ) -> DataFrame:
        return visit_cells(
            points_df,
            visitors,
            cells.count,
            search_fn,
            ", ".join(columns),
            build_index,
            together=group_col,
        )

    radii_df = materialize(
        run_stage(
            queries_df,
            partial(_estimate_search_radii, search, [*query_fields]),
            [*query_fields.values(), "radius double"],
        )
    )
    remote_queries_df = cells.with_visits(
        radii_df.drop(*keep).withColumn("origin", col("cell")), effort.cells
    )
    remote_results_df = run_stage(
        remote_queries_df,
        partial(_search_remote_cell, search),
        ["id bigint", "origin int", *array_fields],
    )
    candidates_df = remote_results_df.toDF(
        "id", "cell", *(f"brought_{name}" for name in element_types)
    )
    combined_df = radii_df.unionByName(candidates_df, allowMissingColumns=True)
    output_cols = ["id", *keep]
    return run_stage(
        combined_df,
        partial(_search_local_cell, search, output_cols),
        [*map(query_fields.get, output_cols), *array_fields],
        group_col="id",
    )


def neighbor_table(points: Points, k: int, effort: SearchBudget = EXACT) -> DataFrame:
    """Return one row per point and ``neighbor_rank``, with the ``neighbor_id`` and its exact ``distance``."""
    return (
        nearest_neighbors(points, k, effort=effort)
        .select("id", "distances", posexplode("neighbor_ids"))
        .select(
            "id",
            *named_exprs(
                neighbor_rank="pos + 1", neighbor_id="col", distance="distances[pos]"
            ),
        )
    )


class _CellIndex:
    """A spatial index that splits one cell's points into leaves."""

    def __init__(self, leaf_size: int, batch: pa.RecordBatch):
        self.residents = batch.sort_by("id")
        self.points, self.sides = (
            to_matrix(self.residents["features"]),
            self.residents["side"].to_numpy(),
        )
        self.leaves = LeafBoxes.of(self.points, leaf_size) if len(batch) else None
        self.sieves = (
            [RadiusIndex(self.points[members]) for members in self.leaves.members]
            if self.leaves
            else []
        )

    def nearest(
        self,
        search: _SearchConfig,
        visitors: pa.RecordBatch,
        round_limits: Sequence[float],
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the query index, distance and payload of the nearest candidates within each query's ``radius``."""
        radii = visitors["radius"].to_numpy()
        (query_idx, point_idx), _ = self.shortlist(
            search, visitors, radii, round_limits
        )
        distances = exact_distances(
            to_matrix(visitors["features"]), self.points, (query_idx, point_idx)
        )
        in_radius = distances <= radii[query_idx]
        payload = {
            name: self.residents[name].to_numpy()[point_idx[in_radius]]
            for name in search.details
        }
        return query_idx[in_radius], {"distances": distances[in_radius], **payload}

    def shortlist(
        self,
        search: _SearchConfig,
        visitors: pa.RecordBatch,
        radii: np.ndarray,
        round_limits: Sequence[float],
    ) -> tuple[Pairs, np.ndarray]:
        """Scan leaves in rounds, and return the remaining (query, point) candidate pairs and the tightened radii."""
        candidates = np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0)
        if not self.leaves:
            return candidates[:2], radii
        queries = to_matrix(visitors["features"])
        rotated = queries @ self.leaves.rotation
        sq_box_distances = self.leaves.squared_gaps(rotated)
        ranks = self.leaves.ranks(rotated)
        query_groups = visitors["side"].to_numpy() if search.skips_own_side else None
        n_leaves = min(
            search.effort.leaves or math.inf, len(self.sieves), round_limits[-1]
        )
        for start, end in pairwise(
            [0, *(limit for limit in round_limits if limit < n_leaves), n_leaves]
        ):
            leaf_mask = (
                (start <= ranks)
                & (ranks < end)
                & (sq_box_distances <= squared_search_bounds(rotated, radii))
            )
            new_candidates = self._candidates(
                queries, query_groups, radii, leaf_mask, search.k
            )
            query_idx, point_idx, sq_distances, error = map(
                np.concatenate, zip(candidates, *new_candidates)
            )
            radii = np.fmin(
                radii,
                np.sqrt(
                    _kth_upper_bounds(
                        query_idx, sq_distances + error, search.k, len(queries)
                    )
                ),
            )
            in_radius = np.flatnonzero(
                sq_distances - error <= np.square(radii)[query_idx]
            )
            candidates = (
                query_idx[in_radius],
                point_idx[in_radius],
                sq_distances[in_radius],
                error[in_radius],
            )
        return candidates[:2], radii

    def _candidates(
        self,
        queries: np.ndarray,
        query_groups: np.ndarray | None,
        radii: np.ndarray,
        leaf_mask: np.ndarray,
        k: int,
    ) -> Iterator[Candidates]:
        """Yield candidates for each query's ``k`` nearest neighbours from the leaves selected by ``leaf_mask``."""
        for members, radius_index, active_idx in zip(
            self.leaves.members, self.sieves, map(np.flatnonzero, leaf_mask)
        ):
            if not len(active_idx):
                continue
            active_queries = queries.take(active_idx, axis=0)
            active_radii = radii[active_idx]
            if (unbounded := np.isinf(active_radii)).any():
                groups = (
                    None
                    if query_groups is None
                    else (query_groups[active_idx[unbounded]], self.sides[members])
                )
                active_radii[unbounded] = kth_distance_bound(
                    active_queries[unbounded], radius_index.points, k, groups
                )
            for query_pos, member_pos, sq_distances, error in radius_index.candidates(
                active_queries, np.square(active_radii)
            ):
                query_idx = active_idx[query_pos]
                point_idx = members[member_pos]
                eligible = (
                    slice(None)
                    if query_groups is None
                    else np.flatnonzero(
                        query_groups[query_idx] != self.sides[point_idx]
                    )
                )
                yield query_idx[eligible], point_idx[eligible], sq_distances[
                    eligible
                ], error[eligible]


def _sort_keys(
    query_idx: np.ndarray, values: np.ndarray, query_bits: int
) -> np.ndarray:
    """Pack (query index, non-negative value) into integer sort keys, dropping the value's lowest ``query_bits`` bits."""
    return (query_idx << (63 - query_bits)) | (values.view(np.int64) >> query_bits)


def _kth_upper_bounds(
    query_idx: np.ndarray, values: np.ndarray, k: int, n_queries: int
) -> np.ndarray:
    """Return each query's k-th smallest value, rounded up in its low bits, or infinity if it has fewer than ``k``."""
    query_bits = n_queries.bit_length()
    counts = np.bincount(query_idx, minlength=n_queries)
    bounds = np.full(n_queries, np.inf)
    keys = np.sort(_sort_keys(query_idx, values, query_bits))[
        (np.cumsum(counts) - counts + k - 1)[counts >= k]
    ]
    bounds[counts >= k] = ((keys % (1 << (63 - query_bits)) + 1) << query_bits).view(
        np.float64
    )
    return bounds


def _estimate_search_radii(
    search: _SearchConfig,
    columns: list[str],
    host: _CellIndex,
    visitors: pa.RecordBatch,
) -> pa.RecordBatch:
    _, radii = host.shortlist(
        search, visitors, np.full(len(visitors), np.inf), SEARCH_ROUND_LIMITS
    )
    return visitors.select(columns).append_column("radius", pa.array(radii))


def _search_remote_cell(
    search: _SearchConfig, host: _CellIndex, visitors: pa.RecordBatch
) -> pa.RecordBatch:
    query_idx, candidates = host.nearest(
        search, visitors, [*SEARCH_ROUND_LIMITS, math.inf]
    )
    return _drop_unmatched_queries(
        _keep_nearest(
            visitors.select(["id", "origin"]), query_idx, candidates, search.k
        )
    )


def _search_local_cell(
    search: _SearchConfig, columns: list[str], host: _CellIndex, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Merge local and remote neighbours into one row per query. ``rows`` holds both queries and remote results."""
    queries = rows.filter(rows["radius"].is_valid())
    ids, first_rows, inverse_idx = np.unique(
        queries["id"], return_index=True, return_inverse=True
    )
    row_idx, local_candidates = host.nearest(search, queries, [math.inf])
    remote_counts = rows["brought_distances"].value_lengths().fill_null(0).to_numpy()
    query_idx = np.r_[
        inverse_idx[row_idx], np.repeat(np.searchsorted(ids, rows["id"]), remote_counts)
    ]
    candidates = {
        name: np.r_[values, rows[f"brought_{name}"].flatten().to_numpy()]
        for name, values in local_candidates.items()
    }
    return _drop_unmatched_queries(
        _keep_nearest(
            queries.select(columns).take(first_rows), query_idx, candidates, search.k
        )
    )


def _drop_unmatched_queries(queries: pa.RecordBatch) -> pa.RecordBatch:
    return queries.filter(pc.list_value_length(queries["distances"]).to_numpy() > 0)


def _keep_nearest(
    queries: pa.RecordBatch,
    query_idx: np.ndarray,
    candidates: Mapping[str, np.ndarray],
    k: int,
) -> pa.RecordBatch:
    """Append each query's ``k`` nearest candidates as list columns. ``query_idx`` maps candidates to query rows."""
    keys = _sort_keys(query_idx, candidates["distances"], len(queries).bit_length())
    order = keys.argsort()
    same_as_next = np.diff(keys[order]) == 0
    tie_positions = np.flatnonzero(
        np.r_[same_as_next, False] | np.r_[False, same_as_next]
    )
    tied = order[tie_positions]
    order[tie_positions] = tied[
        np.lexsort(
            (
                candidates["neighbor_ids"][tied],
                candidates["distances"][tied],
                keys[tied],
            )
        )
    ]

    counts = np.bincount(query_idx, minlength=len(queries))
    ranks = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    top_k_idx = order[ranks < k]
    for name, column in candidates.items():
        queries = queries.append_column(
            name, to_lists(column[top_k_idx], np.minimum(counts, k))
        )
    return queries
