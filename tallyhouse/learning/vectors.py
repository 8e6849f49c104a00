"""Arrow/NumPy conversions and tiled pairwise distances for feature vectors within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Number of pairwise distances computed at a time, sized to fit in the CPU cache.
PAIRS_PER_TILE = 1 << 16

_RELATIVE_ERROR = 1e-11
# Relative error bound in single precision, per term of the dot product.
_FLOAT32_ERROR = 2.0**-21

# Query indices, point indices, squared distances, and the error bound of each squared distance.
Candidates = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array, preserving order."""
    return (
        (lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists)
        .flatten()
        .to_numpy()
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = flatten_lists(vectors)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into a column of consecutive lists with the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a list column."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", points, points)


def group_sums(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of ``values`` by group id."""
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in values.T]
    )


def distance_tiles(
    first: np.ndarray, second: np.ndarray, offset: np.ndarray | float = 0.0
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield squared distances, minus ``offset``, from each batch of rows in ``first`` to all of ``second``.

    Uses matrix multiplication, which is fast but inexact: see :func:`tile_error_bound`. The output buffer is
    reused, so each tile overwrites the previous one.
    """
    origin = _robust_centre(second)
    first = first - origin
    left = np.column_stack([first, squared_norms(first) - offset, np.ones(len(first))])
    return _product_tiles(left, _right_factor(second - origin))


def tile_error_bound(
    first: np.ndarray, second: np.ndarray, sq_dists: np.ndarray | float = 0.0
) -> np.ndarray:
    """Bound the error of :func:`distance_tiles` for each row of ``first``, at values near ``sq_dists``."""
    return _RELATIVE_ERROR * (squared_norms(first - _robust_centre(second)) + sq_dists)


def exact_distances(
    first: np.ndarray, second: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute distances for pairs of row indices, summing in feature order so results match across tasks."""
    sq_dists = np.zeros(len(pairs[0]))
    batch_size = PAIRS_PER_TILE // (2 * first.shape[1] + 1) + 1
    for start in range(0, len(sq_dists), batch_size):
        batch = slice(start, start + batch_size)
        diffs = first.take(pairs[0][batch], axis=0) - second.take(
            pairs[1][batch], axis=0
        )
        for squares in np.square(diffs, out=diffs).T:
            sq_dists[batch] += squares
    return np.sqrt(sq_dists)


class RadiusIndex:
    """An index over a small set of points, precomputed for repeated radius queries."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self._origin = _robust_centre(points)
        right = _right_factor(points - self._origin)
        self._extent = right[-1].max()
        # Pad to a multiple of the SIMD width. Padding columns always give a product of 1, so they never match.
        self._right = np.zeros((len(right), len(points) + -len(points) % 16))
        self._right[-1] = 1
        self._right[:, : len(points)] = right

    def candidates(
        self, queries: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[Candidates]:
        """Yield bounded batches of all pairs within each query's radius. May include pairs just outside it."""
        offsets = queries - self._origin
        squared_radii = np.minimum(squared_radii, 1e300)
        norms = squared_norms(offsets)
        scales = norms + squared_radii
        float32_errors = _FLOAT32_ERROR * (queries.shape[1] + 4) * scales
        # float32 is twice as fast, so use it where it can resolve both the radius and the indexed points.
        in_range = (float32_errors > 1e-30) & (self._extent < 1e30)
        use_float32 = (
            in_range
            & (100 * float32_errors < squared_radii)
            & (scales < 1e4 * self._extent)
        )
        errors = np.where(use_float32, float32_errors, _RELATIVE_ERROR * scales)
        limits = squared_radii + errors
        left = np.column_stack([offsets, norms - limits, np.ones(len(queries))])
        for query_rows, dtype in (
            (np.flatnonzero(use_float32), np.float32),
            (np.flatnonzero(~use_float32), np.float64),
        ):
            if not len(query_rows):
                continue
            for row, point_idx, excess in _find_nonpositive_products(
                left.take(query_rows, axis=0), self._right, dtype
            ):
                query_idx = query_rows[row]
                sq_dists = excess + limits[query_idx]
                error = errors[query_idx]
                if len(imprecise := np.flatnonzero(16 * error > sq_dists)):
                    sq_dists[imprecise] = (
                        exact_distances(
                            queries,
                            self.points,
                            (query_idx[imprecise], point_idx[imprecise]),
                        )
                        ** 2
                    )
                    error[imprecise] = _RELATIVE_ERROR * sq_dists[imprecise]
                yield query_idx, point_idx, sq_dists, error


def pairs_within(
    queries: np.ndarray, points: np.ndarray, radii: np.ndarray | float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run an exact radius search, yielding the matching query and point indices in bounded batches."""
    if not len(points):
        return
    radii = np.broadcast_to(radii, len(queries))
    squared_radii = np.minimum(radii, 1e150) ** 2
    for query_idx, point_idx, sq_dists, error in RadiusIndex(points).candidates(
        queries, squared_radii
    ):
        borderline = np.flatnonzero(sq_dists + error >= squared_radii[query_idx])
        if len(borderline):
            pairs = query_idx[borderline], point_idx[borderline]
            false_positives = borderline[
                exact_distances(queries, points, pairs) > radii[pairs[0]]
            ]
            query_idx = np.delete(query_idx, false_positives)
            point_idx = np.delete(point_idx, false_positives)
        yield query_idx, point_idx


def kth_distance_bound(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    group_ids: tuple[np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """Return a tight upper bound on each query's ``k``-th nearest distance, or infinity with fewer than ``k`` points.

    ``group_ids`` assigns a group to each query and each point. Pairs in the same group are excluded.
    """
    if len(points) < k:
        return np.full(len(queries), np.inf)
    kth_sq_dists = np.empty(len(queries))
    for rows, sq_dists in distance_tiles(queries, points):
        if group_ids is not None:
            np.putmask(sq_dists, group_ids[0][rows, None] == group_ids[1], np.inf)
        sq_dists.partition(k - 1, axis=1)
        kth_sq_dists[rows] = np.maximum(sq_dists[:, k - 1], 0)
    return np.sqrt(kth_sq_dists + 4 * tile_error_bound(queries, points, kth_sq_dists))


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    return np.concatenate(
        [sq_dists.argmin(axis=1) for _, sq_dists in distance_tiles(points, centres)]
    )


def _right_factor(points: np.ndarray) -> np.ndarray:
    """Build the matrix ``R`` such that ``[x, |x|^2, 1] @ R`` gives the squared distances from ``x`` to ``points``."""
    return np.ascontiguousarray(
        np.vstack([-2 * points.T, np.ones(len(points)), squared_norms(points)])
    )


def _product_tiles(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    rows_per_tile = max(PAIRS_PER_TILE // right.shape[1], 8)
    tile = np.empty((min(rows_per_tile, len(left)), right.shape[1]), left.dtype)
    for start in range(0, len(left), rows_per_tile):
        rows = slice(start, start + rows_per_tile)
        yield rows, np.matmul(left[rows], right, out=tile[: len(left) - start])


def _find_nonpositive_products(
    left: np.ndarray, right: np.ndarray, dtype: type
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the rows, columns and values where ``left @ right <= 0``, in batches of about one tile."""
    starts = []
    chunks = []
    count = 0
    width = right.shape[1]
    for rows, tile in _product_tiles(
        left.astype(dtype, copy=False), right.astype(dtype, copy=False)
    ):
        # Matches are rare, so scan the mask eight entries at a time. The width must be a multiple of eight.
        [hit_chunks] = ((tile.ravel() <= 0).view(np.uint64) != 0).nonzero()
        starts.append(8 * hit_chunks + rows.start * width)
        chunks.append(tile.reshape(-1, 8).take(hit_chunks, axis=0))
        count += len(hit_chunks)
        if count >= PAIRS_PER_TILE // 4 or rows.stop >= len(left):
            values = np.concatenate(chunks).ravel()
            [hits] = (values <= 0).nonzero()
            flat_idx = np.concatenate(starts)[hits >> 3] + (hits & 7)
            row = flat_idx // width
            yield row, flat_idx - row * width, values[hits]
            starts, chunks, count = [], [], 0


def _robust_centre(points: np.ndarray) -> np.ndarray:
    """Estimate the per-feature median, an outlier-robust origin that limits precision loss in the products."""
    sample = points[:: len(points) // 32 + 1]
    return np.sort(sample, axis=0)[len(sample) // 2]
