"""In-memory spatial indexes that partition a bounded number of points into boxes by recursive median splits."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.learning.vectors import squared_norms

# Allows for floating-point error in the rotation, so that rounding never prunes a matching box.
_TOLERANCE = 1e-12
# Small enough for a batch to stay in the CPU cache while it is compared with every box.
_POINTS_PER_BATCH = 4096


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Return the rotation onto the sample's principal axes, which gives tight axis-aligned bounding boxes."""
    centred = sample - sample.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1]


def squared_search_bounds(rotated: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Return each point's squared search radius, padded for rounding error. More distant boxes can be pruned."""
    return (radii + _TOLERANCE * (radii + np.abs(rotated).sum(axis=1))) ** 2


@dataclass(frozen=True)
class KDTree:
    """A k-d tree whose leaves cover the whole space, with more leaves where the sample is dense.

    Node ``n`` splits axis ``axes[n]`` at ``cuts[n]`` and spans ``lows[n]`` to ``highs[n]`` on that axis. Its children
    are nodes ``2n`` and ``2n + 1``.
    """

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray, depth: int) -> KDTree:
        """Split ``sample`` evenly into ``2 ** depth`` leaves. If it is empty, the first leaf covers the whole space."""
        axes = np.zeros(2**depth, int)
        splits = np.full(2**depth, 1e150)
        lows, highs = -splits, splits.copy()
        unbounded = np.full(sample.shape[1], np.inf)
        stack = [(1, sample, -unbounded, unbounded)] if len(sample) else []
        while stack:
            node, node_points, low, high = stack.pop()
            if node >= len(splits):
                continue
            axis = axes[node] = node_points.var(axis=0).argmax()
            node_points = node_points[node_points[:, axis].argsort()]
            median_idx = len(node_points) // 2
            splits[node], lows[node], highs[node] = (
                node_points[median_idx, axis],
                low[axis],
                high[axis],
            )
            axis_mask = np.arange(len(low)) == axis
            stack.append(
                (
                    2 * node,
                    node_points[: max(median_idx, 1)],
                    low,
                    np.where(axis_mask, splits[node], high),
                )
            )
            stack.append(
                (
                    2 * node + 1,
                    node_points[median_idx:],
                    np.where(axis_mask, splits[node], low),
                    high,
                )
            )
        return cls(axes, splits, lows, highs)

    @property
    def depth(self) -> int:
        return len(self.cuts).bit_length() - 1

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        rows = np.arange(len(points))
        node = np.ones(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + (points[rows, self.axes[node]] >= self.cuts[node])
        return node - len(self.cuts)

    def within(
        self, points: np.ndarray, radii: np.ndarray, limit: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, leaf) index pairs for leaves within each point's radius, up to its ``limit`` nearest."""
        sq_bounds = squared_search_bounds(points, radii)
        rows = np.arange(len(points))
        node = np.ones(len(points), int)
        # Always descend into the near child, and also into the far child if its squared distance is within the bound.
        sq_dist = np.zeros(len(points))
        for _ in range(self.depth):
            coordinate = points[rows, self.axes[node]]
            box_offset = coordinate - np.clip(
                coordinate, self.lows[node], self.highs[node]
            )
            split_offset = coordinate - self.cuts[node]
            near_child = 2 * node + (split_offset >= 0)
            far_sq_dist = np.maximum(sq_dist - box_offset**2 + split_offset**2, sq_dist)
            crosses_split = far_sq_dist <= sq_bounds[rows]
            rows = np.r_[rows, rows[crosses_split]]
            node = np.r_[near_child, near_child[crosses_split] ^ 1]
            sq_dist = np.r_[sq_dist, far_sq_dist[crosses_split]]
        order = np.lexsort((sq_dist, rows))
        rows, node = rows[order], node[order]
        within_limit = np.arange(len(rows)) - np.searchsorted(rows, rows) < (
            limit or len(self.cuts)
        )
        return rows[within_limit], node[within_limit] - len(self.cuts)


@dataclass(frozen=True)
class LeafBoxes:
    """Small groups of points (leaves), each stored as row indices with a minimum bounding box."""

    rotation: np.ndarray
    members: list[np.ndarray]
    lows: np.ndarray
    highs: np.ndarray
    means: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, leaf_size: int) -> LeafBoxes:
        """Split the points at the median until every leaf has at most ``leaf_size`` points."""
        rotation = principal_axes(points)
        columns, members = np.ascontiguousarray((points @ rotation).T), [
            np.arange(len(points))
        ]
        while len(members[0]) > leaf_size:
            groups = ((rows, columns.take(rows, axis=1)) for rows in members)
            sorted_members = (
                rows[group[group.var(axis=1).argmax()].argsort()]
                for rows, group in groups
            )
            members = [
                half for rows in sorted_members for half in np.array_split(rows, 2)
            ]
        leaves = [columns.take(rows, axis=1) for rows in members]
        leaf_stats = (
            np.array([agg_fn(leaf, axis=1) for leaf in leaves])
            for agg_fn in (np.min, np.max, np.mean)
        )
        return cls(rotation, members, *leaf_stats)

    def squared_gaps(self, rotated: np.ndarray) -> np.ndarray:
        """Return the squared distance from each leaf's bounding box to each rotated point."""
        sq_dists = np.empty((len(self.members), len(rotated)))
        for start in range(0, len(rotated), _POINTS_PER_BATCH):
            batch_slice = slice(start, start + _POINTS_PER_BATCH)
            columns = np.ascontiguousarray(rotated[batch_slice].T)
            offsets = np.empty_like(columns)
            for leaf_sq_dists, low, high in zip(
                sq_dists, self.lows[:, :, None], self.highs[:, :, None]
            ):
                np.subtract(columns, columns.clip(low, high, out=offsets), out=offsets)
                np.einsum("ij,ij->j", offsets, offsets, out=leaf_sq_dists[batch_slice])
        return sq_dists

    def ranks(self, rotated: np.ndarray) -> np.ndarray:
        """Return each leaf's zero-based rank by centroid distance to each rotated point."""
        order = (squared_norms(self.means) - 2 * rotated @ self.means.T).argsort(axis=1)
        ranks = np.empty(order.shape, np.min_scalar_type(len(self.members)))
        np.put_along_axis(
            ranks, order, np.arange(len(self.members), dtype=ranks.dtype), axis=1
        )
        return np.ascontiguousarray(ranks.T)
