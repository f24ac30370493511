"""Partition feature space into k-d tree cells with similar point counts, so that only nearby points are compared.

Median splits adapt to skewed data, where a uniform grid would put most points in one cell. Applying the same
splitting again inside a task keeps the work within a large cell near-linear.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

POINTS_PER_BLOCK = 128
QUERIES_PER_CHUNK = 4_096
# Sized so that a batch of dot products fits in the CPU cache.
MAX_PRODUCTS_PER_BATCH = 1 << 16
# If ties leave more candidates than this, computing distances for the whole block is faster.
MAX_CANDIDATES = 32


@dataclass(frozen=True)
class Cells:
    """A k-d tree whose leaves are the cells. By default, a single cell 0 covers the entire space.

    Node ``i`` routes points with ``x[axes[i]] <= cuts[i]`` to node ``lower[i]`` and the rest to ``lower[i] + 1``.
    A leaf has ``lower[i] == i`` and an infinite split threshold.
    """

    axes: np.ndarray = field(default_factory=lambda: np.zeros(1, int))
    cuts: np.ndarray = field(default_factory=lambda: np.full(1, np.inf))
    lower: np.ndarray = field(default_factory=lambda: np.zeros(1, int))

    def split(self, points: np.ndarray, n_parts: Mapping[int, float]) -> "Cells":
        """Split each cell into at least its ``n_parts`` by repeated median splits on the highest-variance axis.

        Splitting stops early when all points in a cell are identical.
        """
        axes = self.axes.tolist()
        cuts = self.cuts.tolist()
        lower = self.lower.tolist()
        rows_by_cell = _group_by_cell(np.arange(len(points)), self.home(points))
        pending = [
            (cell, points[rows], n_parts.get(cell, 1))
            for cell, rows in rows_by_cell.items()
        ]
        while pending:
            node, node_points, target_parts = pending.pop()
            values = node_points[:, (axis := node_points.var(axis=0).argmax())]
            if target_parts > 1 and values.min() < values.max():
                axes[node], lower[node] = axis, len(lower)
                cuts[node] = min(np.median(values), values[values < values.max()].max())
                for mask in (values <= cuts[node], values > cuts[node]):
                    pending.append((len(lower), node_points[mask], target_parts / 2))
                    lower.append(len(lower))
                axes += [0, 0]
                cuts += [math.inf, math.inf]
        return Cells(np.array(axes), np.array(cuts), np.array(lower))

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the nodes that are leaves."""
        return self.lower[nodes] == nodes

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        nodes = np.zeros(len(points), int)
        while not self.is_leaf(nodes).all():
            nodes = self.lower[nodes] + (
                points[np.arange(len(points)), self.axes[nodes]] > self.cuts[nodes]
            )
        return nodes

    def nearby(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and the cells within each point's radius, excluding its own cell."""
        point_rows = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        axis_sq_dists = np.zeros(points.shape)
        while not (is_leaf := self.is_leaf(nodes)).all():
            offset = points[point_rows, self.axes[nodes]] - self.cuts[nodes]
            far_sq_dists = axis_sq_dists.copy()
            far_sq_dists[np.arange(len(point_rows)), self.axes[nodes]] = offset**2
            in_radius = (
                far_sq_dists.sum(axis=1) <= squared_radii[point_rows]
            ) & ~is_leaf
            nodes = np.r_[
                self.lower[nodes] + (offset > 0),
                (self.lower[nodes] + (offset <= 0))[in_radius],
            ]
            point_rows = np.r_[point_rows, point_rows[in_radius]]
            axis_sq_dists = np.vstack([axis_sq_dists, far_sq_dists[in_radius]])
        return point_rows[len(points) :], nodes[len(points) :]


def _group_by_cell(indices: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    cell_ids, offsets = np.unique(cells[order], return_index=True)
    return dict(zip(cell_ids, np.split(indices[order], offsets[1:])))


@dataclass(frozen=True)
class Meeting:
    """A batch of queries paired with one block of candidate points, along with their row indices.

    When narrowed by ``shortlist``, it holds a separate row of candidates for each query.
    """

    query_rows: np.ndarray
    point_rows: np.ndarray
    queries: np.ndarray
    points: np.ndarray

    def squared_distances(self) -> np.ndarray:
        """Return the squared distance matrix, using differences rather than dot products so that ties are exact."""
        sq_dists = np.zeros((len(self.queries), self.points.shape[-2]))
        for query_coords, point_coords in zip(
            self.queries.T.copy(), np.moveaxis(self.points, -1, 0).copy()
        ):
            sq_dists += (query_coords[:, None] - point_coords) ** 2
        return sq_dists

    def _factors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return two matrices whose product approximates the squared distances, and a rounding tolerance per query."""
        queries = self.queries - self.points[0]
        points = self.points - self.points[0]
        query_sq_norms, point_sq_norms = (
            np.einsum("ij,ij->i", vectors, vectors) for vectors in (queries, points)
        )
        left = np.vstack(
            [queries.T, query_sq_norms, np.ones(len(query_sq_norms))], dtype=np.float32
        ).T
        right = np.vstack(
            [-2 * points.T, np.ones(len(point_sq_norms)), point_sq_norms],
            dtype=np.float32,
        )
        # This bound is well above every partial sum, so the tolerance is non-finite whenever a sum could overflow.
        upper_bound = (8 * (query_sq_norms + point_sq_norms.max())).astype(np.float32)
        return left, right, len(right) * np.spacing(upper_bound).astype(float)

    def within(self, squared_radii: np.ndarray) -> "Meeting":
        """Drop queries with no point within their radius, using dot-product distances with a rounding tolerance."""
        left, right, tolerance = self._factors()
        batch_size = math.ceil(MAX_PRODUCTS_PER_BATCH / len(self.points))
        min_sq_dists = np.concatenate(
            [
                (left[start : start + batch_size] @ right).min(axis=1)
                for start in range(0, len(left), batch_size)
            ]
        )
        in_radius = ~(min_sq_dists > squared_radii + tolerance)
        return Meeting(
            self.query_rows[in_radius],
            self.point_rows,
            self.queries[in_radius],
            self.points,
        )

    def shortlist(
        self, k: int, tie_tolerance: float, is_excluded: np.ndarray
    ) -> "Meeting":
        """Narrow each query's candidates to a superset of its ``k`` nearest non-excluded points, preserving order.

        Points within ``tie_tolerance`` of the k-th squared distance are also included.
        """
        left, right, tolerance = self._factors()
        if len(self.points) <= k or not np.isfinite(tolerance).all():
            return self
        sq_dists = left @ right
        query_indices = np.arange(len(left))
        # Rank excluded points after eligible ones but before those already selected, so none is selected twice.
        sentinel = np.finfo(sq_dists.dtype).max
        np.putmask(sq_dists, is_excluded, sentinel)
        selected, cutoffs = [], np.inf
        while len(selected) < min(k + MAX_CANDIDATES, len(self.points)):
            point_indices = sq_dists.argmin(axis=1)
            min_sq_dists = sq_dists[query_indices, point_indices]
            if len(selected) >= k and np.all(
                (min_sq_dists > cutoffs) | (min_sq_dists == sentinel)
            ):
                point_indices = np.sort(np.column_stack(selected))
                return Meeting(
                    self.query_rows,
                    self.point_rows[point_indices],
                    self.queries,
                    self.points.take(point_indices, 0),
                )
            selected.append(point_indices)
            sq_dists[query_indices, point_indices] = np.inf
            if len(selected) == k:
                cutoffs = min_sq_dists + (tie_tolerance + 2 * tolerance)
        return self

    def squared_span(self) -> float:
        """Return an upper bound on the squared distance between any query and point."""
        return float(
            np.sum(np.ptp(np.vstack([self.queries, self.points]), axis=0) ** 2)
        )


class _Block(NamedTuple):
    """A block of points with their row indices and bounding box."""

    rows: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray


class BlockIndex:
    """A spatial index of one task's points, in blocks of about ``scale * POINTS_PER_BLOCK``, queried in chunks."""

    def __init__(self, points: np.ndarray, scale: int = 1):
        self.cells = Cells().split(
            points, {0: len(points) / (scale * POINTS_PER_BLOCK)}
        )
        self.blocks = {}
        for cell, rows in _group_by_cell(
            np.arange(len(points)), self.cells.home(points)
        ).items():
            block_points = points[rows]
            self.blocks[cell] = _Block(
                rows, block_points, block_points.min(axis=0), block_points.max(axis=0)
            )

    def at_home(self, queries: np.ndarray) -> Iterator[Meeting]:
        """Pair each query with the block of the cell that contains it."""
        for chunk in self._chunks(queries):
            for query_rows, block in self._visits(
                chunk, self.cells.home(queries[chunk])
            ):
                yield Meeting(query_rows, block.rows, queries[query_rows], block.points)

    def around(
        self, queries: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[Meeting]:
        """Pair each query with the blocks whose bounding box intersects its search radius, excluding its own block."""
        for chunk in self._chunks(queries):
            chunk_indices, cells = self.cells.nearby(
                queries[chunk], squared_radii[chunk]
            )
            for query_rows, block in self._visits(chunk[chunk_indices], cells):
                block_queries = queries.take(query_rows, 0)
                box_offsets = block_queries - block_queries.clip(block.low, block.high)
                in_radius = (box_offsets**2).sum(axis=1) <= squared_radii[query_rows]
                if in_radius.any():
                    yield Meeting(
                        query_rows[in_radius],
                        block.rows,
                        block_queries.compress(in_radius, 0),
                        block.points,
                    )

    def _chunks(self, queries: np.ndarray) -> list[np.ndarray]:
        sorted_rows = np.argsort(self.cells.home(queries), kind="stable")
        return np.array_split(sorted_rows, len(queries) // QUERIES_PER_CHUNK + 1)

    def _visits(
        self, query_rows: np.ndarray, cells: np.ndarray
    ) -> list[tuple[np.ndarray, _Block]]:
        return [
            (rows, self.blocks[cell])
            for cell, rows in _group_by_cell(query_rows, cells).items()
            if cell in self.blocks
        ]
