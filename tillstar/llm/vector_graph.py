"""Build and search a flat proximity graph over the unit vectors of one shard.

Based on Subramanya et al., "DiskANN" (2019). As in Fu et al.'s NSG (2019), pruning starts from a
nearest-neighbour graph, computed per shard by matrix multiplication. The metric is cosine distance
(one minus cosine similarity), which is half the squared Euclidean distance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import sizes_to_offsets, concat_ranges, sorted_distinct

_CELLS_PER_BATCH = 1 << 20

# Range search also traverses vectors slightly outside the radius to reach matches beyond them.
_DETOUR, _ROUNDING = 1.5, 1e-5


def to_scaled_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Stack non-zero, equal-length vectors, scaled by powers of two to keep squares in range."""
    matrix = pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def products(
    matrix: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot products of pairs of rows, in batches to bound memory use."""
    result = np.empty(len(left_rows), matrix.dtype)
    batch_size = (1 << 17) // matrix.shape[1] + 1
    for start in range(0, len(left_rows), batch_size):
        batch = slice(start, start + batch_size)
        result[batch] = np.einsum(
            "ij,ij->i", matrix[left_rows[batch]], matrix[right_rows[batch]]
        )
    return result


def build_pruned_edges(
    points: np.ndarray, degree: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to ``degree`` edges per point from its nearest neighbours and random candidates.

    Candidates are visited nearest first and pruned if a selected neighbour is ``alpha`` times
    closer to them than the source point is. This keeps edges in all directions, even long ones.
    """
    num_points = len(points)
    rng = np.random.default_rng(0)
    num_nearest = min(2 * degree, num_points - 1)
    batch_size = (
        _CELLS_PER_BATCH
        // max(num_points, 3 * degree * max(3 * degree, points.shape[1]))
        + 1
    )
    sources, targets = [], []
    for start in range(0, num_points, batch_size):
        rows = np.arange(start, min(start + batch_size, num_points))
        distances = 1 - points[rows] @ points.T
        nearest = np.argpartition(distances, num_nearest, axis=1)[:, : num_nearest + 1]
        candidates = np.hstack(
            [nearest, rng.integers(num_points, size=(len(rows), degree // 2))]
        )
        candidates = np.take_along_axis(
            candidates, np.take_along_axis(distances, candidates, 1).argsort(1), 1
        )
        candidate_distances = np.take_along_axis(distances, candidates, 1)
        vectors = points[candidates]
        occludes = (
            alpha**2 * (1 - vectors @ vectors.mT) <= candidate_distances[:, None, :]
        )
        keep_mask = candidates != rows[:, None]
        for rank in range(candidates.shape[1]):
            keep_mask[:, rank + 1 :] &= ~(
                occludes[:, rank, rank + 1 :] & keep_mask[:, rank, None]
            )
        row, rank = np.nonzero(keep_mask & (keep_mask.cumsum(axis=1) <= degree))
        sources.append(rows[row])
        targets.append(candidates[row, rank])
    return np.concatenate(sources), np.concatenate(targets)


class Graph:
    """An undirected proximity graph over unit vectors."""

    def __init__(self, points: np.ndarray, sources: np.ndarray, targets: np.ndarray):
        num_points = len(points)
        edges = sorted_distinct(
            np.append(sources * num_points + targets, targets * num_points + sources)
        )
        self._points = points
        self._degrees = np.bincount(edges // num_points, minlength=num_points)
        self._targets = edges % num_points
        self._starts = sizes_to_offsets(self._degrees)
        self._medoid = int(np.argmax(points @ points.mean(axis=0)))

    def pairs_within(
        self, radius: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Query every point and yield (query, match) indices within approximately ``radius``."""
        num_points = len(self._points)
        num_batches = min(num_points * num_points // _CELLS_PER_BATCH + 1, num_points)
        for queries in np.array_split(np.arange(num_points), num_batches):
            distances = self._walk(queries, beam)
            self._widen(queries, distances, _DETOUR * radius + _ROUNDING)
            rows, nodes = np.nonzero(distances <= radius + _ROUNDING)
            yield queries[rows], nodes

    def _walk(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Beam search from the medoid until no candidate beats the ``beam`` nearest expanded nodes.

        Returns the query-to-node distance matrix, with infinity for nodes that were not reached.
        """
        distances = np.full((len(queries), len(self._points)), np.inf, np.float32)
        distances[:, self._medoid] = (
            1 - self._points[queries] @ self._points[self._medoid]
        )
        frontier = distances.copy()
        expanded = np.full((len(queries), beam), np.inf, np.float32)
        rows = np.arange(len(queries))
        while len(rows):
            nodes = frontier[rows].argmin(axis=1)
            farthest = expanded[rows].argmax(axis=1)
            is_active = frontier[rows, nodes] < expanded[rows, farthest]
            rows = rows[is_active]
            nodes = nodes[is_active]
            farthest = farthest[is_active]
            expanded[rows, farthest], frontier[rows, nodes] = (
                frontier[rows, nodes],
                np.inf,
            )
            discovered = self._open(queries, distances, rows, nodes)
            frontier[discovered] = distances[discovered]
        return distances

    def _widen(self, queries: np.ndarray, distances: np.ndarray, radius: float) -> None:
        """Expand all nodes within ``radius``, including the query node, until no more are found."""
        distances[np.arange(len(queries)), queries] = 0
        stack = [np.nonzero(distances <= radius)]
        while stack:
            rows, nodes = stack.pop()
            if self._degrees[nodes].sum() > _CELLS_PER_BATCH and len(rows) > 1:
                stack += zip(np.array_split(rows, 2), np.array_split(nodes, 2))
            elif len(rows):
                rows, nodes = self._open(queries, distances, rows, nodes)
                in_range = distances[rows, nodes] <= radius
                stack.append((rows[in_range], nodes[in_range]))

    def _open(
        self,
        queries: np.ndarray,
        distances: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fill in ``distances`` for unvisited neighbours of ``nodes`` and return their indices."""
        num_points = len(self._points)
        degrees = self._degrees[nodes]
        neighbours = self._targets[concat_ranges(self._starts[nodes], degrees)]
        flat_indices = np.repeat(rows * num_points, degrees) + neighbours
        rows, nodes = np.divmod(
            sorted_distinct(flat_indices[np.isinf(distances.ravel()[flat_indices])]),
            num_points,
        )
        distances[rows, nodes] = 1 - products(self._points, queries[rows], nodes)
        return rows, nodes
