"""An inverted multi-index over one chunk of vectors, for exact top-k search within score windows.

Each half of the dimensions has a codebook, and a pair of codes identifies a cell (Babenko and
Lempitsky, CVPR 2012). A subvector lies within its code's radius r of the centroid c, so its inner
product with q is within ``|q| r`` of ``q . c``. Summing both halves gives score bounds for the cell.

A query probes cells in descending order of upper bound. A window is complete once that bound drops
below its minimum score, or below the k-th best score if it already has k results. The codebooks
therefore affect only how early a search terminates, never its results.
"""

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from itertools import islice, takewhile

import numpy as np

from tempoboard.llm import arrays
from tempoboard.llm.vectors import HIGHEST_SCORE, LOWEST_SCORE, compute_exact_products
from tempoboard.operators.best_matches import TopKAccumulator

# Maximum number of vectors sampled to fit a codebook, and the number of k-means iterations.
_FIT_ROWS, _FIT_PASSES = 4096, 5
_QUERIES_AT_ONCE, _MEMBERS_AT_ONCE = 1024, 256
# Bounds are computed in floating point, so they are widened by more than the rounding error.
_BOUND_TOLERANCE = 1e-9

# Takes query indices and member indices, and returns a mask of the pairs that are allowed to match.
CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def multi_sequence(first: Sequence[float], second: Sequence[float]) -> Iterator[tuple]:
    """Lazily yield every ``(first[i] + second[j], i, j)`` by descending sum, using a heap."""
    rows, columns = (
        sorted(range(len(values)), key=values.__getitem__, reverse=True)
        for values in (first, second)
    )
    heap = [(-first[rows[0]] - second[columns[0]], 0, 0)]
    while heap:
        negated_sum, row, column = heapq.heappop(heap)
        yield -negated_sum, rows[row], columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                heap, (-first[rows[row]] - second[columns[column + 1]], row, column + 1)
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(
                heap, (-first[rows[row + 1]] - second[columns[0]], row + 1, 0)
            )


class _Codebook:
    """Centroids for one half of the dimensions, with each point's code and each code's radius."""

    def __init__(self, points: np.ndarray, size: int):
        centroids = _fit_centroids(points[:: math.ceil(len(points) / _FIT_ROWS)], size)
        used_codes, self.codes = np.unique(
            _assign_nearest_centroids(points, centroids), return_inverse=True
        )
        self._centroids = centroids[used_codes]
        self._radii = np.zeros(len(used_codes))
        distances = np.linalg.norm(points - self._centroids[self.codes], axis=1)
        np.maximum.at(self._radii, self.codes, distances)
        self._radii += _BOUND_TOLERANCE * (
            self._radii + np.linalg.norm(self._centroids, axis=1)
        )

    def __len__(self) -> int:
        return len(self._centroids)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return lower and upper bounds on each query's inner product with each code's points."""
        centroid_scores = queries @ self._centroids.T
        margin = np.linalg.norm(queries, axis=1)[:, None] * self._radii
        return np.stack([centroid_scores - margin, centroid_scores + margin], -1)


def _assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (2 * points @ centroids.T - (centroids**2).sum(1)).argmax(1)


def _fit_centroids(points: np.ndarray, size: int) -> np.ndarray:
    """Run k-means with farthest-point initialization, since bounds depend on the max distance."""
    seed_indices, distances = [0], np.inf
    for _ in range(size - 1):
        distances = np.minimum(
            distances, ((points - points[seed_indices[-1]]) ** 2).sum(1)
        )
        seed_indices.append(distances.argmax())
    centroids = points[seed_indices]
    for _ in range(_FIT_PASSES):
        codes = _assign_nearest_centroids(points, centroids)
        membership = codes == np.unique(codes)[:, None]
        centroids = membership @ points / membership.sum(1, keepdims=True)
    return centroids


def _split_subvectors(vectors: np.ndarray) -> Iterator[np.ndarray]:
    return (half.astype(np.float64) for half in np.array_split(vectors, 2, axis=1))


class MultiIndex:
    """An index of one or more vectors, partitioned into cells of about ``cell_rows`` vectors.

    ``scored`` counts the inner products computed.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, cell_rows: int):
        self._ids = ids
        self._vectors = vectors
        self.scored = 0
        self._longest = np.linalg.norm(vectors, axis=1).max()
        num_codes = math.ceil(math.sqrt(len(ids) / cell_rows))
        first, second = self._codebooks = [
            _Codebook(half, num_codes) for half in _split_subvectors(vectors)
        ]
        cells = first.codes * len(second) + second.codes
        self._members = np.lexsort((ids, cells))
        self._offsets = arrays.lengths_to_offsets(
            np.bincount(cells, minlength=len(first) * len(second))
        )

    def search(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        k: int,
        candidate_filter: CandidateFilter,
    ) -> TopKAccumulator:
        """Find the top k members per window. The score limits have one row per query."""
        top_k = TopKAccumulator(min_scores.ravel(), k)
        list_ids = np.arange(min_scores.size).reshape(min_scores.shape)
        max_product = np.linalg.norm(queries, axis=1).max(initial=0) * self._longest

        def get_thresholds(query_indices: np.ndarray) -> np.ndarray:
            return top_k.thresholds[list_ids[query_indices]]

        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            batch_indices = np.arange(
                start, min(start + _QUERIES_AT_ONCE, len(queries))
            )
            for cell, cell_queries, bounds in self._visits(
                queries, batch_indices, get_thresholds
            ):
                overlaps = (bounds[:, 1:] >= get_thresholds(cell_queries)) & (
                    bounds[:, :1] <= max_scores[cell_queries]
                )
                cell_queries = cell_queries[overlaps.any(1)]
                for members in self._members_of(cell) if len(cell_queries) else ():
                    vectors = queries[cell_queries], self._vectors[members]
                    scores = compute_exact_products(np.inner, *vectors, max_product)[
                        :, None
                    ]
                    row, window, column = np.nonzero(
                        (scores >= get_thresholds(cell_queries)[:, :, None])
                        & (scores <= max_scores[cell_queries, :, None])
                        & candidate_filter(cell_queries[:, None], members)[:, None]
                    )
                    matches = self._ids[members[column]], scores[row, 0, column]
                    top_k.offer(list_ids[cell_queries[row], window], *matches)
                    self.scored += scores.size
        return top_k

    def _members_of(self, cell: int) -> list[np.ndarray]:
        members = self._members[self._offsets[cell] : self._offsets[cell + 1]]
        starts = range(0, len(members), _MEMBERS_AT_ONCE)
        return [members[start : start + _MEMBERS_AT_ONCE] for start in starts]

    def _visits(
        self, queries: np.ndarray, batch_indices: np.ndarray, get_thresholds: Callable
    ) -> Iterator:
        """Yield each cell to probe, with the batch's queries that probe it and their score bounds.

        Each query advances through its own cell sequence in rounds of increasing size. Queries that
        probe the same cell in a round are grouped, so one matrix multiplication scores them all.
        """
        first, second = map(
            _Codebook.bounds, self._codebooks, _split_subvectors(queries[batch_indices])
        )
        upper_bounds = first[..., 1].tolist(), second[..., 1].tolist()
        cell_iterators = dict(enumerate(map(multi_sequence, *upper_bounds)))
        cells_per_round = 2
        while cell_iterators:
            thresholds, probes = get_thresholds(batch_indices).min(1), []
            # Products outside the range of a long are clamped to that range.
            thresholds = np.where(
                thresholds > LOWEST_SCORE + 1, thresholds, -np.inf
            ).tolist()
            for query, cell_iterator in list(cell_iterators.items()):
                next_cells = list(
                    takewhile(
                        lambda cell: cell[0] >= thresholds[query],
                        islice(cell_iterator, cells_per_round),
                    )
                )
                probes += [(query, row, column) for _, row, column in next_cells]
                if len(next_cells) < cells_per_round:
                    del cell_iterators[query]
            query, row, column = np.array(probes, np.int64).reshape(-1, 3).T
            bounds = np.clip(
                first[query, row] + second[query, column], LOWEST_SCORE, HIGHEST_SCORE
            )
            cells = row * second.shape[1] + column
            cell_order = np.argsort(cells)
            unique_cells, starts = np.unique(cells[cell_order], return_index=True)
            for cell, probe_indices in zip(
                unique_cells, np.split(cell_order, starts[1:])
            ):
                yield cell, batch_indices[query[probe_indices]], bounds[probe_indices]
            cells_per_round *= 3
