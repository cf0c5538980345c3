"""Running top-k matches for a block of queries, maintained within a single task."""

import numpy as np

_MAX_ID = np.iinfo(np.int64).max


class TopKAccumulator:
    """Track the ``length`` highest scores per query that reach its entry in ``min_scores``.

    Ties are broken by the lower id, so the results do not depend on insertion order.
    """

    def __init__(self, min_scores: np.ndarray, length: int):
        self._scores = np.repeat(min_scores[:, None], length, 1)
        self._ids = np.full(self._scores.shape, _MAX_ID)
        self._entered = np.zeros(len(min_scores), np.int64)

    @property
    def thresholds(self) -> np.ndarray:
        """The minimum score a match currently needs to enter each query's top k."""
        return self._scores[:, -1]

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Insert each match that qualifies for its query's top k."""
        length = self._ids.shape[1]
        thresholds = self._scores[query_indices, -1]
        qualifies = (scores > thresholds) | (
            (scores == thresholds) & (ids <= self._ids[query_indices, -1])
        )
        updated_queries, insert_counts = np.unique(
            query_indices[qualifies], return_counts=True
        )
        query_indices = np.concatenate(
            [query_indices[qualifies], np.repeat(updated_queries, length)]
        )
        scores = np.concatenate(
            [scores[qualifies], self._scores[updated_queries].ravel()]
        )
        ids = np.concatenate([ids[qualifies], self._ids[updated_queries].ravel()])
        ascending_order = np.lexsort((~ids, scores, query_indices))
        top_indices = ascending_order[
            np.cumsum(insert_counts + length)[:, None] - 1 - np.arange(length)
        ]
        self._scores[updated_queries], self._ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )
        self._entered[updated_queries] += insert_counts

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every retained match."""
        query_indices, positions = np.nonzero(
            np.arange(self._ids.shape[1]) < self._entered[:, None]
        )
        return (
            query_indices,
            self._ids[query_indices, positions],
            self._scores[query_indices, positions],
        )
