"""Exact top-k inner product search over one shard of maps, for a block of players in one task.

A score is the dot product of the player and map vectors, plus the map's bonus. Maps are bucketed
by vector norm and then clustered by direction. Each cluster is thus a short segment of a narrow
cone, and a player's angle to that cone gives an upper bound on its scores (Ram and Gray, KDD 2012).
Clusters whose bound is below the player's current top-k threshold are pruned without scoring.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np

from tempoboard.operators.best_matches import TopKAccumulator

_FIRST_BAND, _FIT_PASSES = 16, 4
_PLAYERS_AT_ONCE, _MAPS_AT_ONCE = 2048, 1024
# Widen the bounds by more than the floating-point error in matrix products and angles.
_SCORE_SLACK, _ANGLE_SLACK = 1e-9, 1e-6

# Takes player indices and map indices, and returns a mask of the pairs that are unplayed.
UnplayedFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _pairwise_angles(directions: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ axes.T, -1, 1))


def _cluster_by_norm_and_direction(
    directions: np.ndarray, norms: np.ndarray
) -> Iterator[np.ndarray]:
    """Bucket maps by descending norm, doubling bucket size, and split each by spherical k-means."""
    norm_order = np.argsort(-norms, kind="stable")
    start = 0
    while len(bucket := norm_order[start : 2 * start + _FIRST_BAND]):
        points = directions[bucket]
        centroids = points[:: max(1, math.isqrt(len(bucket)) // 2)]
        for _ in range(_FIT_PASSES):
            assignments = (points @ centroids.T).argmax(1)
            centroids = _normalize(
                np.column_stack([np.bincount(assignments, x) for x in points.T])
            )
        for cluster in np.unique(assignments):
            members = bucket[assignments == cluster]
            yield from np.array_split(members, math.ceil(len(members) / _MAPS_AT_ONCE))
        start += len(bucket)


class MapClusters:
    """An index of one or more maps. ``scored`` counts dot products with maps and cluster axes."""

    def __init__(self, ids: np.ndarray, map_vectors: np.ndarray, bonus: np.ndarray):
        self._ids = ids
        self._traits = map_vectors
        self._bonus = bonus
        self.scored = 0
        directions = _normalize(map_vectors)
        norms = np.linalg.norm(map_vectors, axis=1)
        self._clusters = clusters = list(
            _cluster_by_norm_and_direction(directions, norms)
        )
        self._axes = _normalize(
            np.array([directions[maps].sum(0) for maps in clusters])
        )
        self._openings = _ANGLE_SLACK + np.array(
            [
                _pairwise_angles(directions[maps], axis).max()
                for maps, axis in zip(clusters, self._axes)
            ]
        )
        self._longest = np.array([norms[maps].max() for maps in clusters])
        self._top_bonus = np.array([bonus[maps].max() for maps in clusters])

    def search(
        self,
        player_vectors: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        is_unplayed: UnplayedFilter,
    ) -> TopKAccumulator:
        """Find each player's top ``k`` unplayed maps that meet the player's minimum score."""
        top_k = TopKAccumulator(min_scores, k)
        player_norms = np.linalg.norm(player_vectors, axis=1)
        tolerance = _SCORE_SLACK * (
            player_norms * self._longest.max() + np.abs(self._bonus).max()
        )

        def score_cluster(players: np.ndarray, maps: np.ndarray) -> None:
            approx_scores = (
                player_vectors[players] @ self._traits[maps].T + self._bonus[maps]
            )
            cutoffs = top_k.thresholds[players] - tolerance[players]
            rows, columns = np.nonzero(approx_scores >= cutoffs[:, None])
            unplayed_mask = is_unplayed(players[rows], maps[columns])
            players = players[rows[unplayed_mask]]
            maps = maps[columns[unplayed_mask]]
            # Sum in a fixed order so that identical maps tie regardless of block boundaries.
            scores = sum(
                (player_vectors[players] * self._traits[maps]).T, self._bonus[maps]
            )
            top_k.offer(players, self._ids[maps], scores)
            self.scored += approx_scores.size

        for start in range(0, len(player_vectors), _PLAYERS_AT_ONCE):
            players = np.arange(
                start, min(start + _PLAYERS_AT_ONCE, len(player_vectors))
            )
            estimates, upper_bounds = self._estimates(
                player_vectors[players], player_norms[players]
            )
            # Score each player's most promising clusters first to raise the pruning threshold.
            num_promising = min(k, len(self._clusters))
            is_promising = (
                estimates >= np.partition(estimates, -num_promising, 0)[-num_promising]
            )
            for pass_mask in (is_promising, ~is_promising):
                for cluster, maps in enumerate(self._clusters):
                    may_qualify = (
                        upper_bounds[cluster] + tolerance[players]
                        >= top_k.thresholds[players]
                    )
                    if len(
                        players_to_score := players[pass_mask[cluster] & may_qualify]
                    ):
                        score_cluster(players_to_score, maps)
        return top_k

    def _estimates(
        self, player_vectors: np.ndarray, player_norms: np.ndarray
    ) -> list[np.ndarray]:
        """Return the on-axis score and the score upper bound, each by cluster and player."""
        angles = _pairwise_angles(self._axes, _normalize(player_vectors))
        norm_products = np.outer(self._longest, player_norms)
        min_angles = np.clip(angles - self._openings[:, None], 0, np.pi / 2)
        self.scored += angles.size
        return [
            norm_products * np.cos(a) + self._top_bonus[:, None]
            for a in (angles, min_angles)
        ]
