"""Exact top-k inner-product search over vectors bucketed by norm.

Since ``q . p = |q| |p| cos(q, p)``, a vector in a bucket with maximum norm l can only reach a score
t if its cosine is at least ``t / (|q| l)``, the bucket's local threshold (Teflioudi et al.,
SIGMOD 2015). Above 1 the bucket is skipped. Near 1 only vectors almost parallel to the query
qualify, so coordinate-based pruning is used. Otherwise the bucket is pruned by norm alone.
Exact inner products are computed for the remaining candidates.

Spark groups the vectors into bands of similar norm and the queries into blocks. The highest-norm
vectors give each query an initial threshold, which determines the bands it is sent to. Each task
holds one partition (``piece``) of a band and one query block, both bounded in bytes.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.llm import arrays
from tempoboard.llm.vectors import (
    LOWEST_SCORE,
    TaskLimits,
    compute_exact_products,
    to_matrix,
    search_in_blocks,
    get_vector_width,
)
from tempoboard.operators.best_matches import TopKAccumulator
from tempoboard.operators.ordering import top_n_per_group
from tempoboard.storage.scratch import leaves_only_result, materialize

_BAND_RATIO = 1.1
_QUERIES_AT_ONCE = 512
_COMPONENTS_AT_ONCE = 1 << 20
# Bounds are computed in floating point, so widen them by more than the rounding error.
_LENGTH_SLACK, _ANGLE_SLACK = 1e-9, 1e-6


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters that affect speed and memory, but never the result.

    Attributes:
        bucket_rows: Number of vectors per bucket. The pruning strategy is chosen per bucket.
        seed_rows: Number of highest-norm vectors used to compute the initial thresholds.
        focus: Number of a query's largest coordinates used for pruning.
        coordinates_from: Minimum local threshold for coordinate-based pruning.
    """

    task: TaskLimits = TaskLimits()
    bucket_rows: int = 1024
    seed_rows: int = 2048
    focus: int = 4
    coordinates_from: float = 0.9


@leaves_only_result
def top_k_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    tuning: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's top k inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``embedding``; other columns are ignored. Ties are
    broken by the lower id, and a query with fewer than k candidates returns all of them. Vectors
    with fewer dimensions, including empty ones, are treated as zero-padded, and an oversized vector
    does not inflate the others. Rows with a null id, vector or component are dropped. Products that
    overflow a long are clamped to its range. Duplicate queries are deduplicated, while duplicate
    candidates are ranked separately. If either input is empty, the result is empty.
    """

    def search_partition(block: pa.Table, piece: pa.Table) -> pa.Table:
        query_idx, match_ids, scores = (
            _PartitionSearch(block, piece, k, skip_own_id, tuning).run().found()
        )
        return pa.table(
            {
                "query_id": block["id"].take(query_idx),
                "vec_id": match_ids,
                "score": scores,
            }
        )

    vectors = materialize(_with_norms(vectors))
    min_score = _initial_threshold(vectors, k, skip_own_id, tuning)
    queries = materialize(
        _with_norms(queries).distinct().withColumn("floor", min_score)
    )
    max_score = (
        F.col("length") * F.pow(F.lit(_BAND_RATIO), "band") * (1 + _LENGTH_SLACK)
    )
    schema = "query_id long, vec_id long, score long"
    matches_df = search_in_blocks(
        queries,
        vectors,
        search_partition,
        schema,
        tuning.task,
        max_score >= F.col("floor"),
    )
    top_k_df = top_n_per_group(matches_df, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k_df.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def _with_norms(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<long>")
    norm = F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    band = F.ceil(F.ln(F.greatest("length", F.lit(1.0))) / math.log(_BAND_RATIO))
    return (
        df.select(
            F.col("vec_id").cast("long").alias("id"),
            vector.alias("vector"),
            norm.alias("length"),
        )
        .dropna(subset=["id", "length"])
        .withColumn("band", band.cast("int"))
    )


def _initial_threshold(
    vectors: DataFrame, k: int, skip_own_id: bool, tuning: SearchConfig
) -> Column:
    """Return each query's k-th best score among the highest-norm vectors that fit in one task."""
    width = vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
    max_rows = tuning.task.components // width
    seeds_df = vectors.where(F.size("vector") <= width).orderBy(F.desc("length"), "id")
    seeds_df = seeds_df.limit(min(max(tuning.seed_rows, k + 1), max_rows)).select(
        "id", "vector"
    )
    seeds_bc = vectors.sparkSession.sparkContext.broadcast(seeds_df.toArrow())

    @F.arrow_udf("long")
    def compute_thresholds(ids: pa.Array, embeddings: pa.Array) -> pa.Array:
        min_scores = np.full(len(ids), LOWEST_SCORE)
        queries = pa.table({"id": ids, "vector": embeddings, "floor": min_scores})
        blocks = (
            queries[batch]
            for batch in arrays.slice_by_size(np.ones(len(ids), int), max_rows)
        )
        results = (
            _PartitionSearch(block, seeds_bc.value, k, skip_own_id, tuning).run()
            for block in blocks
        )
        return pa.array(np.concatenate([result.thresholds for result in results]))

    return compute_thresholds("id", "vector")


def _axis_angles(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return the angle between each vector and each coordinate axis."""
    return np.arccos(np.clip(vectors / np.maximum(norms, 1)[:, None], -1, 1))


@dataclass(frozen=True)
class _Bucket:
    """Vectors of similar norm, sorted by descending norm.

    The search methods return arrays of (query index, candidate index, inner product).
    """

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray

    def by_length(
        self, queries: np.ndarray, query_norms: np.ndarray, thresholds: np.ndarray
    ):
        """Score the candidates whose norm is large enough to reach some query's threshold."""
        min_norm = (thresholds / np.maximum(query_norms, 1)).min()
        candidates = self.vectors[self.lengths * (1 + _LENGTH_SLACK) >= min_norm]
        products = compute_exact_products(
            np.inner, queries, candidates, query_norms.max() * self.lengths[0]
        )
        query_idx, candidate_idx = np.nonzero(products >= thresholds[:, None])
        return query_idx, candidate_idx, products[query_idx, candidate_idx]

    def by_coordinates(
        self, queries: np.ndarray, query_norms: np.ndarray, min_cosines, num_axes: int
    ):
        """Score the candidates whose angles to the focus axes are close to the query's.

        If two vectors are at an angle a, their angles to any axis differ by at most a.
        """
        query_angles = _axis_angles(queries, query_norms)
        bucket_angles = _axis_angles(self.vectors, self.lengths)
        tolerance = np.arccos(np.clip(min_cosines, -1, 1)) + _ANGLE_SLACK
        primary_axis, *other_axes = np.argsort(-np.abs(queries), axis=1)[:, :num_axes].T

        # Use one sorted index for all axes: angles are below 4, so per-axis ranges never overlap.
        order = np.argsort(bucket_angles.T, axis=1)
        axis_offsets = 4.0 * np.arange(len(order))
        sorted_angles = (
            np.take_along_axis(bucket_angles.T, order, 1) + axis_offsets[:, None]
        ).ravel()
        centre = query_angles[np.arange(len(queries)), primary_axis]
        low = np.searchsorted(
            sorted_angles,
            axis_offsets[primary_axis] + np.maximum(centre - tolerance, 0),
        )
        high = np.searchsorted(
            sorted_angles,
            axis_offsets[primary_axis] + np.minimum(centre + tolerance, 3.5),
        )
        query_idx = arrays.parent_indices(high - low)
        candidate_idx = order.ravel()[arrays.concat_ranges(low, high - low)]
        for axis in other_axes:
            is_close = (
                np.abs(
                    bucket_angles[candidate_idx, axis[query_idx]]
                    - query_angles[query_idx, axis[query_idx]]
                )
                <= tolerance[query_idx]
            )
            query_idx = query_idx[is_close]
            candidate_idx = candidate_idx[is_close]

        products = np.empty(len(query_idx), np.int64)
        max_product = query_norms.max() * self.lengths[0]
        batch_size = max(1, _COMPONENTS_AT_ONCE // queries.shape[1])
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            pairs = queries[query_idx[batch]], self.vectors[candidate_idx[batch]]
            products[batch] = compute_exact_products(np.vecdot, *pairs, max_product)
        return query_idx, candidate_idx, products


class _PartitionSearch:
    """Top-k search of one vector partition for one block of queries."""

    def __init__(
        self,
        block: pa.Table,
        piece: pa.Table,
        k: int,
        skip_own_id: bool,
        tuning: SearchConfig,
    ):
        self._ids = block["id"].to_numpy()
        self._vectors = to_matrix(block, get_vector_width(block, piece))
        self._lengths = np.linalg.norm(self._vectors, axis=1)
        self._piece = piece
        self._skip_own_id = skip_own_id
        self._tuning = tuning
        self._best = TopKAccumulator(block["floor"].to_numpy(), k)

    def run(self) -> TopKAccumulator:
        """Scan the partition bucket by bucket, in descending order of norm."""
        ids = self._piece["id"].to_numpy()
        vectors = to_matrix(self._piece, self._vectors.shape[1])
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -norms))
        query_rows = np.arange(len(self._ids))
        for start in range(0, len(order), self._tuning.bucket_rows):
            bucket_idx = order[start : start + self._tuning.bucket_rows]
            bucket = _Bucket(ids[bucket_idx], vectors[bucket_idx], norms[bucket_idx])
            for batch_start in query_rows[::_QUERIES_AT_ONCE]:
                self._search_bucket(
                    query_rows[batch_start : batch_start + _QUERIES_AT_ONCE], bucket
                )
        return self._best

    def _search_bucket(self, query_rows: np.ndarray, bucket: _Bucket) -> None:
        vectors = self._vectors[query_rows]
        norms = self._lengths[query_rows]
        thresholds = self._best.thresholds[query_rows]
        min_cosines = (
            thresholds / np.maximum(norms * bucket.lengths[0], 0.5) - _LENGTH_SLACK
        )
        use_norm = min_cosines < self._tuning.coordinates_from
        use_coords = ~use_norm & (min_cosines <= 1)
        if use_norm.any():
            hits = bucket.by_length(
                vectors[use_norm], norms[use_norm], thresholds[use_norm]
            )
            self._offer(query_rows[use_norm], bucket, *hits)
        if use_coords.any():
            num_axes = self._tuning.focus
            hits = bucket.by_coordinates(
                vectors[use_coords],
                norms[use_coords],
                min_cosines[use_coords],
                num_axes,
            )
            self._offer(query_rows[use_coords], bucket, *hits)

    def _offer(
        self, query_rows, bucket: _Bucket, query_idx, candidate_idx, scores
    ) -> None:
        query_idx = query_rows[query_idx]
        match_ids = bucket.ids[candidate_idx]
        is_allowed = (match_ids != self._ids[query_idx]) | (not self._skip_own_id)
        self._best.offer(
            query_idx[is_allowed], match_ids[is_allowed], scores[is_allowed]
        )
