import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tempoboard.llm import jobs
from tempoboard.llm.sql import load_sql
from tempoboard.llm.top_k import SearchConfig, _Bucket, _PartitionSearch, top_k_products
from tempoboard.llm.vectors import LOWEST_SCORE, TaskLimits, quantize, search_in_blocks
from tests.llm.support import query_sorted_rows
from tests.support import rows_of

SCHEMA = "vec_id long, embedding array<long>"


def clamped_dot_product(left, right):
    return max(1 - 2**63, min(sum(a * b for a, b in zip(left, right)), 2**63 - 1))


def reference_top_k(queries, vectors, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-clamped_dot_product(query, vector), id)
            for id, vector in vectors
            if id != query_id
        ]
        results += [
            (query_id, rank, id, -score)
            for rank, (score, id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("coordinates_from", [-5.0, 0.9])
def test_both_pruning_strategies_match_brute_force(spark, coordinates_from):
    rng = np.random.default_rng(1)
    directions = rng.normal(size=(6, 8))[rng.integers(6, size=400)] + rng.normal(
        0, 0.1, (400, 8)
    )
    matrix = (directions * rng.lognormal(4, 0.4, (400, 1))).astype(int).tolist()
    edge_cases = [
        [0] * 8,
        [],
        [5],
        [-3] * 12,
        [10**9, 1 - 10**9],
        [10**9 + 1, -(10**9)],
    ]
    edge_cases += [[10**12] * 8, [-(10**11)] * 8, [7] * 100_000, [-1, 2] * 40_000]
    vectors = list(enumerate(matrix + [matrix[0]] * 200 + edge_cases))
    queries = vectors[:600:25] + vectors[600:]
    config = SearchConfig(TaskLimits(40, 16), 16, 8, 3, coordinates_from)
    input_dfs = [spark.createDataFrame(rows, SCHEMA) for rows in (queries, vectors)]
    assert rows_of(top_k_products(*input_dfs, 5, tuning=config)) == reference_top_k(
        queries, vectors, 5
    )


def test_coordinate_pruning_drops_most_bucket_candidates_at_high_threshold():
    vectors = np.random.default_rng(2).integers(-100, 100, (1000, 8))
    norms = np.linalg.norm(vectors, axis=1)
    bucket = _Bucket(np.arange(1000), vectors, norms)
    _, candidates, _ = bucket.by_coordinates(
        vectors[:1], norms[:1], np.array([0.98]), 4
    )
    assert 0 in candidates and len(candidates) < 30


def test_task_component_count_is_bounded_with_one_very_long_vector(spark):
    dimensions = (
        F.when(F.col("id") == 0, 100_000).when(F.col("id") % 2 == 0, 1024).otherwise(8)
    )
    vectors_df = spark.range(1000).withColumns(
        {"vector": F.array_repeat("id", dimensions), "band": F.lit(0)}
    )

    def measure_padded_sizes(queries, candidates):
        dims_by_side = [
            pc.list_value_length(side["vector"]).to_numpy()
            for side in (queries, candidates)
        ]
        components = max(len(dims) * int(dims.max()) for dims in dims_by_side)
        return pa.table(
            {"pairs": [len(queries) * len(candidates)], "components": [components]}
        )

    schema = "pairs long, components long"
    limits = TaskLimits(components=1 << 17)
    task_stats_df = search_in_blocks(
        vectors_df, vectors_df, measure_padded_sizes, schema, limits
    )
    total_pairs, max_components = task_stats_df.agg(
        F.sum("pairs"), F.max("components")
    ).first()
    assert total_pairs == 1000 * 1000 and max_components < 1.25 * limits.components


@pytest.mark.parametrize("coordinates_from", [-5.0, 0.9])
def test_full_high_dimensional_task_stays_within_memory_budget(coordinates_from):
    limits = TaskLimits()
    rng = np.random.default_rng(3)
    num_rows = limits.components // 1024
    vectors = pa.array(list(rng.integers(-99, 99, (num_rows, 1024))))
    candidates = pa.table(
        {
            "id": np.arange(num_rows),
            "vector": vectors,
            "floor": [LOWEST_SCORE] * num_rows,
        }
    )
    queries = candidates if coordinates_from > 0 else candidates[:8]
    tracemalloc.start()
    _PartitionSearch(
        queries, candidates, 10, True, SearchConfig(coordinates_from=coordinates_from)
    ).run()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes + 2 * candidates.nbytes < 8 * 8 * limits.components


def test_skips_invalid_vectors_and_keeps_duplicate_candidates(spark):
    invalid_vectors = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1e30, 1.0],
    ]
    rows = [(0, [1.0, -0.0001]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [9.0, 9.0])]
    vectors_df = spark.createDataFrame(
        rows + list(enumerate(invalid_vectors, 2)),
        "vec_id long, embedding array<float>",
    ).withColumns(
        {
            "embedding": quantize(F.col("embedding")),
            "length": F.lit("x"),
            "id": F.lit(1),
        }
    )
    score = 1024 * 512 - 512
    expected = [(0, 1, 1, score), (0, 2, 1, score), (1, 1, 0, score)]
    assert rows_of(top_k_products(vectors_df, vectors_df)) == expected
    assert top_k_products(vectors_df, vectors_df.limit(0)).isEmpty()
    assert top_k_products(vectors_df.limit(0), vectors_df).isEmpty()


def test_nearest_embeddings_job_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.1")
    expected = query_sorted_rows(data_dir, load_sql("nearest_embeddings"))
    assert rows_of(jobs.nearest_embeddings(spark, data_dir)) == expected
