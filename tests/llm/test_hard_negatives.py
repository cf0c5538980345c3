from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempoboard.llm import jobs
from tempoboard.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tempoboard.llm.multi_index import MultiIndex, multi_sequence
from tempoboard.llm.sql import load_sql
from tempoboard.llm.vectors import TaskLimits
from tests.llm.support import query_sorted_rows
from tests.support import rows_of

SCHEMA = "vec_id long, label int, embedding array<long>"


def reference_hard_negatives(anchors, rows, config):
    triplets = []
    for anchor_id, anchor_label, anchor in anchors:
        dot_products = [
            sum(a * b for a, b in zip(anchor, vector)) for _, _, vector in rows
        ]
        scores = [max(1 - 2**63, min(score, 2**63 - 1)) for score in dot_products]
        ranked = sorted(
            (-score, id, label) for score, (id, label, _) in zip(scores, rows)
        )
        positives = [
            (id, -s)
            for s, id, label in ranked
            if label == anchor_label and id != anchor_id
        ]
        negatives = [(id, -s) for s, id, label in ranked if label != anchor_label]
        for positive_id, positive_score in positives[: config.positives]:
            low, high = (
                config.from_percent * positive_score,
                config.to_percent * positive_score,
            )
            hard_negatives = [
                (id, score) for id, score in negatives if low <= 100 * score <= high
            ]
            triplets += [
                (anchor_id, positive_id, rank, id, positive_score, score)
                for rank, (id, score) in enumerate(
                    hard_negatives[: config.negatives], 1
                )
            ]
    return sorted(triplets)


def generate_clustered_vectors(rng, count, num_clusters, dim):
    centroids = rng.normal(0, 100, (num_clusters, dim))[
        rng.integers(num_clusters, size=count)
    ]
    return (centroids + rng.normal(0, 4, (count, dim))).astype(int)


def test_multi_sequence_yields_each_cell_once_by_descending_sum():
    first, second = [3, -1, 7, 7, 0], [2, 9, -4]
    cells = list(multi_sequence(first, second))
    assert sorted((i, j) for _, i, j in cells) == list(product(range(5), range(3)))
    sums = [first[i] + second[j] for _, i, j in cells]
    assert sums == [total for total, _, _ in cells] == sorted(sums, reverse=True)


def test_range_search_on_clusters_is_exact_and_prunes_most_dot_products():
    vectors = generate_clustered_vectors(np.random.default_rng(0), 20_000, 30, 16)
    queries = vectors[:50]
    ids = np.arange(len(vectors))
    scores = queries @ vectors.T
    upper_bounds = scores.max(1, keepdims=True) * [9, 4] // 10
    index = MultiIndex(ids, vectors, cell_rows=16)
    window_ids, result_ids, _ = index.search(
        queries, upper_bounds // 3, upper_bounds, 10, np.not_equal
    ).found()
    for window_id, high in enumerate(upper_bounds.ravel()):
        query_scores = scores[window_id // 2]
        in_range_ids = ids[
            (query_scores >= high // 3)
            & (query_scores <= high)
            & (ids != window_id // 2)
        ]
        expected = in_range_ids[np.argsort(-query_scores[in_range_ids], kind="stable")][
            :10
        ]
        assert result_ids[window_ids == window_id].tolist() == expected.tolist()
    assert len(result_ids) > 800 and index.scored < 0.2 * scores.size


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(task=TaskLimits(150, 8, 4096), cell_rows=4),
        MiningConfig(2, 3, 0, 100, cell_rows=1),
    ],
)
def test_triplets_match_reference_with_ties_label_skew_and_edge_case_vectors(
    spark, mining
):
    rng = np.random.default_rng(1)
    matrix = (
        generate_clustered_vectors(rng, 300, 12, 8).tolist()
        + rng.integers(-2, 3, (100, 8)).tolist()
    )
    edge_cases = [
        [0] * 8,
        [],
        [5],
        [-3] * 13,
        [7] * 100_000,
        [10**9, 1 - 10**9],
        [10**12] * 8,
    ]
    edge_cases += [[10**12] * 7, [-(10**11)] * 8, *[[n] * 5000 for n in range(6)]]
    vectors = matrix + [matrix[0]] * 200 + edge_cases
    labels = rng.choice([0, 0, 0, 1, 2, 3], len(vectors)).tolist()
    rows = list(zip(range(len(vectors)), labels, vectors))
    anchors = rows[:600:25] + rows[600:]
    input_dfs = [spark.createDataFrame(data, SCHEMA) for data in (anchors, rows)]
    triplets_df = mine_hard_negatives(*input_dfs, mining)
    assert rows_of(triplets_df) == reference_hard_negatives(anchors, rows, mining)


def test_handles_score_boundaries_nulls_duplicates_and_empty_input(spark):
    rows = [
        (0, 1, [1]),
        (0, 1, [1]),
        (1, 1, [100]),
        (2, 1, [-100]),
        (3, 2, [91]),
        (4, 2, [90]),
    ]
    rows += [(5, 3, [30]), (5, 3, [30]), (6, 2, [29]), (7, 2, [-50]), (8, 9, [1])]
    rows += [(None, 2, [50]), (10, None, [50]), (11, 2, None), (12, 2, [50, None])]
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit("mine") for name in ("id", "band", "window", "score")}
    )
    anchors_df = vectors_df.where("vec_id IN (0, 8, 10, 11)")
    expected = [(0, 1, 1, 4, 100, 90), (0, 1, 2, 5, 100, 30), (0, 1, 3, 5, 100, 30)]
    assert rows_of(mine_hard_negatives(anchors_df, vectors_df)) == expected
    assert mine_hard_negatives(anchors_df, vectors_df.limit(0)).isEmpty()
    assert mine_hard_negatives(anchors_df.limit(0), vectors_df).isEmpty()


def test_job_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.1")
    expected = query_sorted_rows(data_dir, load_sql("hard_negatives"))
    assert expected and rows_of(jobs.hard_negatives(spark, data_dir)) == expected
