"""Test that sliced windows and salted joins match native Spark results and distribute hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tempoboard.operators import ordering
from tempoboard.operators.ordering import OrderedGroups
from tempoboard.operators.skew import MIN_SLICE_ROWS_CONF, TASK_ROWS_CONF, kept_by_key
from tempoboard.storage.scratch import materialize
from tests.support import get_cached_ids, rows_of, settings

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def rows(spark):
    """Build a skewed DataFrame: team 0 has half the rows, and two thirds tie on ``level``."""
    return materialize(
        spark.range(NUM_ROWS, numPartitions=3).selectExpr(
            "id",
            "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 97 END AS team",
            "if(id % 3 > 0, 50, pmod(hash(id), 100)) AS level",
            "if(id % 7 > 0, pmod(hash(id, 1), 1000), NULL) AS value",
        )
    )


@pytest.fixture
def many_tasks(spark, as_if_large):
    overrides = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, overrides):
        yield


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("smallest_slice", [1, 100_000])
@pytest.mark.parametrize("by", [["team"], []])
def test_running_values_match_native_windows(spark, rows, smallest_slice, by):
    value = F.col("value")
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy("level", "id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = ordered_window.rowsBetween(1, Window.unboundedFollowing)
    expr_pairs = [
        (ordering.rank(), F.rank().over(ordered_window)),
        (ordering.rank(descending=True), F.count("*").over(following_window) + 1),
        (ordering.group_size(), F.count("*").over(group_window)),
        (ordering.group_sum(value), F.sum(value).over(group_window)),
        (
            ordering.sum_preceding(value),
            F.zeroifnull(F.sum(value).over(preceding_window)),
        ),
        (ordering.max_preceding(value), F.max(value).over(preceding_window)),
        (ordering.max_following(value), F.max(value).over(following_window)),
        (ordering.previous_row("value"), F.lag(F.struct("value")).over(ordered_window)),
        (ordering.next_row("value"), F.lead(F.struct("value")).over(ordered_window)),
    ]
    with settings(spark, {MIN_SLICE_ROWS_CONF: str(smallest_slice)}):
        groups = OrderedGroups.of(rows, by, ["level", "id"], from_files=True)
    actual_df = groups.running(
        **{f"c{i}": running for i, (running, _) in enumerate(expr_pairs)}
    ).rows
    expected_df = rows.withColumns(
        {f"c{i}": native for i, (_, native) in enumerate(expr_pairs)}
    )
    assert rows_of(actual_df) == rows_of(expected_df)


def test_running_values_exclude_filtered_out_rows(rows, as_if_large):
    filtered_groups = OrderedGroups.of(rows, ["team"], ["id"]).where(F.col("value") < 5)
    actual_df = filtered_groups.running(previous=ordering.previous_row("id")).rows
    native_lag = F.lag("id").over(Window.partitionBy("team").orderBy("id"))
    assert rows_of(actual_df, "id", "previous.id") == rows_of(
        rows.where("value < 5"), "id", native_lag
    )


@pytest.mark.parametrize("order", [["level"], ["level", "id"]])
def test_rank_distributes_hot_key_across_partitions_despite_ties(
    rows, many_tasks, order
):
    ranked_df = ordering.with_rank(rows, ["team"], order, descending=True)
    native_rank = F.rank().over(Window.partitionBy("team").orderBy(*map(F.desc, order)))
    assert rows_of(ranked_df, "id", "rank") == rows_of(rows, "id", native_rank)
    assert max_partition_size(ranked_df.where("rank > 0")) < NUM_ROWS / 5


def test_percentiles_are_exact(rows, as_if_large):
    histogram_df = rows.groupBy("team", "level").agg(F.count("*").alias("n"))
    cumulative_df = ordering.with_cumulative_counts(histogram_df, ["team"], "level")
    actual_df = cumulative_df.groupBy("team").agg(
        ordering.percentile("level", 75).alias("p75")
    )
    native_p75 = F.expr("percentile_disc(0.75) WITHIN GROUP (ORDER BY level)").alias(
        "p75"
    )
    assert rows_of(actual_df) == rows_of(rows.groupBy("team").agg(native_p75))


def test_binary_search_handles_boundary_count_of_large_cluster(spark):
    boundaries = F.sequence(F.lit(0), F.lit(199_998), F.lit(2))
    probes_df = spark.range(-1, 200_003, 7001).withColumn("evens", boundaries)
    result_df = ordering.with_binary_search(
        probes_df, "found", "evens", F.col("id"), 100_000
    )
    joined_df = result_df.join(spark.range(100_001).toDF("found"), "found")
    assert rows_of(joined_df, "id", "found") == [
        (id, id // 2 + 1) for id in range(-1, 200_003, 7001)
    ]


def test_salted_join_matches_native_join_and_distributes_hot_key(
    spark, rows, many_tasks
):
    lookup_df = spark.range(50).selectExpr("id AS team", "id * 10 AS bonus")
    cached_before = get_cached_ids(spark)
    with kept_by_key(rows, ["team"]) as join_with:
        assert get_cached_ids(spark) - cached_before
        joined_df = join_with(lookup_df)
        assert rows_of(joined_df) == rows_of(rows.join(lookup_df, "team", "left"))
        assert max_partition_size(joined_df) < NUM_ROWS / 5
    assert get_cached_ids(spark) <= cached_before


@pytest.mark.parametrize("by", [["team"], ["id"], []])
def test_window_task_count_can_exceed_session_shuffle_partitions(
    spark, rows, as_if_large, by
):
    with settings(spark, {TASK_ROWS_CONF: "200"}):
        ranked_df = ordering.with_rank(rows, by, ["level", "id"])
        partition_sizes_df = ranked_df.groupBy(F.spark_partition_id()).agg(
            F.size(F.collect_list("rank"))
        )
        assert max(size for _, size in partition_sizes_df.collect()) <= 4 * 200
    native_rank = F.rank().over(Window.partitionBy(*by).orderBy("level", "id"))
    assert rows_of(ranked_df) == rows_of(rows.withColumn("rank", native_rank))
