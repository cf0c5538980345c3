"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from tempoboard.catalog import JOBS
from tempoboard.operators.selections import on_maps
from tempoboard.operators.skew import TASK_ROWS_CONF
from tests.support import (
    DAY,
    WEEK,
    T,
    beatmap,
    make_first_place,
    play,
    rows_of,
    settings,
)


@pytest.fixture
def plan_of(spark, crowded, as_if_large, capsys):
    def explain(job_name, data_dir=crowded):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            JOBS[job_name](spark, data_dir).explain()
        plan = capsys.readouterr().out
        assert not re.search("Cartesian|NestedLoop|Python", plan)
        return plan

    return explain


def find_table_scans(plan, table):
    scans = [line for line in plan.splitlines() if f"/{table}.parquet" in line]
    assert scans
    return scans


def test_trending_prunes_columns_pushes_down_time_filter_and_aggregates_before_join(
    plan_of,
):
    plan = plan_of("trending_beatmaps")
    for table in ("scores", "scores_relax", "scores_ap"):
        (scan,) = find_table_scans(plan, table)
        assert f"GreaterThan(time,{T - WEEK})" in scan
        assert scan.endswith("struct<beatmap_md5:string,time:bigint>")
    aggregate_index = plan.index("HashAggregate(keys=[beatmap_md5")
    assert plan.index("TakeOrderedAndProject") < plan.index("Join") < aggregate_index


@pytest.mark.parametrize("plays, tasks", [(100, 10), (300, 30)])
def test_trending_backfill_partition_count_scales_with_input(
    spark, plan_of, tables, plays, tasks
):
    data_dir = tables(
        scores=[play(id, on=id) for id in range(plays)],
        beatmaps=map(beatmap, range(plays)),
    )
    with settings(spark, {TASK_ROWS_CONF: "70"}):
        plan = plan_of("trending_backfill", data_dir)
        actual = rows_of(JOBS["trending_backfill"](spark, data_dir))
    assert re.search(
        rf"hashpartitioning\(beatmap_id#\w+, {tasks}\), REPARTITION_BY_NUM", plan
    )
    assert actual == [(T, id + 1, id, 1, None) for id in range(10)]


def test_high_pp_feed_pushes_down_filters_and_limits_before_final_shuffle(plan_of):
    plan = plan_of("high_pp_plays")
    (scan,) = find_table_scans(plan, "scores_ap")
    assert (
        "GreaterThanOrEqual(pp,500.0)" in scan
        and f"GreaterThan(time,{T - DAY})" in scan
    )
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_serving_cache_pushes_down_previous_record_as_pp_filter(plan_of):
    scans = find_table_scans(plan_of("serving_cache"), "scores")
    assert any(re.search(r"GreaterThanOrEqual\(pp,1\d\d\d", scan) for scan in scans)


@pytest.mark.parametrize("name", ["global_leaderboard", "country_leaderboard"])
def test_large_leaderboard_avoids_single_partition_shuffle(plan_of, name):
    plan = plan_of(name)
    assert "_slice" in re.search("Exchange hashpartitioning.*", plan)[0]
    assert "SinglePartition" not in plan


def test_sessionization_broadcasts_only_skewed_players_and_partitions_by_slot(plan_of):
    plan = plan_of("play_sessions")
    assert set(re.findall(r"BroadcastExchange.*\n\W*(\w+)", plan)) == {"LocalTableScan"}
    assert (
        re.search(r"hashpartitioning\(userid#\w+, slot", plan)
        and "SinglePartition" not in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "leaderboard_eligibility",
        "beatmap_play_stats",
        "trending_backfill",
        "activity_rollup",
        "orphan_audit",
    ],
)
def test_jobs_do_not_force_broadcast_of_users_or_beatmaps(plan_of, name):
    assert not re.search("Broadcast|SinglePartition", plan_of(name))


def test_beatmap_join_broadcasts_and_salts_only_hot_keys(plan_of):
    plan = plan_of("whitelist_review_queue")
    assert set(re.findall(r"BroadcastExchange.*\n\W*(\w+)", plan)) == {"LocalTableScan"}
    assert re.search(r"hashpartitioning\(beatmap_md5#\w+, _salt", plan)
    assert "SinglePartition" not in plan


def test_beatmap_join_spreads_hot_key_across_partitions_without_aqe(spark, as_if_large):
    plays = spark.range(9000).selectExpr(
        "id", "string(if(id < 6000, 0, id % 500)) AS beatmap_md5"
    )
    beatmaps = spark.range(400).selectExpr(
        "string(id) AS beatmap_md5", "id AS beatmap_id"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = on_maps(plays, beatmaps, "left")
        partition_sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 4000
    assert rows_of(joined) == rows_of(plays.join(beatmaps, "beatmap_md5", "left"))


def test_small_first_place_feed_pushes_down_score_ids_to_one_table(plan_of, tables):
    plan = plan_of(
        "recent_first_places", tables(scores_first=[make_first_place(77, rx=1)])
    )
    (scan,) = find_table_scans(plan, "scores_relax")
    assert "EqualTo(id,77)" in scan and not re.search(r"/scores(_ap)?\.parquet", plan)
