"""Test edge cases of the homepage feeds, records, totals and cache against hand-computed values."""

import json

import pytest

from tempoboard.functions.times import iso_time
from tempoboard.operators.totals import MissingCounterError
from tempoboard.plans import homepage
from tempoboard.settings import Publishing
from tempoboard.sinks.schemas import CACHE
from tempoboard.workspace import Workspace
from tests.support import (
    AUTOPILOT_IDS,
    DAY,
    WEEK,
    T,
    beatmap,
    make_auto_increment_row,
    make_first_place,
    play,
    rating,
    rows_of,
    settings,
    user,
    collect_sorted_values,
)


def test_counters_stay_exact_beyond_double_precision(spark, empty):
    assert (
        collect_sorted_values(
            homepage.submitted_score_counts(spark, empty), "submitted"
        )
        == [100] * 3
    )


@pytest.mark.parametrize(
    "autopilot",
    [
        make_auto_increment_row("scores_ap", None),
        make_auto_increment_row("scores_ap", 5, "staging"),
    ],
)
def test_missing_counter_raises_error(spark, tables, autopilot):
    data_dir = tables(
        table_sequences=[
            make_auto_increment_row("scores", 1),
            make_auto_increment_row("scores_relax", 1),
            autopilot,
        ]
    )
    with pytest.raises(MissingCounterError, match="for scores_ap$"):
        homepage.submitted_score_counts(spark, data_dir)


def test_top_plays_require_ranked_map_and_player_whitelisted_for_variant(spark, tables):
    data_dir = tables(
        users=[user(1, whitelist=1), user(2, whitelist=2, username=None), user(3)],
        beatmaps=[beatmap(1), beatmap(2, ranked=3)],
        scores=[
            play(1, 1, pp=700.5, time=0),
            play(2, 3, pp=700.5),
            play(3, 2, pp=900.0),
        ],
        scores_relax=[play(1, 3, on=2), play(2, 3, play_mode=1), play(3, 3, pp=None)],
        scores_ap=[play(1, 1, pp=900.0), play(2, 2, pp=701.5)],
    )
    expected = [
        ("scores", 1, "player1", 700),
        ("scores_ap", 2, None, 702),
        ("scores_relax", 0, "", 0),
    ]
    assert rows_of(homepage.top_plays(spark, data_dir)) == expected


def test_first_place_joins_to_score_table_of_its_variant(spark, tables):
    data_dir = tables(
        users=[user(1), user(2, privileges=1)],
        beatmaps=[beatmap(1, ranked=0), beatmap(2)],
        scores=[play(7, pp=10.0)],
        scores_relax=[play(7, userid=2, on=2, pp=20.0, completed=0, time=None)],
        scores_first=[
            make_first_place(7, rx=1, mode=2),
            make_first_place(7, rx=1, mode=3),
            make_first_place(7, userid=2),
        ],
    )
    feed_df = homepage.recent_first_places(spark, data_dir)
    actual = rows_of(feed_df, "mode", "userid", "beatmap_id", "pp", "score_time")
    assert actual == [(6, 1, 1, 20.0, None)]


@pytest.mark.parametrize("job", [homepage.recent_first_places, homepage.top_plays])
def test_first_places_and_top_plays_are_independent_of_as_of(spark, crowded, job):
    assert rows_of(job(spark, crowded, as_of=0)) == rows_of(
        job(spark, crowded, as_of=2 * T)
    )


def test_high_pp_feed_selects_plays_by_recency_not_pp(spark, tables):
    data_dir = tables(
        users=[user(1)],
        beatmaps=[beatmap(1, ranked=3)],
        scores=[
            *[play(id, pp=700.0, time=T - id) for id in range(1, 11)],
            play(11, pp=2000.0, time=T - 11),
            play(12, pp=699.6, time=T),
            play(13, pp=600.0, play_mode=3, time=T - DAY + 1),
            play(14, pp=600.0, play_mode=3, time=T - DAY),
        ],
    )
    feed = rows_of(homepage.high_pp_plays(spark, data_dir), "mode", "position", "id")
    assert feed == [*[(0, id, id) for id in range(1, 11)], (3, 1, 13)]


def test_trending_counts_all_plays_in_last_week_regardless_of_user(spark, tables):
    data_dir = tables(
        beatmaps=[beatmap(1), beatmap(2, ranked=3), beatmap(3, ranked=5)],
        scores=[play(1, time=T - WEEK), play(2, time=T - WEEK + 1), play(3, on=3)],
        scores_ap=[
            play(1, None, on=2, completed=0),
            play(2, on=2, play_mode=3, time=T + DAY),
        ],
    )
    trending_df = homepage.trending_beatmaps(spark, data_dir)
    assert rows_of(trending_df, "position", "beatmap_id", "play_count") == [
        (1, 2, 2),
        (2, 1, 1),
    ]


@pytest.mark.parametrize(("seconds", "years"), [(63071999, 1), (63072000, 2)])
def test_totals_count_public_users_and_whole_years(spark, tables, seconds, years):
    data_dir = tables(
        users=[
            user(1, register_datetime=T - DAY),
            user(2, register_datetime=T - DAY + 1),
            user(3, register_datetime=T, privileges=2),
        ],
        user_stats=[rating(1, mode=7, playtime=seconds), rating(3, playtime=10**9)],
        beatmaps=[beatmap(status, ranked=status) for status in range(6)],
    )
    assert rows_of(homepage.site_totals(spark, data_dir)) == [(2, 2, years, 1)]


def test_iso_time_formats_as_utc_during_session_time_zone_dst_gap(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        formatted = (
            spark.range(1711852200, 1711852201).select(iso_time("id")).first()[0]
        )
    assert formatted == "2024-03-31T02:30:00+00:00"


def test_homepage_cache_preserves_nulls_long_ids_and_unrelated_keys(
    spark, tables, out_dir
):
    data_dir = tables(
        users=[user(1, country=None)],
        beatmaps=[beatmap(1)],
        scores_ap=[play(AUTOPILOT_IDS + 1, pp=500.5, time=T)],
    )
    options = {
        "out_dir": out_dir,
        "publishing": Publishing(counter_prefix="game:", site_prefix="web:"),
    }
    homepage.submitted_score_counts(spark, data_dir, **options)
    homepage.top_plays(spark, data_dir, **options)
    homepage.homepage_cache(spark, data_dir, **options)

    cache_rows = rows_of(Workspace.open(spark, data_dir, out_dir).read(CACHE))
    values = dict(cache_rows)
    assert len(cache_rows) == len(values) == 35
    assert (values["game:submitted_scores_ap"], values["web:top:scores_ap:pp"]) == (
        "100",
        "500",
    )
    assert values["web:high_pp:0"] == values["web:high_pp_plays_24h"] == "[]"
    (feed_item,) = json.loads(values["web:high_pp:8"])
    assert list(feed_item.items())[:6] == [
        ("id", AUTOPILOT_IDS + 1),
        ("userid", 1),
        ("pp", 500.0),
        ("time", "2024-01-31T00:00:00+00:00"),
        ("username", "player1"),
        ("country", None),
    ]
