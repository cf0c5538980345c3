"""Tests for ties, nulls and window boundaries in reports, with hand-computed expected results."""

from datetime import date

from tempoboard.plans import activity, housekeeping, leaderboards, maps, moderation
from tests.support import (
    AUTOPILOT_IDS,
    DAY,
    WEEK,
    T,
    make_badge,
    beatmap,
    make_auto_increment_row,
    entry,
    make_first_place,
    make_log_entry,
    play,
    rating,
    rows_of,
    user,
)

INACTIVITY_CUTOFF = T - 60 * DAY
NEW_YEAR = T - 30 * DAY


def test_country_standings_use_lower_median_and_break_ties_lexicographically(
    spark, tables
):
    countries = {
        9: "DE",
        10: "de",
        11: "De",
        12: "DE",
        20: "",
        30: "XX",
        31: None,
        40: "JP",
    }
    ratings = {9: 40, 10: 40, 11: 5, 12: 15, 20: 100, 30: 999, 31: 999}
    data_dir = tables(
        users=[user(id, country=country) for id, country in countries.items()],
        user_stats=[
            *map(rating, ratings, ratings.values()),
            rating(40, latest_pp_awarded=INACTIVITY_CUTOFF),
        ],
    )
    assert rows_of(leaderboards.country_standings(spark, data_dir)) == [
        (0, "", 1, 100, 100, 20, 0.5, 2),
        (0, "de", 4, 100, 15, 9, 0.5, 1),
    ]


def test_rank_movement_lists_entries_exits_and_swaps(spark, tables):
    data_dir = tables(
        users=map(user, (1, 2, 9, 10)),
        boards=[
            entry(1, pp=90),
            entry(10, pp=80),
            entry(9, pp=70),
            entry(2, "de", pp=99),
        ],
        user_stats=[
            rating(1, latest_pp_awarded=INACTIVITY_CUTOFF),
            rating(2, 5),
            rating(9),
            rating(10),
        ],
    )
    assert rows_of(leaderboards.rank_movement(spark, data_dir)) == [
        (0, 1, 90, 1, None, None, None),
        (0, 2, None, None, 5, 3, None),
        (0, 9, 70, 3, 100, 1, 2),
        (0, 10, 80, 2, 100, 2, 0),
    ]


def test_profiles_have_null_ranks_for_inactive_player_or_missing_country(spark, tables):
    data_dir = tables(
        users=[user(1), user(2, country=None), user(3), user(4, privileges=2)],
        user_stats=[
            rating(1, mode=4),
            rating(2, mode=4),
            rating(3, latest_pp_awarded=INACTIVITY_CUTOFF),
            rating(4),
        ],
        scores_relax=[
            play(1, pp=10.5),
            play(2, pp=99.0, completed=2),
            play(3, pp=None),
        ],
        scores=[play(1, pp=500.0)],
        scores_first=[make_first_place(1, rx=1), make_first_place(1)],
    )
    assert rows_of(leaderboards.player_profiles(spark, data_dir)) == [
        (1, 4, "player1", 100, 2, 1, 3, 10.5, 1),
        (2, 4, "player2", 100, 1, None, 0, None, 0),
        (3, 0, "player3", 100, None, None, 0, None, 0),
    ]


def test_beatmap_leaderboard_deduplicates_players_and_counts_beyond_top_ten(
    spark, tables
):
    tied_plays = [play(id, id) for id in range(1, 12)]
    other_plays = [
        play(20, 11, pp=100.1),
        play(21, 1),
        play(22, 12, pp=None),
        play(23, 13, pp=900.0),
    ]
    data_dir = tables(
        users=map(user, range(1, 13)),
        beatmaps=[beatmap(1)],
        scores=tied_plays + other_plays,
    )
    actual = rows_of(
        maps.beatmap_leaderboards(spark, data_dir), "position", "score_id", "players"
    )
    assert actual == [
        (position, id, 11) for position, id in enumerate([20, *range(1, 10)], 1)
    ]


def test_best_plays_with_equal_pp_share_map_rank(spark, tables):
    data_dir = tables(
        users=map(user, (1, 2, 3)),
        beatmaps=[beatmap(1), beatmap(2, ranked=3), beatmap(3, ranked=None)],
        scores=[
            play(1, 2),
            play(2, 1, on=2),
            play(3, 1),
            play(4, 1),
            play(5, 3, pp=1.0),
            play(6, on=3),
        ],
    )
    best_plays = maps.player_best_plays(spark, data_dir)
    expected = [(1, 1, 2, 1), (1, 2, 3, 1), (2, 1, 1, 1), (3, 1, 5, 3)]
    assert rows_of(best_plays, "userid", "position", "score_id", "map_rank") == expected


def test_beatmap_stats_at_weekly_window_boundaries(spark, tables):
    scores = [
        play(1, 1, time=T - WEEK + 1, mods=8, accuracy=90.0),
        play(2, 1, time=T - WEEK, mods=4, accuracy=None),
        play(3, None, time=T - 2 * WEEK, mods=None, accuracy=80.0),
        play(4, 2, time=None, mods=None, completed=2),
    ]
    data_dir = tables(beatmaps=[beatmap(1), beatmap(2)], scores=scores)
    expected = [(1, 4, 2, 3, 85.0, 4, 1, 1), (2, 0, 0, 0, None, None, 0, 0)]
    assert rows_of(maps.beatmap_play_stats(spark, data_dir)) == expected


def test_equal_first_place_counts_share_rank(spark, tables):
    user_ids = [1, 1, 2, 3, 4, None, 2]
    data_dir = tables(
        users=[user(1), user(2), user(3), user(4, privileges=1)],
        beatmaps=[*map(beatmap, range(6)), beatmap(6, ranked=0)],
        scores_first=[
            make_first_place(1, user_id, on=id) for id, user_id in enumerate(user_ids)
        ],
    )
    standings = maps.first_place_standings(spark, data_dir)
    expected = [(1, 2, 0.5, 1), (2, 1, 0.25, 2), (3, 1, 0.25, 2)]
    assert rows_of(standings, "userid", "first_places", "share", "rank") == expected


def test_new_record_requires_strictly_higher_pp(spark, tables):
    score_values = [
        (5, 10, 50.0),
        (1, 20, 50.0),
        (2, 30, 60.0),
        (3, 30, 70.0),
        (4, 0, 99.0),
        (6, 40, None),
    ]
    scores = [play(id, time=time, pp=pp) for id, time, pp in score_values]
    data_dir = tables(users=[user(1)], beatmaps=[beatmap(1)], scores=scores)
    history = rows_of(
        maps.top_play_history(spark, data_dir),
        "record_no",
        "score_id",
        "plays_survived",
    )
    assert history == [(1, 5, 1), (2, 2, 0), (3, 3, 0)]


def test_trending_backfill_counts_midnight_play_on_that_day_and_next_six(spark, tables):
    scores = [
        play(1, time=T - WEEK),
        play(2, on=2, time=T - 2 * DAY + 1),
        play(3, time=T + 1),
    ]
    data_dir = tables(
        beatmaps=[beatmap(1), beatmap(2)], scores=scores, scores_ap=[play(1, time=None)]
    )
    assert rows_of(maps.trending_backfill(spark, data_dir)) == [
        (T - WEEK, 1, 1, 1, None),
        *[(T - days * DAY, 1, 1, 1, 1) for days in range(6, 0, -1)],
        (T - DAY, 2, 2, 1, None),
        (T, 1, 2, 1, 2),
    ]


def test_lift_is_ratio_of_country_share_to_share_of_all_eligible_plays(spark, tables):
    countries = {1: "de", 2: "DE", 3: "JP", 4: "xx", 5: None}
    user_map_pairs = [(1, 1), (2, 2), (3, 2), (3, 2), (4, 1), (5, 1)]
    data_dir = tables(
        users=[user(id, country=country) for id, country in countries.items()],
        beatmaps=[beatmap(1), beatmap(2)],
        scores=[
            *[play(id, *pair) for id, pair in enumerate(user_map_pairs)],
            play(9, time=T - WEEK),
        ],
    )
    expected = [("DE", 1, 1, 1, 2.0), ("DE", 2, 2, 1, 2 / 3), ("JP", 1, 2, 2, 4 / 3)]
    assert rows_of(maps.trending_by_country(spark, data_dir)) == expected


def test_active_player_windows_span_exactly_7_and_60_days(spark, tables):
    registration_times = {1: 5, 2: NEW_YEAR + DAY - 1, 3: 0, 4: None}
    data_dir = tables(
        users=[
            user(id, register_datetime=time) for id, time in registration_times.items()
        ],
        scores=[
            play(1, 7, time=NEW_YEAR),
            play(2, 7, time=NEW_YEAR + DAY - 1),
            play(3, time=0),
        ],
        scores_ap=[play(1, None, time=NEW_YEAR + 60 * DAY)],
    )
    daily_rows = rows_of(activity.daily_site_activity(spark, data_dir))
    assert daily_rows[0] == (date(2024, 1, 1), 2, 1, 1, 1, 1, 2)
    assert [row[1:] for row in daily_rows[1:]] == [
        *[(0, 0, 1, 1, 0, 2)] * 6,
        *[(0, 0, 0, 1, 0, 2)] * 53,
        (1, 0, 0, 0, 0, 2),
    ]


def test_rollup_counts_distinct_players_in_every_subtotal(spark, tables):
    data_dir = tables(
        users=[user(1, country=None), user(2, privileges=0)],
        scores=[
            play(1, time=NEW_YEAR - 1, completed=2),
            play(2, time=NEW_YEAR),
            play(3, 2),
        ],
        scores_ap=[play(1, play_mode=1)],
    )
    metrics_by_month = {
        "2023-12": (1, 1, 0, None),
        "2024-01": (1, 1, 1, 95.0),
        "all": (2, 1, 1, 95.0),
    }
    assert rows_of(activity.activity_rollup(spark, data_dir)) == [
        (month, mode, country, *metrics)
        for month, metrics in metrics_by_month.items()
        for mode in ("0", "all")
        for country in ("XX", "all")
    ]


def test_retention_ignores_plays_before_registration(spark, tables):
    registration_times = {1: NEW_YEAR - 1, 2: NEW_YEAR - 1, 3: NEW_YEAR, 4: 0}
    play_times = [
        (1, NEW_YEAR - 2),
        (1, NEW_YEAR),
        (1, T),
        (2, None),
        (3, NEW_YEAR),
        (4, T),
    ]
    data_dir = tables(
        users=[
            user(id, register_datetime=time) for id, time in registration_times.items()
        ],
        scores=[
            play(id, userid, time=time) for id, (userid, time) in enumerate(play_times)
        ],
    )
    assert rows_of(activity.registration_retention(spark, data_dir)) == [
        (date(2023, 12, 1), 0, 2, 0, 0.0),
        (date(2023, 12, 1), 1, 2, 1, 0.5),
        (date(2024, 1, 1), 0, 1, 1, 1.0),
    ]


def test_review_queue_uses_unrounded_pp_and_per_variant_whitelist_mask(spark, tables):
    data_dir = tables(
        users=[user(1, whitelist=1), user(2, whitelist=None)],
        beatmaps=[beatmap(1)],
        scores=[
            play(1, 1, pp=900.0),
            play(2, 2, pp=699.9),
            play(4, 2, pp=700.0),
            play(3, 2, pp=700.0),
        ],
        scores_ap=[play(1, 1, pp=500.0)],
        rap_logs=[make_log_entry(1, 2), make_log_entry(2, 2), make_log_entry(3, None)],
    )
    expected = [(1, 8, 1, 1, 500.0, 0), (2, 0, 2, 3, 700.0, 2)]
    assert rows_of(moderation.whitelist_review_queue(spark, data_dir)) == expected


def test_percentiles_are_discrete_and_null_for_empty_modes(spark, tables):
    scores = [*[play(id, pp=id * 100.0) for id in range(1, 11)], play(11, pp=None)]
    data_dir = tables(users=[user(1)], beatmaps=[beatmap(1)], scores=scores)
    review = rows_of(moderation.high_pp_threshold_review(spark, data_dir))
    assert review[0] == (0, 700, 10, 4, 500.0, 900.0, 1000.0)
    assert len(review) == 8 and review[-1] == (8, 500, 0, 0, None, None, None)


def test_orphan_audit_counts_nulls_separately_and_matches_score_ids_per_table(
    spark, tables
):
    data_dir = tables(
        users=[user(1)],
        beatmaps=[beatmap(1)],
        user_badges=[
            make_badge(1, 1),
            make_badge(7, 1),
            make_badge(7, 1),
            make_badge(None, 1),
        ],
        scores=[play(1), play(2, beatmap_md5="")],
        scores_first=[
            make_first_place(1),
            make_first_place(1, rx=1),
            make_first_place(1, rx=5),
            make_first_place(None, rx=2),
        ],
    )
    audit = {
        row[:2]: row[2:] for row in rows_of(housekeeping.orphan_audit(spark, data_dir))
    }
    assert len(audit) == 13 and audit["boards", "user_id"] == (0, 0, 0, 0)
    assert (
        audit["user_badges", "user_id"]
        == audit["scores_first", "scoreid"]
        == (4, 1, 2, 1)
    )
    assert audit["scores", "beatmap_md5"] == (2, 0, 1, 1)


def test_id_gaps_are_exact_beyond_double_precision(spark, tables):
    data_dir = tables(
        scores=map(play, (7, 499_999_999)),
        scores_ap=[play(AUTOPILOT_IDS + n) for n in (1, 2, 4, 200)],
        table_sequences=[
            make_auto_increment_row("scores_ap", AUTOPILOT_IDS + 205),
            make_auto_increment_row("scores", 9, "staging"),
        ],
    )
    assert rows_of(housekeeping.score_counter_reconciliation(spark, data_dir)) == [
        ("scores", None, 0, 2, 2, 0, 0, 0),
        ("scores_ap", 205, 201, 4, 0, 2, 196, 195),
        ("scores_relax", None, 0, 0, 0, 0, 0, 0),
    ]


def test_lateness_buckets_include_upper_bound(spark, tables):
    delays = [0, 0, 1800, 1801, DAY, WEEK, WEEK + 1]
    scores = [play(n << 20, time=T - delay) for n, delay in enumerate(delays)]
    data_dir = tables(
        scores=[*scores, play(1, time=0), play(2, time=None)],
        scores_ap=[play(9, time=5)],
    )
    assert rows_of(housekeeping.late_play_report(spark, data_dir)) == [
        ("scores", "day", 2, DAY),
        ("scores", "half_hour", 1, 1800),
        ("scores", "later", 1, WEEK + 1),
        ("scores", "on_time", 2, 0),
        ("scores", "week", 1, WEEK),
        ("scores_ap", "on_time", 1, 0),
    ]


def test_accounts_are_linked_transitively_but_not_by_nulls_or_across_tables(
    spark, tables
):
    ineligible_overrides = [{"mods": None}, {"pp": 0.0}]
    data_dir = tables(
        users=[user(1, privileges=None), user(2, privileges=2)],
        scores=[play(1, 1), play(2, 2, time=0), play(3, 2)],
        scores_relax=[play(1, 2, on=2), play(2, 3, on=2), play(3, 4)],
        scores_ap=[play(id, id, **ineligible_overrides[id % 2]) for id in range(5, 9)],
    )
    expected = [(1, 1, 3, 1), (2, 1, 3, 1), (3, 1, 3, 1)]
    assert rows_of(moderation.linked_account_groups(spark, data_dir)) == expected
