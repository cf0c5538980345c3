"""Test edge cases of the leaderboard rules against hand-computed values."""

import pytest

from tempoboard.plans import leaderboards
from tempoboard.settings import Publishing
from tempoboard.sql import load_sql
from tests.support import (
    DAY,
    T,
    assert_matches_sql,
    make_rating_change,
    entry,
    rating,
    rows_of,
    user,
)

SIXTY_DAYS = 60 * DAY


def test_eligibility_requires_public_user_and_pp_awarded_within_sixty_days(
    spark, tables
):
    data_dir = tables(
        users=[user(1), user(2, privileges=2), user(3, privileges=None)],
        user_stats=[
            rating(1, mode=0, latest_pp_awarded=T - SIXTY_DAYS),
            rating(1, mode=1, latest_pp_awarded=T - SIXTY_DAYS + 1),
            rating(1, mode=2, latest_pp_awarded=T + 1),
            rating(1, mode=3, latest_pp_awarded=None),
            rating(1, mode=4, pp=0),
            rating(1, mode=7),
            *map(rating, (2, 3, 4)),
        ],
    )
    result_df = leaderboards.leaderboard_eligibility(spark, data_dir)
    assert rows_of(result_df.where("eligible"), "user_id", "mode") == [(1, 1), (1, 2)]
    actual = rows_of(result_df.where("NOT eligible"), "user_id", "mode")
    assert actual == [(1, 0), (1, 3), (2, 0), (3, 0)]


def test_ties_are_broken_by_user_id_as_string(spark, tables):
    data_dir = tables(
        users=map(user, (1, 9, 10)), user_stats=[rating(1, 200), rating(9), rating(10)]
    )
    ranks_df = leaderboards.global_leaderboard(spark, data_dir)
    assert rows_of(ranks_df, "rank", "user_id") == [(1, 1), (2, 9), (3, 10)]


def test_country_leaderboard_excludes_only_unknown_country(spark, tables):
    countries = dict(enumerate(["XX", None, "Us", "uS", "", "É"], start=1))
    data_dir = tables(
        users=[user(id, country=country) for id, country in countries.items()],
        user_stats=map(rating, countries),
    )
    ranks_df = leaderboards.country_leaderboard(spark, data_dir)
    expected = [("", 1, 5), ("us", 1, 4), ("us", 2, 3), ("é", 1, 6)]
    assert rows_of(ranks_df, "country", "rank", "user_id") == expected


def test_refresh_keeps_stale_entries_and_sweep_removes_them(spark, tables, out_dir):
    data_dir = tables(
        users=[
            user(1),
            user(2, country="JP"),
            user(3, privileges=0, country="XX"),
            user(4, country="XX"),
        ],
        user_stats=[rating(1, 0), rating(2), rating(3), rating(4)],
        boards=[
            entry(1),
            entry(2, "de"),
            entry(3),
            entry(3, "xx"),
            entry(4, "xx"),
            entry(5),
        ],
    )
    current_entries = [(2, "", 100), (2, "jp", 100), (4, "", 100)]
    stale_entries = [(1, "", 1), (2, "de", 1), (4, "xx", 1), (5, "", 1)]
    for _ in range(2):
        boards_df = leaderboards.refresh_leaderboards(spark, data_dir, out_dir=out_dir)
        assert rows_of(boards_df, "user_id", "country", "pp") == sorted(
            current_entries + stale_entries
        )

    removed_df = leaderboards.sweep_stale_board_entries(
        spark, data_dir, out_dir=out_dir
    )
    expected_reasons = [
        (1, "no_rating"),
        (2, "moved"),
        (4, "unknown_country"),
        (5, "no_user"),
    ]
    assert rows_of(removed_df, "user_id", "reason") == expected_reasons
    assert leaderboards.sweep_stale_board_entries(
        spark, data_dir, out_dir=out_dir
    ).isEmpty()


def test_commands_use_prefixed_keys_and_deltas_skip_noops(spark, tables):
    data_dir = tables(
        users=[user(1, country=""), user(2, country=None, privileges=0)],
        user_stats=[rating(1, mode=5), rating(2, mode=8)],
        boards=[entry(1, pp=100, mode=5), entry(2, mode=8)],
    )
    publishing = Publishing(board_prefix="game:")
    sink_dfs = []
    delta_commands = [
        ("game:autoboard:std", 2, "delete", None),
        ("game:relaxboard:taiko:", 1, "upsert", 100),
    ]
    noop_commands = [
        ("game:autoboard:std:xx", 2, "delete", None),
        ("game:relaxboard:taiko", 1, "upsert", 100),
    ]
    commands_df = leaderboards.leaderboard_changes(
        spark, data_dir, publishing=publishing, sink=sink_dfs.append
    )
    assert rows_of(commands_df) == sorted(delta_commands + noop_commands)
    assert rows_of(sink_dfs[0].selectExpr("inline(commands)")) == rows_of(commands_df)
    actual = rows_of(
        leaderboards.leaderboard_deltas(spark, data_dir, publishing=publishing)
    )
    assert actual == delta_commands


def test_country_activity_counts_user_once_per_mode_and_can_become_empty(
    spark, tables, out_dir
):
    data_dir = tables(
        users=[
            user(1, country="de"),
            user(2, country="é"),
            user(3, country="USA"),
            user(4, country="xx"),
        ],
        user_stats=[
            rating(1, 0),
            rating(1, mode=1),
            rating(1, mode=7),
            *map(rating, (2, 3, 4)),
        ],
    )
    activity_df = leaderboards.country_activity(spark, data_dir, out_dir=out_dir)
    assert rows_of(activity_df) == [("DE", 3, 1), ("É", 1, 2)]
    later_df = leaderboards.country_activity(
        spark, data_dir, out_dir=out_dir, as_of=T + SIXTY_DAYS
    )
    assert later_df.isEmpty()


def test_older_change_never_overwrites_newer_change_across_merges(
    spark, tables, out_dir
):
    newer = [make_rating_change(5, 1, None), make_rating_change(4, 3, 40)]
    older = [make_rating_change(1, 1, 10), make_rating_change(6, 3, 60)]
    for batch in (newer, older, newer):
        data_dir = tables(user_stats=[rating(1), rating(2)], user_stats_changes=batch)
        merged_df = leaderboards.merge_stat_changes(spark, data_dir, out_dir=out_dir)
    expected = [(1, None, 5, "updated"), (2, 100, None, "kept"), (3, 60, 6, "inserted")]
    assert rows_of(merged_df, "user_id", "pp", "change_seq", "action") == expected


def test_rerunning_one_day_of_rank_history_overwrites_only_that_day(
    spark, tables, out_dir
):
    snapshot = {
        "users": [user(1), user(2)],
        "user_stats": [rating(1, 200), rating(2, 100)],
    }
    leaderboards.daily_rank_history(
        spark, tables(**snapshot), out_dir=out_dir, last_day=T + 2 * DAY
    )
    corrected_dir = tables(
        **snapshot, user_stats_changes=[make_rating_change(1, 2, 300)]
    )
    history_df = leaderboards.daily_rank_history(
        spark, corrected_dir, out_dir=out_dir, first_day=T + DAY, last_day=T + DAY
    )
    expected = [(T, 2, None), (T + DAY, 1, 2), (T + 2 * DAY, 2, 2)]
    assert (
        rows_of(history_df.where("user_id = 2"), "as_of", "rank", "previous_rank")
        == expected
    )


@pytest.mark.parametrize("first_day", [T + 1, T - DAY])
def test_rank_history_rejects_non_midnight_or_pre_snapshot_start(
    spark, empty, first_day
):
    with pytest.raises(ValueError, match="midnight"):
        leaderboards.daily_rank_history(spark, empty, first_day=first_day)


def test_rank_history_starts_from_snapshot_even_after_merge(spark, crowded, out_dir):
    leaderboards.merge_stat_changes(spark, crowded, out_dir=out_dir)
    history_df = leaderboards.daily_rank_history(spark, crowded, out_dir=out_dir)
    assert_matches_sql(history_df, crowded, load_sql("daily_rank_history"))
