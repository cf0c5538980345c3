"""Test per-table ingestion of a new export on top of the tables stored by earlier jobs."""

import pytest

from tempoboard.plans import cycle, leaderboards, maps
from tempoboard.plans.exports import compute_fingerprints, ingest_export
from tempoboard.sources import open_tables
from tempoboard.sources.schemas import DATABASE_TABLES, USER_BADGES, USER_STATS
from tempoboard.workspace import Workspace
from tests.support import (
    T,
    make_badge,
    beatmap,
    make_rating_change,
    make_first_place,
    play,
    rating,
    rows_of,
    user,
    collect_sorted_values,
)

SOURCE_ROWS = {
    "users": [user(1), user(2, privileges=0), user(3)],
    "user_stats": [rating(1, 100)],
    "user_stats_changes": [make_rating_change(1, 1, 150)],
    "beatmaps": [beatmap(1)],
    "scores": [play(1, 1, pp=50.0), play(2, 2), play(3, 3, pp=10.0)],
    "scores_first": [make_first_place(2, 2)],
}


@pytest.mark.parametrize(
    "cycle_before", [False, True], ids=["first_cycle", "later_cycle"]
)
@pytest.mark.parametrize(
    "news, expected",
    [
        ({"user_stats": [rating(1, 900)]}, ("900", "1")),
        ({"scores_first": [make_first_place(3, 3)]}, ("150", "3")),
    ],
    ids=["ratings", "first_places"],
)
def test_export_refreshes_changed_table_and_preserves_other_stored_tables(
    spark, tables, out_dir, cycle_before, news, expected
):
    def run_cycle_and_get_values(export_dir, as_of):
        published_df = cycle.run_cycle(spark, export_dir, out_dir=out_dir, as_of=as_of)
        values = dict(rows_of(published_df, "name", "value"))
        return values["0:global:"], values["first_places:0"]

    leaderboards.merge_stat_changes(spark, tables(**SOURCE_ROWS), out_dir=out_dir)
    maps.reassign_first_places(spark, tables(**SOURCE_ROWS), out_dir=out_dir)
    if cycle_before:
        assert run_cycle_and_get_values(tables(**SOURCE_ROWS), T) == ("150", "1")
    assert run_cycle_and_get_values(tables(**SOURCE_ROWS | news), T + 1800) == expected


def test_merge_resumes_on_same_export_and_resets_on_new_ratings(spark, tables, out_dir):
    def run_merge(**overrides):
        merged_df = leaderboards.merge_stat_changes(
            spark, tables(**SOURCE_ROWS | overrides), out_dir=out_dir
        )
        return rows_of(merged_df, "user_id", "pp", "action")

    assert (
        run_merge()
        == run_merge(user_stats_changes=[make_rating_change(0, 1, 5)])
        == [(1, 150, "updated")]
    )
    actual = run_merge(
        user_stats=[rating(1, 900)], user_stats_changes=[make_rating_change(2, 3, 30)]
    )
    assert actual == [(1, 900, "kept"), (3, 30, "inserted")]


def test_stored_tables_of_unknown_origin_are_replaced_only_if_export_differs(
    spark, tables, out_dir
):
    preloaded = Workspace.open(spark, tables(**SOURCE_ROWS), out_dir)
    for spec in DATABASE_TABLES:
        preloaded = preloaded.replace(spec, preloaded.read(spec))
    preloaded = preloaded.publish()
    overrides = {
        "users": [user(7)],
        "beatmaps": [beatmap(7)],
        "scores": [*SOURCE_ROWS["scores"], play(7)],
    }
    workspace = ingest_export(
        Workspace.open(spark, tables(**SOURCE_ROWS | overrides), out_dir)
    )
    assert (
        collect_sorted_values(workspace.users, "id")
        == collect_sorted_values(workspace.beatmaps, "beatmap_id")
        == [7]
    )
    assert collect_sorted_values(workspace.plays, "id") == [1, 2, 3, 7]
    assert workspace.user_stats.inputFiles() == preloaded.user_stats.inputFiles()


def test_stored_table_is_preserved_when_missing_from_export(
    spark, tables, out_dir, tmp_path
):
    leaderboards.merge_stat_changes(spark, tables(**SOURCE_ROWS), out_dir=out_dir)
    workspace = ingest_export(
        Workspace.open(spark, str(tmp_path), out_dir), changing=[]
    )
    assert collect_sorted_values(workspace.user_stats, "pp") == [150]


def test_fingerprint_ignores_row_order_but_detects_duplicates_and_null_position(
    spark, tables
):
    def get_fingerprint(spec, *rows):
        return compute_fingerprints(
            open_tables(spark, tables(**{spec.name: rows})), [spec]
        )[spec]

    badge_a = make_badge(1, 36)
    badge_b = make_badge(2, 59)
    assert get_fingerprint(USER_BADGES, badge_a, badge_b) == get_fingerprint(
        USER_BADGES, badge_b, badge_a
    )
    assert (
        len(
            {
                get_fingerprint(USER_BADGES),
                get_fingerprint(USER_BADGES, badge_a),
                get_fingerprint(USER_BADGES, badge_a, badge_a),
            }
        )
        == 3
    )
    swapped = rating(1, None, latest_pp_awarded=5), rating(1, 5, latest_pp_awarded=None)
    assert get_fingerprint(USER_STATS, swapped[0]) != get_fingerprint(
        USER_STATS, swapped[1]
    )
