"""Tests for maintenance cycle step ordering and the state after failed or concurrent runs."""

from pathlib import Path

import pytest

from tempoboard.operators.totals import MissingCounterError
from tempoboard.plans import cycle, delivery
from tempoboard.plans.exports import ingest_export
from tempoboard.plans.maintenance import (
    NO_PRECOMPUTED_INPUTS,
    MaintenanceSteps,
    precompute_cycle_inputs,
)
from tempoboard.settings import DEFAULT_PUBLISHING
from tempoboard.sinks.schemas import CACHE, COUNTRY_LIST, OUTBOX
from tempoboard.sources.schemas import (
    BOARDS,
    RAP_LOGS,
    SCORE_TABLES,
    USER_BADGES,
    USER_STATS,
    USERS,
)
from tempoboard.sources.tables import MissingTableError
from tempoboard.storage.versions import ConflictError
from tempoboard.workspace import Workspace
from tests.support import (
    DAY,
    ScanCountingTables,
    T,
    make_badge,
    beatmap,
    make_first_place,
    play,
    rating,
    rows_of,
    user,
    write_tables,
)

OUTPUT_TABLES = (USERS, USER_BADGES, BOARDS, RAP_LOGS, OUTBOX, COUNTRY_LIST, CACHE)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("cycle"),
        users=[user(1, frozen=T), user(2, privileges=7)],
        user_stats=[rating(1), rating(2)],
        user_badges=[make_badge(2, 36)],
        beatmaps=[beatmap(1)],
        scores=[play(1, 1, pp=900.0), play(2, 2, pp=800.0)],
        scores_first=[make_first_place(1)],
    )


@pytest.fixture(scope="module")
def unbroken(spark, folder):
    """Return the workspace before and after one successful cycle."""
    initial_workspace = ingest_export(Workspace.open(spark, folder))
    return initial_workspace, cycle.maintain(initial_workspace, T)


def test_newly_restricted_user_is_counted_only_in_country_list(unbroken):
    _, workspace = unbroken
    published = {
        (name, member): value
        for _, name, member, value in rows_of(cycle.list_published_outputs(workspace))
    }
    assert published["country_list", "DE"] == "2"
    board_keys = [key for key in published if key[0].startswith("0:")]
    assert board_keys == [("0:country:de", "2"), ("0:global:", "2")]
    cache_keys = ["top:scores:id", "high_pp:0", "first_places:0", "registered_users"]
    assert [published[key, ""] for key in cache_keys] == ["2", "2", "", "1"]


def test_failed_step_skips_remaining_steps(spark, tables):
    completed_steps = []
    with pytest.raises(MissingCounterError):
        cycle.maintain(
            Workspace.open(spark, tables(table_sequences=[])),
            T,
            after_step=completed_steps.append,
        )
    assert completed_steps == [
        "refresh_leaderboards",
        "rebuild_country_list",
        "keep_up_supporters",
    ]


def test_second_concurrent_cycle_raises_conflict(unbroken):
    with pytest.raises(ConflictError):
        cycle.maintain(unbroken[0], T)


@pytest.mark.parametrize("as_of", [None, T - 1])
def test_rejects_missing_or_earlier_as_of(unbroken, as_of):
    with pytest.raises(ValueError, match="clock"):
        cycle.maintain(unbroken[1], as_of)


def test_missing_table_fails_before_any_write(spark, tmp_path, out_dir):
    with pytest.raises(MissingTableError):
        cycle.run_cycle(spark, str(tmp_path), out_dir=out_dir)
    assert not Path(out_dir).exists()


def test_export_ingestion_is_idempotent(unbroken):
    assert rows_of(ingest_export(unbroken[1]).users) == rows_of(unbroken[1].users)
    assert ingest_export(unbroken[1]).user_badges.isEmpty()


def test_second_cycle_ingests_new_accounts_and_freezes_and_preserves_log(spark, tables):
    old_users = [
        user(1, frozen=T),
        user(2, frozen=T),
        user(3),
        user(4),
        user(6, frozen=T),
    ]
    new_users = [
        user(1, frozen=T),
        user(2, frozen=T, privileges=19),
        user(3, frozen=T + 5),
        user(5),
    ]
    new_users += [user(6, frozen=T + 9)]
    ratings = [rating(id) for id in range(1, 7)]
    exports = {
        T: tables(users=old_users, user_stats=ratings),
        T + 9: tables(users=new_users, user_stats=ratings),
    }
    assert rows_of(
        cycle.cycles_on_exports(spark, exports).drop("can_custom_badge")
    ) == [
        (1, 2, 0, T, 0, 1, 2),
        (2, 18, 0, T, 0, 1, 2),
        (3, 2, 0, T + 9, 0, 1, 2),
        (5, 3, 0, 0, 2, 0, 0),
        (6, 2, 0, T + 9, 0, 2, 4),
    ]


def test_consecutive_cycles_resume_after_partial_run_and_report_every_cycle(
    spark, tables, out_dir
):
    data_dir = tables(
        users=[
            user(1, frozen=T + 1800),
            user(
                2, privileges=7, donor_expire=T + 1800, register_datetime=T - DAY + 1800
            ),
            user(3, privileges=None, frozen=None),
        ],
        user_stats=[rating(1), rating(2), rating(3)],
        user_badges=[make_badge(2, 36), make_badge(2, 36)],
    )
    cycle.consecutive_cycles(spark, data_dir, out_dir=out_dir, cycles=2)
    assert rows_of(cycle.consecutive_cycles(spark, data_dir, out_dir=out_dir)) == [
        (T, 0, 0, 0, 4, 0, 2, 2, 1),
        (T + 1800, 0, 0, 1, 2, 1, 2, 1, 0),
        (T + 3600, 1, 2, 0, 2, 1, 1, 1, 0),
    ]


def test_cache_top_plays_scans_once_for_last_day_and_once_for_history(
    spark, tables, as_if_large
):
    top_play = play(1, pp=900.0, time=None)
    invalid_plays = [
        play(2, None, pp=990.0),
        play(3, pp=None),
        play(4, pp=990.0, beatmap_md5=None),
    ]
    data_dir = tables(
        users=[user(1, username=None)],
        beatmaps=[beatmap(1), beatmap(2, beatmap_md5=None)],
        scores=[top_play, top_play, *invalid_plays, *map(play, range(10, 40))],
        scores_relax=[play(1, pp=50.0, time=0)],
    )
    source = ScanCountingTables(spark, data_dir, SCORE_TABLES[0])
    workspace = MaintenanceSteps(T).cache_top_plays(Workspace.open(spark, source))
    cache = dict(rows_of(workspace.read(CACHE)))
    top_pp = [
        cache[f"top:{table}:pp"] for table in ("scores", "scores_relax", "scores_ap")
    ]
    assert top_pp == ["900", "50", "0"] and cache["top:scores:name"] == ""
    assert source.scans == 2


def test_accounts_to_restrict_are_computed_once_for_boards_log_and_outbox(
    spark, tables
):
    frozen_user = user(1, frozen=T, username=None, country=None)
    data_dir = tables(
        users=[frozen_user, frozen_user, user(None, frozen=T), user(2, frozen=None)]
    )
    source = ScanCountingTables(spark, data_dir, USERS)
    workspace = (
        MaintenanceSteps(T)
        .restrict_frozen_users(Workspace.open(spark, source))
        .publish()
    )
    assert rows_of(workspace.rap_logs, "id", "userid") == [(1, None), (2, 1), (2, 1)]
    assert workspace.read(OUTBOX).count() == 6
    assert source.scans == 2


def test_tracking_unsent_entries_adds_no_user_stats_scan(spark, folder):
    baseline_source, delivery_source = (
        ScanCountingTables(spark, folder, USER_STATS) for _ in range(2)
    )
    cycle.maintain(Workspace.open(spark, baseline_source), T)
    workspace = delivery.run_cycle_for_delivery(
        Workspace.open(spark, delivery_source), T, DEFAULT_PUBLISHING
    )
    unsent_df = workspace.read(delivery.UNSENT_ENTRIES).where("user_id = 2")
    assert rows_of(unsent_df) == [(0, "country", "de", 2), (0, "global", "", 2)]
    assert delivery_source.scans == baseline_source.scans


def test_consecutive_cycles_share_one_scan_for_last_week_and_one_for_history(
    spark, tables
):
    data_dir = tables(
        users=[user(1)], beatmaps=[beatmap(1)], scores=[play(1), play(2, time=0)]
    )
    source = ScanCountingTables(spark, data_dir, SCORE_TABLES[0])
    assert cycle.consecutive_cycles(spark, source, cycles=2).count() == 2
    assert source.scans == 2


def test_precomputed_inputs_produce_same_cache_as_standalone_cycles(spark, tables):
    next_as_of = T + 1800
    top_play = play(1, 1, pp=900.0, time=T - 1)
    runner_up = play(2, 2, pp=850.0, time=None)
    expiring_plays = [
        play(3, 2, pp=800.0, time=T - DAY + 1),
        play(4, 2, time=T - 7 * DAY + 1),
    ]
    invalid_plays = [
        play(5, None, pp=990.0),
        play(6, 2, pp=None),
        play(7, 2, pp=990.0, beatmap_md5=None),
    ]
    data_dir = tables(
        users=[user(1, frozen=next_as_of), user(2), user(2), user(None, frozen=None)],
        beatmaps=[beatmap(1), beatmap(2, beatmap_md5=None)],
        scores=[top_play, top_play, runner_up, *expiring_plays, *invalid_plays],
        scores_relax=[play(1, 2, pp=50.0, time=0)],
        scores_first=[make_first_place(1), make_first_place(2), make_first_place(None)],
    )
    workspace, record_holders = Workspace.open(spark, data_dir), []
    precomputed_inputs = precompute_cycle_inputs(workspace, [T, next_as_of])

    def compute_cache(steps):
        return dict(
            rows_of(steps.cache_homepage(steps.cache_top_plays(workspace)).read(CACHE))
        )

    for as_of in (T, next_as_of):
        workspace = MaintenanceSteps(as_of).restrict_frozen_users(workspace)
        cache = compute_cache(MaintenanceSteps(as_of, prepared=precomputed_inputs))
        assert cache == compute_cache(MaintenanceSteps(as_of))
        record_holders.append((cache["top:scores:id"], cache["top:scores:pp"]))
    assert record_holders == [("1", "900"), ("2", "850")]


def test_skips_precomputation_for_single_cycle_or_live_source(spark, folder):
    workspace = Workspace.open(spark, folder)
    assert (
        precompute_cycle_inputs(workspace, [])
        is precompute_cycle_inputs(workspace, [T])
        is NO_PRECOMPUTED_INPUTS
    )
    workspace.source.is_live = True
    assert precompute_cycle_inputs(workspace, [T, T + 1800]) is NO_PRECOMPUTED_INPUTS
