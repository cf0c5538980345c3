"""Tests for rolling leaderboard maintenance: expected history, single-step parity and restarts."""

from pathlib import Path

import pytest

from tempoboard.operators.leaderboards import filter_relevant_ratings
from tempoboard.plans.leaderboards import upsert_stat_changes
from tempoboard.plans.maintenance import MaintenanceSteps
from tempoboard.sinks.schemas import BOARD_BLOCKS, OUTBOX
from tempoboard.sources import open_tables
from tempoboard.sources.schemas import BOARDS, RAP_LOGS, USER_STATS, USERS
from tempoboard.storage.tables import materialize_with_partitions
from tempoboard.streaming import rolling
from tempoboard.workspace import Workspace
from tests.support import (
    DAY,
    T,
    make_rating_change,
    with_read_counter,
    entry,
    make_log_entry,
    rating,
    rows_of,
    user,
    write_tables,
)
from tests.test_streaming import StreamHarness

DISTANT_USER_ID = 5 << 16
EXPECTED_HISTORY = [
    (T + DAY, 1, 100, 150),
    (T + DAY, 2, None, 100),
    (T + DAY, DISTANT_USER_ID, None, 100),
    (T + 2 * DAY, 2, 100, None),
    (T + 3 * DAY, DISTANT_USER_ID, 100, None),
    (T + 5 * DAY, 1, 150, 170),
]


@pytest.fixture(scope="module")
def five_days(spark, tmp_path_factory):
    """Return a five-day backfill runner: one user gains pp, one goes inactive, two are restricted."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("rolling"),
        users=[
            user(1),
            user(2),
            user(DISTANT_USER_ID, frozen=T + 3 * DAY),
            user(4, frozen=T),
        ],
        user_stats=[
            rating(1),
            rating(2, latest_pp_awarded=T - 58 * DAY),
            rating(DISTANT_USER_ID),
            rating(4),
        ],
        user_stats_changes=[
            make_rating_change(seq, 1, pp)
            for seq, pp in [(5, 150), (3, 120), (6, 0), (7, 170)]
        ],
        boards=[entry(1, pp=100), entry(99)],
        rap_logs=[make_log_entry(40)],
    )
    changes = open_tables(spark, data_dir).user_stats_changes
    daily_seqs = ["5", "3, 5", "NULL", "6", "7"]
    batches = {
        T + day * DAY: changes.where(f"change_seq IN ({seqs})")
        for day, seqs in enumerate(daily_seqs, 1)
    }

    def run_backfill(out_dir):
        history = rolling.backfill_boards(spark, data_dir, batches, out_dir=out_dir)
        global_history = rows_of(
            history.where("country = ''"), "as_of", "user_id", "old_pp", "new_pp"
        )
        return global_history, Workspace.open(spark, data_dir, out_dir)

    return run_backfill


def test_backfill_removes_inactive_and_restricted_users_and_old_versions(
    five_days, out_dir
):
    history, workspace = five_days(out_dir)
    assert history == EXPECTED_HISTORY
    assert rows_of(workspace.boards, "user_id", "pp") == [(1, 170), (1, 170), (99, 1)]
    for table in ("user_stats", "boards", "users"):
        assert len(list(Path(out_dir).glob(f"tables/{table}/*/part=0"))) <= 2
    assert len(list(Path(out_dir).glob("tables/user_stats/*/part=5"))) == 1


def test_backfill_is_idempotent_when_restarted_after_each_batch(
    five_days, out_dir, monkeypatch
):
    original_publish = Workspace.publish

    def publish_and_interrupt(workspace):
        original_publish(workspace)
        raise InterruptedError

    monkeypatch.setattr(Workspace, "publish", publish_and_interrupt)
    for _ in range(5):
        with pytest.raises(InterruptedError):
            five_days(out_dir)
    history, workspace = five_days(out_dir)
    assert history == EXPECTED_HISTORY
    log_entries = rows_of(workspace.rap_logs, "id", "userid", "datetime")
    assert log_entries == [
        (40, 1, T),
        (41, 4, T + DAY),
        (42, DISTANT_USER_ID, T + 3 * DAY),
    ]
    messages = rows_of(workspace.read(OUTBOX), "user_id", "channel")
    assert messages == [
        (4, "ban"),
        (4, "notice"),
        (DISTANT_USER_ID, "ban"),
        (DISTANT_USER_ID, "notice"),
    ]


def test_backfill_state_matches_running_steps_individually(
    spark, crowded, out_dir, as_if_large
):
    baseline = Workspace.open(spark, crowded)
    batches = {
        T + n * 7 * DAY: baseline.user_stats_changes.where(f"change_seq % 2 = {n}")
        for n in (0, 1)
    }
    rolling.backfill_boards(spark, crowded, batches, out_dir=out_dir)
    for as_of, changes in batches.items():
        steps = MaintenanceSteps(as_of)
        merged = upsert_stat_changes(baseline, changes).flush()
        baseline = steps.restrict_frozen_users(
            steps.refresh_leaderboards(merged)
        ).publish()
    workspace = Workspace.open(spark, crowded, out_dir)
    for spec in (USER_STATS, USERS, BOARDS, RAP_LOGS, OUTBOX):
        assert rows_of(workspace.read(spec)) == rows_of(baseline.read(spec)), spec.name


def test_stream_emits_net_changes_per_interval_and_detects_new_freeze(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, rolling.rolling_board_maintenance)
    harness.set(USERS, [user(1, country="XX"), user(2, country="XX")])
    first_batch = [make_rating_change(1, 1, 10), make_rating_change(2, 2, 10)]
    harness.deliver(as_of=T, boards=[entry(2, pp=5)], user_stats_changes=first_batch)
    harness.deliver(
        as_of=T + 1799,
        user_stats_changes=[make_rating_change(3, 1, 20), make_rating_change(4, 2, 5)],
    )
    harness.set(USERS, [user(1, country="XX", frozen=T + 1), user(2, country="XX")])
    history = rows_of(
        harness.deliver(as_of=T + 1800), "as_of", "user_id", "old_pp", "new_pp"
    )
    assert history == [(T, 1, None, 20), (T + 1800, 1, 20, None)]


def test_partition_count_is_bounded_for_sparse_ids(spark, tables, out_dir):
    user_ids = [block << 16 for block in range(100)]
    data_dir = tables(
        users=[user(id, country="XX") for id in user_ids],
        user_stats=map(rating, user_ids),
        user_stats_changes=[
            make_rating_change(seq, id, 150) for seq, id in enumerate(user_ids)
        ],
    )
    batches = {T + DAY: open_tables(spark, data_dir).user_stats_changes}
    history = rolling.backfill_boards(spark, data_dir, batches, out_dir=out_dir)
    assert rows_of(history, "user_id", "new_pp") == [(id, 150) for id in user_ids]
    for table in ("user_stats", "boards", "users"):
        assert len(list(Path(out_dir).glob(f"tables/{table}/*/part=*"))) == 32


def test_backfill_updates_leaderboards_stored_with_more_partitions(
    spark, tables, out_dir
):
    low_id, high_id = 3 << 16, 35 << 16
    data_dir = tables(
        users=[user(high_id, country="XX")],
        user_stats=[rating(high_id, 150)],
        boards=[entry(low_id), entry(high_id)],
    )
    workspace = Workspace.open(spark, data_dir, out_dir)
    workspace.replace(BOARDS.in_blocks("user_id", 16), workspace.boards).publish()
    rolling.backfill_boards(
        spark, data_dir, {T + DAY: workspace.user_stats_changes}, out_dir=out_dir
    )
    workspace = Workspace.open(spark, data_dir, out_dir)
    assert rows_of(workspace.boards, "user_id", "pp") == [(low_id, 1), (high_id, 150)]
    assert workspace.partitions(BOARDS) == {"3"}


def test_backfill_reads_each_batch_once_with_duplicate_null_or_no_changes(
    spark, tables
):
    edge_cases = [
        make_rating_change(2, 1, 20),
        make_rating_change(2, 1, 20),
        make_rating_change(3, 2, None),
        make_rating_change(4, 1, 90, mode=None),
    ]
    data_dir = tables(
        users=[
            user(1, country=None),
            user(2, country="XX", frozen=T + 3 * DAY, username=None),
        ],
        user_stats=[rating(2)],
        user_stats_changes=[make_rating_change(1, 1, 10), *edge_cases],
    )
    change_feed = open_tables(spark, data_dir).user_stats_changes
    tracked_batches = [
        with_read_counter(change_feed.where(predicate))
        for predicate in ("pp = 10", "change_seq > 1", "false")
    ]
    batches = {
        T + day * DAY: changes for day, (changes, _) in enumerate(tracked_batches, 1)
    }
    history = rolling.backfill_boards(spark, data_dir, batches)
    assert rows_of(history, "as_of", "user_id", "old_pp", "new_pp") == [
        (T + DAY, 1, None, 10),
        (T + DAY, 2, None, 100),
        (T + 2 * DAY, 1, 10, 20),
        (T + 3 * DAY, 2, 100, None),
    ]
    assert [read_counter.value for _, read_counter in tracked_batches] == [1, 4, 0]


def test_filter_relevant_ratings_selects_active_or_listed_users_in_one_scan(
    spark, tables
):
    award_times = {
        1: T,
        2: T,
        3: T - 60 * DAY,
        4: T - 60 * DAY,
        5: None,
        6: None,
        None: T,
    }
    stats = [rating(id, latest_pp_awarded=time) for id, time in award_times.items()]
    stats += [rating(1), rating(7, None)]
    source = open_tables(
        spark, tables(user_stats=stats, boards=map(entry, (1, 3, 5, 7)))
    )
    user_stats, read_counter = with_read_counter(source.user_stats)
    actual = rows_of(filter_relevant_ratings(source.boards, user_stats, T), "user_id")
    assert actual == [(None,), (1,), (1,), (2,), (3,), (5,)]
    assert read_counter.value == len(stats)


@pytest.mark.parametrize(
    "ids", [[], [None], [1, 1, None, 2 * DISTANT_USER_ID], [-1, DISTANT_USER_ID]]
)
def test_partitions_collected_during_materialization_match_scan(spark, tables, ids):
    workspace = Workspace.open(
        spark, tables(boards=map(entry, (-1, 1, DISTANT_USER_ID)))
    )
    workspace = workspace.replace(BOARD_BLOCKS, workspace.boards).flush()
    df = spark.createDataFrame([(id,) for id in ids], "user_id bigint")
    materialized_df, partitions = materialize_with_partitions(df, BOARD_BLOCKS)
    assert rows_of(materialized_df) == rows_of(df)
    assert workspace.partitions(BOARD_BLOCKS, partitions) == workspace.partitions(
        BOARD_BLOCKS, df
    )
