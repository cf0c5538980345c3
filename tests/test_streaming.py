"""Test streaming jobs with late, duplicate and out-of-order data, and recovery after failures."""

from contextlib import contextmanager
from functools import partial
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tempoboard.catalog import JOBS
from tempoboard.sinks.schemas import CACHE
from tempoboard.sources.schemas import SOURCE_TABLES, USERS
from tempoboard.streaming import (
    boards,
    first_places,
    plays,
    rating_history,
    runner,
    windows,
)
from tempoboard.streaming.runner import Follow
from tempoboard.workspace import Workspace
from tests.support import (
    DAY,
    WEEK,
    T,
    beatmap,
    make_rating_change,
    entry,
    make_first_place,
    play,
    rating,
    rows_of,
    user,
    collect_sorted_values,
    write_parquet_file,
)

NINETY_DAYS_AGO = T - 90 * DAY


class StreamHarness:
    """Run a streaming job repeatedly, adding files to its source tables between runs."""

    def __init__(self, spark, folder, job):
        self.data_dir = str(folder / "data")
        self.out_dir = str(folder / "out")
        self._spark = spark
        self._job = job
        self._numbers = count(1)
        self._specs = {
            spec.name: spec for spec in (*SOURCE_TABLES, boards.BAN_MESSAGES)
        }
        for spec in self._specs.values():
            self.set(spec, [])

    def set(self, spec, rows, file_index=0):
        write_parquet_file(
            f"{self.data_dir}/{spec.name}.parquet/{file_index}.parquet", spec, rows
        )

    def deliver(self, as_of=None, **tables):
        """Add one file per table, run the job on all available input, and return its result."""
        for table_name, rows in tables.items():
            self.set(self._specs[table_name], rows, next(self._numbers))
        job_kwargs = {} if as_of is None else {"as_of": as_of}
        return self._job(
            self._spark,
            self.data_dir,
            out_dir=self.out_dir,
            delivery=Follow(),
            **job_kwargs,
        )

    def stored(self, spec):
        return Workspace.open(self._spark, self.data_dir, self.out_dir).read(spec)

    @contextmanager
    def unreadable(self, *patterns):
        """Temporarily corrupt the files in the matching partitions so that reading them fails."""
        matches = [
            list(Path(self.out_dir).glob(f"tables/{pattern}/*.parquet"))
            for pattern in patterns
        ]
        assert all(matches)
        original_contents = {
            path: path.read_bytes() for paths in matches for path in paths
        }
        for path in original_contents:
            path.write_bytes(b"not Parquet")
        yield
        for path, content in original_contents.items():
            path.write_bytes(content)


@pytest.fixture
def feed_for(spark, tmp_path):
    return lambda job: StreamHarness(spark, tmp_path, job)


def test_rejects_checkpoint_older_than_tables(spark, crowded, out_dir):
    Workspace.open(spark, crowded, out_dir).mark("stream_trending", 7).publish()
    with pytest.raises(StreamingQueryException, match="older than the tables"):
        plays.stream_trending(spark, crowded, out_dir=out_dir)


def test_trending_counts_late_plays_and_expires_plays_outside_window(feed_for):
    harness = feed_for(plays.stream_trending)
    harness.deliver(beatmaps=[beatmap(1), beatmap(2)], scores=[play(1, time=T + DAY)])
    late_plays = [play(2, on=2, time=T - WEEK + 1), play(3, on=2, time=T - WEEK)]
    assert rows_of(harness.deliver(scores=late_plays), "beatmap_id", "play_count") == [
        (1, 1),
        (2, 1),
    ]
    next_day_df = harness.deliver(as_of=T + DAY, scores_ap=[play(4, time=T + DAY)])
    assert rows_of(next_day_df, "beatmap_id", "play_count") == [(1, 2)]
    assert rows_of(harness.stored(plays.TRENDING_COUNTS)) == [("map1", T + DAY, 1)] * 2
    assert rows_of(harness.stored(plays.TRENDING_TOTALS)) == [("map1", 2)]


def test_high_pp_feed_promotes_eleventh_play_when_user_is_restricted(feed_for):
    harness = feed_for(plays.stream_high_pp)
    ids = range(1, 12)
    harness.set(USERS, map(user, ids))
    feed_df = harness.deliver(
        beatmaps=[beatmap(1)], scores=[play(id, id, pp=800.0) for id in ids]
    )
    assert collect_sorted_values(feed_df, "id") == list(ids[1:])
    harness.set(USERS, [*map(user, ids[:-1]), user(11, privileges=0)])
    assert collect_sorted_values(harness.deliver(scores=[play(99)]), "id") == list(
        ids[:-1]
    )


def test_top_plays_breaks_ties_by_lowest_id_regardless_of_arrival_order(feed_for):
    harness = feed_for(plays.stream_top_plays)
    harness.deliver(
        users=[user(1), user(2)], beatmaps=[beatmap(1)], scores=[play(5, 1)]
    )
    assert dict(rows_of(harness.stored(CACHE)))["top:scores:name"] == "player1"
    harness.deliver(scores=[play(4, 2), play(6, 1)])
    assert dict(rows_of(harness.stored(CACHE)))["top:scores:name"] == "player2"


def test_late_play_updates_its_half_hour_window(feed_for):
    harness = feed_for(plays.stream_submission_counts)
    harness.deliver(scores=[play(1, time=1800), play(2, time=T)])
    counts_df = harness.deliver(
        scores=[play(3, time=3599, completed=0), play(4, time=None)]
    )
    assert rows_of(counts_df) == [(0, -1, 1, 1, 4), (0, 1800, 2, 1, 3), (0, T, 1, 1, 2)]


def test_first_place_claims_join_plays_regardless_of_arrival_order(feed_for):
    harness = feed_for(first_places.stream_first_places)
    static_tables = {"users": [user(1)], "beatmaps": [beatmap(1), beatmap(2)]}
    assert harness.deliver(
        **static_tables, scores=[play(1)], scores_first=[make_first_place(2, on=2)]
    ).isEmpty()
    assert harness.deliver(scores_relax=[play(2)]).isEmpty()
    matched_df = harness.deliver(scores=[play(2)], scores_first=[make_first_place(1)])
    assert rows_of(matched_df, "beatmap_id", "scoreid") == [(1, 1), (2, 2)]
    assert harness.stored(first_places.WAITING_CLAIMS).isEmpty()


def test_late_change_does_not_revert_newer_update_or_delete(feed_for):
    harness = feed_for(boards.stream_leaderboards)
    newer_changes = [
        make_rating_change(5, 1, 500),
        make_rating_change(6, 2, latest_pp_awarded=NINETY_DAYS_AGO),
    ]
    harness.deliver(
        users=[user(1), user(2)],
        boards=[entry(2), entry(3)],
        user_stats_changes=newer_changes,
    )
    boards_df = harness.deliver(
        user_stats_changes=[
            make_rating_change(1, 1),
            make_rating_change(2, 2),
            *newer_changes,
        ]
    )
    assert rows_of(boards_df, "user_id", "country", "pp") == [
        (1, "", 500),
        (1, "de", 500),
        (3, "", 1),
    ]


def test_country_counts_increment_and_decrement(feed_for):
    harness = feed_for(boards.stream_country_activity)
    countries_df = harness.deliver(
        users=[user(1), user(2, country="JP")],
        user_stats=[rating(1), rating(2, latest_pp_awarded=NINETY_DAYS_AGO)],
        user_stats_changes=[
            make_rating_change(5, 1, latest_pp_awarded=None),
            make_rating_change(6, 2),
        ],
    )
    assert rows_of(countries_df) == [("JP", 1, 1)]
    countries_df = harness.deliver(
        user_stats_changes=[
            make_rating_change(1, 1),
            make_rating_change(6, 2),
            make_rating_change(7, 2, mode=7),
        ]
    )
    assert rows_of(countries_df) == [("JP", 2, 1)]


def test_ban_evictions_are_idempotent_and_ignore_other_messages(feed_for):
    def make_messages(*rows):
        return [{"channel": channel, "payload": payload} for channel, payload in rows]

    harness = feed_for(boards.stream_ban_evictions)
    harness.deliver(
        users=map(user, (1, 2, 3)),
        boards=[entry(1), entry(1, "de"), entry(1, "jp"), entry(2), entry(3)],
        ban_messages=make_messages(("ban", "1"), ("notice", "2"), ("ban", "nobody")),
    )
    boards_df = harness.deliver(
        ban_messages=make_messages(("ban", "1"), ("ban", "3"), ("ban", "3"))
    )
    assert rows_of(boards_df, "user_id", "country") == [(1, "jp"), (2, "")]


def test_late_changes_split_and_shift_rating_history_intervals(feed_for):
    harness = feed_for(rating_history.stream_rating_history)

    def apply_changes(*changes):
        history_df = harness.deliver(
            user_stats_changes=[make_rating_change(seq, 1, pp) for seq, pp in changes]
        )
        return rows_of(history_df, "from_seq", "to_seq", "pp", "changes")

    assert apply_changes((2, 10), (4, 10), (8, None)) == [
        (2, 8, 10, 2),
        (8, None, None, 1),
    ]
    assert apply_changes((7, None), (8, None)) == [(2, 7, 10, 2), (7, None, None, 2)]
    assert apply_changes((7, None), (9, None)) == [(2, 7, 10, 2), (7, None, None, 3)]
    expected = [(1, 3, 10, 2), (3, 4, 20, 1), (4, 7, 10, 1), (7, None, None, 3)]
    assert apply_changes((1, 10), (3, 20)) == expected


def test_high_pp_feed_uses_exact_as_of_and_expires_rows_without_new_input(
    spark, feed_for
):
    harness = feed_for(plays.stream_high_pp)
    scores = [play(id, pp=800.0, time=T - DAY + id) for id in (900, 901)]
    feed_df = harness.deliver(
        as_of=T + 900, users=[user(1)], beatmaps=[beatmap(1)], scores=scores
    )
    assert collect_sorted_values(feed_df, "id") == [901]
    assert rows_of(feed_df) == rows_of(
        JOBS["high_pp_plays"](spark, harness.data_dir, as_of=T + 900)
    )
    assert (
        harness.deliver(as_of=T + 901).isEmpty()
        and harness.stored(plays.HIGH_PP_CANDIDATES).isEmpty()
    )


def test_running_stream_expires_rows_between_batches(spark, feed_for, monkeypatch):
    harness = feed_for(plays.stream_high_pp)
    original_publish = Workspace.publish
    assert harness.deliver(
        users=[user(1)], beatmaps=[beatmap(1)], scores=[play(1, pp=800.0)]
    ).count()

    def publish_and_stop(workspace):
        original_publish(workspace)
        raise InterruptedError

    monkeypatch.setattr(Workspace, "publish", publish_and_stop)
    monkeypatch.setattr(runner, "time", SimpleNamespace(time=lambda: T + DAY))
    with pytest.raises(InterruptedError):
        plays.stream_high_pp(
            spark,
            harness.data_dir,
            out_dir=harness.out_dir,
            as_of=None,
            delivery=Follow(1),
        )
    assert harness.stored(plays.HIGH_PP_FEED).isEmpty()


def test_trending_reads_only_expiring_count_partitions(feed_for):
    harness = feed_for(plays.stream_trending)
    scores = [
        play(1, time=T - WEEK + 1),
        play(2, time=T - WEEK + 1801),
        play(3, time=T + 1),
    ]
    harness.deliver(beatmaps=[beatmap(1)], scores=scores)
    with harness.unreadable(f"trending_counts/*/part={T * 3 // DAY}"):
        assert collect_sorted_values(
            harness.deliver(scores=[play(4, time=T + 2)]), "play_count"
        ) == [4]
        assert collect_sorted_values(harness.deliver(as_of=T + 1800), "play_count") == [
            3
        ]
    assert collect_sorted_values(
        harness.stored(plays.TRENDING_COUNTS), "play_count"
    ) == [1, 1, 1]


def test_first_place_claims_read_only_referenced_play_partitions(feed_for):
    harness = feed_for(first_places.stream_first_places)
    score_ids = [partition << 24 for partition in range(6)]
    static_tables = {"users": [user(1)], "beatmaps": [beatmap(1), beatmap(2)]}
    harness.deliver(
        **static_tables, scores=map(play, score_ids), scores_relax=map(play, score_ids)
    )
    with harness.unreadable("seen_plays/*/part=0_[1-4]", "seen_plays/*/part=1_*"):
        matched_df = harness.deliver(
            scores_first=[
                make_first_place(score_ids[0]),
                make_first_place(score_ids[5], on=2),
            ]
        )
    assert collect_sorted_values(matched_df, "scoreid") == [score_ids[0], score_ids[5]]


def test_rating_changes_read_only_affected_history_partitions(feed_for):
    harness = feed_for(rating_history.stream_rating_history)
    boundary_seq = 1 << 24
    other_user_id = 1 << 18
    old_changes = [
        make_rating_change(1, 1, 5),
        make_rating_change(2, 1, 10),
        make_rating_change(3, 1, 10),
        make_rating_change(4, other_user_id),
    ]
    harness.deliver(
        user_stats_changes=[*old_changes, make_rating_change(boundary_seq + 5, 1, 10)]
    )
    with harness.unreadable("rating_changes/*/*", "closed_*/*/*", "current_*/*/part=1"):
        harness.deliver(
            user_stats_changes=[make_rating_change(boundary_seq + 6, 1, 20)]
        )
    with harness.unreadable(
        "rating_changes/*/part=0", "closed_*/*/part=0", "current_*/*/part=1"
    ):
        harness.deliver(user_stats_changes=[make_rating_change(boundary_seq, 1, 30)])
    assert rows_of(harness.deliver(), "from_seq", "to_seq", "pp", "changes") == [
        (1, 2, 5, 1),
        (2, boundary_seq, 10, 2),
        (4, None, 100, 1),
        (boundary_seq, boundary_seq + 5, 30, 1),
        (boundary_seq + 5, boundary_seq + 6, 10, 1),
        (boundary_seq + 6, None, 20, 1),
    ]


@pytest.mark.parametrize(
    "job, state, column, expected",
    [
        (boards.stream_leaderboards, "boards", "pp", [7, 7, 100, 100, 100, 100]),
        (boards.stream_ban_evictions, "boards", "user_id", [1, 2 << 16]),
        (boards.stream_country_activity, "counted_ratings", "user_count", [4]),
    ],
)
def test_small_batch_reads_only_affected_user_partitions(
    feed_for, job, state, column, expected
):
    harness = feed_for(job)
    user_ids = [1, 1 << 16, 2 << 16]
    initial_changes = [
        make_rating_change(seq, user_id) for seq, user_id in enumerate(user_ids)
    ]
    harness.deliver(
        users=map(user, user_ids),
        boards=map(entry, user_ids),
        user_stats_changes=initial_changes,
    )
    new_changes = [
        make_rating_change(10, user_ids[1], 7),
        make_rating_change(11, user_ids[1], mode=7),
    ]
    with harness.unreadable(f"{state}/*/part=0", f"{state}/*/part=2"):
        ban_message = {"channel": "ban", "payload": str(user_ids[1])}
        harness.deliver(user_stats_changes=new_changes, ban_messages=[ban_message])
    assert collect_sorted_values(harness.deliver(), column) == expected


def test_window_expiry_recovers_from_failures_before_and_after_each_publish(
    spark, tables, out_dir, monkeypatch
):
    data_dir = tables(
        users=[user(1)],
        beatmaps=[beatmap(1)],
        user_stats=[rating(1, latest_pp_awarded=T - 53 * DAY)],
        user_stats_changes=[
            make_rating_change(1, 1, mode=4, latest_pp_awarded=T - 59 * DAY)
        ],
        scores=[
            play(1, pp=800.0, time=T),
            play(2, pp=900.0, time=T + 1),
            play(3, time=T - WEEK),
        ],
    )
    run_job = partial(windows.stream_window_expiry, spark, data_dir, out_dir=out_dir)
    original_publish = Workspace.publish
    attempts = count()

    def flaky_publish(workspace):
        if windows.WINDOW_LISTS.name not in workspace._changed:
            return original_publish(workspace)
        if next(attempts) % 2:
            original_publish(workspace)
        raise InterruptedError

    time_offsets = (DAY, WEEK, WEEK + 1800)
    monkeypatch.setattr(Workspace, "publish", flaky_publish)
    for _ in range(8):
        with pytest.raises(InterruptedError):
            run_job(seconds_later=time_offsets)
    # The window's lower bound is exclusive, and the final as_of timestamp produces no rows.
    assert rows_of(
        run_job(seconds_later=time_offsets), "as_of", "feed", "member", "value"
    ) == [
        (T, "country_list", "DE", 2),
        (T, "high_pp:0", "1", 800),
        (T, "high_pp:0", "2", 900),
        (T, "trending_beatmaps", "1", 2),
        (T + DAY, "country_list", "DE", 1),
        (T + DAY, "high_pp:0", "2", 900),
        (T + DAY, "trending_beatmaps", "1", 2),
        (T + WEEK, "trending_beatmaps", "1", 1),
    ]
    with pytest.raises(ValueError, match="already passed"):
        run_job(seconds_later=(2 * DAY,))
