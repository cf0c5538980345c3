"""Tests for score table jobs: hand-computed edge cases and persisted output."""

from datetime import date
from itertools import pairwise
from random import Random

from tempoboard.operators.graphs import connected_components
from tempoboard.operators.housekeeping import compute_ingestion_changes
from tempoboard.operators.similarity import (
    MIN_SIMILARITY,
    candidate_pairs,
    similar_beatmaps,
)
from tempoboard.plans import activity, homepage, housekeeping, maps, moderation
from tempoboard.sql import load_sql
from tempoboard.workspace import Workspace
from tests.support import (
    DAY,
    WEEK,
    T,
    beatmap,
    make_first_place,
    make_log_entry,
    play,
    query_rows,
    rows_of,
    measure_shuffle_bytes,
    user,
    collect_sorted_values,
)


def test_gap_of_exactly_30_minutes_does_not_end_session(spark, tables):
    data_dir = tables(
        scores=[play(1, time=1000), play(2, time=4601)],
        scores_ap=[play(1, on=2, time=2800)],
    )
    sessions = rows_of(
        activity.play_sessions(spark, data_dir),
        "started_at",
        "ended_at",
        "plays",
        "maps",
    )
    assert sessions == [(1000, 2800, 2, 2), (4601, 4601, 1, 1)]


def test_tied_score_does_not_take_lead(spark, tables):
    plays = [
        play(id, userid=id, time=id, pp=pp)
        for id, pp in enumerate([5.0, 5.0, 4.0, 6.0], start=1)
    ]
    leads = maps.map_lead_history(spark, tables(scores=plays, beatmaps=[beatmap(1)]))
    assert rows_of(leads, "userid", "held_until", "previous_userid") == [
        (1, 4, None),
        (4, None, 1),
    ]


def test_log_entry_windows_exclude_start_and_include_end(spark, tables):
    times = [T - WEEK, T - WEEK + 1, T, T + 1, T + WEEK, T + WEEK + 1]
    plays = [play(id, time=time, pp=90.0 - id) for id, time in enumerate(times)]
    report = moderation.plays_around_log_entries(
        spark, tables(scores=plays, rap_logs=[make_log_entry(1)])
    )
    assert rows_of(report) == [(1, 2, 2, 89.0, 0, 2, T)]


def test_feed_includes_only_last_ten_plays_per_half_hour(spark, tables):
    times = [*[T + 1] * 11, T + 1800, T + 1801]
    plays = [play(id, pp=700.0, time=time) for id, time in enumerate(times)]
    data_dir = tables(users=[user(1)], beatmaps=[beatmap(1)], scores=plays)
    coverage = moderation.high_pp_feed_coverage(spark, data_dir)
    assert rows_of(coverage) == [(0, date(2024, 1, 31), 13, 2, 12)]


def test_feed_excludes_late_play_behind_ten_newer_plays_or_one_day_old(spark, tables):
    def make_plays(play_mode, first_id, *times):
        return [
            play(id, pp=700.0, time=time, play_mode=play_mode)
            for id, time in enumerate(times, first_id)
        ]

    full_feed_plays = [
        *make_plays(0, 1, *[T - 7200] * 10),
        play(20, time=T),
        *make_plays(0, 21, T - 9000),
    ]
    scores = [*full_feed_plays, *make_plays(1, 30, T - DAY + 1, T - DAY, T - 10 * DAY)]
    data_dir = tables(users=[user(1)], beatmaps=[beatmap(1)], scores=scores)
    day = date(2024, 1, 30)
    coverage = moderation.high_pp_feed_coverage(spark, data_dir)
    assert rows_of(coverage) == [(0, day, 11, 1, 10), (1, day, 3, 2, 3)]


def test_ban_matches_only_log_entries_within_one_day(spark, tables):
    data_dir = tables(
        users=[user(id, privileges=0, ban_datetime=T) for id in (1, 2, 3)],
        rap_logs=[
            make_log_entry(1, 1, datetime=T - DAY),
            make_log_entry(2, 2, datetime=T + DAY + 1),
        ],
    )
    unlogged = moderation.unlogged_restrictions(spark, data_dir)
    assert rows_of(unlogged, "user_id", "other_entries") == [(2, 1), (3, 0)]


def test_connected_components_handles_long_chains_and_star_graphs(spark, as_if_large):
    chain = Random(1).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *[(1500, leaf) for leaf in range(1000, 2000)],
        (2000, 2001),
    ]
    labels = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_values(labels.groupBy("component").count(), "count") == [
        2,
        300,
        1000,
    ]


def assert_similar_pair_recall(spark, data_dir):
    expected = set(query_rows(data_dir, load_sql("all_similar_beatmaps")))
    actual = rows_of(maps.similar_beatmaps(spark, data_dir))
    assert len(actual) == len(expected.intersection(actual)) >= 0.97 * len(expected)


def test_similar_beatmaps_returns_exact_similarity_values(
    spark, samples, crowded, empty
):
    for data_dir in (str(samples / "sf0.01"), crowded, empty):
        assert_similar_pair_recall(spark, data_dir)


def test_candidate_pairs_prunes_most_co_played_pairs(spark):
    # 400 players with 100 maps each: a self-join on player would produce two million pairs.
    map_players = spark.range(40_000).selectExpr(
        "pmod(xxhash64(id), 4000) AS beatmap_id", "id div 100 AS userid"
    )
    assert (
        candidate_pairs(map_players.distinct(), MIN_SIMILARITY, 5).count()
        < 2_000_000 / 200
    )


def test_similar_beatmaps_maintains_recall_with_skewed_players(
    spark, tables, as_if_large
):
    rng, players_by_map = Random(2), {}
    for map_id in range(700):
        player_pool = range(map_id // 7 * 15, map_id // 7 * 15 + 30)
        players_by_map[map_id] = [
            *rng.sample(player_pool, rng.randint(1, 30)),
            -1,
            -2,
            -3,
        ]
    pairs = [
        (userid, map_id)
        for map_id, players in players_by_map.items()
        for userid in players
    ]
    data_dir = tables(
        scores=[play(id, *pair) for id, pair in enumerate(pairs)],
        beatmaps=map(beatmap, players_by_map),
    )
    assert_similar_pair_recall(spark, data_dir)


def test_players_on_every_map_do_not_cause_candidate_explosion(spark, as_if_large):
    # Each map has five shared and eleven unique players, except maps 0 and 1, which share all 16.
    # A self-join on even one of the five shared players would produce over a billion pairs.
    plays = spark.range(50_000 * 16).selectExpr(
        "string(id div 16) AS beatmap_md5",
        "if(id % 16 < 5 OR id < 32, id % 16, id) AS userid",
    )
    beatmaps = spark.range(50_000).selectExpr(
        "id AS beatmap_id", "string(id) AS beatmap_md5"
    )
    assert rows_of(similar_beatmaps(plays, beatmaps)) == [(0, 1, 16, 1.0)]


def test_first_place_reassignment_is_idempotent(spark, tables, out_dir):
    data_dir = tables(
        users=[user(1, privileges=1), user(2), user(3)],
        scores=[play(1, 1, pp=900.0), play(2, 2), play(3, 3), play(4, 3, on=3)],
        scores_first=[
            make_first_place(1),
            make_first_place(99, 2, on=2),
            make_first_place(4, 3, on=3),
        ],
    )
    first_run = maps.reassign_first_places(spark, data_dir, out_dir=out_dir)
    assert rows_of(first_run, "action", "userid") == [
        ("deleted", None),
        ("kept", 3),
        ("reassigned", 2),
    ]
    second_run = maps.reassign_first_places(spark, data_dir, out_dir=out_dir)
    assert rows_of(second_run, "action", "userid") == [("kept", 2), ("kept", 3)]


def test_purge_retains_completed_recent_and_null_valued_plays(spark, tables, out_dir):
    retained_plays = [
        play(1, time=0),
        play(2, completed=2, time=T - DAY),
        play(3, completed=None, time=0),
        play(4, completed=0, time=None),
    ]
    data_dir = tables(
        scores=[*retained_plays, play(5, completed=2, time=T - DAY - 1)],
        scores_first=[make_first_place(5)],
    )
    for purged_count in (1, 0):
        report = housekeeping.purge_incomplete_scores(spark, data_dir, out_dir=out_dir)
        assert rows_of(report)[0] == ("scores", purged_count, 4, 10, purged_count)
    stored_plays = Workspace.open(spark, data_dir, out_dir).plays.drop("rx")
    assert rows_of(stored_plays) == [tuple(row.values()) for row in retained_plays]


def test_deduplication_removes_duplicates_from_stored_tables(spark, tables, out_dir):
    # The fingerprints of plays 4 and 5 collide because the hash skips nulls.
    colliding_plays = [
        play(4, play_mode=None, completed=3),
        play(5, play_mode=3, completed=None),
    ]
    data_dir = tables(
        scores=[*[play(id, pp=None) for id in (3, 1, 2)], *colliding_plays],
        scores_ap=[play(9, pp=None)],
    )
    duplicates = housekeeping.repeated_submissions(spark, data_dir, out_dir=out_dir)
    assert rows_of(duplicates) == [(0, 2, 1, 3), (0, 3, 1, 3)]
    assert collect_sorted_values(
        Workspace.open(spark, data_dir, out_dir).plays, "id"
    ) == [1, 4, 5, 9]
    assert housekeeping.repeated_submissions(spark, data_dir, out_dir=out_dir).isEmpty()


def test_archive_partitions_full_rows_by_mode_and_month_and_is_idempotent(
    spark, tables, out_dir
):
    plays = [
        play(1, time=T + DAY - 1),
        play(2, time=T + DAY),
        play(3, play_mode=1),
        play(4, userid=2),
    ]
    data_dir = tables(users=[user(1)], beatmaps=[beatmap(1)], scores_relax=plays)
    for _ in range(2):
        housekeeping.build_play_archive(spark, data_dir, out_dir=out_dir)
    archive = Workspace.open(spark, data_dir, out_dir).read(housekeeping.PLAY_ARCHIVE)
    assert rows_of(archive, *plays[0]) == [tuple(row.values()) for row in plays]
    assert rows_of(archive, "id", "play_date")[:2] == [
        (1, date(2024, 1, 31)),
        (2, date(2024, 2, 1)),
    ]
    partition_dirs = sorted(
        "/".join(file.split("/")[-4:-1]) for file in archive.inputFiles()
    )
    assert partition_dirs[:3] == [
        "section=archive/mode=4/play_month=2024-01-01",
        "section=archive/mode=4/play_month=2024-02-01",
        "section=archive/mode=5/play_month=2024-01-01",
    ]
    assert rows_of(archive.where("section = 'quarantine'"), "id", "status") == [
        (4, "unknown_user")
    ]


def test_top_plays_includes_record_set_after_purge(spark, tables, out_dir):
    dimensions = {"users": [user(1)], "beatmaps": [beatmap(1)]}
    initial_plays = [play(1), play(2, completed=0, time=0)]
    housekeeping.purge_incomplete_scores(
        spark, tables(scores=initial_plays, **dimensions), out_dir=out_dir
    )
    updated_dir = tables(
        scores=[*initial_plays, play(3, pp=999.0)],
        scores_ap=[play(-1, pp=5.0)],
        **dimensions,
    )
    assert collect_sorted_values(
        homepage.top_plays(spark, updated_dir, out_dir=out_dir), "pp"
    ) == [0, 5, 999]
    assert collect_sorted_values(
        Workspace.open(spark, updated_dir, out_dir).plays, "id"
    ) == [-1, 1, 3]


def test_ingestion_is_idempotent_and_does_not_restore_deleted_plays(
    spark, tables, out_dir
):
    initial_plays = [
        play(1, time=None),
        play(2, completed=2),
        play(3, time=0),
        play(4, time=None),
    ]
    all_plays = [
        *initial_plays,
        play(5, time=0),
        play(6, completed=2),
        play(7, time=1),
        play(8, time=None),
    ]
    for scores, as_of in (
        (initial_plays, T),
        (all_plays, T + DAY),
        (all_plays, T + DAY),
        (initial_plays, T),
    ):
        data_dir = tables(scores=scores)
        runs = housekeeping.ingest_new_plays(
            spark, data_dir, out_dir=out_dir, as_of=as_of
        )
    assert runs.count() == 6 and rows_of(runs.where("table_name = 'scores'")) == [
        ("scores", T, 4, 0, 1, 3, 6),
        ("scores", T + DAY, 4, 2, 2, 3, 11),
    ]
    workspace = Workspace.open(spark, tables(scores=[*all_plays, play(9)]), out_dir)
    assert collect_sorted_values(workspace.plays, "id") == [1, 3, 7, 9]


def test_ingestion_shuffles_fingerprints_instead_of_full_rows(spark, as_if_large):
    # Play 39998 duplicates an already ingested play; play 39999 duplicates one in the new batch.
    original_id_expr = "CASE id WHEN 39998 THEN 5 WHEN 39999 THEN 30000 ELSE id END"
    plays = spark.range(40_000).selectExpr(
        "id",
        "0 AS rx",
        "3 AS completed",
        f"nullif({original_id_expr}, 5) AS userid",
        f"{original_id_expr} % 1000 AS time",
        f"md5(string({original_id_expr})) AS beatmap_md5",
    )

    def ingest():
        changes = compute_ingestion_changes(
            plays.where("id < 20000"), plays.where("id >= 20000"), T
        )
        expected = [(id, True, False, id >= 39_998) for id in range(20_000, 40_000)]
        actual = [(r.id, r.is_new, r.is_purged, r.deleted) for r in changes.collect()]
        assert sorted(actual) == expected

    assert measure_shuffle_bytes(spark, ingest) < 40_000 * 20
