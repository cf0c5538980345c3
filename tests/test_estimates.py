"""Test that approximate results stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from itertools import pairwise
from random import Random

import pytest

from tempoboard.plans import estimates
from tempoboard.sql import load_sql
from tempoboard.workspace import Workspace
from tests.support import (
    WEEK,
    T,
    beatmap,
    play,
    query_rows,
    rating,
    rows_of,
    user,
    write_tables,
)

PLAYS_SQL = f"({load_sql('plays_with_mode')})"


@pytest.fixture(scope="module")
def overflowing(tmp_path_factory):
    """Write a dataset with more players, maps and values than any sketch can store exactly."""
    rng, num_rows = Random(3), 60_000
    return write_tables(
        tmp_path_factory.mktemp("overflowing"),
        users=map(user, range(num_rows)),
        user_stats=[
            rating(id, 500 if id % 3 == 0 else rng.randint(1, 9999))
            for id in range(num_rows)
        ],
        beatmaps=map(beatmap, range(num_rows)),
        scores=[
            play(
                id,
                id,
                id if id % 2 else int(rng.paretovariate(1)),
                pp=rng.random(),
                time=T - id * 2,
            )
            for id in range(num_rows)
        ],
    )


@pytest.fixture(params=["samples", "crowded", "overflowing", "empty"])
def folder(request):
    data_dir = request.getfixturevalue(request.param)
    return str(data_dir / "sf0.01" if request.param == "samples" else data_dir)


def test_approx_active_players_within_error_bounds(spark, folder):
    exact = query_rows(
        folder,
        f"""
        WITH p AS (SELECT *, time // 86400 AS n FROM {PLAYS_SQL} WHERE time > 0 AND userid IS NOT NULL)
        SELECT d.mode, DATE '1970-01-01' + d.n::INT, count(*) FILTER (p.n = d.n),
               count(DISTINCT userid) FILTER (p.n = d.n),
               count(DISTINCT userid) FILTER (p.n > d.n - 7), count(DISTINCT userid)
        FROM (SELECT DISTINCT mode, n FROM p) d
        JOIN p ON p.mode = d.mode AND p.n BETWEEN d.n - 59 AND d.n
        GROUP BY d.mode, d.n
        """,
    )
    estimated = rows_of(estimates.approx_active_players(spark, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_approx_active_players_updates_incrementally_without_old_plays(
    spark, tables, out_dir
):
    history_dir = tables(scores=[play(1, 1, time=T - 1), play(2, 2, time=T)])
    estimates.approx_active_players(spark, history_dir, out_dir=out_dir)
    today_dir = tables(scores=[play(2, 2, time=T), play(3, 3, time=T + 50)])
    updated_df = estimates.approx_active_players(
        spark, today_dir, out_dir=out_dir, since=T + 20
    )
    assert rows_of(updated_df, "plays", "active_1d", "active_7d") == [
        (1, 1, 1),
        (2, 2, 3),
    ]


def test_approx_pp_quantiles_within_error_bounds(spark, folder):
    exact = query_rows(
        folder,
        f"""
        SELECT beatmap_id, mode, list(pp ORDER BY pp) FROM {PLAYS_SQL} JOIN beatmaps USING (beatmap_md5)
        WHERE completed = 3 AND pp IS NOT NULL AND ranked IN (2, 3) GROUP BY ALL
        """,
    )
    estimated = rows_of(estimates.approx_pp_quantiles(spark, folder))
    assert [row[:4] for row in estimated] == [
        (*key, len(pps), pps[-1]) for *key, pps in exact
    ]
    for row, (*_, pps) in zip(estimated, exact):
        assert pps[0] <= row[4] <= row[5] <= row[6] <= pps[-1]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            assert bisect_left(pps, estimate) <= (quantile + 0.01) * len(pps) + 1
            assert bisect_right(pps, estimate) >= (quantile - 0.01) * len(pps) - 1


def test_approx_player_rank_within_error_bounds(spark, folder, out_dir):
    exact = query_rows(
        folder,
        f"""
        SELECT mode, user_id, pp, count(*) OVER (PARTITION BY mode),
               rank() OVER (PARTITION BY mode ORDER BY pp DESC)
        FROM ({load_sql("global_leaderboard")})
        """,
    )
    estimated = rows_of(estimates.approx_player_rank(spark, folder, out_dir=out_dir))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    for (*_, board_size, approx_rank), (*_, exact_rank) in zip(estimated, exact):
        assert (
            1 <= approx_rank <= board_size
            and abs(approx_rank - exact_rank) <= 1 + 0.005 * board_size
        )
    distinct_ranks = sorted(
        {(mode, pp, approx_rank) for mode, _, pp, _, approx_rank in estimated}
    )
    for lower, higher in pairwise(distinct_ranks):
        assert lower[0] != higher[0] or (lower[1] < higher[1] and lower[2] >= higher[2])
    lookup_df = Workspace.open(spark, folder, out_dir).read(estimates.RANK_LOOKUP)
    assert lookup_df.groupBy("mode").count().where("count > 1000").isEmpty()


def test_approx_trending_within_error_bounds(spark, folder):
    exact_counts = dict(
        query_rows(
            folder,
            f"""
            SELECT beatmap_id, count(*)
            FROM ({load_sql("all_plays")}) JOIN beatmaps USING (beatmap_md5)
            WHERE time > {T - WEEK} AND ranked IN (2, 3) GROUP BY ALL
            """,
        )
    )
    total_plays = sum(exact_counts.values())
    error_bound = 1 + 0.001 * total_plays
    trending = rows_of(estimates.approx_trending(spark, folder))
    assert [row[0] for row in trending] == list(
        range(1, min(10, len(exact_counts)) + 1)
    )
    assert trending == sorted(trending, key=lambda row: (-row[2], row[1]))
    top_counts = {map_id: exact_counts.pop(map_id) for _, map_id, _, _ in trending}
    for _, map_id, estimate, plays in trending:
        assert (
            plays == total_plays and abs(estimate - top_counts[map_id]) <= error_bound
        )
        assert (
            max(exact_counts.values(), default=0)
            <= top_counts[map_id] + 2 * error_bound
        )
