"""Tests for account erasure: deleted rows, retained rows and tracking of outdated copies."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tempoboard.plans import cycle, leaderboards
from tempoboard.plans.erasure import (
    ERASED_TABLES,
    OUTDATED_COPIES,
    erase_deleted_accounts,
)
from tempoboard.streaming import boards
from tempoboard.workspace import Workspace
from tests.support import (
    make_badge,
    make_rating_change,
    entry,
    make_first_place,
    play,
    rating,
    rows_of,
    user,
    collect_sorted_values,
)

GONE, HUGE = 9, 2**63 - 1
SOURCE_ROWS = {
    "users": [user(1), user(2, privileges=0), user(HUGE)],
    "user_stats": [rating(1), rating(GONE), rating(GONE, mode=4)],
    "user_stats_changes": [
        make_rating_change(1, GONE),
        make_rating_change(1, GONE),
        make_rating_change(2, 1, 150),
        make_rating_change(3, 8),
    ],
    "scores": [play(1, GONE), play(2, 2), play(3, None)],
    "scores_relax": [play(1, 1)],
    "scores_first": [
        make_first_place(1, 1),
        make_first_place(1, 1, rx=1),
        make_first_place(1, 2, rx=3),
        make_first_place(2, GONE, on=2),
        make_first_place(None, None, on=3),
    ],
    "user_badges": [
        make_badge(HUGE, 7),
        make_badge(HUGE, 7),
        make_badge(GONE, 7),
        make_badge(None, 7),
    ],
    "boards": [entry(1), entry(GONE)],
}
EXPECTED_REPORT = [
    ("boards", 1, 1, 1, 1),
    ("scores", 1, 2, 1, 2),
    ("scores_ap", 0, 0, 0, 0),
    ("scores_first", 2, 3, 1, 3),
    ("scores_relax", 0, 1, 0, 1),
    ("user_badges", 1, 3, 1, 2 * HUGE),
    ("user_stats", 2, 1, 1, 1),
    ("user_stats_changes", 3, 1, 2, 1),
]


def find_files_referencing_user(user_id, root_dir):
    return [
        file
        for file in Path(root_dir).rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
        if user_id in (row.get("user_id"), row.get("userid"))
    ]


def test_interrupted_erasure_completes_on_retry_and_leaves_no_erased_rows_in_output(
    spark, tables, out_dir, monkeypatch
):
    def interrupt_publish(workspace):
        raise InterruptedError

    data_dir = tables(**SOURCE_ROWS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Workspace, "publish", interrupt_publish)
        erase_deleted_accounts(spark, data_dir, out_dir=out_dir)
    assert not any(map(Workspace.open(spark, data_dir, out_dir).holds, ERASED_TABLES))
    assert (
        rows_of(erase_deleted_accounts(spark, data_dir, out_dir=out_dir))
        == EXPECTED_REPORT
    )
    assert find_files_referencing_user(
        GONE, data_dir
    ) and not find_files_referencing_user(GONE, out_dir)
    noop_report = [
        (name, 0, retained_count, 0, checksum)
        for name, _, retained_count, _, checksum in EXPECTED_REPORT
    ]
    assert (
        rows_of(erase_deleted_accounts(spark, data_dir, out_dir=out_dir)) == noop_report
    )


def test_outdated_copies_in_existing_workspace_are_listed_and_no_longer_read(
    spark, tables, out_dir
):
    data_dir = tables(**SOURCE_ROWS)
    leaderboards.merge_stat_changes(spark, data_dir, out_dir=out_dir)
    boards.stream_leaderboards(spark, data_dir, out_dir=out_dir)
    erase_deleted_accounts(spark, data_dir, out_dir=out_dir)
    cycle.run_cycle(spark, data_dir, out_dir=out_dir)

    workspace = Workspace.open(spark, data_dir, out_dir)
    outdated_dirs = collect_sorted_values(workspace.read(OUTDATED_COPIES), "folder")
    residual_files = find_files_referencing_user(GONE, out_dir)
    assert residual_files and all(
        any(map(file.is_relative_to, outdated_dirs)) for file in residual_files
    )
    active_dirs = [Path(out_dir, path) for path in workspace.used_folders()]
    assert not any(any(map(path.is_relative_to, outdated_dirs)) for path in active_dirs)
    merged_df = workspace.read(leaderboards.MERGED_STATS)
    assert rows_of(merged_df, "user_id", "pp", "change_seq") == [(1, 150, 2)]
