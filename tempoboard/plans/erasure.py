"""Atomic erasure of deleted accounts' data across tables."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tempoboard.operators import erasure
from tempoboard.plans.exports import ingest_export
from tempoboard.plans.housekeeping import store_cleaned_plays
from tempoboard.plans.leaderboards import MERGED_STATS
from tempoboard.sources import Source
from tempoboard.sources.schemas import (
    BOARDS,
    SCORE_TABLES,
    SCORES_FIRST,
    USER_BADGES,
    USER_STATS,
    USER_STATS_CHANGES,
)
from tempoboard.storage.scratch import materialize, scratch_scope
from tempoboard.storage.spec import TableSpec
from tempoboard.streaming.runner import get_replay_copy_paths
from tempoboard.workspace import Workspace

log = logging.getLogger(__name__)

_EXPORTED_TABLES = (USER_STATS, USER_STATS_CHANGES, SCORES_FIRST, USER_BADGES)
ERASED_TABLES = (*_EXPORTED_TABLES, *SCORE_TABLES.values(), BOARDS)

ERASURE_REPORT = TableSpec(
    "erasure_report",
    "table_name string, erased_rows bigint, kept_rows bigint, erased_accounts bigint, "
    "kept_user_sum decimal(38,0)",
    key=("table_name",),
)
OUTDATED_COPIES = TableSpec("outdated_copies", "folder string", key=("folder",))


def erase_deleted_accounts(
    spark: SparkSession, data_dir: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Remove deleted accounts' rows from ratings, plays, first places, badges and leaderboards.

    An account is deleted if its id is missing from the users table. First places won with an erased
    play are also removed, and are not reassigned. All eight tables are rewritten and published
    atomically, so a failed run is safe to retry. Returns erased and retained row counts per table.

    A new output directory will contain no erased rows. A reused one still contains directories
    from earlier runs, because jobs never delete each other's output. These are no longer read and
    are listed in the ``outdated_copies`` table; delete them to complete the erasure.
    Data that other jobs derived from the eight tables, such as histories, is not modified.
    """
    workspace = ingest_export(
        Workspace.open(spark, data_dir, out_dir), changing=_EXPORTED_TABLES
    )
    with scratch_scope(spark):
        workspace = _apply_erasure(workspace).publish()
    stale_paths = workspace.unused_folders(*ERASED_TABLES) + get_replay_copy_paths(
        workspace, ERASED_TABLES
    )
    if stale_paths:
        log.warning(
            "%d folders in %s may hold erased rows",
            len(stale_paths),
            OUTDATED_COPIES.name,
        )
    stale_paths_df = spark.createDataFrame(
        pa.table({"folder": pa.array(stale_paths, pa.string())})
    )
    return (
        workspace.replace(OUTDATED_COPIES, stale_paths_df.coalesce(1))
        .publish()
        .read(ERASURE_REPORT)
    )


def _apply_erasure(initial_workspace: Workspace) -> Workspace:
    def read_tables(workspace: Workspace) -> dict[str, DataFrame]:
        return {spec.name: workspace.read(spec) for spec in ERASED_TABLES}

    deleted_accounts_df = materialize(
        erasure.find_deleted_accounts(
            read_tables(initial_workspace), initial_workspace.users
        )
    )
    erased_plays_df = materialize(
        erasure.filter_to_accounts(
            initial_workspace.plays.select("rx", "id", "userid"), deleted_accounts_df
        )
    )
    workspace = store_cleaned_plays(
        initial_workspace,
        erasure.exclude_accounts(initial_workspace.plays, deleted_accounts_df),
    )
    workspace = workspace.replace(
        SCORES_FIRST,
        erasure.exclude_first_places_for_plays(
            initial_workspace.scores_first, erased_plays_df
        ),
    )
    ratings_spec = MERGED_STATS if initial_workspace.holds(MERGED_STATS) else USER_STATS
    for spec in (ratings_spec, USER_STATS_CHANGES, SCORES_FIRST, USER_BADGES, BOARDS):
        workspace = workspace.replace(
            spec, erasure.exclude_accounts(workspace.read(spec), deleted_accounts_df)
        )
    workspace = workspace.flush()
    report_df = erasure.build_erasure_report(
        read_tables(initial_workspace), read_tables(workspace), deleted_accounts_df
    )
    return workspace.replace(ERASURE_REPORT, report_df)
