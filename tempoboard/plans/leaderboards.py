"""Jobs for ratings, leaderboards and country rankings."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.operators import countries, leaderboards, ratings
from tempoboard.operators.sieve import prefilter_by_key
from tempoboard.plans.exports import ingest_export
from tempoboard.plans.maintenance import MaintenanceSteps
from tempoboard.rules import DAY
from tempoboard.settings import (
    DEFAULT_AS_OF,
    DEFAULT_FEED_END,
    DEFAULT_PUBLISHING,
    Publishing,
)
from tempoboard.sinks.key_value import batch_commands
from tempoboard.sinks.schemas import COUNTRY_LIST, USER_BLOCK_BITS, USER_BLOCK_COUNT
from tempoboard.sources import GameTables, Source, open_tables
from tempoboard.sources.schemas import BOARDS, USER_STATS
from tempoboard.storage.scratch import materialize, scratch_scope
from tempoboard.storage.spec import TableSpec
from tempoboard.workspace import Workspace

BOARD_COMMANDS = TableSpec(
    "board_commands",
    "shard bigint, batch bigint, "
    "commands array<struct<board_key: string, user_id: bigint, op: string, pp: bigint>>",
    key=("shard", "batch"),
)
# Uses the source table's name so that downstream jobs read the merged statistics.
MERGED_STATS = TableSpec(
    USER_STATS.name,
    f"{USER_STATS.ddl}, change_seq bigint, action string",
    key=USER_STATS.key,
).in_blocks("user_id", USER_BLOCK_BITS, USER_BLOCK_COUNT)
RANK_HISTORY = TableSpec(
    "rank_history",
    "as_of bigint, mode int, user_id bigint, pp bigint, rank bigint, previous_rank bigint",
    key=("as_of", "mode", "user_id"),
    split_by="as_of",
)


def _get_eligible_ratings(tables: GameTables, as_of: int) -> DataFrame:
    return leaderboards.get_eligible_ratings(tables.users, tables.user_stats, as_of)


def _compute_board_changes(tables: GameTables, as_of: int) -> DataFrame:
    eligibility = leaderboards.leaderboard_eligibility(
        tables.users, tables.user_stats, as_of
    )
    return leaderboards.compute_board_changes(eligibility)


def leaderboard_eligibility(
    spark: SparkSession, data_dir: Source, *, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Determine whether each rating is eligible for the leaderboards."""
    tables = open_tables(spark, data_dir)
    return leaderboards.leaderboard_eligibility(tables.users, tables.user_stats, as_of)


def global_leaderboard(
    spark: SparkSession, data_dir: Source, *, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Rank all active public players per mode."""
    return leaderboards.global_leaderboard(
        _get_eligible_ratings(open_tables(spark, data_dir), as_of)
    )


def country_leaderboard(
    spark: SparkSession, data_dir: Source, *, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Rank all active public players per mode and country."""
    return leaderboards.country_leaderboard(
        _get_eligible_ratings(open_tables(spark, data_dir), as_of)
    )


def refresh_leaderboards(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Update the stored leaderboards from the current ratings and return them."""
    workspace = ingest_export(Workspace.open(spark, data_dir, out_dir), changing=[])
    return MaintenanceSteps(as_of).refresh_leaderboards(workspace).publish().boards


def leaderboard_changes(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF,
    publishing: Publishing = DEFAULT_PUBLISHING,
    sink: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Write the batched commands that sync the leaderboards in a sorted-set store.

    ``sink`` is called with the stored batches; ``key_value.send_board_commands`` can send them.
    """
    workspace = ingest_export(Workspace.open(spark, data_dir, out_dir), changing=[])
    commands = leaderboards.build_board_commands(
        _compute_board_changes(workspace, as_of), publishing.board_prefix
    )
    batches = (
        workspace.replace(BOARD_COMMANDS, batch_commands(commands))
        .publish()
        .read(BOARD_COMMANDS)
    )
    if sink:
        sink(batches)
    return batches.select(F.inline("commands"))


def leaderboard_deltas(
    spark: SparkSession,
    data_dir: Source,
    *,
    as_of: int = DEFAULT_AS_OF,
    publishing: Publishing = DEFAULT_PUBLISHING,
) -> DataFrame:
    """Return only the commands that would change the stored leaderboards."""
    tables = open_tables(spark, data_dir)
    deltas = leaderboards.drop_noop_changes(
        tables.boards, _compute_board_changes(tables, as_of)
    )
    return leaderboards.build_board_commands(deltas, publishing.board_prefix)


def sweep_stale_board_entries(
    spark: SparkSession, data_dir: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Delete and return the stale leaderboard entries that a refresh misses.

    These belong to players who were deleted, had their stats wiped or changed country.
    """
    workspace = ingest_export(Workspace.open(spark, data_dir, out_dir), changing=[])
    entries = materialize(
        leaderboards.with_stale_reason(
            workspace.boards, workspace.users, workspace.user_stats
        )
    )
    workspace.replace(BOARDS, entries.where(F.col("reason").isNull())).publish()
    return entries.where(F.col("reason").isNotNull())


def country_activity(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild and return the stored list of countries ranked by recent activity."""
    workspace = ingest_export(Workspace.open(spark, data_dir, out_dir), changing=[])
    return (
        MaintenanceSteps(as_of)
        .rebuild_country_list(workspace)
        .publish()
        .read(COUNTRY_LIST)
    )


def country_standings(
    spark: SparkSession, data_dir: Source, *, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Rank countries per mode by their players' ratings."""
    return countries.compute_country_standings(
        _get_eligible_ratings(open_tables(spark, data_dir), as_of)
    )


def rank_movement(
    spark: SparkSession, data_dir: Source, *, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Report rank changes, new entries and dropouts relative to the stored global leaderboards."""
    tables = open_tables(spark, data_dir)
    return ratings.rank_movement(tables.boards, _get_eligible_ratings(tables, as_of))


def player_profiles(
    spark: SparkSession, data_dir: Source, *, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the profile page metrics for each public player and mode."""
    tables = open_tables(spark, data_dir)
    return ratings.player_profiles(
        tables.users, tables.user_stats, tables.plays, tables.scores_first, as_of
    )


def upsert_stat_changes(
    workspace: Workspace, changes: DataFrame, blocks: set[str] | None = None
) -> Workspace:
    """Upsert rating changes into the stored statistics, rewriting only the affected ``blocks``."""

    def apply_changes(stored_stats: DataFrame) -> DataFrame:
        candidate_df, unmatched_df = prefilter_by_key(
            stored_stats, changes, ratings.RATING_KEY
        )
        unchanged_df = unmatched_df.fillna({"action": "kept"})
        return ratings.merge_stat_changes(candidate_df, changes).unionByName(
            unchanged_df
        )

    if not workspace.holds(MERGED_STATS):
        workspace = workspace.replace(
            MERGED_STATS, ratings.init_merge_state(workspace.user_stats)
        )
    return workspace.rewrite(
        MERGED_STATS, changes if blocks is None else blocks, apply_changes
    )


def merge_stat_changes(
    spark: SparkSession, data_dir: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored player statistics and return the result."""
    workspace = ingest_export(
        Workspace.open(spark, data_dir, out_dir), changing=[USER_STATS]
    )
    return (
        upsert_stat_changes(workspace, workspace.user_stats_changes)
        .publish()
        .read(MERGED_STATS)
    )


def daily_rank_history(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF,
    first_day: int | None = None,
    last_day: int = DEFAULT_FEED_END,
) -> DataFrame:
    """Write each player's daily global rank for a date range, overwriting only those partitions.

    ``as_of`` is the timestamp of the source's statistics snapshot; no history exists before it.
    ``first_day`` and ``last_day`` are inclusive UTC midnights. ``first_day`` defaults to the
    first midnight at or after ``as_of``.
    """
    earliest_day = as_of + -as_of % DAY
    first_day = earliest_day if first_day is None else first_day
    if first_day % DAY or last_day % DAY or not earliest_day <= first_day <= last_day:
        raise ValueError(
            "The period must run from one UTC midnight to another, after the snapshot"
        )
    workspace = ingest_export(Workspace.open(spark, data_dir, out_dir), changing=[])
    # Also rank the day before the range, which provides previous_rank for the first day.
    lookback_day = max(earliest_day, first_day - DAY)
    days = range(first_day, last_day + 1, DAY)
    with scratch_scope(spark):
        history = ratings.daily_rank_history(
            workspace.users,
            workspace.source.user_stats,
            workspace.user_stats_changes,
            lookback_day,
            last_day,
        ).where(F.col("as_of") >= first_day)
        workspace = workspace.replace_partitions(RANK_HISTORY, history, days).publish()
    return workspace.read(RANK_HISTORY)
