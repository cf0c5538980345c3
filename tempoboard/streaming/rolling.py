"""Maintain leaderboards for weeks in one long-running job, with no separate cleanup run.

``stream_leaderboards`` only reacts to change events, but players also become inactive and freeze
deadlines pass without emitting one. Each step here therefore merges its changes into the stored
ratings, then applies the leaderboard and freeze rules to all users as of the step's timestamp.

A step reads the live state and its own changes. It rewrites only the affected user partitions,
and publishes all tables together with its timestamp.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.functions.accounts import is_freeze_due
from tempoboard.long_run import IncrementalPublisher
from tempoboard.operators import accounts, leaderboards, restrictions
from tempoboard.operators.ratings import RATING_KEY, STAT_COLUMNS
from tempoboard.plans.exports import ingest_export
from tempoboard.plans.leaderboards import MERGED_STATS, upsert_stat_changes
from tempoboard.rules import REFRESH_INTERVAL
from tempoboard.settings import DEFAULT_FEED_END, DEFAULT_PUBLISHING, Publishing
from tempoboard.sinks.schemas import (
    BOARD_BLOCKS,
    LOG_BLOCKS,
    OUTBOX_BLOCKS,
    USER_BLOCKS,
)
from tempoboard.sources import Source
from tempoboard.sources.schemas import USER_STATS, USERS
from tempoboard.storage.scratch import scratch_scope
from tempoboard.storage.spec import TableSpec
from tempoboard.storage.tables import materialize_with_partitions
from tempoboard.streaming.runner import REPLAY, IngestionMode, StreamJob, get_clock_key
from tempoboard.workspace import Workspace

_JOB_NAME = "rolling_boards"

BOARD_HISTORY = TableSpec(
    "board_history",
    "as_of bigint, mode int, scope string, country string, user_id bigint, old_pp bigint, "
    "new_pp bigint",
    key=("as_of", "mode", "scope", "country", "user_id"),
    split_by="as_of",
)


def rolling_board_maintenance(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: int | None = DEFAULT_FEED_END,
    publishing: Publishing = DEFAULT_PUBLISHING,
    delivery: IngestionMode = REPLAY,
) -> DataFrame:
    """Maintain leaderboards and restrictions from rating changes, and return the entry history.

    The as-of time advances every half hour, even when no changes arrive. The result has one row
    per timestamp and changed entry. ``old_pp`` is null for inserts and ``new_pp`` for deletes.
    """

    def apply_batch(
        site: Workspace, changes: DataFrame | None, timestamp: int
    ) -> Workspace:
        return run_maintenance_step(
            ingest_export(site, (USERS, USER_STATS)), changes, timestamp, publishing
        )

    job = StreamJob(spark, _JOB_NAME, data_dir, out_dir, delivery)
    site = job.run_windowed(
        job.user_stats_changes, apply_batch, as_of, REFRESH_INTERVAL
    )
    return site.read(BOARD_HISTORY)


def backfill_boards(
    spark: SparkSession,
    source: Source,
    portions: Mapping[int, DataFrame],
    *,
    out_dir: str | None = None,
    publishing: Publishing = DEFAULT_PUBLISHING,
) -> DataFrame:
    """Backfill ``rolling_board_maintenance`` from a mapping of past timestamps to change batches.

    Timestamps that the output directory has already reached are skipped, so an interrupted
    backfill can simply be rerun.
    """
    site, publisher = Workspace.open(spark, source, out_dir), IncrementalPublisher(
        spark
    )
    pending = [
        ts
        for ts in sorted(portions)
        if not site.has_reached(get_clock_key(_JOB_NAME), ts)
    ]
    site = ingest_export(site, (USERS, USER_STATS)) if pending else site
    for timestamp in pending:
        with scratch_scope(spark):
            site = run_maintenance_step(
                site, portions[timestamp], timestamp, publishing
            )
            site = publisher.publish(site.mark(get_clock_key(_JOB_NAME), timestamp))
    return site.read(BOARD_HISTORY)


def run_maintenance_step(
    site: Workspace, changes: DataFrame | None, as_of: int, publishing: Publishing
) -> Workspace:
    """Merge the changes, refresh the leaderboards, and restrict users past their freeze deadline."""
    if changes is not None:
        stat_changes = changes.select(*RATING_KEY, *STAT_COLUMNS, "change_seq")
        changes, rating_partitions = materialize_with_partitions(
            stat_changes, MERGED_STATS
        )
        site = upsert_stat_changes(site, changes, rating_partitions).flush()
    users, boards = site.users, site.boards
    frozen = users.where(is_freeze_due(as_of)).withColumn("deadline", F.col("frozen"))
    frozen, user_partitions, outbox_partitions = materialize_with_partitions(
        frozen, USER_BLOCKS, OUTBOX_BLOCKS
    )
    ratings = leaderboards.filter_relevant_ratings(boards, site.user_stats, as_of)
    eligibility = leaderboards.leaderboard_eligibility(users, ratings, as_of)
    deltas = leaderboards.compute_entry_deltas(
        boards, leaderboards.compute_board_changes(eligibility), frozen
    )
    deltas, board_partitions = materialize_with_partitions(deltas, BOARD_BLOCKS)
    entries = deltas.withColumns({"pp": F.col("new_pp"), "deleted": F.isnull("new_pp")})
    site = _write_board_history(
        site.upsert(BOARD_BLOCKS, entries, board_partitions), deltas, as_of
    )
    has_due_restrictions = bool(outbox_partitions)
    if site.holds(USERS) and not has_due_restrictions:
        return site
    due_restrictions = accounts.find_due_restrictions(frozen, as_of)
    audit_rows = restrictions.build_audit_rows(
        site.rap_logs, due_restrictions, as_of, publishing.audit_actor
    )
    audit_rows, log_partitions = materialize_with_partitions(audit_rows, LOG_BLOCKS)
    return (
        site.upsert(
            USER_BLOCKS, accounts.restrict_frozen_users(frozen, as_of), user_partitions
        )
        .extend(LOG_BLOCKS, audit_rows, log_partitions)
        .extend(
            OUTBOX_BLOCKS,
            restrictions.build_restriction_messages(due_restrictions, publishing),
            outbox_partitions,
        )
    )


def _write_board_history(site: Workspace, deltas: DataFrame, as_of: int) -> Workspace:
    if str(as_of) in site.partitions(BOARD_HISTORY):
        deltas = leaderboards.merge_entry_deltas(
            site.read_partitions(BOARD_HISTORY, [as_of]), deltas
        )
    history_rows = deltas.withColumn("as_of", F.lit(as_of).cast("long"))
    return site.replace_partitions(BOARD_HISTORY, history_rows, [as_of])
