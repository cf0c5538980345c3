"""The half-hourly maintenance cycle, which runs all seven steps with one ``as_of`` timestamp."""

import logging
from collections.abc import Callable, Mapping
from contextlib import suppress
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.functions.accounts import is_freeze_due, is_supporter
from tempoboard.operators import serving
from tempoboard.operators.restrictions import BAN_CHANNEL, NOTICE_CHANNEL
from tempoboard.operators.selections import select_players, union_by_name
from tempoboard.plans.exports import ingest_export
from tempoboard.plans.maintenance import (
    NO_PRECOMPUTED_INPUTS,
    MaintenanceSteps,
    Prepared,
    precompute_cycle_inputs,
)
from tempoboard.rules import REFRESH_INTERVAL
from tempoboard.session import run_concurrently
from tempoboard.settings import DEFAULT_AS_OF, DEFAULT_PUBLISHING, Publishing
from tempoboard.sinks import cache
from tempoboard.sinks.schemas import COUNTRY_LIST, OUTBOX
from tempoboard.sources import Source, open_tables
from tempoboard.sources.schemas import BOARDS, DATABASE_TABLES, TABLE_SEQUENCES
from tempoboard.storage.scratch import scratch_scope
from tempoboard.storage.spec import TableSpec
from tempoboard.workspace import Workspace

log = logging.getLogger(__name__)

CYCLE_INPUTS = (*DATABASE_TABLES, BOARDS, TABLE_SEQUENCES)

# Checkpoint key under which a workspace stores the timestamp of its last cycle.
CYCLE_CHECKPOINT_KEY = "cycle"

_CACHED_METRICS = ("registered_users", "new_registrations_24h")
_METRICS = (
    "supporters_expired",
    "badges_removed",
    "users_restricted",
    "board_entries",
    "log_rows",
    "country_total",
    *_CACHED_METRICS,
)
CYCLE_METRICS = TableSpec(
    "cycle_figures",
    ", ".join(f"{name} bigint" for name in ("as_of", *_METRICS)),
    key=("as_of",),
)


def _log_step(step: str) -> None:
    log.info("Finished step %s", step)


def maintain(
    workspace: Workspace,
    as_of: int,
    publishing: Publishing = DEFAULT_PUBLISHING,
    after_step: Callable[[str], None] = _log_step,
    last_step: Callable[[Workspace], Workspace] = lambda workspace: workspace,
    prepared: Prepared = NO_PRECOMPUTED_INPUTS,
) -> Workspace:
    """Run one maintenance cycle and return the published workspace.

    Each table is written once, however many steps modify it, and all are published atomically.
    A failed cycle therefore changes nothing and is safe to retry. If two cycles overlap, the
    second to finish fails with a ``ConflictError``. Anything written by the caller's
    ``last_step`` is published in the same commit.
    """
    if as_of is None or publishing is None:
        raise ValueError("A cycle needs a clock and publishing settings")
    if as_of < (workspace.progress(CYCLE_CHECKPOINT_KEY) or 0):
        raise ValueError(f"The clock {as_of} lies before that of the last cycle")
    run_concurrently(workspace.spark, workspace.read, CYCLE_INPUTS)
    with scratch_scope(workspace.spark):
        for step in MaintenanceSteps(as_of, publishing, prepared).steps:
            workspace = step(workspace)
            after_step(step.__name__)
        return last_step(workspace).mark(CYCLE_CHECKPOINT_KEY, as_of).publish()


def list_published_outputs(
    workspace: Workspace, publishing: Publishing = DEFAULT_PUBLISHING
) -> DataFrame:
    """Union the stored leaderboards, country list and cache, summarizing feeds as their ids."""

    def to_output_schema(
        df: DataFrame, store: str, name: Column, member: Column, value_col: str
    ) -> DataFrame:
        return df.select(
            F.lit(store).alias("store"),
            name.alias("name"),
            member.cast("string").alias("member"),
            F.col(value_col).cast("string").alias("value"),
        )

    site_keys = (*serving.TOP_PLAY_KEYS, *serving.HOMEPAGE_KEYS)
    counters_df = cache.get(workspace, serving.COUNTER_KEYS, publishing.counter_prefix)
    cache_entries_df = counters_df.unionByName(
        cache.get(workspace, site_keys, publishing.site_prefix)
    )
    summaries_df = serving.with_summary(cache_entries_df)
    board_name = F.concat_ws(":", "mode", "scope", "country")
    countries_df = workspace.read(COUNTRY_LIST)
    return union_by_name(
        [
            to_output_schema(
                workspace.boards, "board", board_name, F.col("user_id"), "pp"
            ),
            to_output_schema(
                countries_df,
                "countries",
                F.lit("country_list"),
                F.col("country"),
                "user_count",
            ),
            to_output_schema(
                summaries_df, "cache", F.col("cache_key"), F.lit(""), "summary"
            ),
        ]
    )


def run_cycle(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF,
    publishing: Publishing = DEFAULT_PUBLISHING,
) -> DataFrame:
    """Run the full maintenance cycle and return its published outputs.

    The leaderboards, log and outbox resume from any state an earlier cycle left in ``out_dir``. If
    ``data_dir`` contains a new export, its inserted, updated and deleted accounts are ingested
    first, without reverting or reapplying earlier restrictions.
    """
    workspace = ingest_export(Workspace.open(spark, data_dir, out_dir))
    return list_published_outputs(maintain(workspace, as_of, publishing), publishing)


def cycles_on_exports(
    spark: SparkSession,
    exports: Mapping[int, Source],
    *,
    out_dir: str | None = None,
    publishing: Publishing = DEFAULT_PUBLISHING,
) -> DataFrame:
    """Run a cycle on each export in timestamp order and return the final state of each account."""
    if not exports:
        raise ValueError("There is no export to run a cycle on")
    for cycle_time, export in sorted(exports.items()):
        workspace = maintain(
            ingest_export(Workspace.open(spark, export, out_dir)),
            cycle_time,
            publishing,
        )
        out_dir = workspace.folder
    initial_log_df = open_tables(spark, exports[min(exports)]).rap_logs
    return _accounts_with_counts(
        workspace,
        ["privileges", "can_custom_badge", "frozen", "ban_datetime"],
        board_entries=workspace.boards,
        new_log_rows=_get_new_log_entries(initial_log_df, workspace),
        messages=workspace.read(OUTBOX),
    )


def _get_new_log_entries(previous_log_df: DataFrame, workspace: Workspace) -> DataFrame:
    return workspace.rap_logs.join(
        previous_log_df, "id", "left_anti"
    ).withColumnRenamed("userid", "user_id")


def _accounts_with_counts(
    workspace: Workspace, columns: list[str], **tables_to_count: DataFrame
) -> DataFrame:
    """Return ``columns`` for each user, plus the user's row count in each of ``tables_to_count``."""
    indicators_df = union_by_name(
        df.select("user_id", F.lit(1).alias(name))
        for name, df in tables_to_count.items()
    )
    counts_df = indicators_df.groupBy("user_id").agg(
        *[F.count(name).alias(name) for name in tables_to_count]
    )
    accounts_df = select_players(workspace.users, *columns, key="user_id")
    return accounts_df.join(counts_df, "user_id", "left").fillna(
        0, list(tables_to_count)
    )


def consecutive_cycles(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF,
    cycles: int = 3,
    publishing: Publishing = DEFAULT_PUBLISHING,
) -> DataFrame:
    """Backfill half-hourly cycles starting at ``as_of`` and return the metrics for each.

    Each cycle persists its metrics, so an interrupted run resumes after the last completed cycle.
    """
    workspace = Workspace.open(spark, data_dir, out_dir)
    cycle_times = range(as_of, as_of + cycles * REFRESH_INTERVAL, REFRESH_INTERVAL)
    pending_times = [
        cycle_time
        for cycle_time in cycle_times
        if not workspace.has_reached(CYCLE_METRICS.name, cycle_time)
        and not workspace.has_reached(CYCLE_CHECKPOINT_KEY, cycle_time + 1)
    ]
    workspace = ingest_export(workspace) if pending_times else workspace
    with scratch_scope(spark):
        prepared = precompute_cycle_inputs(workspace, pending_times)
        for cycle_time in pending_times:
            record_metrics = partial(
                _record_figures, workspace, as_of=cycle_time, publishing=publishing
            )
            workspace = maintain(
                workspace,
                cycle_time,
                publishing,
                last_step=record_metrics,
                prepared=prepared,
            )
    return workspace.read(CYCLE_METRICS).where(F.col("as_of").isin(*cycle_times))


def _record_figures(
    before: Workspace, after: Workspace, as_of: int, publishing: Publishing
) -> Workspace:
    """Append one cycle's metrics, each computed as a sum over the tables as written."""
    after = after.flush()

    def to_metric_rows(
        metric: str, df: DataFrame, amount: Column | int = 1
    ) -> DataFrame:
        return df.select(F.lit(metric).alias("figure"), F.lit(amount).alias("amount"))

    cached_metrics_df = cache.get(
        after, _CACHED_METRICS, publishing.site_prefix
    ).select(
        F.col("cache_key").alias("figure"),
        F.col("cache_value").cast("long").alias("amount"),
    )
    metric_dfs = [
        to_metric_rows("supporters_expired", before.users.where(is_supporter())),
        to_metric_rows("supporters_expired", after.users.where(is_supporter()), -1),
        to_metric_rows("badges_removed", before.user_badges),
        to_metric_rows("badges_removed", after.user_badges, -1),
        to_metric_rows("users_restricted", before.users.where(is_freeze_due(as_of))),
        to_metric_rows("board_entries", after.boards),
        to_metric_rows("log_rows", after.rap_logs),
        to_metric_rows("country_total", after.read(COUNTRY_LIST), F.col("user_count")),
        cached_metrics_df,
    ]
    grouped_by_cycle = union_by_name(metric_dfs).groupBy(
        F.lit(as_of).cast("long").alias("as_of")
    )
    metrics_df = (
        grouped_by_cycle.pivot("figure", list(_METRICS)).sum("amount").fillna(0)
    )
    return after.append(CYCLE_METRICS, metrics_df).mark(CYCLE_METRICS.name, as_of)


class _Outage(Exception):
    """Raised by ``cycle_restart`` to simulate a mid-cycle failure."""


def cycle_restart(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF,
    stop_after: str = "restrict_frozen_users",
    publishing: Publishing = DEFAULT_PUBLISHING,
) -> DataFrame:
    """Test failure recovery on a deployment's storage: fail a cycle, restart it, then rerun it.

    By default the failure is injected at the worst point, after the restricted accounts are written
    but before their log rows and messages are. The result lists each account with its final log row
    and message counts: one of each for a user due for restriction, and zero for everyone else.
    """

    def inject_failure(step: str) -> None:
        if step == stop_after:
            raise _Outage(step)

    initial_workspace = ingest_export(Workspace.open(spark, data_dir, out_dir))
    with suppress(_Outage):
        maintain(initial_workspace, as_of, publishing, after_step=inject_failure)
        raise ValueError(f"The cycle has no step {stop_after}")
    restarted_workspace = ingest_export(
        Workspace.open(spark, data_dir, initial_workspace.folder)
    )
    workspace = maintain(
        maintain(restarted_workspace, as_of, publishing), as_of, publishing
    )

    messages_df = workspace.read(OUTBOX)
    return _accounts_with_counts(
        workspace,
        ["privileges", "frozen", "ban_datetime"],
        new_log_rows=_get_new_log_entries(initial_workspace.rap_logs, workspace),
        ban_events=messages_df.where(F.col("channel") == BAN_CHANNEL),
        notices=messages_df.where(F.col("channel") == NOTICE_CHANNEL),
    )
