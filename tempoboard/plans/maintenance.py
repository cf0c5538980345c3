"""The seven site maintenance steps. Each takes a workspace and returns the updated workspace."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tempoboard.functions.times import is_within_last
from tempoboard.operators import (
    accounts,
    countries,
    feeds,
    leaderboards,
    records,
    restrictions,
    serving,
    totals,
    trending,
)
from tempoboard.rules import WEEK
from tempoboard.settings import DEFAULT_PUBLISHING, Publishing
from tempoboard.sinks import cache, outbox
from tempoboard.sinks.schemas import COUNTRY_LIST
from tempoboard.sources import GameTables
from tempoboard.sources.schemas import BOARDS, RAP_LOGS, USER_BADGES, USERS
from tempoboard.storage.scratch import materialize
from tempoboard.workspace import Workspace

# Play columns required to compute the top plays and the feeds.
_PLAY_COLUMNS = (
    "rx",
    "id",
    "userid",
    "beatmap_md5",
    "play_mode",
    "completed",
    "pp",
    "time",
    "mods",
    "accuracy",
)


@dataclass(frozen=True)
class Prepared:
    """DataFrames already materialized by a cycle's caller, so that steps do not recompute them."""

    eligibility: DataFrame | None = None
    recent_plays: DataFrame | None = None
    record_candidates: DataFrame | None = None


NO_PRECOMPUTED_INPUTS = Prepared()


def precompute_cycle_inputs(
    workspace: Workspace, cycle_times: Sequence[int]
) -> Prepared:
    """Materialize the plays shared by several cycles to avoid rescanning the score tables.

    Skipped for a single cycle, where nothing would be reused, and for a live source, which
    receives new plays between cycles.
    """
    if len(cycle_times) < 2 or workspace.source.is_live:
        return NO_PRECOMPUTED_INPUTS
    plays = workspace.plays
    first_as_of = min(cycle_times)
    last_as_of = max(cycle_times)
    # Windows have no upper bound, so the first cycle's weekly window contains all later windows.
    recent_plays = materialize(
        plays.where(is_within_last("time", WEEK, first_as_of)).select(*_PLAY_COLUMNS)
    )
    # Cycles never lift restrictions, so a lower bound derived from the users who are still public
    # after the last cycle is valid for every cycle.
    final_users = accounts.restrict_frozen_users(workspace.users, last_as_of)
    candidates = records.record_candidates(
        plays, final_users, workspace.beatmaps, first_as_of, recent_plays
    )
    return Prepared(
        recent_plays=recent_plays, record_candidates=materialize(candidates)
    )


def build_feed_entries(
    tables: GameTables, as_of: int, recent_plays: DataFrame | None = None
) -> DataFrame:
    """Build the cache entries for the 19 homepage feeds; ``recent_plays`` covers the past week."""
    plays = tables.plays
    users = tables.users
    beatmaps = tables.beatmaps
    recent_plays = plays if recent_plays is None else recent_plays
    return serving.feed_documents(
        feeds.recent_first_places(
            tables.scores_first, plays, users, beatmaps, as_of, recent_plays
        ),
        feeds.high_pp_plays(recent_plays, users, beatmaps, as_of),
        trending.trending_beatmaps(recent_plays, beatmaps, as_of),
    )


def build_homepage_entries(
    tables: GameTables, as_of: int, recent_plays: DataFrame | None = None
) -> DataFrame:
    """Build the cache entries for the homepage feeds and the four site totals."""
    site_totals = totals.compute_site_totals(
        tables.users, tables.beatmaps, tables.user_stats, as_of
    )
    return build_feed_entries(tables, as_of, recent_plays).unionByName(
        serving.build_total_entries(site_totals)
    )


@dataclass(frozen=True)
class MaintenanceSteps:
    """Maintenance steps for one ``as_of``. No step publishes, so any sequence can be atomic."""

    as_of: int
    publishing: Publishing = DEFAULT_PUBLISHING
    prepared: Prepared = NO_PRECOMPUTED_INPUTS

    @property
    def steps(self) -> list[Callable[[Workspace], Workspace]]:
        """All steps of a cycle, in execution order.

        Order matters: a user restricted in this cycle is still counted in the country list, but
        is excluded from the leaderboards, top plays, feeds and totals.
        """
        return [
            self.refresh_leaderboards,
            self.rebuild_country_list,
            self.keep_up_supporters,
            self.cache_submission_counts,
            self.restrict_frozen_users,
            self.cache_top_plays,
            self.cache_homepage,
        ]

    def refresh_leaderboards(self, workspace: Workspace) -> Workspace:
        """Update the leaderboards from the current ratings."""
        eligibility = self.prepared.eligibility
        as_of = self.as_of
        if eligibility is None:
            eligibility = leaderboards.leaderboard_eligibility(
                workspace.users, workspace.user_stats, as_of
            )
        changes = leaderboards.compute_board_changes(eligibility)
        return workspace.replace(
            BOARDS, leaderboards.refresh_leaderboards(workspace.boards, changes)
        )

    def rebuild_country_list(self, workspace: Workspace) -> Workspace:
        """Recompute and overwrite the country list."""
        activity = countries.country_activity(
            workspace.users, workspace.user_stats, self.as_of
        )
        return workspace.replace(COUNTRY_LIST, activity)

    def keep_up_supporters(self, workspace: Workspace) -> Workspace:
        """Revoke expired supporters' privileges and badges, and sync the custom badge flag."""
        users, as_of = workspace.users, self.as_of
        badges = accounts.revoke_supporter_badges(workspace.user_badges, users, as_of)
        updated_users = accounts.sync_custom_badge_flag(
            accounts.expire_supporters(users, as_of), as_of
        )
        return workspace.replace(USER_BADGES, badges).replace(USERS, updated_users)

    def cache_submission_counts(self, workspace: Workspace) -> Workspace:
        """Write the all-time submission counts to the serving cache."""
        counts = totals.submitted_score_counts(
            workspace.table_sequences, self.publishing.live_schema
        )
        return cache.put_counters(workspace, counts, self.publishing)

    def restrict_frozen_users(self, workspace: Workspace) -> Workspace:
        """Restrict users whose freeze deadline has passed.

        Also removes them from the leaderboards, appends audit rows and enqueues notifications.
        """
        if workspace.source.is_live:
            # Snapshot the users table so that everything below sees the same set of due users.
            workspace = workspace.replace(USERS, workspace.users).flush(USERS)
        users = workspace.users
        due_users = materialize(accounts.find_due_restrictions(users, self.as_of))
        # Flush immediately, because later steps read the users table many times.
        workspace = workspace.replace(
            USERS, accounts.restrict_frozen_users(users, self.as_of)
        ).flush(USERS)
        workspace = workspace.replace(
            BOARDS, leaderboards.evict_from_leaderboards(workspace.boards, due_users)
        )
        return self.announce_restrictions(
            self.log_restrictions(workspace, due_users), due_users
        )

    def log_restrictions(self, workspace: Workspace, due_users: DataFrame) -> Workspace:
        """Append an audit row for each user due for restriction."""
        actor = self.publishing.audit_actor
        return workspace.append(
            RAP_LOGS,
            restrictions.build_audit_rows(
                workspace.rap_logs, due_users, self.as_of, actor
            ),
        )

    def announce_restrictions(
        self, workspace: Workspace, due_users: DataFrame
    ) -> Workspace:
        """Enqueue a ban event and a moderator notice for each user due for restriction."""
        return outbox.enqueue(
            workspace,
            restrictions.build_restriction_messages(due_users, self.publishing),
        )

    def cache_top_plays(self, workspace: Workspace) -> Workspace:
        """Write the top play of each rule variant to the serving cache."""
        plays = workspace.plays
        users = workspace.users
        beatmaps = workspace.beatmaps
        candidates = self.prepared.record_candidates
        if candidates is None:
            candidates = records.record_candidates(plays, users, beatmaps, self.as_of)
            candidates = records.materialize_if_reused(candidates, beatmaps)
        top_plays = records.top_plays(plays, users, beatmaps, self.as_of, candidates)
        return cache.put_top_plays(workspace, top_plays, self.publishing)

    def cache_homepage(self, workspace: Workspace) -> Workspace:
        """Write the homepage feeds and totals to the serving cache."""
        entries = build_homepage_entries(
            workspace, self.as_of, self.prepared.recent_plays
        )
        return cache.put_entries(
            workspace, entries, serving.HOMEPAGE_KEYS, self.publishing.site_prefix
        )
