"""Leaderboard eligibility, ranking and incremental updates to the stored boards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.functions.accounts import is_public
from tempoboard.functions.countries import UNKNOWN_BOARD_COUNTRY, board_country
from tempoboard.functions.modes import is_known_mode, get_mode_attribute
from tempoboard.functions.times import is_within_last
from tempoboard.operators.ordering import OrderedGroups, rank
from tempoboard.operators.selections import (
    select_players,
    select_public_players,
    union_by_name,
)
from tempoboard.operators.sieve import prefilter_by_key
from tempoboard.rules import COUNTRY_SCOPE, GLOBAL_SCOPE, INACTIVITY_LIMIT, MODES
from tempoboard.sources.schemas import BOARDS

UPSERT, DELETE = "upsert", "delete"


def is_rated() -> Column:
    """Return whether a user stats row has positive pp in one of the eight modes."""
    return (F.col("pp") > 0) & is_known_mode()


def is_active(as_of: int | Column) -> Column:
    """Return whether a user stats row gained pp recently enough to stay on the boards."""
    return is_within_last("latest_pp_awarded", INACTIVITY_LIMIT, as_of)


def has_country_board() -> Column:
    """Return whether the ``country`` column holds a known board country."""
    return F.col("country") != UNKNOWN_BOARD_COUNTRY


def with_board_rank(
    entries: DataFrame, board_cols: Sequence[str], from_files: bool = False
) -> DataFrame:
    """Add each entry's ``rank`` within its board, ordered by pp descending.

    Ties are broken by comparing ids as strings, to match a sorted-set store: user 9 ranks ahead
    of user 10.
    """
    boards = OrderedGroups.of(
        entries, board_cols, ["pp", F.col("user_id").cast("string")], from_files
    )
    return boards.running(rank=rank(descending=True)).rows


def leaderboard_eligibility(
    users: DataFrame, user_stats: DataFrame, as_of: int
) -> DataFrame:
    """Return all ratings of existing users, with an ``eligible`` flag for the leaderboards."""
    players = select_players(
        users, "privileges", board_country().alias("country"), key="user_id"
    )
    is_eligible = F.coalesce(is_public() & is_active(as_of), F.lit(False))
    return (
        user_stats.where(is_rated())
        .join(players, "user_id")
        .select("mode", "user_id", "country", "pp", is_eligible.alias("eligible"))
    )


def filter_relevant_ratings(
    boards: DataFrame, user_stats: DataFrame, as_of: int
) -> DataFrame:
    """Keep ratings that may change the boards. Inactive ones matter only if they have an entry."""
    ratings = user_stats.where(is_rated())
    return prefilter_by_key(
        ratings, boards, ["user_id", "mode"], exempt=is_active(as_of)
    ).possible


def get_eligible_ratings(
    users: DataFrame, user_stats: DataFrame, as_of: int
) -> DataFrame:
    """Return only the eligible ratings, filtering both tables before the join."""
    players = select_public_players(
        users, board_country().alias("country"), key="user_id"
    )
    return (
        user_stats.where(is_rated() & is_active(as_of))
        .join(players, "user_id")
        .select("mode", "user_id", "country", "pp")
    )


def global_leaderboard(ratings: DataFrame) -> DataFrame:
    """Rank ratings within their mode."""
    return with_board_rank(ratings.select("mode", "user_id", "pp"), ["mode"])


def country_leaderboard(ratings: DataFrame) -> DataFrame:
    """Rank ratings within their mode and country, excluding the unknown country."""
    entries = ratings.where(has_country_board()).select(
        "mode", "country", "user_id", "pp"
    )
    return with_board_rank(entries, ["mode", "country"])


def explode_scopes(ratings: DataFrame) -> DataFrame:
    """Explode each rating into two rows: one for its global board and one for its country board."""
    scopes = F.array(
        F.struct(F.lit(GLOBAL_SCOPE).alias("scope"), F.lit("").alias("country")),
        F.struct(F.lit(COUNTRY_SCOPE).alias("scope"), "country"),
    )
    return ratings.select(*ratings.drop("country").columns, F.inline(scopes))


def compute_board_changes(eligibility: DataFrame) -> DataFrame:
    """Return the entries to upsert and the entries to delete, the latter flagged ``deleted``.

    The unknown country's board never receives upserts, but deletes still apply to it.
    """
    return (
        explode_scopes(eligibility)
        .where(has_country_board() | ~F.col("eligible"))
        .select(*BOARDS.columns, (~F.col("eligible")).alias("deleted"))
    )


def refresh_leaderboards(boards: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the boards. Entries with no matching change are kept, even if stale."""
    return (
        boards.join(changes.withColumnRenamed("pp", "new_pp"), list(BOARDS.key), "full")
        .where(~F.col("deleted").eqNullSafe(True))
        .select(*BOARDS.key, F.coalesce("new_pp", "pp").alias("pp"))
    )


def drop_noop_changes(boards: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep only the changes that modify the boards. Most changes match the stored state."""
    stored = boards.withColumnRenamed("pp", "stored_pp")
    target_pp = F.when(~F.col("deleted"), F.col("pp"))
    return (
        changes.join(stored, list(BOARDS.key), "left")
        .where(~target_pp.eqNullSafe(F.col("stored_pp")))
        .drop("stored_pp")
    )


def diff_boards(old_boards: DataFrame, new_boards: DataFrame) -> DataFrame:
    """Return the minimal set of changes that turns ``old_boards`` into ``new_boards``."""
    return (
        new_boards.join(
            old_boards.withColumnRenamed("pp", "old_pp"), list(BOARDS.key), "full"
        )
        .where(~F.col("pp").eqNullSafe(F.col("old_pp")))
        .select(*BOARDS.columns, F.col("pp").isNull().alias("deleted"))
    )


def build_board_commands(changes: DataFrame, key_prefix: str = "") -> DataFrame:
    """Convert board changes to commands for a sorted-set store with one key per board."""
    country = F.when(F.col("scope") == COUNTRY_SCOPE, F.col("country"))
    board_key = F.concat_ws(
        ":", get_mode_attribute(lambda mode: key_prefix + mode.board_key), country
    )
    return changes.select(
        board_key.alias("board_key"),
        "user_id",
        F.when(F.col("deleted"), DELETE).otherwise(UPSERT).alias("op"),
        F.when(~F.col("deleted"), F.col("pp")).alias("pp"),
    )


def _join_banned_users(
    boards: DataFrame, banned_users: DataFrame, how: str
) -> DataFrame:
    banned = select_players(
        banned_users, board_country().alias("home"), key="banned_id"
    )
    country_matches = (F.col("country") == F.col("home")) & has_country_board()
    is_own_country_board = (F.col("scope") == COUNTRY_SCOPE) & country_matches
    join_condition = (
        (F.col("user_id") == F.col("banned_id"))
        & is_known_mode()
        & ((F.col("scope") == GLOBAL_SCOPE) | is_own_country_board)
    )
    return boards.join(banned, join_condition, how)


def get_eviction_keys(banned_users: DataFrame) -> DataFrame:
    """Return the keys of all entries to evict for the banned users, without reading the boards."""
    all_modes = F.explode(F.lit([mode.number for mode in MODES])).alias("mode")
    user_modes = select_players(
        banned_users, board_country().alias("country"), all_modes, key="user_id"
    )
    return explode_scopes(user_modes).where(has_country_board())


def get_evicted_entries(boards: DataFrame, banned_users: DataFrame) -> DataFrame:
    """Return the banned users' entries on the global boards and their current country's boards."""
    return _join_banned_users(boards, banned_users, "left_semi")


def evict_from_leaderboards(boards: DataFrame, banned_users: DataFrame) -> DataFrame:
    """Remove the entries matched by ``get_evicted_entries`` from the boards."""
    return _join_banned_users(boards, banned_users, "left_anti")


def compute_entry_deltas(
    boards: DataFrame, changes: DataFrame, banned_users: DataFrame
) -> DataFrame:
    """Compute per-entry deltas of applying changes and then evictions, scanning the boards once.

    ``old_pp`` is null for inserted entries and ``new_pp`` is null for deleted entries.
    """
    joined = boards.withColumnRenamed("pp", "old_pp").join(
        changes, list(BOARDS.key), "full"
    )
    is_retained = ~F.col("deleted").eqNullSafe(True) & F.isnull("banned_id")
    new_pp = F.when(is_retained, F.coalesce("pp", "old_pp")).alias("new_pp")
    deltas = _join_banned_users(joined, banned_users, "left").select(
        *BOARDS.key, "old_pp", new_pp
    )
    return deltas.where("old_pp IS DISTINCT FROM new_pp")


def merge_entry_deltas(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge two consecutive sets of entry deltas, dropping entries with no net change."""
    return (
        union_by_name(
            deltas.withColumn("step", F.lit(i))
            for i, deltas in enumerate([earlier, later])
        )
        .groupBy(*BOARDS.key)
        .agg(
            F.min_by("old_pp", "step").alias("old_pp"),
            F.max_by("new_pp", "step").alias("new_pp"),
        )
        .where("old_pp IS DISTINCT FROM new_pp")
    )


def with_stale_reason(
    boards: DataFrame, users: DataFrame, user_stats: DataFrame
) -> DataFrame:
    """Add a ``reason`` to stale entries that no refresh will update; null for all other entries."""
    user_countries = select_players(users, board_country().alias("home"), key="user_id")
    ratings = user_stats.where("pp > 0").select(
        "user_id", "mode", F.lit(True).alias("rated")
    )
    is_country_scope = F.col("scope") == COUNTRY_SCOPE
    reason = (
        F.when(F.col("home").isNull(), "no_user")
        .when(F.col("rated").isNull(), "no_rating")
        .when(is_country_scope & ~has_country_board(), "unknown_country")
        .when(is_country_scope & (F.col("country") != F.col("home")), "moved")
    )
    return (
        boards.join(user_countries, "user_id", "left")
        .join(ratings, ["user_id", "mode"], "left")
        .select(*BOARDS.columns, reason.alias("reason"))
    )
