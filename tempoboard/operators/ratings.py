"""Ratings over time: the change feed, rank movement, rank history and player profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempoboard.functions.modes import combined_mode, is_known_mode
from tempoboard.functions.plays import is_counting
from tempoboard.functions.times import previous_day_value, ceil_to
from tempoboard.operators.leaderboards import (
    has_country_board,
    explode_scopes,
    is_active,
    is_rated,
    get_eligible_ratings,
    with_board_rank,
)
from tempoboard.operators.ordering import (
    OrderedGroups,
    group_sum,
    max_following,
    next_row,
    previous_row,
    sum_preceding,
)
from tempoboard.operators.selections import (
    select_public_players,
    union_by_name,
    with_mode,
)
from tempoboard.rules import COUNTRY_SCOPE, DAY, GLOBAL_SCOPE
from tempoboard.storage.scratch import materialize

RATING_KEY = ["user_id", "mode"]
STAT_COLUMNS = ("pp", "latest_pp_awarded", "playtime")


def latest_change_aggs(*columns: str) -> list[Column]:
    """Return aggregates for the latest change's ``columns`` (nulls included) and ``change_seq``."""
    latest_values = [F.max_by(column, "change_seq").alias(column) for column in columns]
    return [*latest_values, F.max("change_seq").alias("change_seq")]


def init_merge_state(user_stats: DataFrame) -> DataFrame:
    """Build the initial state for ``merge_stat_changes`` from a snapshot of user statistics."""
    return user_stats.withColumns(
        {"change_seq": F.lit(None).cast("long"), "action": F.lit("kept")}
    )


def merge_stat_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change per key, unless the row already reflects the same or a later one.

    Each row stores its ``change_seq``, so batches of changes can arrive out of order or be replayed.
    """
    latest = changes.groupBy(RATING_KEY).agg(
        F.struct(*latest_change_aggs(*STAT_COLUMNS)).alias("new")
    )
    state = state.fillna({"action": "kept"})
    is_newer = F.col("new").isNotNull() & (
        F.col("change_seq").isNull() | (F.col("new.change_seq") > F.col("change_seq"))
    )
    merged_columns = [
        F.when(is_newer, F.col(f"new.{name}")).otherwise(F.col(name)).alias(name)
        for name in (*STAT_COLUMNS, "change_seq")
    ]
    action = (
        F.when(F.col("action").isNull(), "inserted")
        .when(is_newer & (F.col("action") == "kept"), "updated")
        .otherwise(F.col("action"))
    )
    return state.join(latest, RATING_KEY, "full").select(
        *RATING_KEY, *merged_columns, action.alias("action")
    )


def build_rating_versions(changes: DataFrame) -> DataFrame:
    """Collapse each rating's consecutive changes with equal pp into one version (SCD Type 2).

    Input rows must be distinct, with the number of changes each represents in the ``changes``
    column. ``last_seq`` is the sequence number of the rating's latest change.
    """
    change_count = F.col("changes")
    seq = F.col("change_seq")
    version_starts = (
        OrderedGroups.of(changes, RATING_KEY, ["change_seq"])
        .running(
            previous=previous_row("pp"),
            earlier=sum_preceding(change_count),
            all_changes=group_sum(change_count),
            later_seq=max_following(seq),
        )
        .where(
            F.col("previous").isNull() | ~F.col("pp").eqNullSafe(F.col("previous.pp"))
        )
        .running(next=next_row("change_seq", "changed_at", "earlier"))
    )
    return version_starts.rows.select(
        *RATING_KEY,
        seq.alias("from_seq"),
        F.col("next.change_seq").alias("to_seq"),
        F.col("changed_at").alias("valid_from"),
        F.col("next.changed_at").alias("valid_to"),
        "pp",
        (F.coalesce("next.earlier", "all_changes") - F.col("earlier")).alias("changes"),
        F.coalesce("later_seq", seq).alias("last_seq"),
    )


def _value_where(filter_col: str, value: object, result_col: str) -> Column:
    """Aggregate to the ``result_col`` of the group's one row where ``filter_col`` is ``value``."""
    return F.max(F.when(F.col(filter_col) == value, F.col(result_col)))


def rank_movement(boards: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare the stored global leaderboards with those computed from the current ratings."""
    stored_boards = boards.where(
        (F.col("scope") == GLOBAL_SCOPE) & (F.col("country") == "")
    )
    sides = {"old": stored_boards, "new": ratings}
    entries = union_by_name(
        df.select(F.lit(side).alias("side"), "mode", "user_id", "pp")
        for side, df in sides.items()
    )
    pivot_aggs = [
        _value_where("side", side, column).alias(f"{side}_{column}")
        for side in sides
        for column in ("pp", "rank")
    ]
    return (
        with_board_rank(entries, ["side", "mode"])
        .groupBy("mode", "user_id")
        .agg(*pivot_aggs)
        .withColumn("places_gained", F.col("old_rank") - F.col("new_rank"))
    )


def _build_validity_intervals(
    user_stats: DataFrame, changes: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Return each rating with the first (``since``) and last (``until``) midnight it was valid.

    Changes are first deduplicated by key and day, so a window partition holds at most one change
    per day regardless of how often the rating changed.
    """
    value_columns = ("pp", "latest_pp_awarded")
    effective_day = F.greatest(ceil_to(F.col("changed_at"), DAY), F.lit(first_day))
    daily_changes = (
        changes.where(is_known_mode() & (F.col("changed_at") <= last_day))
        .groupBy(*RATING_KEY, effective_day.alias("since"))
        .agg(*latest_change_aggs(*value_columns))
    )
    snapshot = user_stats.where(is_rated()).withColumn("since", F.lit(first_day))
    # A null change_seq sorts first, so any change takes precedence over the snapshot row.
    window = Window.partitionBy(RATING_KEY).orderBy("since", "change_seq")
    state = F.max(F.struct("change_seq", *value_columns)).over(window)
    until = F.coalesce(F.lead("since").over(window) - DAY, F.lit(last_day))
    return (
        union_by_name([daily_changes, snapshot])
        .withColumns({"state": state, "until": until})
        .select(
            *RATING_KEY,
            "since",
            "until",
            *[f"state.{column}" for column in value_columns],
        )
        .where(is_rated() & (F.col("since") <= F.col("until")))
    )


def daily_rank_history(
    users: DataFrame,
    user_stats: DataFrame,
    changes: DataFrame,
    first_day: int,
    last_day: int,
) -> DataFrame:
    """Return the global leaderboards at each midnight of a period, with the previous day's rank."""
    intervals = materialize(
        _build_validity_intervals(user_stats, changes, first_day, last_day)
        .where(is_active(F.col("since")))
        .join(select_public_players(users, key="user_id"), "user_id")
    )
    daily_ratings = (
        intervals.withColumn(
            "as_of", F.explode(F.sequence("since", "until", F.lit(DAY)))
        )
        .where(is_active(F.col("as_of")))
        .select("as_of", "mode", "user_id", "pp")
    )
    ranked = with_board_rank(daily_ratings, ["as_of", "mode"], from_files=True)
    return ranked.withColumn("previous_rank", previous_day_value("rank", RATING_KEY))


def player_profiles(
    users: DataFrame,
    user_stats: DataFrame,
    plays: DataFrame,
    scores_first: DataFrame,
    as_of: int,
) -> DataFrame:
    """Return each public player's rating, ranks, play statistics and first places per rated mode."""
    entries = explode_scopes(get_eligible_ratings(users, user_stats, as_of)).where(
        has_country_board()
    )
    ranks = with_board_rank(entries, ["mode", "scope", "country"])
    user_id = F.col("userid").alias("user_id")
    facts = union_by_name(
        [
            ranks.select(
                *RATING_KEY, (F.col("scope") == COUNTRY_SCOPE).alias("national"), "rank"
            ),
            with_mode(plays).select(
                user_id,
                "mode",
                "id",
                F.when(is_counting(), F.col("pp")).alias("counted_pp"),
            ),
            scores_first.select(
                user_id,
                combined_mode("mode").alias("mode"),
                F.lit(True).alias("first_place"),
            ),
        ]
    )
    summary = facts.groupBy(RATING_KEY).agg(
        _value_where("national", False, "rank").alias("global_rank"),
        _value_where("national", True, "rank").alias("country_rank"),
        F.count("id").alias("play_count"),
        F.max("counted_pp").alias("best_pp"),
        F.count("first_place").alias("first_places"),
    )
    return (
        user_stats.where(is_rated())
        .join(select_public_players(users, "username", key="user_id"), "user_id")
        .select(*RATING_KEY, "username", "pp")
        .join(summary, RATING_KEY, "left")
        .fillna(0, ["play_count", "first_places"])
    )
