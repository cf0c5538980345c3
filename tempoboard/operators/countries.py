"""Country rankings by player activity and ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempoboard.functions.accounts import is_public
from tempoboard.functions.countries import country_code
from tempoboard.operators.leaderboards import has_country_board, is_active
from tempoboard.operators.ordering import (
    OrderedGroups,
    group_sum,
    with_position,
    percentile,
    rank,
    with_cumulative_counts,
)
from tempoboard.operators.selections import select_players
from tempoboard.rules import UNKNOWN_COUNTRY


def filter_players_with_country(users: DataFrame, key: str = "userid") -> DataFrame:
    """Return the id and country code of each user with a known country."""
    players = select_players(users, country_code().alias("country"), key=key)
    return players.where(F.col("country") != UNKNOWN_COUNTRY)


def country_activity(users: DataFrame, user_stats: DataFrame, as_of: int) -> DataFrame:
    """Build the site's country list, counting each public user once per mode they are active in."""
    active_users = user_stats.where(is_active(as_of)).select("user_id")
    user_countries = filter_players_with_country(
        users.where(is_public()), key="user_id"
    )
    return country_list(
        active_users.join(user_countries, "user_id").withColumn("user_count", F.lit(1))
    )


def country_list(counts: DataFrame) -> DataFrame:
    """Sum ``user_count`` per two-byte country code and rank the countries in descending order."""
    totals = counts.groupBy("country").agg(F.sum("user_count").alias("user_count"))
    return with_position(totals, ["user_count", "country"], descending=True)


def compute_country_standings(ratings: DataFrame) -> DataFrame:
    """Rank the countries in each mode by the total pp of their listed players.

    All metrics are derived from a pp histogram, so no task has to hold a large country's ratings.
    """
    group_keys = ["mode", "country"]
    histogram = (
        ratings.where(has_country_board())
        .groupBy(*group_keys, "pp")
        .agg(
            F.count("*").alias("n"),
            F.max(F.col("user_id").cast("string")).alias("first_listed"),
        )
    )
    standings = (
        with_cumulative_counts(histogram, group_keys, "pp")
        .groupBy(group_keys)
        .agg(
            F.sum("n").alias("players"),
            F.sum(F.col("n") * F.col("pp")).alias("total_pp"),
            percentile("pp", 50).alias("median_pp"),
            F.max_by(F.col("first_listed").cast("long"), "pp").alias("top_user_id"),
        )
    )
    # Country is a free-text column, so its cardinality per mode is unbounded.
    ranked = OrderedGroups.of(standings, ["mode"], ["total_pp", "country"]).running(
        rank=rank(descending=True), in_mode=group_sum(F.col("total_pp"))
    )
    pp_share = (F.col("total_pp") / F.col("in_mode")).alias("pp_share")
    return ranked.rows.select(*standings.columns, pp_share, F.col("rank").cast("int"))
