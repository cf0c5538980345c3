"""Features for predicting whether a player will drop off the leaderboards through inactivity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.functions.times import floor_div
from tempoboard.models.holdout import split_by
from tempoboard.operators.selections import select_players
from tempoboard.rules import DAY, INACTIVITY_LIMIT

LIVE = "live"
FEATURES = (
    "idle_days",
    "log_idle_days",
    "log_missed_days",
    "log_days_in_week",
    "log_days_in_month",
    "log_days_in_period",
    "log_days_ever",
    "log_plays_in_period",
    "log_account_age",
)

_PERIOD_DAYS = INACTIVITY_LIMIT // DAY


def build_inactivity_features(
    plays: DataFrame, users: DataFrame, as_of: int
) -> DataFrame:
    """Compute ``FEATURES`` for the players who were active at each of two cutoffs.

    Rows at the earlier cutoff, one inactivity period before ``as_of``, have their label in
    ``lapsed``. Rows at ``as_of`` are unlabeled. Features use no data after their cutoff.
    """
    daily_activity = (
        plays.where(F.col("userid").isNotNull() & (F.col("time") <= as_of))
        .groupBy("userid", floor_div(as_of - F.col("time"), DAY))
        .agg(F.count("*").alias("plays"), F.max("time").alias("time"))
    )
    cutoffs = F.lit([as_of - INACTIVITY_LIMIT, as_of]).cast("array<bigint>")
    age_days = (F.col("cutoff") - F.col("time")) / DAY
    is_observed = age_days >= 0

    def count_active_days(window_days: int) -> Column:
        return F.count_if(is_observed & (age_days < window_days))

    idle_days = F.min(F.when(is_observed, age_days))
    plays_in_period = F.sum(
        F.when(is_observed & (age_days < _PERIOD_DAYS), F.col("plays"))
    )
    aggregations = {
        "played_later": F.bool_or(~is_observed),
        "idle_days": idle_days,
        "log_idle_days": F.log1p(idle_days),
        # Expected number of active days missed while idle, at the player's usual activity rate.
        "log_missed_days": F.log1p(
            idle_days * count_active_days(2 * _PERIOD_DAYS) / (2 * _PERIOD_DAYS)
        ),
        "log_days_in_week": F.log1p(count_active_days(7)),
        "log_days_in_month": F.log1p(count_active_days(30)),
        "log_days_in_period": F.log1p(count_active_days(_PERIOD_DAYS)),
        "log_days_ever": F.log1p(F.count_if(is_observed)),
        "log_plays_in_period": F.log1p(plays_in_period),
    }
    account_age = F.greatest(
        (F.col("cutoff") - F.col("register_datetime")) / DAY, F.lit(0)
    )
    is_live = F.col("cutoff") == as_of
    registrations = select_players(
        users.where(F.col("register_datetime") > 0), "register_datetime"
    )
    return (
        daily_activity.withColumn("cutoff", F.explode(cutoffs))
        .groupBy("userid", "cutoff")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .where(F.col("idle_days") < _PERIOD_DAYS)
        .join(registrations, "userid", "left")
        .withColumn("log_account_age", F.log1p(account_age))
        .select(
            "userid",
            "cutoff",
            F.when(is_live, LIVE).otherwise(split_by("userid")).alias("split"),
            F.when(~is_live, ~F.col("played_later")).alias("lapsed"),
            *FEATURES,
        )
    )
