"""Play-style features for identifying restricted accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.functions.accounts import is_public
from tempoboard.functions.plays import is_counting
from tempoboard.models.holdout import split_by
from tempoboard.operators.selections import select_players
from tempoboard.operators.skew import join_lookup
from tempoboard.rules import COUNTING, PASSED
from tempoboard.storage.scratch import materialize

FEATURES = (
    "log_plays",
    "pass_share",
    "counting_share",
    "pp_edge",
    "best_pp_edge",
    "accuracy_edge",
    "flawless_share",
)

_FLAWLESS_ACCURACY = 99


def build_play_style_features(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` and the ``restricted`` label for each user with at least one play.

    Features are derived only from plays. The ``*_edge`` features measure how far the user's passed
    plays exceed the average passed play on the same map and rule variant.
    """
    is_passed = F.col("completed").isin(PASSED, COUNTING)
    play_metrics = plays.withColumns(
        {
            "log_pp": F.when(is_passed & (F.col("pp") >= 0), F.log1p("pp")),
            "accuracy": F.when(is_passed, F.col("accuracy")),
        }
    )
    group_keys = ["beatmap_md5", "rx"]
    avg_exprs = [F.avg(name).alias(f"usual_{name}") for name in ("log_pp", "accuracy")]
    map_averages = materialize(play_metrics.groupBy(group_keys).agg(*avg_exprs))

    def smoothed_mean(value: Column) -> Column:
        """Average with one zero pseudo-observation, so a single lucky play has less influence."""
        return F.zeroifnull(F.sum(value)) / (F.count(value) + 1)

    def smoothed_rate(condition: Column) -> Column:
        return (F.count_if(condition) + 1) / (F.count("*") + 2)

    pp_edge = F.col("log_pp") - F.col("usual_log_pp")
    aggregations = {
        "log_plays": F.log(F.count("*")),
        "pass_share": smoothed_rate(is_passed),
        "counting_share": smoothed_rate(is_counting()),
        "pp_edge": smoothed_mean(pp_edge),
        "best_pp_edge": F.zeroifnull(F.max(pp_edge)),
        "accuracy_edge": smoothed_mean(F.col("accuracy") - F.col("usual_accuracy")),
        "flawless_share": smoothed_mean(
            (F.col("accuracy") >= _FLAWLESS_ACCURACY).cast("int")
        ),
    }
    is_restricted = (~is_public() & (F.col("ban_datetime") > 0)).eqNullSafe(True)
    return (
        join_lookup(play_metrics, map_averages, group_keys, "left", spread_by="id")
        .groupBy(F.col("userid").alias("user_id"))
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .join(
            select_players(users, is_restricted.alias("restricted"), key="user_id"),
            "user_id",
        )
        .select("user_id", split_by("user_id").alias("split"), "restricted", *FEATURES)
    )
