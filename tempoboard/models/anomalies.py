"""Anomaly detection for individual plays with implausibly high pp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempoboard.functions.accounts import is_public, is_vetted
from tempoboard.functions.plays import awards_pp, is_outstanding
from tempoboard.models import pp
from tempoboard.operators.selections import prepare_for_skew_join, select_players
from tempoboard.rules import RANKED
from tempoboard.storage.scratch import leaves_only_result, materialize

# Flag plays at least this many robust standard deviations above the expected pp.
THRESHOLD = 4.0

# Floor the spread so that a near-perfect fit does not flag residuals of only a few percent.
_MIN_SPREAD = 0.05
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Pseudo-count of ordinary plays that shrinks a player's baseline toward zero.
_PLAYER_BASELINE_PRIOR = 5
# Minimum baseline of a player's other plays, in standard deviations, to count as habitual.
_MIN_PLAYER_BASELINE = 1.0


@leaves_only_result
def suspicious_plays(
    plays: DataFrame,
    users: DataFrame,
    beatmaps: DataFrame,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return counting plays with far more pp than their map, modifiers and accuracy predict.

    ``map_score`` is the residual as a robust z-score within the mode. ``player_score`` subtracts
    the baseline of the player's other plays from it. ``reason`` is ``impossible`` for values the
    game cannot produce, ``habitual`` if that baseline is at least one standard deviation, and
    ``one_off`` otherwise. Two flags mark urgent cases: whether the play qualifies for the high-pp
    feed and whether it competes for the record.
    """
    plays_with_pp = pp.prepare_counting_plays(plays).where(F.col("pp").isNotNull())
    residuals = materialize(
        pp.with_estimated_pp(plays_with_pp, pp.fit(plays_with_pp))
        .withColumn("excess", F.col("log_pp") - F.col("fitted"))
        .select(*plays.columns, "mode", "estimated_pp", "excess")
    )
    quartiles = F.percentile_approx("excess", [0.25, 0.5, 0.75])
    mode_stats = residuals.groupBy("mode").agg(
        quartiles[1].alias("usual"),
        F.greatest(
            (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(_MIN_SPREAD)
        ).alias("spread"),
    )
    player_stats = residuals.groupBy("userid").agg(
        F.sum("excess").alias("excess_sum"), F.count("*").alias("player_plays")
    )

    is_impossible = (F.col("pp") < 0) | ~F.col("accuracy").between(0, 100)
    flagged = (
        residuals.join(F.broadcast(mode_stats), "mode")
        .withColumn("map_score", (F.col("excess") - F.col("usual")) / F.col("spread"))
        .where(is_impossible | (F.col("map_score") >= threshold))
    )
    leave_one_out_mean = (F.col("excess_sum") - F.col("excess")) / (
        F.col("player_plays") - 1 + _PLAYER_BASELINE_PRIOR
    )
    player_baseline = F.zeroifnull(leave_one_out_mean) / F.col("spread")
    player_score = F.col("map_score") - player_baseline
    reason = F.when(is_impossible, "impossible").when(
        player_baseline >= _MIN_PLAYER_BASELINE, "habitual"
    )
    is_feed_eligible = is_public() & awards_pp() & is_outstanding()
    is_record_eligible = (
        is_public()
        & is_vetted()
        & (F.col("ranked") == RANKED)
        & (F.col("play_mode") == 0)
    )
    return (
        flagged.join(prepare_for_skew_join(player_stats), "userid", "left")
        .join(
            beatmaps.select("beatmap_md5", "beatmap_id", "ranked"),
            "beatmap_md5",
            "left",
        )
        .join(select_players(users, "privileges", "whitelist"), "userid", "left")
        .select(
            "mode",
            "id",
            "userid",
            "beatmap_id",
            "time",
            "pp",
            F.col("estimated_pp").alias("expected_pp"),
            "map_score",
            player_score.alias("player_score"),
            reason.otherwise("one_off").alias("reason"),
            is_feed_eligible.eqNullSafe(True).alias("qualifies_for_feed"),
            is_record_eligible.eqNullSafe(True).alias("competes_for_record"),
        )
    )
