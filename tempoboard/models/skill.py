"""Joint estimation of player skill and map difficulty, since strong players choose hard maps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempoboard.functions.modes import get_mode_attribute
from tempoboard.functions.plays import is_counting
from tempoboard.operators.selections import (
    build_map_id_lookup,
    on_maps,
    union_by_name,
    with_mode,
)
from tempoboard.operators.skew import kept_by_key
from tempoboard.storage.scratch import (
    iterate_with_checkpoints,
    leaves_only_result,
    materialize,
)

NUM_PASSES = 10
# Pseudo-count that shrinks the effect of a player or map with few plays towards zero.
PRIOR_PLAYS = 5

_PLAYER = ["mode", "userid"]
_MAP = ["mode", "beatmap_id"]


@leaves_only_result
def skill_and_difficulty(
    plays: DataFrame, beatmaps: DataFrame, passes: int = NUM_PASSES
) -> DataFrame:
    """Estimate, per mode, each player's accuracy on an average map, and vice versa for maps.

    Accuracy is modelled as the mode's mean plus a player effect plus a map effect. Each pass
    fits the player effects to the residuals of the map effects, and then the other way round.
    """
    player_map_stats = materialize(
        with_mode(plays)
        .where(
            is_counting() & F.col("userid").isNotNull() & F.col("accuracy").isNotNull()
        )
        .transform(on_maps, build_map_id_lookup(beatmaps))
        .groupBy("mode", "userid", "beatmap_id")
        .agg(F.count("*").alias("n"), F.sum("accuracy").alias("total"))
    )
    # Safe to collect: one mean per mode, so at most eight rows.
    mode_means = dict(
        player_map_stats.groupBy("mode").agg(F.sum("total") / F.sum("n")).collect()
    )
    mode_mean = get_mode_attribute(lambda mode: mode_means.get(mode.number, 0.0))
    centred = player_map_stats.withColumn(
        "total", F.col("total") - F.col("n") * mode_mean
    )

    residual_sum = F.sum(F.col("total") - F.col("n") * F.col("effect"))
    effect_aggs = [
        F.sum("n").alias("plays"),
        (residual_sum / (F.sum("n") + PRIOR_PLAYS)).alias("effect"),
    ]
    with (
        kept_by_key(centred, _PLAYER) as with_player_effects,
        kept_by_key(centred, _MAP) as with_map_effects,
    ):

        def fit_maps(player_effects: DataFrame) -> DataFrame:
            return with_player_effects(player_effects).groupBy(_MAP).agg(*effect_aggs)

        def fit_players(map_effects: DataFrame) -> DataFrame:
            return with_map_effects(map_effects).groupBy(_PLAYER).agg(*effect_aggs)

        initial_effects = (
            centred.withColumn("effect", F.lit(0.0)).groupBy(_PLAYER).agg(*effect_aggs)
        )
        player_effects = iterate_with_checkpoints(
            initial_effects, [fit_maps, fit_players] * (passes - 1)
        )
        map_effects = materialize(fit_maps(player_effects))

    return union_by_name(
        effects.select(
            "mode",
            F.lit(kind).alias("kind"),
            F.col(key[-1]).alias("entity_id"),
            "plays",
            (mode_mean + F.col("effect")).alias("expected_accuracy"),
        )
        for kind, key, effects in (
            ("player", _PLAYER, player_effects),
            ("map", _MAP, map_effects),
        )
    )
