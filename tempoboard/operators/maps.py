"""Per-map aggregations of plays: map leaderboards, personal bests and play statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.functions.plays import best_play, is_counting_with_pp, is_counting
from tempoboard.functions.times import is_within_last
from tempoboard.operators.ordering import top_n_per_group, with_rank
from tempoboard.operators.selections import (
    on_maps,
    select_public_players,
    select_ranked_maps,
    with_mode,
)
from tempoboard.rules import WEEK
from tempoboard.storage.scratch import materialize

_MAP_BOARD_KEY = ["beatmap_id", "mode"]


def _best_play_order() -> list[Column]:
    return [F.desc("pp"), F.asc("score_id")]


def get_personal_bests(
    plays: DataFrame, users: DataFrame, beatmaps: DataFrame
) -> DataFrame:
    """Return each public player's best counting play per ranked map and mode."""
    return (
        with_mode(plays)
        .where(is_counting_with_pp())
        .transform(on_maps, select_ranked_maps(beatmaps, "beatmap_id"))
        .groupBy(*_MAP_BOARD_KEY, "userid")
        .agg(best_play().alias("best"))
        .join(select_public_players(users), "userid", "left_semi")
        .select(
            *_MAP_BOARD_KEY, "userid", F.col("best.id").alias("score_id"), "best.pp"
        )
    )


def beatmap_leaderboards(personal_bests: DataFrame) -> DataFrame:
    """Return the top ten personal bests per map and mode, with the total player count."""
    personal_bests = materialize(personal_bests)
    player_counts = personal_bests.groupBy(_MAP_BOARD_KEY).agg(
        F.count("*").alias("players")
    )
    return (
        top_n_per_group(personal_bests, _MAP_BOARD_KEY, _best_play_order())
        .join(player_counts, _MAP_BOARD_KEY)
        .select(*_MAP_BOARD_KEY, "position", "score_id", "userid", "pp", "players")
    )


def player_best_plays(personal_bests: DataFrame) -> DataFrame:
    """Return each player's top ten personal bests per mode, with their rank on the map."""
    ranked = with_rank(personal_bests, _MAP_BOARD_KEY, ["pp"], descending=True)
    top_plays = top_n_per_group(ranked, ["userid", "mode"], _best_play_order())
    map_rank = F.col("rank").alias("map_rank")
    return top_plays.select(
        "userid", "mode", "position", "score_id", "beatmap_id", "pp", map_rank
    )


def beatmap_play_stats(plays: DataFrame, beatmaps: DataFrame, as_of: int) -> DataFrame:
    """Compute play counts, accuracy, top mods and weekly trend per map, including unplayed maps."""
    is_this_week = is_within_last("time", WEEK, as_of)
    count_aggs = {
        "plays": F.count("*"),
        "players": F.count_distinct("userid"),
        "counting_plays": F.count_if(is_counting()),
    }
    trend_aggs = {
        "this_week": F.count_if(is_this_week),
        "last_week": F.count_if(
            is_within_last("time", 2 * WEEK, as_of) & ~is_this_week
        ),
    }
    play_stats = plays.groupBy("beatmap_md5").agg(
        *[agg.alias(name) for name, agg in (count_aggs | trend_aggs).items()],
        F.avg(F.when(is_counting(), F.col("accuracy"))).alias("mean_accuracy"),
    )
    top_mods = (
        plays.where(F.col("mods").isNotNull())
        .groupBy("beatmap_md5", "mods")
        .agg((-F.count("*")).alias("rarity"))
        .groupBy("beatmap_md5")
        .agg(F.min(F.struct("rarity", "mods"))["mods"].alias("top_mods"))
    )
    return (
        beatmaps.select("beatmap_id", "beatmap_md5")
        .join(play_stats, "beatmap_md5", "left")
        .join(top_mods, "beatmap_md5", "left")
        .select("beatmap_id", *count_aggs, "mean_accuracy", "top_mods", *trend_aggs)
        .fillna(0, [*count_aggs, *trend_aggs])
    )
