"""Weekly most played ranked maps. Counts include unfinished plays and are not limited by user status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempoboard.functions.plays import has_time
from tempoboard.functions.times import previous_day_value, ceil_to, is_within_last
from tempoboard.operators.countries import filter_players_with_country
from tempoboard.operators.ordering import top_n_overall, top_n_per_group
from tempoboard.operators.selections import select_ranked_maps
from tempoboard.operators.skew import in_bounded_tasks
from tempoboard.rules import DAY, WEEK
from tempoboard.storage.scratch import materialize


def _most_played_order() -> list[Column]:
    return [-F.col("play_count"), F.col("beatmap_id")]


def _count_plays(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count rows per group, or sum ``play_count`` if the input is pre-aggregated."""
    weight = F.col("play_count") if "play_count" in df.columns else F.lit(1)
    return df.groupBy(*group_cols).agg(F.sum(weight).alias("play_count"))


def rank_trending_maps(plays: DataFrame, beatmaps: DataFrame) -> DataFrame:
    """Return the ten most played ranked maps from raw plays or partial ``play_count`` aggregates."""
    beatmap_cols = ("beatmap_id", "beatmapset_id", "song_name")
    counts_df = _count_plays(plays, "beatmap_md5").join(
        select_ranked_maps(beatmaps, *beatmap_cols), "beatmap_md5"
    )
    return top_n_overall(counts_df, _most_played_order()).select(
        "position", *beatmap_cols, "play_count"
    )


def trending_beatmaps(plays: DataFrame, beatmaps: DataFrame, as_of: int) -> DataFrame:
    """Return the ten most played ranked maps of the last seven days."""
    return rank_trending_maps(
        plays.where(is_within_last("time", WEEK, as_of)), beatmaps
    )


def trending_backfill(plays: DataFrame, beatmaps: DataFrame, as_of: int) -> DataFrame:
    """Backfill the ranking for every midnight up to ``as_of``, with the previous day's positions."""
    last_midnight = as_of - as_of % DAY
    past_plays_df = plays.where(has_time() & (F.col("time") <= last_midnight))
    daily_counts_df = _count_plays(
        past_plays_df, "beatmap_md5", ceil_to(F.col("time"), DAY).alias("day_end")
    )
    last_window_end = F.least(F.col("day_end") + (WEEK - DAY), F.lit(last_midnight))
    exploded_df = (
        daily_counts_df.join(select_ranked_maps(beatmaps, "beatmap_id"), "beatmap_md5")
        # Partition by map first, so the seven exploded rows per day are summed without a shuffle.
        .transform(
            in_bounded_tasks, ["beatmap_id"], past_plays_df.count() * (WEEK // DAY)
        ).withColumn(
            "as_of", F.explode(F.sequence("day_end", last_window_end, F.lit(DAY)))
        )
    )
    weekly_counts_df = _count_plays(exploded_df, "as_of", "beatmap_id")
    rankings_df = top_n_per_group(weekly_counts_df, ["as_of"], _most_played_order())
    previous_position = previous_day_value("position", ["beatmap_id"]).alias(
        "previous_position"
    )
    return rankings_df.select(
        "as_of", "position", "beatmap_id", "play_count", previous_position
    )


def trending_by_country(
    plays: DataFrame, beatmaps: DataFrame, users: DataFrame, as_of: int
) -> DataFrame:
    """Rank trending maps per country. ``lift`` is a map's local play share over its global share."""
    recent_plays_df = plays.where(is_within_last("time", WEEK, as_of)).join(
        filter_players_with_country(users), "userid"
    )
    counts_df = materialize(
        _count_plays(recent_plays_df, "country", "beatmap_md5")
        .join(select_ranked_maps(beatmaps, "beatmap_id"), "beatmap_md5")
        .withColumn(
            "on_map", F.sum("play_count").over(Window.partitionBy("beatmap_id"))
        )
        .drop("beatmap_md5")
    )
    # One row per two-byte country code, so this is always small enough to broadcast.
    country_totals_df = counts_df.groupBy("country").agg(
        F.sum("play_count").alias("in_country")
    )
    total_plays = counts_df.agg(F.sum("play_count")).scalar()
    lift = (F.col("play_count") / F.col("in_country")) / (F.col("on_map") / total_plays)
    return (
        top_n_per_group(counts_df, ["country"], _most_played_order())
        .join(F.broadcast(country_totals_df), "country")
        .select("country", "position", "beatmap_id", "play_count", lift.alias("lift"))
    )
