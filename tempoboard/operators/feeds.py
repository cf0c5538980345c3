"""The two per-mode homepage feeds: recent first places and high-pp plays."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.functions.accounts import is_in_good_standing
from tempoboard.functions.modes import combined_mode, variant_supports_mode
from tempoboard.functions.plays import displayed_pp, is_outstanding
from tempoboard.functions.times import iso_time, is_within_last
from tempoboard.operators.ordering import top_n_per_group
from tempoboard.operators.selections import (
    select_players,
    select_public_players,
    select_ranked_maps,
    with_mode,
)
from tempoboard.rules import DAY, TOP_N, MODES, WEEK
from tempoboard.storage.scratch import materialize

_PLAYER_DETAIL_COLUMNS = ("username", "country")
_MAP_DETAILS = ("song_name", "beatmap_id", "beatmapset_id")
# Maximum number of ids to push down as an IN list; above this, range filters are used.
_MAX_LISTED_IDS = 500


def get_first_place_scores(scores_first: DataFrame) -> DataFrame:
    """Return the first places in the eight modes, with the combined ``mode`` and play ``id``."""
    return scores_first.where(
        variant_supports_mode("mode") & F.col("scoreid").isNotNull()
    ).select(
        "rx",
        F.col("scoreid").alias("id"),
        combined_mode("mode").alias("mode"),
        "userid",
        "beatmap_md5",
    )


def join_user_and_beatmap(
    first_places: DataFrame, users: DataFrame, beatmaps: DataFrame
) -> DataFrame:
    """Add user and map details, keeping only users in good standing and known maps."""
    eligible_players = select_players(
        users.where(is_in_good_standing()), *_PLAYER_DETAIL_COLUMNS
    )
    map_details = beatmaps.select("beatmap_md5", *_MAP_DETAILS)
    return first_places.join(eligible_players, "userid").join(
        map_details, "beatmap_md5"
    )


def recent_first_places(
    scores_first: DataFrame,
    plays: DataFrame,
    users: DataFrame,
    beatmaps: DataFrame,
    as_of: int,
    recent_plays: DataFrame | None = None,
) -> DataFrame:
    """Return the ten latest first places per mode, regardless of age or map status.

    ``as_of`` does not affect the result; it only selects the week to scan first, which normally
    fills every feed. The full history is searched only for modes whose feed is incomplete.
    Pass ``recent_plays``, a subset covering that whole week, to avoid scanning ``plays`` for it.
    """

    def select_latest(first_places: DataFrame, source_plays: DataFrame) -> DataFrame:
        play_details = source_plays.select("rx", "id", "pp", "time", "mods", "accuracy")
        enriched = first_places.join(play_details, ["rx", "id"])
        sort_order = [F.desc_nulls_last("time"), F.desc("id"), "beatmap_id"]
        return top_n_per_group(
            join_user_and_beatmap(enriched, users, beatmaps), ["mode"], sort_order
        )

    first_places = get_first_place_scores(scores_first)
    recent_plays = plays if recent_plays is None else recent_plays
    feeds = materialize(
        select_latest(
            first_places, recent_plays.where(is_within_last("time", WEEK, as_of))
        )
    )
    complete_modes = [
        row.mode for row in feeds.where(F.col("position") == TOP_N).collect()
    ]
    if len(complete_modes) < len(MODES):
        is_complete = F.col("mode").isin(complete_modes)
        remaining = first_places.where(~is_complete)
        feeds = feeds.where(is_complete).unionByName(
            select_latest(remaining, plays.where(_build_pushdown_filter(remaining)))
        )
    return feeds.select(
        "mode",
        "position",
        F.col("id").alias("scoreid"),
        "userid",
        *_PLAYER_DETAIL_COLUMNS,
        *_MAP_DETAILS,
        displayed_pp().alias("pp"),
        iso_time("time").alias("score_time"),
        "mods",
        "accuracy",
    )


def _build_pushdown_filter(first_places: DataFrame) -> Column:
    """Build a predicate that keeps all referenced plays and lets scans skip other tables and files."""
    key_rows = first_places.select("rx", "id").limit(_MAX_LISTED_IDS + 1).collect()
    if len(key_rows) <= _MAX_LISTED_IDS:
        variants = {row.rx for row in key_rows}
        predicates = {
            rx: F.col("id").isin([row.id for row in key_rows if row.rx == rx])
            for rx in variants
        }
    else:
        bounds = first_places.groupBy("rx").agg(F.min("id"), F.max("id")).collect()
        predicates = {
            rx: F.col("id").between(min_id, max_id) for rx, min_id, max_id in bounds
        }
    return reduce(
        or_,
        [(F.col("rx") == rx) & predicate for rx, predicate in predicates.items()],
        F.lit(False),
    )


def get_high_pp_candidates(plays: DataFrame, as_of: int) -> DataFrame:
    """Return the high-pp plays of the last 24 hours, before filtering by player and map."""
    return (
        with_mode(plays)
        .where(is_outstanding() & is_within_last("time", DAY, as_of))
        .select("mode", "id", "userid", "beatmap_md5", "pp", "time", "mods", "accuracy")
    )


def build_high_pp_feed(
    candidates: DataFrame, users: DataFrame, beatmaps: DataFrame
) -> DataFrame:
    """Return the ten latest candidates per mode that a public player set on a ranked map."""
    eligible_plays = candidates.join(
        select_public_players(users, *_PLAYER_DETAIL_COLUMNS), "userid"
    ).join(select_ranked_maps(beatmaps, *_MAP_DETAILS), "beatmap_md5")
    return top_n_per_group(
        eligible_plays, ["mode"], [F.desc("time"), F.desc("id"), "beatmap_id"]
    ).select(
        "mode",
        "position",
        "id",
        "userid",
        displayed_pp().alias("pp"),
        iso_time("time").alias("time"),
        *_PLAYER_DETAIL_COLUMNS,
        *_MAP_DETAILS,
        "mods",
        "accuracy",
    )


def high_pp_plays(
    plays: DataFrame, users: DataFrame, beatmaps: DataFrame, as_of: int
) -> DataFrame:
    """Return the ten latest (not the ten highest) high-pp plays per mode in the last 24 hours."""
    return build_high_pp_feed(get_high_pp_candidates(plays, as_of), users, beatmaps)
