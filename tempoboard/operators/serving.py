"""Serialize results to the ``cache_key`` and ``cache_value`` strings that the website reads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.operators.selections import create_dimension_df, union_by_name
from tempoboard.rules import MODES, VARIANTS

_FIRST_PLACES = "first_places"
_HIGH_PP = "high_pp"
_TRENDING = "trending_beatmaps"

# Alias keys for the default feeds, which are shown before the visitor selects a mode.
_DEFAULT_FEED_ALIASES = {
    f"{_FIRST_PLACES}:0": "recent_first_places",
    f"{_HIGH_PP}:0": "high_pp_plays_24h",
}
_PRIMARY_FEED_KEYS = (
    *(f"{feed}:{mode.number}" for feed in (_FIRST_PLACES, _HIGH_PP) for mode in MODES),
    _TRENDING,
)

# Maps the cache key suffix of each record play field to its source column in `top_plays`.
_TOP_PLAY_FIELDS = {"pp": "pp", "id": "user_id", "name": "username"}

FEED_KEYS = (*_PRIMARY_FEED_KEYS, *_DEFAULT_FEED_ALIASES.values())
TOTAL_KEYS = (
    "registered_users",
    "ranked_beatmaps",
    "total_playtime_years",
    "new_registrations_24h",
)
HOMEPAGE_KEYS = (*FEED_KEYS, *TOTAL_KEYS)
COUNTER_KEYS = tuple(f"submitted_{variant.table}" for variant in VARIANTS)
TOP_PLAY_KEYS = tuple(
    f"top:{variant.table}:{field}" for variant in VARIANTS for field in _TOP_PLAY_FIELDS
)


def build_counter_entries(counts: DataFrame) -> DataFrame:
    """Build the three cache entries for ``totals.submitted_score_counts``."""
    return counts.select(
        "cache_key", F.col("submitted").cast("string").alias("cache_value")
    )


def build_top_play_entries(top_plays: DataFrame) -> DataFrame:
    """Build the nine cache entries for ``records.top_plays``."""
    value_columns = [
        F.coalesce(F.col(column).cast("string"), F.lit("")).alias(field)
        for field, column in _TOP_PLAY_FIELDS.items()
    ]
    key = F.concat_ws(":", F.lit("top"), "table_name", "field").alias("cache_key")
    return top_plays.unpivot(
        "table_name", value_columns, "field", "cache_value"
    ).select(key, "cache_value")


def build_total_entries(site_totals: DataFrame) -> DataFrame:
    """Build the four cache entries for ``totals.compute_site_totals``."""
    value_columns = [F.col(key).cast("string").alias(key) for key in TOTAL_KEYS]
    return site_totals.unpivot([], value_columns, "cache_key", "cache_value")


def feed_documents(
    first_places: DataFrame, high_pp: DataFrame, trending: DataFrame
) -> DataFrame:
    """Serialize the nineteen feeds as JSON arrays ordered by position. An empty feed is ``[]``."""

    def serialize_items(feed: DataFrame, key: Column) -> DataFrame:
        record = F.struct(*feed.drop("mode", "position").columns)
        item = F.to_json(record, {"ignoreNullFields": "false"})
        return feed.select(key.alias("feed"), "position", item.alias("item"))

    all_items = union_by_name(
        [
            serialize_items(
                first_places, F.concat_ws(":", F.lit(_FIRST_PLACES), "mode")
            ),
            serialize_items(high_pp, F.concat_ws(":", F.lit(_HIGH_PP), "mode")),
            serialize_items(trending, F.lit(_TRENDING)),
            create_dimension_df(trending.sparkSession, "feed", _PRIMARY_FEED_KEYS),
        ]
    )
    sorted_items = F.sort_array(F.collect_list(F.struct("position", "item")))["item"]
    documents = all_items.groupBy("feed").agg(
        F.concat(F.lit("["), F.array_join(sorted_items, ","), F.lit("]")).alias(
            "cache_value"
        )
    )
    alias_map = F.create_map(
        *[F.lit(key) for pair in _DEFAULT_FEED_ALIASES.items() for key in pair]
    )
    keys = F.array_compact(F.array("feed", alias_map[F.col("feed")]))
    return documents.select(F.explode(keys).alias("cache_key"), "cache_value")


def serving_cache(
    counts: DataFrame, top_plays: DataFrame, homepage: DataFrame
) -> DataFrame:
    """Build all 35 cache entries from the submission counts, record plays and homepage entries."""
    return union_by_name(
        [build_counter_entries(counts), build_top_play_entries(top_plays), homepage]
    )


def with_summary(entries: DataFrame) -> DataFrame:
    """Add summary columns for monitoring: a feed's length and ids, or any other entry's value."""
    id_fields = ("scoreid", "id", "beatmap_id")
    schema = f"array<struct<{', '.join(f'{name}: bigint' for name in id_fields)}>>"
    items = F.when(
        F.col("cache_key").isin(*FEED_KEYS), F.from_json("cache_value", schema)
    )
    item_ids = F.transform(
        items, lambda item: F.coalesce(*[item[name] for name in id_fields])
    )
    summary = F.coalesce(
        F.array_join(item_ids.cast("array<string>"), ","), "cache_value"
    )
    return entries.withColumns({"entries": F.array_size(items), "summary": summary})
