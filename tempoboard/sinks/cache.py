"""Serving cache: a stored table of string key-value pairs shared by several jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempoboard.operators import serving
from tempoboard.settings import Publishing
from tempoboard.sinks.schemas import CACHE
from tempoboard.workspace import Workspace


def put_entries(
    workspace: Workspace, entries: DataFrame, keys: Sequence[str], prefix: str = ""
) -> Workspace:
    """Replace ``keys`` with ``entries``, both under ``prefix``, leaving other keys unchanged."""
    retained_df = workspace.read(CACHE).where(
        ~F.col("cache_key").isin([prefix + key for key in keys])
    )
    prefixed_df = entries.withColumn("cache_key", F.concat(F.lit(prefix), "cache_key"))
    return workspace.replace(CACHE, retained_df.unionByName(prefixed_df))


def put_counters(
    workspace: Workspace, counts: DataFrame, publishing: Publishing
) -> Workspace:
    """Write the submitted score counts from ``totals`` to the cache."""
    entries = serving.build_counter_entries(counts)
    return put_entries(
        workspace, entries, serving.COUNTER_KEYS, publishing.counter_prefix
    )


def put_top_plays(
    workspace: Workspace, top_plays: DataFrame, publishing: Publishing
) -> Workspace:
    """Write the top plays from ``records`` to the cache."""
    entries = serving.build_top_play_entries(top_plays)
    return put_entries(
        workspace, entries, serving.TOP_PLAY_KEYS, publishing.site_prefix
    )


def get(workspace: Workspace, keys: Sequence[str], prefix: str = "") -> DataFrame:
    """Return the cache entries for ``keys`` under ``prefix``, with the prefix stripped."""
    cached_df = workspace.read(CACHE).where(
        F.col("cache_key").isin([prefix + key for key in keys])
    )
    return cached_df.withColumn(
        "cache_key", F.substr("cache_key", F.lit(len(prefix) + 1))
    )
