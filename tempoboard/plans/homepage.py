"""Homepage jobs: feeds, top plays, site totals and the serving cache."""

from pyspark.sql import DataFrame, SparkSession

from tempoboard.operators import feeds, records, serving, totals, trending
from tempoboard.plans.exports import ingest_export
from tempoboard.plans.maintenance import (
    MaintenanceSteps,
    build_feed_entries,
    build_homepage_entries,
)
from tempoboard.settings import DEFAULT_AS_OF, DEFAULT_PUBLISHING, Publishing
from tempoboard.sinks import cache
from tempoboard.sources import Source, open_tables
from tempoboard.storage.scratch import materialize
from tempoboard.workspace import Workspace


def recent_first_places(
    spark: SparkSession, data_dir: Source, *, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ten most recent first places per mode."""
    tables = open_tables(spark, data_dir)
    return feeds.recent_first_places(
        tables.scores_first, tables.plays, tables.users, tables.beatmaps, as_of
    )


def high_pp_plays(
    spark: SparkSession, data_dir: Source, *, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ten most recent high-pp plays per mode from the past day."""
    tables = open_tables(spark, data_dir)
    return feeds.high_pp_plays(tables.plays, tables.users, tables.beatmaps, as_of)


def trending_beatmaps(
    spark: SparkSession, data_dir: Source, *, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ten most played ranked beatmaps of the past week."""
    tables = open_tables(spark, data_dir)
    return trending.trending_beatmaps(tables.plays, tables.beatmaps, as_of)


def top_plays(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF,
    publishing: Publishing = DEFAULT_PUBLISHING,
) -> DataFrame:
    """Write the top play of each rule variant to the serving cache and return those plays."""
    workspace = ingest_export(Workspace.open(spark, data_dir, out_dir), changing=[])
    top_df = materialize(
        records.top_plays(workspace.plays, workspace.users, workspace.beatmaps, as_of)
    )
    cache.put_top_plays(workspace, top_df, publishing).publish()
    return top_df


def submitted_score_counts(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str | None = None,
    publishing: Publishing = DEFAULT_PUBLISHING,
) -> DataFrame:
    """Write each score table's all-time submission count to the serving cache and return them."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    counts = totals.submitted_score_counts(
        workspace.table_sequences, publishing.live_schema
    )
    cache.put_counters(workspace, counts, publishing).publish()
    return counts


def registered_users(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count the public users."""
    return totals.registered_users(open_tables(spark, data_dir).users)


def ranked_beatmaps(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count the ranked and approved beatmaps."""
    return totals.count_ranked_beatmaps(open_tables(spark, data_dir).beatmaps)


def total_playtime_years(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Sum the playtime of public users, in years."""
    tables = open_tables(spark, data_dir)
    return totals.sum_playtime_years(tables.user_stats, tables.users)


def new_registrations(
    spark: SparkSession, data_dir: Source, *, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Count the public users who registered in the past day."""
    return totals.count_new_registrations(open_tables(spark, data_dir).users, as_of)


def site_totals(
    spark: SparkSession, data_dir: Source, *, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the four homepage totals as a single row."""
    tables = open_tables(spark, data_dir)
    return totals.compute_site_totals(
        tables.users, tables.beatmaps, tables.user_stats, as_of
    )


def feed_documents(
    spark: SparkSession, data_dir: Source, *, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Serialize the 19 homepage feeds to JSON without writing them."""
    return build_feed_entries(open_tables(spark, data_dir), as_of)


def homepage_cache(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF,
    publishing: Publishing = DEFAULT_PUBLISHING,
) -> DataFrame:
    """Cache the homepage feeds and totals, and return the cache entries with a summary of each."""
    workspace = ingest_export(Workspace.open(spark, data_dir, out_dir), changing=[])
    workspace = MaintenanceSteps(as_of, publishing).cache_homepage(workspace).publish()
    return serving.with_summary(
        cache.get(workspace, serving.HOMEPAGE_KEYS, publishing.site_prefix)
    )


def serving_cache(
    spark: SparkSession,
    data_dir: Source,
    *,
    as_of: int = DEFAULT_AS_OF,
    publishing: Publishing = DEFAULT_PUBLISHING,
) -> DataFrame:
    """Compute all 35 cache entries from the current tables without updating any account."""
    tables = open_tables(spark, data_dir)
    return serving.serving_cache(
        totals.submitted_score_counts(tables.table_sequences, publishing.live_schema),
        records.top_plays(tables.plays, tables.users, tables.beatmaps, as_of),
        build_homepage_entries(tables, as_of),
    )
