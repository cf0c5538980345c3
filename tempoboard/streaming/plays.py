"""Streaming jobs that consume the score tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.functions.plays import has_time, is_counting
from tempoboard.functions.times import ceil_to, floor_to, is_within_last
from tempoboard.operators import feeds, records, trending
from tempoboard.operators.selections import union_by_name
from tempoboard.rules import DAY, HALF_HOUR, REFRESH_INTERVAL, WEEK
from tempoboard.settings import DEFAULT_AS_OF, DEFAULT_PUBLISHING, Publishing
from tempoboard.sinks import cache
from tempoboard.storage.scratch import materialize
from tempoboard.storage.spec import TableSpec
from tempoboard.streaming.runner import REPLAY, IngestionMode, StreamJob, resolve_as_of
from tempoboard.workspace import Workspace

_EIGHT_HOURS = DAY // 3
# A year is roughly 2**25 seconds.
_YEAR_BITS = 25

# Play counts per beatmap and half hour, with one row per contributing batch. They are stored only
# to be subtracted from the weekly totals on expiry. Eight-hour partitions keep those reads small.
TRENDING_COUNTS = TableSpec(
    "trending_counts",
    "beatmap_md5 string, interval_end bigint, play_count bigint",
    split_by=f"(interval_end - 1) div {_EIGHT_HOURS}",
)
TRENDING_TOTALS = TableSpec(
    "trending_totals", "beatmap_md5 string, play_count bigint", key=("beatmap_md5",)
)
TRENDING_LIST = TableSpec(
    "trending_list",
    "position int, beatmap_id bigint, beatmapset_id bigint, song_name string, play_count bigint",
    key=("position",),
)
HIGH_PP_CANDIDATES = TableSpec(
    "high_pp_candidates",
    "mode int, id bigint, userid bigint, beatmap_md5 string, pp double, time bigint, mods int, "
    "accuracy double",
    key=("mode", "id"),
)
HIGH_PP_FEED = TableSpec(
    "high_pp_feed",
    "mode int, position int, id bigint, userid bigint, pp double, time string, username string, "
    "country string, song_name string, beatmap_id bigint, beatmapset_id bigint, mods int, "
    "accuracy double",
    key=("mode", "position"),
)
RECORD_PLAYS = TableSpec(
    "record_plays",
    "rx int, id bigint, pp double, userid bigint, username string",
    key=("rx",),
)
SUBMISSION_COUNTS = TableSpec(
    "submission_counts",
    "rx int, window_start bigint, submitted bigint, counting_plays bigint, max_id bigint",
    key=("rx", "window_start"),
).in_blocks("window_start", _YEAR_BITS)

# Sentinel window_start for plays with an unknown timestamp.
NO_WINDOW = -1


def update_trending(site: Workspace, plays: DataFrame | None, as_of: int) -> Workspace:
    """Add new plays to each map's weekly total, subtract expired ones, and rebuild the list."""
    in_week = is_within_last("interval_end", WEEK, as_of)
    new_counts = TRENDING_COUNTS.empty(site.spark)
    if plays is not None:
        interval_end = ceil_to(F.col("time"), REFRESH_INTERVAL).alias("interval_end")
        counts = plays.groupBy("beatmap_md5", interval_end).agg(
            F.count("*").alias("play_count")
        )
        new_counts = counts.where(in_week)
    expiring_partitions = [
        p
        for p in site.partitions(TRENDING_COUNTS)
        if int(p) * _EIGHT_HOURS < as_of - WEEK
    ]
    oldest_counts = site.read_partitions(TRENDING_COUNTS, expiring_partitions)
    decrements = oldest_counts.where(~in_week).withColumn(
        "play_count", -F.col("play_count")
    )
    totals = (
        union_by_name([site.read(TRENDING_TOTALS), new_counts, decrements])
        .groupBy("beatmap_md5")
        .agg(F.sum("play_count").alias("play_count"))
        .where(F.col("play_count") > 0)
    )
    return (
        site.replace_partitions(
            TRENDING_COUNTS,
            oldest_counts.where(in_week).unionByName(new_counts),
            expiring_partitions,
        )
        .replace(TRENDING_TOTALS, totals)
        .replace(TRENDING_LIST, trending.rank_trending_maps(totals, site.beatmaps))
    )


def stream_trending(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: int | None = DEFAULT_AS_OF,
    delivery: IngestionMode = REPLAY,
) -> DataFrame:
    """Maintain the most played ranked maps over a one-week window that slides every half hour."""
    job = StreamJob(spark, "trending", data_dir, out_dir, delivery)
    in_week = is_within_last("time", WEEK, resolve_as_of(as_of, REFRESH_INTERVAL))
    plays = job.plays.where(in_week).select("beatmap_md5", "time")
    return job.run_windowed(plays, update_trending, as_of, REFRESH_INTERVAL).read(
        TRENDING_LIST
    )


def update_high_pp(site: Workspace, arrived: DataFrame | None, as_of: int) -> Workspace:
    """Add new candidates, drop expired ones, and rebuild the feed with current users and maps.

    All candidates from the last day are retained, since restricting a user can promote any of
    them into the feed.
    """
    stored = site.read(HIGH_PP_CANDIDATES)
    combined = stored if arrived is None else stored.unionByName(arrived)
    candidates = combined.where(is_within_last("time", DAY, as_of))
    feed = feeds.build_high_pp_feed(candidates, site.users, site.beatmaps)
    return site.replace(HIGH_PP_CANDIDATES, candidates).replace(HIGH_PP_FEED, feed)


def stream_high_pp(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: int | None = DEFAULT_AS_OF,
    delivery: IngestionMode = REPLAY,
) -> DataFrame:
    """Update each mode's high-pp feed as plays arrive."""
    job = StreamJob(spark, "high_pp", data_dir, out_dir, delivery)
    candidates = feeds.get_high_pp_candidates(job.plays, resolve_as_of(as_of))
    return job.run_windowed(candidates, update_high_pp, as_of).read(HIGH_PP_FEED)


def update_top_plays(
    site: Workspace, plays: DataFrame, publishing: Publishing
) -> Workspace:
    """Merge new plays with the stored records, keep the best per variant, and cache the result."""
    new_candidates = records.get_record_candidates(plays, site.users, site.beatmaps)
    candidates = site.read(RECORD_PLAYS).unionByName(
        new_candidates.select(RECORD_PLAYS.columns)
    )
    site = site.replace(RECORD_PLAYS, records.get_best_per_variant(candidates)).flush(
        RECORD_PLAYS
    )
    return cache.put_top_plays(
        site, records.build_record_board(site.read(RECORD_PLAYS)), publishing
    )


def stream_top_plays(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    publishing: Publishing = DEFAULT_PUBLISHING,
    delivery: IngestionMode = REPLAY,
) -> DataFrame:
    """Maintain the record play for each rule variant, using three rows of state.

    Eligibility is checked only when a play arrives. If the record holder is restricted later, the
    maintenance cycle replaces the record.
    """
    job = StreamJob(spark, "top_plays", data_dir, out_dir, delivery)
    plays = job.plays.where(records.is_record_eligible()).drop(
        "time", "mods", "accuracy"
    )
    site = job.run(plays, lambda site, batch: update_top_plays(site, batch, publishing))
    return records.build_record_board(site.read(RECORD_PLAYS))


def stream_submission_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    delivery: IngestionMode = REPLAY,
) -> DataFrame:
    """Count plays per rule variant and half-hour window, updating past windows for late plays.

    State is one row per variant and window, regardless of the number of plays.
    """
    job = StreamJob(spark, "submission_counts", data_dir, out_dir, delivery)
    window_start = F.when(has_time(), floor_to(F.col("time"), HALF_HOUR)).otherwise(
        NO_WINDOW
    )
    counts = job.plays.groupBy("rx", window_start.alias("window_start")).agg(
        F.count("*").alias("submitted"),
        F.count_if(is_counting()).alias("counting_plays"),
        F.max("id").alias("max_id"),
    )
    site = job.run(
        counts, lambda site, batch: site.upsert(SUBMISSION_COUNTS, materialize(batch))
    )
    return site.read(SUBMISSION_COUNTS)
