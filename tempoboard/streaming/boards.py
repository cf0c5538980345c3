"""Streaming jobs that maintain the stored leaderboards and the country list.

State is partitioned by user ID block. Each batch reads and rewrites only the partitions it
affects, so its cost does not grow with the number of batches already processed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.functions.accounts import is_public
from tempoboard.functions.times import ceil_to, is_within_last
from tempoboard.operators import countries, leaderboards
from tempoboard.operators.ratings import RATING_KEY, latest_change_aggs
from tempoboard.operators.restrictions import BAN_CHANNEL
from tempoboard.operators.selections import union_by_name
from tempoboard.rules import INACTIVITY_LIMIT, REFRESH_INTERVAL
from tempoboard.settings import DEFAULT_FEED_END
from tempoboard.sinks.schemas import (
    BOARD_BLOCKS,
    COUNTRY_LIST,
    USER_BLOCK_BITS,
    USER_BLOCK_COUNT,
)
from tempoboard.storage.scratch import materialize
from tempoboard.storage.spec import TableSpec
from tempoboard.streaming.runner import REPLAY, IngestionMode, StreamJob, resolve_as_of
from tempoboard.workspace import Workspace

BAN_MESSAGES = TableSpec("ban_messages", "channel string, payload string")

# The group each rating is counted in: the user's country and the half hour of its latest pp award.
COUNTED_RATINGS = TableSpec(
    "counted_ratings",
    "user_id bigint, mode int, change_seq bigint, country string, interval_end bigint",
    key=("user_id", "mode"),
).in_blocks("user_id", USER_BLOCK_BITS, USER_BLOCK_COUNT)
COUNTRY_TALLY = TableSpec(
    "country_tally",
    "country string, interval_end bigint, user_count bigint",
    key=("country", "interval_end"),
)


def update_leaderboards(site: Workspace, ratings: DataFrame, as_of: int) -> Workspace:
    """Upsert leaderboard entries from the latest state of each changed rating.

    Entries with an unknown country are deleted by any ineligible change and never restored, so
    their eligibility is based on the rating's ``oldest_award`` instead of its latest state.
    """

    def get_board_changes(stats: DataFrame) -> DataFrame:
        eligibility = leaderboards.leaderboard_eligibility(site.users, stats, as_of)
        return leaderboards.compute_board_changes(eligibility)

    oldest_ratings = ratings.withColumn("latest_pp_awarded", F.col("oldest_award"))
    has_board = leaderboards.has_country_board()
    updates = (
        get_board_changes(ratings)
        .where(has_board)
        .unionByName(get_board_changes(oldest_ratings).where(~has_board))
    )
    return site.upsert(BOARD_BLOCKS, materialize(updates))


def stream_leaderboards(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: int | None = DEFAULT_FEED_END,
    delivery: IngestionMode = REPLAY,
) -> DataFrame:
    """Apply rating changes to the stored leaderboards; late changes never overwrite newer ones.

    Becoming inactive emits no change event, so the maintenance cycle removes inactive players.
    """
    job = StreamJob(spark, "leaderboards", data_dir, out_dir, delivery)
    oldest_award = F.min(F.zeroifnull("latest_pp_awarded")).alias("oldest_award")
    ratings = (
        job.user_stats_changes.where(leaderboards.is_rated())
        .groupBy(RATING_KEY)
        .agg(*latest_change_aggs("pp", "latest_pp_awarded"), oldest_award)
    )

    def apply_batch(site: Workspace, batch: DataFrame) -> Workspace:
        return update_leaderboards(site, materialize(batch), resolve_as_of(as_of))

    return job.run(ratings, apply_batch).boards


def evict_banned(site: Workspace, messages: DataFrame) -> Workspace:
    """Delete the leaderboard entries of the users whose IDs appear in the message payloads."""
    banned_ids = messages.select(
        F.col("payload").try_cast("long").alias("id")
    ).distinct()
    banned = materialize(
        site.users.select("id", "country").join(banned_ids, "id", "left_semi")
    )
    evict = partial(leaderboards.evict_from_leaderboards, banned_users=banned)
    return site.rewrite(BOARD_BLOCKS, banned.withColumnRenamed("id", "user_id"), evict)


def stream_ban_evictions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    message_dir: str | None = None,
    delivery: IngestionMode = REPLAY,
) -> DataFrame:
    """Remove players from the stored leaderboards as their ban messages arrive.

    Messages are read from the ``ban_messages`` table in ``message_dir``, which defaults to
    ``data_dir``. Outbox rows are compatible with its schema. Messages on other channels and
    payloads that are not a user ID are ignored.
    """
    job = StreamJob(spark, "ban_evictions", data_dir, out_dir, delivery)
    messages = job.read(BAN_MESSAGES, message_dir).where(
        F.col("channel") == BAN_CHANNEL
    )
    return job.run(messages, evict_banned).boards


def _assign_activity_intervals(stats: DataFrame, users: DataFrame) -> DataFrame:
    user_countries = countries.filter_players_with_country(
        users.where(is_public()), key="user_id"
    )
    interval_end = ceil_to(F.col("latest_pp_awarded"), REFRESH_INTERVAL).alias(
        "interval_end"
    )
    stats_with_country = stats.join(user_countries, "user_id")
    return stats_with_country.select(*RATING_KEY, "change_seq", "country", interval_end)


def _update_country_counts(site: Workspace, deltas: DataFrame, as_of: int) -> Workspace:
    """Apply signed deltas to the counts, drop expired intervals, and rebuild the country list."""
    counts = (
        site.read(COUNTRY_TALLY)
        .unionByName(deltas.select(COUNTRY_TALLY.columns))
        .where(is_within_last("interval_end", INACTIVITY_LIMIT, as_of))
        .groupBy(*COUNTRY_TALLY.key)
        .agg(F.sum("user_count").alias("user_count"))
        .where(F.col("user_count") > 0)
    )
    return site.replace(COUNTRY_TALLY, counts).replace(
        COUNTRY_LIST, countries.country_list(counts)
    )


def initialize_country_activity(site: Workspace, as_of: int) -> Workspace:
    """Bootstrap the country counts from the stats snapshot that the change stream starts from."""
    active_stats = site.user_stats.where(leaderboards.is_active(as_of))
    snapshot = active_stats.withColumn("change_seq", F.lit(None).cast("long"))
    counted_ratings = _assign_activity_intervals(snapshot, site.users)
    increments = counted_ratings.withColumn("user_count", F.lit(1))
    return _update_country_counts(site, increments, as_of).replace(
        COUNTED_RATINGS, counted_ratings
    )


def update_country_activity(
    site: Workspace, changes: DataFrame | None, as_of: int
) -> Workspace:
    """Decrement each changed rating's previous (country, interval) count and increment the new."""
    if changes is None:
        return _update_country_counts(site, COUNTRY_TALLY.empty(site.spark), as_of)
    latest_changes = changes.groupBy(RATING_KEY).agg(
        *latest_change_aggs("latest_pp_awarded")
    )
    previous_state = F.struct("change_seq", *COUNTRY_TALLY.key).alias("before")
    stored_ratings = site.read_partitions(
        COUNTED_RATINGS, site.partitions(COUNTED_RATINGS, changes)
    )
    # Semi-join the stored ratings to the batch first so that Spark can broadcast a small batch.
    matched_ratings = stored_ratings.join(latest_changes, RATING_KEY, "left_semi")
    previous_seq = F.col("before.change_seq")
    is_newer = previous_seq.isNull() | (F.col("change_seq") > previous_seq)
    updates = materialize(
        _assign_activity_intervals(latest_changes, site.users)
        .join(matched_ratings.select(*RATING_KEY, previous_state), RATING_KEY, "left")
        .where(is_newer)
    )
    increments = updates.withColumn("user_count", F.lit(1))
    decrements = updates.select("before.*").withColumn("user_count", F.lit(-1))
    site = _update_country_counts(site, union_by_name([increments, decrements]), as_of)
    return site.upsert(COUNTED_RATINGS, updates)


def stream_country_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: int | None = DEFAULT_FEED_END,
    delivery: IngestionMode = REPLAY,
) -> DataFrame:
    """Incrementally maintain the country list from rating changes.

    Ratings expire on half-hour boundaries. Restrictions and country changes emit no change event,
    so the maintenance cycle handles them.
    """
    job = StreamJob(spark, "country_activity", data_dir, out_dir, delivery)
    if not (site := job.workspace()).holds(COUNTED_RATINGS):
        initialize_country_activity(
            site, resolve_as_of(as_of, REFRESH_INTERVAL)
        ).publish()
    site = job.run_windowed(
        job.user_stats_changes, update_country_activity, as_of, REFRESH_INTERVAL
    )
    return site.read(COUNTRY_LIST)
