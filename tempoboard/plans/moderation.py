"""Reports for moderators."""

from pyspark.sql import DataFrame, SparkSession

from tempoboard.operators import linking, moderation
from tempoboard.sources import Source, open_tables


def whitelist_review_queue(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the players with high-pp plays who are pending whitelist review."""
    tables = open_tables(spark, data_dir)
    return moderation.whitelist_review_queue(
        tables.plays, tables.users, tables.beatmaps, tables.rap_logs
    )


def high_pp_threshold_review(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare each mode's high-pp threshold with its observed pp distribution."""
    tables = open_tables(spark, data_dir)
    return moderation.high_pp_threshold_review(
        tables.plays, tables.users, tables.beatmaps
    )


def high_pp_feed_coverage(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count the high-pp plays per day that were excluded by the feed's size limit."""
    tables = open_tables(spark, data_dir)
    return moderation.high_pp_feed_coverage(tables.plays, tables.users, tables.beatmaps)


def unlogged_restrictions(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the restricted accounts whose ban has no matching moderation log entry."""
    tables = open_tables(spark, data_dir)
    return moderation.unlogged_restrictions(tables.users, tables.rap_logs)


def plays_around_log_entries(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Report each account's play activity around the time of its moderation log entries."""
    tables = open_tables(spark, data_dir)
    return moderation.plays_around_log_entries(tables.rap_logs, tables.plays)


def linked_account_groups(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Group the accounts that are connected by identical plays."""
    tables = open_tables(spark, data_dir)
    return linking.linked_account_groups(tables.plays, tables.users)
