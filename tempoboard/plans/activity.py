"""Player activity reports: daily metrics, rollups, retention and sessions."""

from pyspark.sql import DataFrame, SparkSession

from tempoboard.operators import activity
from tempoboard.sources import Source, open_tables


def daily_site_activity(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Report plays, active players and registrations for every day."""
    tables = open_tables(spark, data_dir)
    return activity.compute_daily_site_activity(tables.plays, tables.users)


def activity_rollup(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Report activity by month, mode and country, with all subtotals."""
    tables = open_tables(spark, data_dir)
    return activity.activity_rollup(tables.plays, tables.users)


def registration_retention(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Report player retention by monthly registration cohort."""
    tables = open_tables(spark, data_dir)
    return activity.compute_registration_retention(tables.users, tables.plays)


def play_sessions(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Group each player's plays into sessions."""
    return activity.play_sessions(open_tables(spark, data_dir).plays)
