"""Site-wide counters. Each total is a one-row DataFrame with one column named after the metric."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempoboard.functions.accounts import is_public
from tempoboard.functions.modes import get_variant_attribute, variant_from_table_name
from tempoboard.functions.plays import awards_pp
from tempoboard.functions.times import floor_div, is_within_last
from tempoboard.operators.selections import select_public_players, union_by_name
from tempoboard.rules import DAY, VARIANTS, YEAR


class MissingCounterError(LookupError):
    """Raised when the database catalog has no auto-increment counter for a score table."""


def registered_users(users: DataFrame) -> DataFrame:
    """Count public users."""
    return users.where(is_public()).agg(F.count("*").alias("registered_users"))


def count_ranked_beatmaps(beatmaps: DataFrame) -> DataFrame:
    """Count ranked and approved maps."""
    return beatmaps.where(awards_pp()).agg(F.count("*").alias("ranked_beatmaps"))


def sum_playtime_years(user_stats: DataFrame, users: DataFrame) -> DataFrame:
    """Sum the playtime of public users across all modes, rounded down to whole years."""
    total_seconds = F.zeroifnull(F.sum(F.col("playtime").cast("decimal(20,0)")))
    public_stats_df = user_stats.join(
        select_public_players(users, key="user_id"), "user_id", "left_semi"
    )
    return public_stats_df.agg(
        floor_div(total_seconds, YEAR).alias("total_playtime_years")
    )


def count_new_registrations(users: DataFrame, as_of: int) -> DataFrame:
    """Count public users who registered in the last 24 hours."""
    new_users_df = users.where(
        is_public() & is_within_last("register_datetime", DAY, as_of)
    )
    return new_users_df.agg(F.count("*").alias("new_registrations_24h"))


def compute_site_totals(
    users: DataFrame, beatmaps: DataFrame, user_stats: DataFrame, as_of: int
) -> DataFrame:
    """Return the four site totals as a single row."""
    totals_df = union_by_name(
        [
            registered_users(users),
            count_ranked_beatmaps(beatmaps),
            sum_playtime_years(user_stats, users),
            count_new_registrations(users, as_of),
        ]
    )
    return totals_df.agg(*[F.max(name).alias(name) for name in totals_df.columns])


def get_catalog_counts(table_sequences: DataFrame, schema: str) -> DataFrame:
    """Return the number of ids allocated by each score table that has a counter in the catalog."""
    allocated_id_count = F.col("auto_increment") - get_variant_attribute(
        lambda variant: variant.id_offset
    )
    return (
        table_sequences.where(F.col("table_schema") == schema)
        .where(F.col("table_name").isin([variant.table for variant in VARIANTS]))
        .withColumn("rx", variant_from_table_name())
        .select("rx", "table_name", allocated_id_count.alias("catalog_count"))
        .dropna()
    )


def submitted_score_counts(table_sequences: DataFrame, schema: str) -> DataFrame:
    """Return the all-time number of submitted plays per score table, including deleted plays.

    Raises:
        MissingCounterError: If any of the three counters is missing from the catalog.
    """
    counts_df = get_catalog_counts(table_sequences, schema)
    found_tables = {row.table_name for row in counts_df.collect()}
    if missing_tables := [
        variant.table for variant in VARIANTS if variant.table not in found_tables
    ]:
        raise MissingCounterError(
            f"The catalog has no id counter for {', '.join(missing_tables)}"
        )
    return counts_df.select(
        "table_name",
        F.concat(F.lit("submitted_"), "table_name").alias("cache_key"),
        F.col("catalog_count").alias("submitted"),
    )
