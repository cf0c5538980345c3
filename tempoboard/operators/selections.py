"""Shared filters, projections and join helpers for plays, users and maps."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.functions.accounts import is_public
from tempoboard.functions.modes import combined_mode, variant_supports_mode
from tempoboard.functions.plays import awards_pp
from tempoboard.operators.skew import join_lookup
from tempoboard.rules import MODES, VARIANTS


def with_mode(plays: DataFrame) -> DataFrame:
    """Filter plays to the eight supported modes and add the mode number as ``mode``."""
    return plays.where(variant_supports_mode("play_mode")).withColumn(
        "mode", combined_mode("play_mode")
    )


def select_players(
    users: DataFrame, *columns: Column | str, key: str = "userid"
) -> DataFrame:
    """Select users with ``id`` renamed to the join key ``key``."""
    return users.select(F.col("id").alias(key), *columns)


def select_public_players(
    users: DataFrame, *columns: Column | str, key: str = "userid"
) -> DataFrame:
    """Select unrestricted users with ``id`` renamed to the join key ``key``."""
    return select_players(users.where(is_public()), *columns, key=key)


def select_ranked_maps(beatmaps: DataFrame, *columns: str) -> DataFrame:
    """Select ranked and approved maps, keyed by ``beatmap_md5``."""
    return beatmaps.where(awards_pp()).select("beatmap_md5", *columns)


def build_map_id_lookup(beatmaps: DataFrame) -> DataFrame:
    """Return one ``beatmap_id`` per ``beatmap_md5``, so that joins never duplicate plays."""
    return prepare_for_skew_join(
        beatmaps.groupBy("beatmap_md5").agg(F.min("beatmap_id").alias("beatmap_id"))
    )


def on_maps(plays: DataFrame, maps: DataFrame, how: str = "inner") -> DataFrame:
    """Join plays to a subset of maps without letting a popular map skew a single task."""
    return join_lookup(plays, maps, ["beatmap_md5"], how, spread_by="id")


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping key to potentially skewed data.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its key, so the join would otherwise reuse that
    partitioning and skip the split.
    """
    return aggregated_df.hint("rebalance")


def create_dimension_df(
    spark: SparkSession, column: str, values: Sequence[object]
) -> DataFrame:
    """Create a single-column dimension table, for reports that need a row even for empty groups."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def create_variants_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row per rule variant, in column ``rx``."""
    return create_dimension_df(spark, "rx", [variant.rx for variant in VARIANTS])


def create_modes_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row per mode, in column ``mode``."""
    return create_dimension_df(spark, "mode", [mode.number for mode in MODES])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
