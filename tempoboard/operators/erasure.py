"""Find and remove rows that reference deleted accounts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.operators.selections import (
    create_dimension_df,
    select_players,
    union_by_name,
)
from tempoboard.operators.skew import join_lookup


def _account_column(df: DataFrame) -> Column:
    return F.col("user_id" if "user_id" in df.columns else "userid").alias("account")


def _union_account_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), _account_column(df))
        for name, df in tables.items()
    )


def find_deleted_accounts(
    tables: Mapping[str, DataFrame], users: DataFrame
) -> DataFrame:
    """Return each ``account`` missing from ``users``, with its referencing tables in ``named_in``."""
    return (
        _union_account_ids(tables)
        .dropna()
        .distinct()
        .join(select_players(users, key="account"), "account", "left_anti")
        .groupBy("account")
        .agg(F.collect_list("table_name").alias("named_in"))
    )


def _salted_filter_join(
    df: DataFrame, join_key: Column, lookup: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join on a struct key, so that even a skewed null key is spread across tasks."""
    keyed = df.withColumns({"_key": join_key, "_lot": F.xxhash64(*df.columns)})
    filtered = join_lookup(keyed, lookup.toDF("_key"), ["_key"], how, spread_by="_lot")
    return filtered.select(df.columns)


def filter_to_accounts(df: DataFrame, deleted_accounts: DataFrame) -> DataFrame:
    """Keep the rows that reference an account returned by ``find_deleted_accounts``."""
    return _salted_filter_join(
        df,
        F.struct(_account_column(df)),
        deleted_accounts.select(F.struct("account")),
        "semi",
    )


def exclude_accounts(df: DataFrame, deleted_accounts: DataFrame) -> DataFrame:
    """Drop the rows of deleted accounts, keeping all others, including duplicates and null ids."""
    return _salted_filter_join(
        df,
        F.struct(_account_column(df)),
        deleted_accounts.select(F.struct("account")),
        "anti",
    )


def exclude_first_places_for_plays(
    scores_first: DataFrame, plays: DataFrame
) -> DataFrame:
    """Drop the first places that reference one of ``plays``, regardless of who holds them."""
    erased_keys = plays.select(F.struct("rx", F.col("id").alias("scoreid")))
    return _salted_filter_join(
        scores_first, F.struct("rx", "scoreid"), erased_keys, "anti"
    )


def build_erasure_report(
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    deleted_accounts: DataFrame,
) -> DataFrame:
    """Report erased and kept rows, erased accounts and a checksum of kept user ids per table."""
    checksum = F.col("account").cast("decimal(28,0)").alias("kept_user_sum")
    metric_dfs = [
        create_dimension_df(deleted_accounts.sparkSession, "table_name", list(before)),
        _union_account_ids(before).selectExpr("table_name", "1 AS erased_rows"),
        _union_account_ids(after).select(
            "table_name",
            F.lit(-1).alias("erased_rows"),
            F.lit(1).alias("kept_rows"),
            checksum,
        ),
        deleted_accounts.selectExpr(
            "explode(named_in) AS table_name", "1 AS erased_accounts"
        ),
    ]
    metric_names = ("erased_rows", "kept_rows", "erased_accounts", "kept_user_sum")
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in metric_names]
    return union_by_name(metric_dfs).groupBy("table_name").agg(*totals)
