"""Link accounts by identical plays to flag possible account sharing or multi-accounting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempoboard.functions.accounts import is_public
from tempoboard.operators.graphs import connected_components
from tempoboard.operators.selections import prepare_for_skew_join, select_players
from tempoboard.storage.scratch import leaves_only_result, materialize

# Plays that match on these columns are the same performance, regardless of who submitted them.
PERFORMANCE_KEY = ["rx", "beatmap_md5", "play_mode", "mods", "accuracy", "pp"]


def build_account_edges(plays: DataFrame) -> DataFrame:
    """Build ``a``-``b`` edges between accounts that submitted the same performance.

    Each account is linked only to the lowest user id for that performance. This gives the same
    connected components as linking all pairs, with an edge count linear in the number of copies.
    """
    performances = (
        plays.where(F.col("pp") > 0).select(*PERFORMANCE_KEY, "userid").dropna()
    )
    shared_performances = materialize(
        performances.groupBy(PERFORMANCE_KEY)
        .agg(F.min("userid").alias("a"), F.max("userid").alias("highest"))
        .where(F.col("a") < F.col("highest"))
    )
    return (
        performances.join(shared_performances, PERFORMANCE_KEY)
        .where(F.col("userid") != F.col("a"))
        .select("a", F.col("userid").alias("b"))
    )


@leaves_only_result
def linked_account_groups(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Return each linked account with its group's lowest id, size and restricted member count."""
    members = materialize(
        connected_components(build_account_edges(plays))
        .withColumnRenamed("node", "userid")
        .join(select_players(users, "privileges"), "userid", "left")
    )
    group_stats = members.groupBy("component").agg(
        F.min("userid").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_if(~is_public()).alias("restricted_members"),
    )
    return members.join(prepare_for_skew_join(group_stats), "component").drop(
        "component", "privileges"
    )
