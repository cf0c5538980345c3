"""Player prestige: PageRank over map lead changes, with edges from the old leader to the new."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempoboard.operators.selections import union_by_name
from tempoboard.operators.skew import kept_by_key
from tempoboard.storage.scratch import (
    iterate_with_checkpoints,
    leaves_only_result,
    materialize,
)

DAMPING = 0.85
ITERATIONS = 20

# The graph has a node per player, plus a virtual "pool" node for teleportation and dangling mass.
_NODE_KEY = ["is_pool", "userid"]


@leaves_only_result
def takeover_prestige(leads: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute PageRank for every player who took or lost a lead in ``records.map_lead_history``.

    Each player passes a ``DAMPING`` fraction of their prestige to those who displaced them. The
    remainder, and all prestige of dangling nodes (players who never lost a lead), is distributed
    uniformly, so the scores sum to 1.
    """
    edges = materialize(
        leads.where(F.col("previous_userid") != F.col("userid"))
        .groupBy(
            F.col("previous_userid").alias("loser"), F.col("userid").alias("taker")
        )
        .agg(F.count("*").alias("leads"))
    )
    endpoints = union_by_name(
        edges.select(F.col(id_col).alias("userid"), F.col("leads").alias(count_col))
        for id_col, count_col in (("taker", "leads_taken"), ("loser", "leads_lost"))
    )
    degree_aggs = [
        F.zeroifnull(F.sum(count_col)).alias(count_col)
        for count_col in ("leads_taken", "leads_lost")
    ]
    nodes = materialize(endpoints.groupBy("userid").agg(*degree_aggs))
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("prestige", F.lit(0.0))

    transitions = materialize(_build_transition_weights(edges, nodes, node_count))
    target_key = [F.col("to_pool").alias("is_pool"), F.col("taker").alias("userid")]
    outgoing_mass = F.col("prestige") * DAMPING + F.when(
        F.col("is_pool"), 1 - DAMPING
    ).otherwise(0.0)
    incoming_mass = F.sum(F.col("share") * outgoing_mass).alias("prestige")
    initial_scores = (
        transitions.where("is_pool")
        .groupBy(target_key)
        .agg(F.sum("share").alias("prestige"))
    )
    with kept_by_key(transitions, _NODE_KEY) as join_transitions:

        def propagate(scores: DataFrame) -> DataFrame:
            return join_transitions(scores).groupBy(target_key).agg(incoming_mass)

        final_scores = iterate_with_checkpoints(
            initial_scores, [propagate] * iterations
        )
    return nodes.join(final_scores.where(~F.col("is_pool")), "userid").drop("is_pool")


def _build_transition_weights(
    edges: DataFrame, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Return the ``share`` of each node's outgoing mass that goes to each target node.

    Mass sent to a dangling node is also sent to the pool, which redistributes it uniformly.
    Each iteration is therefore one join and one aggregation, with no global sum.
    """
    player_edges = edges.join(nodes, F.col("loser") == F.col("userid")).select(
        F.lit(False).alias("is_pool"),
        "userid",
        "taker",
        (F.col("leads") / F.col("leads_lost")).alias("share"),
    )
    pool_edges = nodes.select(F.lit(True), F.lit(0), "userid", F.lit(1 / node_count))
    to_pool_flags = F.when(F.col("leads_lost") == 0, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    targets = nodes.select(
        F.col("userid").alias("taker"), F.explode(to_pool_flags).alias("to_pool")
    )
    return (
        player_edges.union(pool_edges)
        .join(targets, "taker")
        .withColumn("taker", F.when(F.col("to_pool"), 0).otherwise(F.col("taker")))
    )
