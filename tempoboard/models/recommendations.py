"""Recommend unplayed maps that each player is likely to play.

Implicit-feedback ALS (Hu et al., ICDM 2008) learns a latent vector for each player and map from
the full play history. A map's score for a player is the dot product of the two, plus a bonus for
recent popularity.

The results match brute-force scoring of every unplayed map, but most maps are pruned:

1. Maps are sharded by vector norm (the ``piece`` column). Every player searches the highest-norm
   shard, and the k-th best score there is a lower bound on the player's final top-k scores.
2. A player searches another shard only if its score upper bound reaches that lower bound.
3. Each task handles one shard and one block of players, pruning further with ``MapClusters``.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.models.map_clusters import MapClusters
from tempoboard.operators.ordering import top_n_per_group, with_rank
from tempoboard.operators.selections import (
    on_maps,
    select_public_players,
    select_ranked_maps,
)
from tempoboard.operators.sieve import prefilter_by_key
from tempoboard.operators.skew import join_lookup, get_effective_partitions
from tempoboard.rules import TOP_N, WEEK
from tempoboard.session import run_concurrently
from tempoboard.storage.scratch import leaves_only_result, materialize

# Weight of the popularity bonus, and the time over which a play's contribution decays to 1/e.
POPULARITY_WEIGHT = 2.0
POPULARITY_WINDOW = WEEK

_NUM_FACTORS = 16
_ALS_PARAMS = {
    "rank": _NUM_FACTORS,
    "maxIter": 5,
    "implicitPrefs": True,
    "alpha": 10.0,
    "regParam": 0.1,
}
# Maximum player-map pairs per ALS block. Each pair uses up to 100 bytes of task memory.
_FIT_BLOCK_PAIRS = 1 << 23
# Sum as decimals so that the order of near-equal scores is deterministic across runs.
_SUM_DECIMAL_TYPE = "decimal(14,7)"
# Maps per task, and player values (factors and played ids) per task. Neither affects the result.
_PIECE_MAPS, _BLOCK_NUMBERS = 1 << 16, 1 << 21
# Widen the bounds by more than their floating-point error.
_BOUND_TOLERANCE = 1e-9


@leaves_only_result
def recommend_beatmaps(
    plays: DataFrame,
    users: DataFrame,
    beatmaps: DataFrame,
    until: int,
    length: int = TOP_N,
) -> DataFrame:
    """Return the top unplayed ranked maps for each public player, using plays up to ``until``."""
    history = materialize(
        on_maps(
            plays.where(F.col("time") <= until),
            select_ranked_maps(beatmaps, "beatmap_id"),
        )
        .groupBy("userid", "beatmap_id")
        .agg(F.max("time").alias("last_time"))
        .join(select_public_players(users), "userid", "left_semi")
    )
    if history.isEmpty():
        return _best(history.withColumn("score", F.lit(0.0)), length)
    return recommend_top_k(*fit_vectors(history), history, length)


def fit_vectors(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return player vectors (``likes``) and map vectors (``traits``) with ``bonus``."""
    latest_time = history.agg(F.max("last_time")).first()[0]
    recency_weight = F.exp((F.col("last_time") - latest_time) / POPULARITY_WINDOW).cast(
        _SUM_DECIMAL_TYPE
    )

    def build_index(key: str) -> DataFrame:
        """Aggregate recency weights by key and assign the 32-bit ids that ALS requires."""
        totals = history.groupBy(key).agg(
            F.max(recency_weight).alias("activity"),
            F.sum(recency_weight).alias("interest"),
        )
        ranked = with_rank(totals, [], [key])
        return materialize(ranked.withColumn("id", F.col("rank").cast("int")))

    players, maps = run_concurrently(
        history.sparkSession, build_index, ["userid", "beatmap_id"]
    )
    items = maps.select("beatmap_id", F.col("id").alias("item"))
    interactions = join_lookup(history, items, ["beatmap_id"], spread_by="userid").join(
        players.select("userid", F.col("id").alias("user")), "userid"
    )
    num_blocks = _choose_num_blocks(history)
    als = ALS(numUserBlocks=num_blocks, numItemBlocks=num_blocks, seed=0, **_ALS_PARAMS)
    model = als.fit(
        materialize(interactions.select("user", "item", F.lit(1.0).alias("rating")))
    )

    total_activity = float(players.agg(F.sum("activity")).first()[0])
    bonus = (
        POPULARITY_WEIGHT * F.col("interest").cast("double") / total_activity
    ).alias("bonus")
    vector = F.col("features").cast("array<double>")
    factor_dfs = (
        players.join(model.userFactors, "id").select("userid", vector.alias("likes")),
        maps.join(model.itemFactors, "id").select(
            "beatmap_id", bonus, vector.alias("traits")
        ),
    )
    try:
        return tuple(run_concurrently(history.sparkSession, materialize, factor_dfs))
    finally:
        _unpersist_factors(model)


def _choose_num_blocks(history: DataFrame) -> int:
    """Return the fewest ALS blocks that use the available cores and fit in task memory.

    In every iteration, ALS shuffles a vector once to each block that holds one of its pairs.
    """
    num_cores = history.sparkSession.sparkContext.defaultParallelism
    min_blocks_for_memory = math.ceil(history.count() / _FIT_BLOCK_PAIRS)
    return max(min(get_effective_partitions(history), num_cores), min_blocks_for_memory)


def _unpersist_factors(model: ALSModel) -> None:
    """Unpersist the factor RDDs, which ALS leaves cached with no public API to release them."""
    for factors in (model.userFactors, model.itemFactors):
        factors._jdf.queryExecution().analyzed().collectLeaves().head().rdd().unpersist(
            False
        )


def recommend_top_k(
    players: DataFrame, maps: DataFrame, history: DataFrame, length: int
) -> DataFrame:
    """Return the exact top-k maps from ``fit_vectors`` output, excluding pairs in ``history``."""
    ranked = with_rank(
        maps.withColumn("norm", _norm("traits")), [], [-F.col("norm"), "beatmap_id"]
    )
    maps = materialize(
        ranked.withColumn("piece", F.expr(f"int((rank - 1) div {_PIECE_MAPS})"))
    )
    shard_stats = maps.groupBy("piece").agg(
        F.max("norm").alias("longest"), F.max("bonus").alias("top")
    )
    shard_lookup = maps.select("beatmap_id", "piece")

    def search(queries: DataFrame, shard_history: DataFrame) -> DataFrame:
        played = shard_history.groupBy("userid", "piece").agg(
            F.collect_list("beatmap_id").alias("played")
        )
        queries = queries.select("userid", "piece", "likes", "floor")
        queries = materialize(queries.join(played, ["userid", "piece"], "left"))
        return _search_partitions(queries, maps, length)

    no_lower_bound = F.lit(float("-inf"))
    first_queries = players.withColumns({"piece": F.lit(0), "floor": no_lower_bound})
    first_history = history.join(
        F.broadcast(shard_lookup.where("piece = 0")), "beatmap_id"
    )
    first_results = materialize(search(first_queries, first_history))
    remaining_shards = shard_stats.where("piece > 0")
    if remaining_shards.isEmpty():
        return _best(first_results, length)
    kth_score = F.when(F.count("*") == length, F.min("score")).alias("last")
    lower_bounds = first_results.groupBy("userid").agg(kth_score)
    upper_bound = (F.col("strength") * F.col("longest") + F.col("top")) * (
        1 + _BOUND_TOLERANCE
    )
    remaining_queries = (
        players.join(lower_bounds, "userid", "left")
        .withColumns(
            {"floor": F.coalesce("last", no_lower_bound), "strength": _norm("likes")}
        )
        .select(
            "*", F.inline(remaining_shards.agg(F.collect_list(F.struct("*"))).scalar())
        )
        .where(upper_bound >= F.col("floor"))
    )
    filtered_history = materialize(
        prefilter_by_key(
            history.drop("last_time"), remaining_queries, ["userid"]
        ).possible
    )
    remaining_history = join_lookup(
        filtered_history,
        shard_lookup.where("piece > 0"),
        ["beatmap_id"],
        spread_by="userid",
    )
    return _best(
        first_results.union(search(remaining_queries, remaining_history)), length
    )


def _norm(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def _best(scored: DataFrame, length: int) -> DataFrame:
    top_k = top_n_per_group(scored, ["userid"], [F.desc("score"), "beatmap_id"], length)
    return top_k.select("userid", "position", "beatmap_id", "score")


def _search_partitions(queries: DataFrame, maps: DataFrame, length: int) -> DataFrame:
    """Hash each shard's queries into blocks, replicate the shard to each block, and search it."""
    num_values = F.sum(_NUM_FACTORS + F.zeroifnull(F.array_size("played")))
    # Safe to broadcast: one row per shard, and 32-bit ALS ids allow at most 32,768 shards.
    block_counts = F.broadcast(
        queries.groupBy("piece").agg(F.ceil(num_values / _BLOCK_NUMBERS).alias("n"))
    )
    blocked_queries = queries.join(block_counts, "piece").withColumn(
        "block", F.pmod(F.xxhash64("userid"), "n")
    )
    block_id = F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("block")
    replicated_maps = maps.join(block_counts, "piece").select(
        "piece", block_id, "beatmap_id", "traits", "bonus"
    )
    return (
        blocked_queries.groupBy("piece", "block")
        .cogroup(replicated_maps.groupBy("piece", "block"))
        .applyInArrow(
            lambda block, piece: _search_partition(block, piece, length),
            "userid long, beatmap_id long, score double",
        )
    )


def _search_partition(block: pa.Table, piece: pa.Table, length: int) -> pa.Table:
    def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
        return pc.list_flatten(vectors).to_numpy().reshape(-1, _NUM_FACTORS)

    piece = piece.sort_by("beatmap_id")
    ids = piece["beatmap_id"].to_numpy()
    played = block["played"].combine_chunks()
    player_indices = pc.list_parent_indices(played).to_numpy()
    map_indices = ids.searchsorted(played.flatten())
    played_keys = np.append(
        np.sort(player_indices * len(ids) + map_indices), len(block) * len(ids)
    )

    def is_unplayed(players: np.ndarray, maps: np.ndarray) -> np.ndarray:
        lookup_keys = players * len(ids) + maps
        return played_keys[played_keys.searchsorted(lookup_keys)] != lookup_keys

    clusters = MapClusters(ids, to_matrix(piece["traits"]), piece["bonus"].to_numpy())
    top_k = clusters.search(
        to_matrix(block["likes"]), block["floor"].to_numpy(), length, is_unplayed
    )
    players, beatmap_ids, scores = top_k.found()
    return pa.table(
        {
            "userid": block["userid"].take(players),
            "beatmap_id": beatmap_ids,
            "score": scores,
        }
    )
