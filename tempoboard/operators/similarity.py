"""Find maps with similar audiences using MinHash LSH, verified by exact Jaccard similarity.

A self-join on player would be quadratic in the number of maps the most active players have played.
Instead, two maps become a candidate pair only if all three MinHash values of a band match, which a
single shared player rarely causes. Recall is 98% at a similarity of exactly 0.3 and 99.9% at 0.35,
and the result has no false positives.

Players who appear in most audiences still produce some oversized buckets. Maps in those buckets
are matched on their other players, rather than being paired exhaustively or dropped.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.operators.audiences import (
    PAIR_COLUMNS,
    prefix_columns,
    find_candidate_pairs,
)
from tempoboard.operators.selections import on_maps
from tempoboard.operators.sieve import prefilter_by_key
from tempoboard.operators.skew import find_hot_keys, in_bounded_tasks, join_lookup
from tempoboard.storage.scratch import leaves_only_result, materialize

MIN_AUDIENCE = 5
MIN_SIMILARITY = Fraction(3, 10)

# Probability that a pair exactly at the similarity threshold shares no band.
_FALSE_NEGATIVE_RATE = 0.015
# Hashes are aggregated in batches (the "sheet" column) narrow enough for Spark's code generation.
_HASHES_PER_BAND, _BANDS_PER_SHEET = 3, 16
_HASHES_PER_BATCH = _HASHES_PER_BAND * _BANDS_PER_SHEET
# Only buckets up to this size are paired exhaustively, which bounds the candidates per map.
_MAPS_PER_BUCKET = 256


@leaves_only_result
def similar_beatmaps(
    plays: DataFrame,
    beatmaps: DataFrame,
    min_similarity: Fraction = MIN_SIMILARITY,
    min_audience: int = MIN_AUDIENCE,
) -> DataFrame:
    """Return map pairs whose audiences reach ``min_similarity``, with exact Jaccard similarity."""
    maps = beatmaps.select("beatmap_md5", "beatmap_id")
    map_plays = on_maps(plays.where(F.col("userid").isNotNull()), maps)
    map_players = materialize(map_plays.select("beatmap_id", "userid").distinct())
    pairs = materialize(candidate_pairs(map_players, min_similarity, min_audience))
    a, b = (
        prefilter_by_key(
            prefix_columns(map_players, side, "userid"), pairs, [f"{side}_beatmap_id"]
        ).possible
        for side in "ab"
    )
    overlaps = (
        pairs.join(a, "a_beatmap_id")
        .join(b, ["b_beatmap_id", "userid"], "left_semi")
        .groupBy(PAIR_COLUMNS)
        .agg(F.count("*").alias("shared_players"))
    )
    union_size = F.col("a_size") + F.col("b_size") - F.col("shared_players")
    return overlaps.where(
        _meets_ratio(F.col("shared_players"), union_size, min_similarity)
    ).select(
        F.least("a_beatmap_id", "b_beatmap_id").alias("beatmap_id"),
        F.greatest("a_beatmap_id", "b_beatmap_id").alias("other_beatmap_id"),
        "shared_players",
        (F.col("shared_players") / union_size).alias("similarity"),
    )


def candidate_pairs(
    map_players: DataFrame, min_similarity: Fraction, min_audience: int
) -> DataFrame:
    """Generate candidate map pairs, smaller audience first, from (map, player) rows.

    Besides sharing a band, a pair's audience sizes must allow ``min_similarity``, and the Hamming
    distance between the lowest bits of their hashes must be at most three standard deviations
    above the distance expected at that similarity.
    """
    band_match_prob = min(float(min_similarity) ** _HASHES_PER_BAND, 0.5)
    num_batches = math.ceil(
        math.log(_FALSE_NEGATIVE_RATE) / math.log1p(-band_match_prob) / _BANDS_PER_SHEET
    )
    signatures = materialize(
        _compute_signatures(map_players, num_batches).where(
            F.col("size") >= min_audience
        )
    )
    index = signatures.select("beatmap_id", F.explode("buckets").alias("bucket"))
    # Nearly every bucket has a single map, so partial aggregation would not reduce the shuffle.
    index_size = signatures.count() * num_batches * _BANDS_PER_SHEET
    buckets = in_bounded_tasks(index.select("bucket"), ["bucket"], index_size)
    shared_buckets = materialize(
        buckets.groupBy("bucket").count().where(F.col("count") > 1)
    )
    filtered_index = materialize(
        prefilter_by_key(index, shared_buckets, ["bucket"]).possible
    )
    collisions = materialize(
        join_lookup(filtered_index, shared_buckets, ["bucket"], spread_by="beatmap_id")
    )
    is_oversized = F.col("count") > _MAPS_PER_BUCKET
    oversized_bucket_maps = collisions.where(is_oversized).select("beatmap_id")
    bucket_signatures = collisions.where(~is_oversized).join(
        signatures.drop("buckets"), "beatmap_id"
    )
    a, b = (prefix_columns(bucket_signatures, side, "bucket") for side in "ab")
    hamming_distance = sum(
        F.bit_count(F.col("a_parities")[batch].bitwiseXOR(F.col("b_parities")[batch]))
        for batch in range(num_batches)
    )
    num_bits = num_batches * _HASHES_PER_BATCH
    mismatch_prob = float(1 - min_similarity) / 2
    a_size, b_size = F.col("a_size"), F.col("b_size")
    pairs = (
        a.join(b, "bucket")
        .where(F.array(a_size, "a_beatmap_id") < F.array(b_size, "b_beatmap_id"))
        .where(_meets_ratio(a_size, b_size, min_similarity))
        .where(
            hamming_distance
            <= num_bits * mismatch_prob
            + 3 * math.sqrt(num_bits * mismatch_prob * (1 - mismatch_prob))
        )
        .select(PAIR_COLUMNS)
    )
    if not oversized_bucket_maps.isEmpty():
        audiences = map_players.join(
            oversized_bucket_maps.distinct(), "beatmap_id", "left_semi"
        )
        pairs = pairs.union(
            find_candidate_pairs(audiences, min_similarity, min_audience)
        )
    return pairs.distinct()


def _compute_signatures(map_players: DataFrame, num_batches: int) -> DataFrame:
    """Compute each map's audience ``size``, LSH ``buckets`` (one per band) and hash ``parities``."""
    # Hash batches are far larger than most audiences, so partition by map to avoid shuffling them.
    # Only the few hot maps that are too large for one task are aggregated across partitions.
    key = ["beatmap_id"]
    hot_keys = find_hot_keys(map_players, key)
    non_skewed = (
        map_players
        if hot_keys is None
        else map_players.join(F.broadcast(hot_keys), key, "left_anti")
    )
    signatures = _compute_min_hashes(
        in_bounded_tasks(non_skewed, key, map_players.count()), num_batches
    )
    if hot_keys is None:
        return signatures
    return signatures.union(
        _compute_min_hashes(
            map_players.join(F.broadcast(hot_keys), key, "left_semi"), num_batches
        )
    )


def _compute_min_hashes(map_players: DataFrame, num_batches: int) -> DataFrame:
    hash_columns = [f"hash{n}" for n in range(_HASHES_PER_BATCH)]
    min_hashes = [
        F.min(F.xxhash64("seed", F.lit(n))).alias(name)
        for n, name in enumerate(hash_columns)
    ]
    buckets = [
        F.xxhash64(*hash_columns[start : start + _HASHES_PER_BAND])
        for start in range(0, _HASHES_PER_BATCH, _HASHES_PER_BAND)
    ]
    parity = F.expr(
        " | ".join(f"shiftleft({name} & 1, {n})" for n, name in enumerate(hash_columns))
    )
    return (
        map_players.withColumn(
            "sheet", F.explode(F.sequence(F.lit(1), F.lit(num_batches)))
        )
        .withColumn("seed", F.xxhash64("sheet", "userid"))
        .groupBy("beatmap_id", "sheet")
        .agg(F.count("*").alias("size"), *min_hashes)
        .groupBy("beatmap_id", "size")
        .agg(
            F.flatten(F.collect_list(F.array(*buckets))).alias("buckets"),
            F.sort_array(F.collect_list(F.struct("sheet", parity.alias("bits")))).alias(
                "parities"
            ),
        )
        .withColumn("parities", F.col("parities.bits"))
    )


def _meets_ratio(numerator: Column, denominator: Column, min_ratio: Fraction) -> Column:
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator
