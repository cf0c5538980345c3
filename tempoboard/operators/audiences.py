"""Candidate pairs for map similarity, robust to a few players having played nearly every map.

Uses prefix filtering (Bayardo et al., WWW 2007, with the longer prefixes of Wang et al.,
SIGMOD 2012): if two audiences share k players, they still share at least k - h after the h most
active players are pruned from each. The most active members of an audience can therefore be
excluded from candidate generation without losing any qualifying pair.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.functions.times import floor_div
from tempoboard.operators.ordering import OrderedGroups, group_size, group_sum, rank
from tempoboard.operators.selections import prepare_for_skew_join
from tempoboard.storage.scratch import materialize

# A pair of maps and their audience sizes, smaller audience first.
PAIR_COLUMNS = ["a_beatmap_id", "b_beatmap_id", "a_size", "b_size"]

# A player's join key gets one salt value per this many of their maps.
_MAPS_PER_SALT = 500


def prefix_columns(df: DataFrame, prefix: str, join_key: str) -> DataFrame:
    """Add ``prefix`` to every column name except the join key."""
    non_key_columns = df.drop(join_key).columns
    return df.withColumnsRenamed({name: f"{prefix}_{name}" for name in non_key_columns})


def find_candidate_pairs(
    members: DataFrame, min_similarity: Fraction, min_audience: int
) -> DataFrame:
    """Return candidate pairs (``PAIR_COLUMNS``) from distinct ``beatmap_id``, ``userid`` rows."""
    ranked = _rank_members(materialize(members))
    a, b = (prefix_columns(ranked, side, "userid") for side in "ab")
    return _prefix_filter_pairs(a, b, min_similarity, min_audience)


def _rank_members(members: DataFrame) -> DataFrame:
    """Rank the members of each audience by the number of maps they have played.

    ``maps`` is the player's map count and ``rank`` their position in the audience, most active
    first. ``size`` is the audience size, and ``everywhere`` counts its heavy hitters: players
    with so many maps that self-joining them would produce more rows than the whole input.
    """
    map_counts = prepare_for_skew_join(
        members.groupBy("userid").agg(F.count("*").alias("maps"))
    )
    is_heavy_hitter = F.col("maps") > math.isqrt(members.count())
    audiences = OrderedGroups.of(
        members.join(map_counts, "userid"), ["beatmap_id"], ["maps", "userid"]
    )
    ranked = audiences.running(
        rank=rank(descending=True),
        size=group_size(),
        everywhere=group_sum(is_heavy_hitter.cast("int")),
    )
    return materialize(ranked.rows)


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``ceil(count * fraction)`` using exact integer arithmetic."""
    return floor_div(
        count * fraction.numerator + (fraction.denominator - 1), fraction.denominator
    )


def _min_overlap(total_size: Column, min_similarity: Fraction) -> Column:
    """Return the number of players two audiences of this total size must share to qualify."""
    return _ceil_fraction(total_size, min_similarity / (1 + min_similarity))


def _prefix_filter_pairs(
    a: DataFrame, b: DataFrame, min_similarity: Fraction, min_audience: int
) -> DataFrame:
    """Return the pairs, smaller audience first, that would qualify if they shared all pruned players.

    Half the required overlap is pruned, so that the other half filters out chance co-occurrences.
    Heavy hitters are pruned beyond that, unless they alone could make a pair qualify.
    """

    def num_pruned(total_size: Column, *heavy_hitter_columns: str) -> Column:
        required_overlap = _min_overlap(total_size, min_similarity)
        return F.least(
            F.greatest(
                _ceil_fraction(required_overlap, Fraction(1, 2)), *heavy_hitter_columns
            ),
            required_overlap - 1,
        )

    a_size, b_size = F.col("a_size"), F.col("b_size")
    total_size = a_size + b_size
    min_a_size = F.greatest(_ceil_fraction(b_size, min_similarity), F.lit(min_audience))
    a_is_smaller = (a_size < b_size) | (
        (a_size == b_size) & (F.col("a_beatmap_id") < F.col("b_beatmap_id"))
    )
    # Before the join, drop from each side the players that would be pruned in every possible pair.
    filtered_a = a.where(F.col("a_rank") > num_pruned(a_size * 2, "a_everywhere"))
    filtered_b = b.where(
        F.col("b_rank") > num_pruned(b_size + min_a_size, "b_everywhere")
    )
    hashed_salt = F.pmod(
        F.xxhash64("a_beatmap_id"), floor_div(F.col("a_maps"), _MAPS_PER_SALT) + 1
    )
    exploded_salts = F.explode(
        F.sequence(F.lit(0), floor_div(F.col("b_maps"), _MAPS_PER_SALT))
    )
    return (
        filtered_a.withColumn("salt", hashed_salt)
        .join(filtered_b.withColumn("salt", exploded_salts), ["userid", "salt"])
        .where(a_is_smaller & (a_size >= min_a_size))
        .withColumn("struck", num_pruned(total_size, "a_everywhere", "b_everywhere"))
        .where(F.least("a_rank", "b_rank") > F.col("struck"))
        .groupBy(PAIR_COLUMNS)
        .agg((F.count("*") + F.max("struck")).alias("shared_at_most"))
        .where(F.col("shared_at_most") >= _min_overlap(total_size, min_similarity))
        .select(PAIR_COLUMNS)
    )
