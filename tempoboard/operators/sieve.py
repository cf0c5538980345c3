"""Bloom filter join prefiltering, so that rows with no possible match skip the shuffle.

The build side's join keys are aggregated into a Bloom filter, stored as a broadcast table of
bounded size. Up to about five million keys, it rejects over 90% of non-matching rows. Beyond that
the false positive rate rises, which shuffles more rows but never changes the result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The low bits of a key's hash select a 64-bit slot; higher bits select three bits within it.
_SLOTS, _BIT_SHIFTS = 1 << 19, (40, 46, 52)


class PrefilterResult(NamedTuple):
    """Prefiltered rows: ``possible`` holds all matches plus false positives, ``others`` the rest."""

    possible: DataFrame
    others: DataFrame


def prefilter_by_key(
    probe_df: DataFrame,
    build_df: DataFrame,
    key: Sequence[str],
    exempt: Column | None = None,
) -> PrefilterResult:
    """Split ``probe_df`` by whether each row's key may occur in ``build_df`` (null-safe).

    Rows for which ``exempt`` is true are always returned in ``possible``.
    """
    probe_hash = F.xxhash64(*key)
    build_hash = F.xxhash64(
        *[F.col(name).try_cast(probe_df.schema[name].dataType) for name in key]
    )
    slots = build_df.groupBy(_slot(build_hash).alias("_slot"))
    bloom_filter = F.broadcast(slots.agg(F.bit_or(_bits(build_hash)).alias("_bits")))
    hashed = probe_df.withColumn("_hash", probe_hash)
    bitmask = _bits(F.col("_hash"))
    probed = hashed.join(bloom_filter, _slot(F.col("_hash")) == F.col("_slot"), "left")
    might_match = F.zeroifnull("_bits").bitwiseAND(bitmask) == bitmask
    if exempt is not None:
        might_match = exempt.eqNullSafe(True) | might_match
    return PrefilterResult(
        *[
            probed.where(condition).select(probe_df.columns)
            for condition in (might_match, ~might_match)
        ]
    )


def _slot(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(_SLOTS - 1)


def _bits(key_hash: Column) -> Column:
    positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    ]
    one = F.lit(1).cast("long")
    first, second, third = [
        F.call_function("shiftleft", one, position) for position in positions
    ]
    return first.bitwiseOR(second).bitwiseOR(third)
