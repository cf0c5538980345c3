"""Prefix index for set similarity joins: any two sufficiently similar sets share a bucket.

Shingles are ordered by ascending frequency. If the first shingle two sets share is near the end of
either set, their overlap must be small. Each set is therefore indexed only under a prefix of its
shingles, and each entry applies only to candidate sizes for which the remaining suffix can still
reach the threshold (prefix and positional filtering; Xiao et al., WWW 2008). Boilerplate shingles
are frequent and sort last, so a page is indexed under them only if it is mostly boilerplate.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempoboard.operators.skew import join_lookup
from tempoboard.storage.scratch import leaves_only_result, materialize


@leaves_only_result
def prefix_index(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Build (``bucket``, ``id``) index entries from ``id``, ``set``, ``size`` and ``shingles``."""
    postings = sets.select("id", "set", "size", F.explode("shingles").alias("bucket"))
    shared_shingles = materialize(
        postings.groupBy("bucket").count().where(F.col("count") > 1)
    )
    by_frequency_desc = Window.partitionBy("id", "set").orderBy(
        F.desc("count"), F.desc("bucket")
    )
    suffix_length = F.row_number().over(by_frequency_desc).cast("long")
    # The largest candidate size for which an overlap of suffix_length meets the threshold.
    numerator = similarity.numerator
    denominator = similarity.denominator
    max_candidate_size = F.expr(
        f"rest * {numerator + denominator} div {numerator} - size"
    )
    prefixes = materialize(
        join_lookup(postings, shared_shingles, ["bucket"], spread_by="id")
        .withColumn("rest", suffix_length)
        .where(F.col("rest") * denominator >= F.col("size") * numerator)
        .select("bucket", "id", "size", max_candidate_size.alias("room"))
    )
    # The smaller set of a similar pair always satisfies size <= max_candidate_size.
    min_size = F.min(F.when(F.col("size") <= F.col("room"), F.col("size"))).alias(
        "smallest"
    )
    bucket_stats = prefixes.groupBy("bucket").agg(
        min_size, F.count("*").alias("listed")
    )
    candidate_buckets = materialize(
        bucket_stats.where("listed > 1").dropna().select("bucket", "smallest")
    )
    candidates = join_lookup(prefixes, candidate_buckets, ["bucket"], spread_by="id")
    return materialize(candidates.where("smallest <= room").select("bucket", "id"))
