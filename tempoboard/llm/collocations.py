"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance.

Each phrase is split in two at every word boundary and takes the minimum score over those splits,
so a phrase that merely contains a collocation is not mistaken for one. The counts come from
``phrase_counts``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.llm.phrase_counts import ShardingConfig, frequent_phrases
from tempoboard.operators.ordering import with_rank
from tempoboard.operators.skew import join_lookup
from tempoboard.storage.scratch import leaves_only_result, materialize


@dataclass(frozen=True)
class CollocationConfig:
    """Selection criteria for collocations.

    Attributes:
        min_count: Minimum number of occurrences of a candidate.
        max_words: Maximum number of words in a candidate. The minimum is two.
        absorb_percent: A candidate is dropped as a fragment if a single longer candidate contains
            it and has at least this percentage of its count.
        per_language: Maximum number of phrases returned per language.
    """

    min_count: int = 100
    max_words: int = 5
    absorb_percent: int = 100
    per_language: int = 2000


@leaves_only_result
def mine_collocations(
    documents: DataFrame,
    selection: CollocationConfig = CollocationConfig(),
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return the top-scoring phrases across all ``text`` of each ``lang``, with their ``rank``.

    ``a`` is the count of the ``phrase``, ``l`` and ``r`` are the counts of its two parts, and ``n``
    is the total word count. ``score`` is exactly ``floor(1000 a n / (l r))`` at the lowest-scoring
    split, or the first such split if several tie. Rank ties are broken by count and then by the
    phrase's bytes. ``left_extension`` and ``right_extension`` are the counts of the most frequent
    candidate that adds a word on that side, or 0 if there is none.

    Null, empty and long texts, duplicate rows and extra columns are handled as in
    ``frequent_phrases``. Empty input and languages without candidates produce no rows.
    """
    counts = frequent_phrases(
        documents, selection.min_count, selection.max_words, sharding
    )
    candidates = _with_extension_counts(
        counts.where("length >= 2").withColumnRenamed("count", "a")
    )
    scaled_extension_count = 100 * F.greatest("left_extension", "right_extension")
    splits = (
        candidates.where(scaled_extension_count < selection.absorb_percent * F.col("a"))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
        .withColumns(
            {
                "l_part": _part("cut"),
                "r_part": _part("cut - length"),
                "n_part": F.lit(""),
            }
        )
    )
    for name in ("l", "r", "n"):
        lookup = counts.selectExpr("lang", f"phrase AS {name}_part", f"count AS {name}")
        splits = join_lookup(
            materialize(splits), lookup, ["lang", f"{name}_part"], spread_by="phrase"
        )

    score = F.expr(
        "(CAST(a AS decimal(19,0)) * n * 1000) div (CAST(l AS decimal(19,0)) * r)"
    )
    extension_cols = ["left_extension", "right_extension"]
    scored = splits.groupBy("lang", "phrase", "a", "n", *extension_cols).agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    )
    ranked = with_rank(
        scored, ["lang"], [-F.col("weakest.score"), -F.col("a"), "phrase"]
    )
    return ranked.where(F.col("rank") <= selection.per_language).select(
        "lang",
        "rank",
        "phrase",
        "a",
        "weakest.l",
        "weakest.r",
        "n",
        "weakest.score",
        *extension_cols,
    )


def _part(num_words_expr: str) -> Column:
    """Return the first ``num_words_expr`` words of the phrase, or the last ones if negative."""
    return F.expr(f"substring_index(phrase, ' ', {num_words_expr})")


def _with_extension_counts(candidates: DataFrame) -> DataFrame:
    def build_subphrase(num_words_expr: str, left: Column, right: Column) -> Column:
        return F.struct(
            _part(num_words_expr).alias("phrase"),
            left.alias("left"),
            right.alias("right"),
        )

    count, zero = F.col("a"), F.lit(0).cast("long")
    subphrases = F.array(
        build_subphrase("1 - length", count, zero),
        build_subphrase("length - 1", zero, count),
    )
    max_extension_counts = (
        candidates.where("length > 2")
        .select("lang", F.inline(subphrases))
        .groupBy("lang", "phrase")
        .agg(
            F.max("left").alias("left_extension"),
            F.max("right").alias("right_extension"),
        )
    )
    return candidates.join(max_extension_counts, ["lang", "phrase"], "left").fillna(0)
