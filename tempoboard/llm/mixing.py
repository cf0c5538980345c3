"""Mix sources to target weights with Sainte-Laguë apportionment, using only Spark SQL functions.

1. The word budget is allocated to the sources by weight, subject to a limit on repeats.
2. The budget is split into equal blocks, which are apportioned to the sources by highest quotient.
3. Each source is hashed into shards of a few hundred documents, and its blocks are apportioned to
   its shards in the same way. This distributes a source of any size across the cluster.
4. A shard's documents form a circular sequence of words in seeded order. The shard's quota of
   consecutive blocks is sampled from a seeded start block, wrapping around as often as needed.
5. A document is copied in full each time the sampled blocks cover its middle word. Averaged over
   seeds, documents are therefore sampled at their source's rate regardless of length.

Sources and shards stay in DataFrames throughout, so there is no limit on their number.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempoboard.llm.columns import pack_columns, unpack_columns, split_words
from tempoboard.operators.ordering import (
    OrderedGroups,
    group_sum,
    sum_preceding,
    with_rank,
)
from tempoboard.operators.skew import join_lookup
from tempoboard.storage.scratch import leaves_only_result, materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    Attributes:
        weights: A mapping from source name to weight, where unlisted sources have weight 0.
            Alternatively a sequence, cycled over the sources in code point order with null last.
        budget: The size of the mix as a multiple of the corpus size.
        max_repeats: The maximum number of times a word may be sampled. Any budget that a source
            cannot fill because of this limit is redistributed to the others by weight.
        block_words: The number of words per block. A source deviates from its target by about half
            a block. Small blocks add no cost, since blocks are counted and never enumerated.
        shard_documents: The upper bound on the average number of documents per shard.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 3
    block_words: int = 16
    shard_documents: int = 256
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0:
            raise ValueError("A recipe needs weights, and none may be negative")
        if self.block_words < 1:
            raise ValueError("A block has at least one word")


@leaves_only_result
def plan_mix(
    documents: DataFrame, recipe: MixConfig, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute the sample counts for each row of ``doc_id``, ``text`` and ``source``.

    Returns the ``carry`` columns, the word counts of the row (``size``) and of its source
    (``source_size``), the source's ``target``, the number of the row's words in sampled blocks
    including repeats (``taken``), and how often its middle word is sampled (``copies``). Within a
    shard, the words copied differ from the words taken by at most the longest document's length.

    A null or empty text has size 0 and is not sampled. Null is treated as a separate source.
    Duplicate rows are separate documents, quotient ties go to the earlier source or shard, and
    empty input gives empty output. An added column overwrites a ``carry`` column of the same name.
    The result depends only on the input rows and ``recipe``.
    """
    added_columns = ["size", "source_size", "target", "taken", "copies"]
    return unpack_columns(_plan_mix(documents, recipe, carry), added_columns)


@leaves_only_result
def mix_documents(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """Repeat each row, with all its columns, by the ``copies`` that ``plan_mix`` assigns to it."""
    plan_df = _plan_mix(documents, recipe, documents.columns)
    return plan_df.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _plan_mix(
    documents: DataFrame, recipe: MixConfig, carry: Sequence[str]
) -> DataFrame:
    sized_df = materialize(
        documents.select(
            pack_columns(carry),
            # Wrapping the source in a struct makes null a valid join key and sorts it last.
            F.struct(
                F.isnull("source").alias("is_null"),
                F.col("source").cast("string").alias("name"),
            ).alias("source"),
            F.size(split_words("text")).cast("long").alias("size"),
            F.xxhash64(F.lit(recipe.seed), "doc_id", "text").alias("lot"),
        )
    )
    sources_df = materialize(
        sized_df.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.count("*") / recipe.shard_documents).alias("shards"),
        )
    )
    total_words = sources_df.agg(F.zeroifnull(F.sum("source_size"))).first()[0]
    budget = recipe.budget * total_words
    block_size = recipe.block_words

    targets_df = _with_targets(_with_weights(sources_df, recipe), budget, recipe)
    targets_df = materialize(targets_df.withColumn("corpus", F.lit(0)))
    num_blocks = round(
        targets_df.agg(F.zeroifnull(F.sum("target"))).first()[0] / block_size
    )
    quotas_df = apportion(
        targets_df.withColumn("blocks", F.lit(num_blocks)),
        house="corpus",
        party="source",
        votes="target",
        seats="blocks",
    )
    quotas_df = materialize(
        quotas_df.select("source", "source_size", "target", "blocks")
    )

    sharded_df = join_lookup(
        sized_df, sources_df.select("source", "shards"), ["source"], spread_by="lot"
    )
    sharded_df = sharded_df.withColumn("shard", F.pmod("lot", "shards"))
    shards_df = materialize(
        sharded_df.groupBy("source", "shard").agg(F.sum("size").alias("ring"))
    )
    shards_df = apportion(
        join_lookup(shards_df, quotas_df, ["source"], spread_by="shard"),
        house="source",
        party="shard",
        votes="ring",
        seats="blocks",
    )
    return _with_sample_counts(
        sharded_df.join(materialize(shards_df), ["source", "shard"]), block_size, recipe
    )


def _with_weights(sources_df: DataFrame, recipe: MixConfig) -> DataFrame:
    if isinstance(recipe.weights, Mapping):
        weight_cases = [
            F.when(F.col("source.name").eqNullSafe(name), float(weight))
            for name, weight in recipe.weights.items()
        ]
        return sources_df.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    weight_array = F.lit([float(weight) for weight in recipe.weights])
    weight_index = ((F.col("rank") - 1) % len(recipe.weights)).cast("int")
    return (
        with_rank(sources_df, [], ["source"])
        .withColumn("weight", weight_array[weight_index])
        .drop("rank")
    )


def _with_targets(sources_df: DataFrame, budget: float, recipe: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess of capped sources without iterating.

    This is water-filling: sources saturate in order of capacity per unit weight. Assuming that all
    sources before a given one are saturated yields a rate, in words per unit weight, for the rest.
    The maximum of these candidate rates is the actual rate.
    """
    weight = F.col("weight")
    capacity = F.when(weight > 0, F.col("source_size") * recipe.max_repeats).otherwise(
        0
    )
    cumulative = OrderedGroups.of(
        sources_df, [], [F.try_divide(capacity, weight), "source"]
    ).running(
        words_before=sum_preceding(capacity),
        weight_before=sum_preceding(weight),
        all_weight=group_sum(weight),
    )
    rate = F.try_divide(
        budget - F.col("words_before"), F.col("all_weight") - F.col("weight_before")
    )
    max_rate = (
        cumulative.rows.where(weight > 0).agg(F.zeroifnull(F.max(rate))).first()[0]
    )
    target = F.least(capacity.cast("double"), weight * max_rate)
    return cumulative.rows.select("source", "source_size", target.alias("target"))


def apportion(
    df: DataFrame, house: str, party: str, votes: str, seats: str
) -> DataFrame:
    """Apportion each house's seats to its parties by the highest quotients ``votes / (2 s + 1)``.

    ``df`` has one row per house and party. The ``seats`` column holds the house's total in the
    input and the party's allocation in the output. Ties go to the party that sorts first, and a
    party without votes gets no seats.

    With n parties, each gets at least its rounded share of ``seats - n / 2`` and at most that of
    ``seats + n / 2``. Only the few quotients in between are ranked, regardless of the seat count.
    """
    totals_df = df.groupBy(house).agg(
        F.sum(votes).alias("_votes"), F.count("*").alias("_parties")
    )
    vote_share = F.zeroifnull(F.try_divide(votes, "_votes"))
    min_seats = F.greatest(
        F.floor(vote_share * (F.col(seats) - F.col("_parties") / 2)), F.lit(0)
    )
    max_seats = F.ceil(vote_share * (F.col(seats) + F.col("_parties") / 2))
    bounds_df = materialize(
        join_lookup(df, materialize(totals_df), [house], spread_by=party).withColumns(
            {"_sure": min_seats, "_most": max_seats}
        )
    )
    candidates_df = bounds_df.where(F.col("_most") > F.col("_sure")).withColumn(
        "_held", F.explode(F.sequence("_sure", F.col("_most") - 1))
    )
    quotient_order = [-F.col(votes) / (2 * F.col("_held") + 1), party]
    min_seats_on_first_row = F.when(F.col("_held") == F.col("_sure"), F.col("_sure"))
    extra_seats_df = (
        OrderedGroups.of(candidates_df, [house], quotient_order, from_files=True)
        .running(
            _ahead=sum_preceding(F.lit(1)), _given=group_sum(min_seats_on_first_row)
        )
        .rows.where(F.col("_given") + F.col("_ahead") < F.col(seats))
        .groupBy(house, party)
        .agg(F.count("*").alias("_won"))
    )
    return (
        bounds_df.join(extra_seats_df, [house, party], "left")
        .withColumn(seats, F.col("_sure") + F.zeroifnull("_won"))
        .select(df.columns)
    )


def _with_sample_counts(df: DataFrame, block_size: int, recipe: MixConfig) -> DataFrame:
    shard_size = F.greatest("ring", F.lit(1))
    size = F.col("size")
    shard_window = Window.partitionBy("source", "shard").orderBy("lot", "size")
    offset = F.zeroifnull(
        F.sum(size).over(shard_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    sample_start = (
        F.pmod(
            F.xxhash64(F.lit(recipe.seed), "source", "shard"),
            F.ceil(shard_size / block_size),
        )
        * block_size
    )
    max_words = shard_size * recipe.max_repeats
    is_saturated = F.col("target") >= F.col("source_size") * recipe.max_repeats
    sample_length = F.when(is_saturated, max_words).otherwise(
        F.least(F.col("blocks") * block_size, max_words)
    )

    def count_sampled_words(start: Column, width: Column) -> Column:
        """Count the words in this range of the shard that are sampled, including repeats."""

        def count_before(position: Column) -> Column:
            remainder = F.least(
                F.greatest(position % shard_size - start, F.lit(0)), width
            )
            return F.floor(position / shard_size) * width + remainder

        return count_before(sample_start + sample_length) - count_before(sample_start)

    midpoint = F.col("place") + F.floor(size / 2)
    return (
        df.withColumn("place", offset)
        .withColumn("taken", count_sampled_words(F.col("place"), size))
        .withColumn(
            "copies", count_sampled_words(midpoint, F.least(size, F.lit(1))).cast("int")
        )
    )
