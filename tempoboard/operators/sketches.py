"""Bounded-size sketches and the approximate metrics computed from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempoboard.functions.plays import is_counting_with_pp, has_time
from tempoboard.functions.times import utc_date, floor_div, is_within_last
from tempoboard.operators.activity import ACTIVE_PERIODS
from tempoboard.operators.moderation import REVIEW_PERCENTILES
from tempoboard.operators.ordering import top_n_overall, with_binary_search
from tempoboard.operators.selections import select_ranked_maps, with_mode
from tempoboard.rules import DAY, WEEK

# 2**14 HyperLogLog registers: 8 KB and a standard error of 0.8%.
PLAYER_SKETCH_BITS = 14

# The rank error of a quantile sketch is at most 1/accuracy of its group's row count.
QUANTILE_ACCURACY = 2000

# Quantile steps in a rank lookup. At the accuracy above, rank error is at most 0.25% of board size.
RANK_STEPS = 500

# Counters in a frequent-items sketch. The count error is less than 0.03% of all plays.
MAX_TRACKED_MAPS = 10_000


def build_daily_player_sketches(plays: DataFrame) -> DataFrame:
    """Compute the play count and a HyperLogLog sketch of players, per mode and day."""
    return (
        with_mode(plays)
        .where(F.col("userid").isNotNull() & has_time())
        .groupBy("mode", utc_date("time").alias("day"))
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("userid", PLAYER_SKETCH_BITS).alias("players"),
        )
    )


def approx_active_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players over trailing windows from ``build_daily_player_sketches``."""
    window = Window.partitionBy("mode").orderBy("day_number")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("players").over(window.rangeBetween(1 - num_days, 0))
        ).alias(name)
        for name, num_days in ACTIVE_PERIODS.items()
    ]
    with_day_number = sketches.withColumn("day_number", F.unix_date("day"))
    return with_day_number.select("mode", "day", "plays", *estimates)


def approx_pp_quantiles(plays: DataFrame, beatmaps: DataFrame) -> DataFrame:
    """Estimate the pp percentiles of counting plays for each ranked map and mode."""
    quantiles = F.percentile_approx(
        "pp", [p / 100 for p in REVIEW_PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        with_mode(plays)
        .where(is_counting_with_pp())
        .groupBy("beatmap_md5", "mode")
        .agg(
            F.count("*").alias("plays"),
            F.max("pp").alias("max_pp"),
            quantiles.alias("quantiles"),
        )
        .join(select_ranked_maps(beatmaps, "beatmap_id"), "beatmap_md5")
        .select(
            "beatmap_id",
            "mode",
            "plays",
            "max_pp",
            *[
                F.col("quantiles")[i].alias(f"p{p}")
                for i, p in enumerate(REVIEW_PERCENTILES)
            ],
        )
    )


def build_rank_lookup(ratings: DataFrame) -> DataFrame:
    """Map pp lower bounds to approximate ranks, using at most ``RANK_STEPS`` + 1 rows per mode."""
    probabilities = F.expr(
        f"array({', '.join(f'{i / RANK_STEPS}D' for i in range(RANK_STEPS + 1))})"
    )
    quantiles = ratings.groupBy("mode").agg(
        F.count("*").alias("board_size"),
        F.percentile_approx("pp", probabilities, QUANTILE_ACCURACY).alias("cuts"),
    )
    # Ties can give several steps the same pp; the last step determines how many players rank higher.
    players_above = floor_div(
        (RANK_STEPS - F.max("step")) * F.col("board_size"), RANK_STEPS
    )
    return (
        quantiles.select(
            "mode", "board_size", F.posexplode("cuts").alias("step", "from_pp")
        )
        .groupBy("mode", "board_size", "from_pp")
        .agg(F.least(players_above + 1, "board_size").alias("approx_rank"))
    )


def approx_player_rank(ratings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Estimate ranks by binary search in ``build_rank_lookup``'s small, broadcast result."""
    steps = F.sort_array(F.collect_list(F.struct("from_pp", "approx_rank")))
    lookup_arrays = lookup.groupBy("mode", "board_size").agg(
        steps["from_pp"].alias("from_pp"), steps["approx_rank"].alias("ranks")
    )
    with_step_index = with_binary_search(
        ratings.join(F.broadcast(lookup_arrays), "mode"),
        "reached",
        "from_pp",
        F.col("pp"),
        RANK_STEPS + 1,
    )
    rank = F.coalesce(F.get("ranks", F.col("reached") - 1), "board_size").alias(
        "approx_rank"
    )
    return with_step_index.select("mode", "user_id", "pp", "board_size", rank)


def build_daily_map_sketches(
    plays: DataFrame, beatmaps: DataFrame, as_of: int
) -> DataFrame:
    """Compute the play count and a frequent-items sketch of ranked maps, per day of the past week.

    Days are counted back from ``as_of``; later plays are assigned to the most recent day. Only
    pre-aggregated counts are shuffled. The sketch does not accept weights, so each count is
    exploded back into rows. Grouping by id block bounds the counts and spreads a hot map across
    tasks.
    """
    id_block = F.shiftright("id", 20).alias("id_block")
    days_back = F.greatest(floor_div(as_of - F.col("time"), DAY), F.lit(0))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("beatmap_id"), F.lit(MAX_TRACKED_MAPS)
    )
    return (
        plays.where(is_within_last("time", WEEK, as_of))
        .groupBy("beatmap_md5", (as_of - days_back * DAY).alias("day_end"), id_block)
        .agg(F.count("*").cast("int").alias("n"))
        .join(select_ranked_maps(beatmaps, "beatmap_id"), "beatmap_md5")
        .repartition("beatmap_id", "id_block")
        .select(
            "day_end",
            F.explode(F.array_repeat("beatmap_id", F.col("n"))).alias("beatmap_id"),
        )
        .groupBy("day_end")
        .agg(F.count("*").alias("plays"), sketch.alias("maps"))
    )


def approx_trending(sketches: DataFrame) -> DataFrame:
    """Estimate the ten most played maps from ``build_daily_map_sketches``."""
    max_tracked = F.lit(MAX_TRACKED_MAPS)
    # Group by a constant: in a global aggregation, a task with no rows fails on its empty sketch.
    weekly_sketch = sketches.groupBy(F.lit("week")).agg(
        F.sum("plays").alias("total_plays"),
        F.call_function("approx_top_k_combine", F.col("maps"), max_tracked).alias(
            "maps"
        ),
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("maps"), max_tracked
    )
    estimates = weekly_sketch.select(
        F.inline(frequent_items).alias("beatmap_id", "play_estimate"), "total_plays"
    )
    top_maps = top_n_overall(estimates, [-F.col("play_estimate"), "beatmap_id"])
    return top_maps.select("position", *estimates.columns)
