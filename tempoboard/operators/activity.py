"""Activity metrics: play volume, active players, retention and sessions.

Plays are pre-aggregated by calendar unit, so a per-user window partition holds one row per day
regardless of how much that user plays.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempoboard.functions.accounts import is_public
from tempoboard.functions.countries import country_code
from tempoboard.functions.plays import has_time, is_counting
from tempoboard.functions.times import floor_to, utc_date, utc_month
from tempoboard.operators.ordering import (
    OrderedGroups,
    group_sum,
    next_row,
    sum_preceding,
)
from tempoboard.operators.selections import (
    select_players,
    select_public_players,
    union_by_name,
    with_mode,
)
from tempoboard.operators.skew import find_hot_keys
from tempoboard.rules import HALF_HOUR
from tempoboard.storage.scratch import materialize

# Rolling periods for active player counts: column name and length in days.
ACTIVE_PERIODS = {"active_1d": 1, "active_7d": 7, "active_60d": 60}

# Label for a rolled-up dimension in subtotal rows.
ALL = "all"


def _delta_struct(day: Column, measure: str, amount: Column) -> Column:
    return F.struct(
        day.alias("day"), F.lit(measure).alias("measure"), amount.alias("amount")
    )


def _compute_play_deltas(plays: DataFrame) -> DataFrame:
    """Compute daily play counts and the deltas as players enter and leave each active count.

    Each day with a play starts an active interval that lasts until the period ends or the player
    plays on another day. These intervals never overlap, so summing them counts each player once.
    """
    player_days = (
        plays.where(has_time())
        .groupBy("userid", utc_date("time").alias("day"))
        .agg(F.count("*").alias("plays"))
    )
    next_day = F.lead("day").over(Window.partitionBy("userid").orderBy("day"))
    gap_days = F.least(F.datediff(next_day, "day"), F.lit(max(ACTIVE_PERIODS.values())))
    intervals = (
        player_days.withColumn("pause", gap_days)
        .groupBy("day", "pause")
        .agg(F.sum("plays").alias("plays"), F.count("userid").alias("players"))
    )
    day, player_count = F.col("day"), F.col("players")
    deltas = [_delta_struct(day, "plays", F.col("plays"))]
    for name, period_days in ACTIVE_PERIODS.items():
        end_day = F.date_add(day, F.least("pause", F.lit(period_days)))
        deltas += [
            _delta_struct(day, name, player_count),
            _delta_struct(end_day, name, -player_count),
        ]
    return intervals.select(F.inline(F.array(*deltas)))


def compute_daily_site_activity(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Count plays, exact active players and registrations per day, from first to last play.

    Every measure is expressed as daily deltas. Running sums of the deltas give the totals,
    which are then forward-filled until the next day with a change.
    """
    registrations = users.where(is_public() & (F.col("register_datetime") > 0)).select(
        F.inline(
            F.array(
                _delta_struct(
                    utc_date("register_datetime"), "new_registrations", F.lit(1)
                )
            )
        )
    )
    measures = ["plays", "new_registrations", *ACTIVE_PERIODS]
    daily_deltas = (
        _compute_play_deltas(plays)
        .unionByName(registrations)
        .groupBy(F.col("day").alias("since"))
        .agg(
            *[
                F.sum(F.when(F.col("measure") == m, F.col("amount"))).alias(m)
                for m in measures
            ]
        )
    )
    running_totals = OrderedGroups.of(daily_deltas.fillna(0), [], ["since"]).running(
        next=next_row("since"),
        all_plays=group_sum(F.col("plays")),
        **{f"earlier_{name}": sum_preceding(F.col(name)) for name in measures},
    )

    def cumulative_sum(name: str) -> Column:
        return F.col(f"earlier_{name}") + F.col(name)

    def daily_value(name: str) -> Column:
        return (
            F.when(F.col("day") == F.col("since"), F.col(name)).otherwise(0).alias(name)
        )

    is_in_play_range = (cumulative_sum("plays") > 0) & (
        F.col("earlier_plays") < F.col("all_plays")
    )
    end_day = F.when(
        cumulative_sum("plays") < F.col("all_plays"), F.date_sub("next.since", 1)
    )
    return (
        running_totals.rows.where(is_in_play_range)
        .withColumn("day", F.explode(F.sequence("since", F.coalesce(end_day, "since"))))
        .select(
            "day",
            daily_value("plays"),
            *[cumulative_sum(name).alias(name) for name in ACTIVE_PERIODS],
            daily_value("new_registrations"),
            cumulative_sum("new_registrations").alias("registered_users"),
        )
    )


def activity_rollup(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate public players' activity by month, mode and country, with all subtotals."""
    counting_accuracy = F.when(is_counting(), F.col("accuracy"))
    measures = {
        "plays": F.count("*"),
        "counting_plays": F.count_if(is_counting()),
        "accuracy_sum": F.sum(counting_accuracy),
        "accuracy_count": F.count(counting_accuracy),
    }
    sums = [F.sum(name).alias(name) for name in measures]
    per_player = (
        with_mode(plays)
        .where(has_time())
        .groupBy("userid", utc_month("time").alias("month"), "mode")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(select_public_players(users, country_code().alias("country")), "userid")
    )
    grouping_sets = [
        ["country", *dims] for dims in (["month", "mode"], ["month"], ["mode"], [])
    ]
    per_country = per_player.groupingSets(
        grouping_sets, "country", "month", "mode"
    ).agg(F.count_distinct("userid").alias("players"), *sums)
    # Each player has one country, so distinct player counts are additive across countries.
    labelled = per_country.withColumns(
        {
            "month": F.substring_index(F.col("month").cast("string"), "-", 2),
            "mode": F.col("mode").cast("string"),
            "country": F.explode(F.array("country", F.lit(ALL))),
        }
    ).fillna(ALL, ["month", "mode"])
    mean_accuracy = F.try_divide("accuracy_sum", "accuracy_count").alias(
        "mean_accuracy"
    )
    return (
        labelled.groupBy("month", "mode", "country")
        .agg(F.sum("players").alias("players"), *sums)
        .select(
            "month",
            "mode",
            "country",
            "plays",
            "players",
            "counting_plays",
            mean_accuracy,
        )
    )


def compute_registration_retention(users: DataFrame, plays: DataFrame) -> DataFrame:
    """Compute the share of each monthly signup cohort that played in that and later months."""
    cohort_members = select_players(
        users.where(F.col("register_datetime") > 0),
        "register_datetime",
        utc_month("register_datetime").alias("cohort_month"),
    )
    active_months = (
        plays.where(has_time())
        .groupBy("userid", utc_month("time").alias("month"))
        .agg(F.max("time").alias("last_play"))
        .join(cohort_members, "userid")
        .where(F.col("last_play") >= F.col("register_datetime"))
    )
    # Add a row without a play for each member's registration month. This provides the cohort
    # size and guarantees a row for that month even if nobody played.
    registrations = cohort_members.withColumn("month", F.col("cohort_month"))
    grouped = union_by_name([active_months, registrations]).groupBy(
        "cohort_month", "month"
    )
    counts = grouped.agg(
        F.count("last_play").alias("active_users"),
        F.count_if(F.col("last_play").isNull()).alias("joined"),
    ).withColumn(
        "cohort_size", F.sum("joined").over(Window.partitionBy("cohort_month"))
    )

    def month_number(column: str) -> Column:
        return F.year(column) * 12 + F.month(column)

    return counts.select(
        "cohort_month",
        (month_number("month") - month_number("cohort_month")).alias("months_since"),
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def play_sessions(plays: DataFrame, max_gap: int = HALF_HOUR) -> DataFrame:
    """Group each player's plays into sessions with no gap longer than ``max_gap`` seconds.

    Most players are handled by a single window. For hot keys with too many plays for that, time
    is split into buckets of ``max_gap`` seconds. Plays in one bucket always share a session, so
    the window runs over the buckets, and the plays themselves are only aggregated.
    """

    def with_session(df: DataFrame, start_column: str, end_column: str) -> DataFrame:
        window = Window.partitionBy("userid").orderBy(start_column)
        gap = F.col(start_column) - F.lag(end_column).over(window)
        boundary = F.when(gap.isNull() | (gap > max_gap), F.col(start_column))
        session_start = F.max("opening").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumn("opening", boundary).withColumn(
            "started_at", session_start
        )

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        return df.groupBy("userid", "started_at").agg(
            F.max("time").alias("ended_at"),
            F.count("*").alias("plays"),
            F.count_distinct("beatmap_md5").alias("maps"),
            F.max(F.when(is_counting(), F.col("pp"))).alias("best_pp"),
        )

    projected = plays.select("userid", "time", "beatmap_md5", "completed", "pp")
    valid_plays = projected.where(F.col("userid").isNotNull() & has_time())
    hot_keys = find_hot_keys(valid_plays, ["userid"])
    if hot_keys is None:
        return aggregate_sessions(with_session(valid_plays, "time", "time"))

    regular_plays = valid_plays.join(F.broadcast(hot_keys), "userid", "left_anti")
    skewed_plays = materialize(
        valid_plays.join(F.broadcast(hot_keys), "userid", "left_semi")
    )
    bucketed_plays = skewed_plays.withColumn("slot", floor_to(F.col("time"), max_gap))
    buckets = bucketed_plays.groupBy("userid", "slot").agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )
    sessionized = bucketed_plays.join(
        with_session(buckets, "first", "last"), ["userid", "slot"]
    )
    return aggregate_sessions(with_session(regular_plays, "time", "time")).unionByName(
        aggregate_sessions(sessionized)
    )
