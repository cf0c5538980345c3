"""Moderation reports: whitelist review, high-pp threshold checks and log entry context."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.functions.accounts import is_public, is_vetted
from tempoboard.functions.modes import get_mode_attribute
from tempoboard.functions.plays import (
    best_play,
    is_counting_with_pp,
    has_time,
    is_outstanding,
)
from tempoboard.functions.times import ceil_to, floor_to, utc_date
from tempoboard.operators.audits import with_arrival_time
from tempoboard.operators.ordering import (
    OrderedGroups,
    max_following,
    max_preceding,
    percentile,
    top_n_per_group,
    sum_preceding,
    with_cumulative_counts,
)
from tempoboard.operators.selections import (
    create_modes_df,
    on_maps,
    select_players,
    select_public_players,
    select_ranked_maps,
    union_by_name,
    with_mode,
)
from tempoboard.operators.sieve import prefilter_by_key
from tempoboard.rules import DAY, REFRESH_INTERVAL, WEEK
from tempoboard.storage.scratch import leaves_only_result, materialize

REVIEW_PERCENTILES = (50, 90, 99)


def whitelist_review_queue(
    plays: DataFrame, users: DataFrame, beatmaps: DataFrame, rap_logs: DataFrame
) -> DataFrame:
    """Return public players with high-pp plays in a rule variant they are not whitelisted for."""
    log_counts = rap_logs.groupBy("userid").agg(F.count("*").alias("log_entries"))
    return (
        with_mode(plays)
        .where(is_outstanding())
        .transform(on_maps, select_ranked_maps(beatmaps), "left_semi")
        .groupBy("userid", "rx", "mode")
        .agg(F.count("*").alias("high_plays"), best_play().alias("best"))
        .join(
            select_public_players(users, F.zeroifnull("whitelist").alias("whitelist")),
            "userid",
        )
        .where(~is_vetted())
        .join(log_counts, "userid", "left")
        .select(
            "userid",
            "mode",
            "high_plays",
            F.col("best.id").alias("best_score_id"),
            F.col("best.pp").alias("best_pp"),
            F.zeroifnull("log_entries").alias("log_entries"),
        )
    )


def high_pp_threshold_review(
    plays: DataFrame, users: DataFrame, beatmaps: DataFrame
) -> DataFrame:
    """Compare each mode's high-pp threshold with exact pp percentiles of the feed's input plays."""
    histogram = (
        with_mode(plays)
        .where(is_counting_with_pp())
        .transform(on_maps, select_ranked_maps(beatmaps), "left_semi")
        .join(select_public_players(users), "userid", "left_semi")
        .groupBy("mode", "pp")
        .agg(F.count("*").alias("n"))
    )
    high_pp_count = F.when(F.col("pp") >= F.col("threshold"), F.col("n"))
    return (
        union_by_name(
            [
                with_cumulative_counts(histogram, ["mode"], "pp"),
                create_modes_df(plays.sparkSession),
            ]
        )
        .withColumn("threshold", get_mode_attribute(lambda mode: mode.high_pp))
        .groupBy("mode", "threshold")
        .agg(
            F.zeroifnull(F.sum("n")).alias("plays"),
            F.zeroifnull(F.sum(high_pp_count)).alias("high_plays"),
            *[
                percentile("pp", percent).alias(f"p{percent}")
                for percent in REVIEW_PERCENTILES
            ],
        )
    )


@leaves_only_result
def high_pp_feed_coverage(
    plays: DataFrame, users: DataFrame, beatmaps: DataFrame
) -> DataFrame:
    """Count the high-pp plays that the half-hourly feed never showed, per mode and arrival date.

    If a play is shown at all, it is shown in the first refresh after it arrives. It is missed if
    it is a day old by then, or if ten newer plays have arrived. Only the ten newest arrivals per
    refresh can displace other plays, so only those are exploded across the later refreshes in
    their 24-hour window.
    """
    high_pp_plays = materialize(
        with_mode(with_arrival_time(plays))
        .where(is_outstanding())
        .select("mode", "id", "userid", "beatmap_md5", "time", "arrived_at")
    )
    arrivals = materialize(
        on_maps(high_pp_plays, select_ranked_maps(beatmaps), "left_semi")
        .join(select_public_players(users), "userid", "left_semi")
        .withColumn("refresh", ceil_to(F.col("arrived_at"), REFRESH_INTERVAL))
    )
    newest_first = [F.desc("time"), F.desc("id")]
    last_eligible_refresh = floor_to(F.col("time") + DAY - 1, REFRESH_INTERVAL)
    on_time_arrivals = arrivals.where(F.col("refresh") <= last_eligible_refresh)
    feed_candidates = top_n_per_group(
        on_time_arrivals, ["mode", "refresh"], newest_first
    ).withColumn(
        "feed",
        F.explode(
            F.sequence("refresh", last_eligible_refresh, F.lit(REFRESH_INTERVAL))
        ),
    )
    feeds = top_n_per_group(feed_candidates, ["mode", "feed"], newest_first)
    refresh_counts = (
        union_by_name([arrivals, feeds.where(F.col("feed") == F.col("refresh"))])
        .groupBy("mode", "refresh")
        .agg(
            F.count_if(F.isnull("feed")).alias("arrived"),
            F.count("feed").alias("shown"),
        )
        .withColumn("last_refresh", F.col("refresh") - REFRESH_INTERVAL)
    )
    return refresh_counts.groupBy("mode", utc_date("last_refresh").alias("day")).agg(
        F.sum("arrived").alias("outstanding_plays"),
        F.sum(F.col("arrived") - F.col("shown")).alias("never_shown"),
        F.max("arrived").alias("most_per_refresh"),
    )


def unlogged_restrictions(
    users: DataFrame, rap_logs: DataFrame, tolerance: int = DAY
) -> DataFrame:
    """Return restricted accounts with no log entry within ``tolerance`` seconds of the ban."""
    restricted_users = users.where(~is_public() & (F.col("ban_datetime") > 0))
    is_within_tolerance = F.abs(F.col("datetime") - F.col("ban_datetime")) <= tolerance
    accounts = select_players(restricted_users, "username", "ban_datetime")
    # An outer join could not split a skewed account's log entries across tasks, so use an inner
    # join and union in one row per account instead.
    return (
        union_by_name([rap_logs.join(accounts, "userid"), accounts])
        .groupBy(F.col("userid").alias("user_id"), "username", "ban_datetime")
        .agg(
            F.count("id").alias("other_entries"),
            F.count_if(is_within_tolerance).alias("explanations"),
        )
        .where(F.col("explanations") == 0)
        .drop("explanations")
    )


def plays_around_log_entries(rap_logs: DataFrame, plays: DataFrame) -> DataFrame:
    """Return the account's last play and activity in the weeks before and after each log entry.

    Joining entries to plays would fan out for highly active accounts. Instead, each entry adds
    three probe rows to its account's timeline (a week before, at, and a week after the entry),
    and running aggregates are evaluated at those rows. Counts are differences between probes. A
    maximum cannot be derived by subtraction, so time is bucketed into fixed weeks: the week before
    an entry spans the end of one bucket and the start of the next.
    """
    log_entries = rap_logs.select(
        F.col("id").alias("log_id"), "userid", "datetime"
    ).dropna()
    probes = log_entries.withColumn("shift", F.explode(F.lit([-WEEK, 0, WEEK]))).select(
        "userid", (F.col("datetime") + F.col("shift")).alias("time"), "log_id", "shift"
    )
    has_time_and_user = has_time() & F.isnotnull("userid")
    valid_plays = plays.where(has_time_and_user).select(
        "userid", "time", "rx", "id", "pp"
    )
    # Prefilter false positives are harmless: accounts without log entries have no probes.
    timeline = union_by_name(
        [prefilter_by_key(valid_plays, log_entries, ["userid"]).possible, probes]
    )

    is_probe = F.col("log_id").isNotNull()
    week = floor_to(F.col("time"), WEEK)
    # The week is the struct's first field, so the maximum holds the best pp of the nearest week.
    probe_values = (
        OrderedGroups.of(timeline, ["userid"], ["time", is_probe])
        .running(
            played=sum_preceding((~is_probe).cast("int")),
            latest=max_preceding(F.when(~is_probe, F.struct("time", "rx", "id"))),
            earlier=max_preceding(F.struct(week.alias("week"), "pp")),
            later=max_following(F.struct((-week).alias("minus_week"), "pp")),
        )
        .rows.where(is_probe)
        .withColumns(
            {
                "best_earlier": F.when(
                    F.col("earlier.week") == week, F.col("earlier.pp")
                ),
                "best_later": F.when(
                    F.col("later.minus_week") == -week, F.col("later.pp")
                ),
            }
        )
    )

    def value_at(offset: int, column: str) -> Column:
        return F.max(F.when(F.col("shift") == offset, F.col(column)))

    all_log_ids = rap_logs.select(F.col("id").alias("log_id"))
    return (
        union_by_name([probe_values, all_log_ids])
        .groupBy("log_id")
        .agg(
            F.zeroifnull(value_at(0, "played") - value_at(-WEEK, "played")).alias(
                "plays_before"
            ),
            F.zeroifnull(value_at(WEEK, "played") - value_at(0, "played")).alias(
                "plays_after"
            ),
            F.greatest(
                value_at(-WEEK, "best_later"), value_at(0, "best_earlier")
            ).alias("best_pp_before"),
            value_at(0, "latest.rx").alias("last_rx"),
            value_at(0, "latest.id").alias("last_score_id"),
            value_at(0, "latest.time").alias("last_time"),
        )
    )
