"""Record plays and map leads: current holders, history and first-place reassignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.functions.accounts import is_in_good_standing, is_vetted
from tempoboard.functions.modes import get_variant_attribute, score_table_name
from tempoboard.functions.plays import (
    best_play,
    is_counting_with_pp,
    displayed_pp,
    has_time,
)
from tempoboard.functions.times import is_within_last
from tempoboard.operators.feeds import get_first_place_scores
from tempoboard.operators.ordering import (
    OrderedGroups,
    SlicedWindowFunction,
    group_size,
    group_sum,
    max_preceding,
    next_row,
    previous_row,
    rank,
)
from tempoboard.operators.selections import (
    create_variants_df,
    build_map_id_lookup,
    on_maps,
    select_players,
    select_public_players,
    select_ranked_maps,
    with_mode,
)
from tempoboard.operators.skew import fits_broadcast
from tempoboard.rules import DAY, RANKED
from tempoboard.sources.schemas import SCORES_FIRST
from tempoboard.storage.scratch import materialize, scratch_scope

KEPT = "kept"
REASSIGNED = "reassigned"
DELETED = "deleted"


def is_record_eligible() -> Column:
    """Return whether a play is eligible for a record: a counting play with pp in play mode 0."""
    return (F.col("play_mode") == 0) & is_counting_with_pp()


def _get_record_eligible_maps(beatmaps: DataFrame) -> DataFrame:
    return beatmaps.where(F.col("ranked") == RANKED).select("beatmap_md5")


def materialize_if_reused(plays: DataFrame, beatmaps: DataFrame) -> DataFrame:
    """Materialize a small set of plays if ``get_record_candidates`` would rescan it for hot keys."""
    return (
        plays
        if fits_broadcast(_get_record_eligible_maps(beatmaps))
        else materialize(plays)
    )


def get_record_candidates(
    plays: DataFrame, users: DataFrame, beatmaps: DataFrame
) -> DataFrame:
    """Return record-eligible plays by vetted public players on ranked (not approved) maps."""
    return (
        on_maps(
            plays.where(is_record_eligible()),
            _get_record_eligible_maps(beatmaps),
            "left_semi",
        )
        .join(select_public_players(users, "username", "whitelist"), "userid")
        .where(is_vetted())
    )


def get_best_per_variant(candidates: DataFrame) -> DataFrame:
    """Return the best candidate of each rule variant present. Can be reapplied to its own output."""
    best = candidates.groupBy("rx").agg(best_play("userid", "username").alias("best"))
    return best.select("rx", "best.id", "best.pp", "best.userid", "best.username")


def build_record_board(records: DataFrame) -> DataFrame:
    """Format ``get_best_per_variant`` for the site, with a blank row where there is no record."""
    return (
        create_variants_df(records.sparkSession)
        .join(records, "rx", "left")
        .select(
            score_table_name(),
            F.zeroifnull("userid").alias("user_id"),
            F.when(F.col("userid").isNull(), "")
            .otherwise(F.col("username"))
            .alias("username"),
            F.zeroifnull(displayed_pp().cast("long")).alias("pp"),
        )
    )


def record_candidates(
    plays: DataFrame,
    users: DataFrame,
    beatmaps: DataFrame,
    as_of: int,
    recent_plays: DataFrame | None = None,
) -> DataFrame:
    """Prefilter plays to a small subset guaranteed to contain the records among these users.

    The best play of the day before ``as_of`` is a lower bound for the record. Pushing that
    predicate down to the scans removes almost all history before the joins. Pass ``recent_plays``,
    a subset of ``plays`` covering that whole day, to avoid a full scan when computing the bound.
    """

    def filter_eligible(df: DataFrame, condition: Column) -> DataFrame:
        columns = ("rx", "id", "userid", "beatmap_md5", "play_mode", "completed", "pp")
        return df.where(is_record_eligible() & condition).select(*columns)

    recent_plays = plays if recent_plays is None else recent_plays
    with scratch_scope(plays.sparkSession):
        last_day_plays = materialize_if_reused(
            filter_eligible(recent_plays, is_within_last("time", DAY, as_of)), beatmaps
        )
        last_day_best = get_best_per_variant(
            get_record_candidates(last_day_plays, users, beatmaps)
        ).collect()
    min_pp_filters = {play.rx: F.col("pp") >= play.pp for play in last_day_best}
    return filter_eligible(
        plays,
        get_variant_attribute(lambda variant: min_pp_filters.get(variant.rx, True)),
    )


def top_plays(
    plays: DataFrame,
    users: DataFrame,
    beatmaps: DataFrame,
    as_of: int,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return the all-time record play of each rule variant. The result is independent of ``as_of``.

    Pass an existing result of ``record_candidates`` as ``candidates`` to avoid recomputing it.
    """
    if candidates is None:
        candidates = record_candidates(plays, users, beatmaps, as_of)
    return build_record_board(
        get_best_per_variant(get_record_candidates(candidates, users, beatmaps))
    )


def _find_record_breaking_plays(
    groups: OrderedGroups, **extra_columns: SlicedWindowFunction
) -> OrderedGroups:
    """Keep the plays with more pp than every earlier play in their group."""
    with_running_max = groups.running(
        to_beat=max_preceding(F.col("pp")), **extra_columns
    )
    return with_running_max.where(
        F.col("to_beat").isNull() | (F.col("pp") > F.col("to_beat"))
    )


def top_play_history(
    plays: DataFrame, users: DataFrame, beatmaps: DataFrame
) -> DataFrame:
    """Return each variant's record history, counting the candidates played while each one stood."""
    candidates = get_record_candidates(plays.where(has_time()), users, beatmaps)
    groups = OrderedGroups.of(
        candidates.select("rx", "time", "id", "userid", "pp"), ["rx"], ["time", "id"]
    )
    records = _find_record_breaking_plays(
        groups, nth=rank(), contenders=group_size()
    ).running(record_no=rank(), next=next_row("nth"))
    end_position = F.coalesce(F.col("next.nth") - 1, "contenders")
    return records.rows.select(
        score_table_name(),
        F.col("record_no").cast("int"),
        F.col("id").alias("score_id"),
        "userid",
        "pp",
        "time",
        (end_position - F.col("nth")).alias("plays_survived"),
    )


def map_lead_history(plays: DataFrame, beatmaps: DataFrame) -> DataFrame:
    """Return each play that led a map and mode, with its time in the lead and the previous leader."""
    group_key = ["beatmap_md5", "mode"]
    candidates = (
        with_mode(plays)
        .where(is_counting_with_pp() & has_time())
        .select(*group_key, "time", "id", "userid", "pp")
        .where(F.col("userid").isNotNull() & F.col("beatmap_md5").isNotNull())
    )
    groups = OrderedGroups.of(candidates, group_key, ["time", "id"])
    leads = _find_record_breaking_plays(groups).running(
        previous=previous_row("userid"), next=next_row("time")
    )
    return leads.rows.join(build_map_id_lookup(beatmaps), "beatmap_md5").select(
        "mode",
        F.col("id").alias("score_id"),
        "beatmap_id",
        "userid",
        "pp",
        F.col("time").alias("held_from"),
        F.col("next.time").alias("held_until"),
        F.col("previous.userid").alias("previous_userid"),
    )


def reassign_first_places(
    scores_first: DataFrame, plays: DataFrame, users: DataFrame
) -> DataFrame:
    """Mark each first place as kept, reassigned to the best valid play, or deleted."""
    key = list(SCORES_FIRST.key)
    eligible_users = select_players(
        users.where(is_in_good_standing()), F.lit(True).alias("holder_entitled")
    )
    existing_plays = plays.select(
        "rx", F.col("id").alias("scoreid"), F.lit(True).alias("play_exists")
    )
    replacements = (
        plays.where(is_counting_with_pp())
        .join(eligible_users, "userid", "left_semi")
        .withColumnRenamed("play_mode", "mode")
        .groupBy(key)
        .agg(best_play("userid").alias("heir"))
    )
    is_valid = F.col("holder_entitled") & F.col("play_exists")
    action = (
        F.when(is_valid, KEPT)
        .when(F.col("heir").isNotNull(), REASSIGNED)
        .otherwise(DELETED)
    )
    return (
        scores_first.join(eligible_users, "userid", "left")
        .join(existing_plays, ["rx", "scoreid"], "left")
        .join(replacements, key, "left")
        .select(
            *key,
            action.alias("action"),
            F.when(is_valid, F.col("scoreid"))
            .otherwise(F.col("heir.id"))
            .alias("scoreid"),
            F.when(is_valid, F.col("userid"))
            .otherwise(F.col("heir.userid"))
            .alias("userid"),
            F.col("userid").alias("old_userid"),
        )
    )


def first_place_standings(
    scores_first: DataFrame, users: DataFrame, beatmaps: DataFrame
) -> DataFrame:
    """Rank each mode's players by their number of first places on ranked maps. Ties share a rank."""
    first_place_counts = (
        get_first_place_scores(scores_first)
        .join(select_ranked_maps(beatmaps), "beatmap_md5", "left_semi")
        .groupBy("mode", "userid")
        .agg(F.count("*").alias("first_places"))
        .join(select_players(users.where(is_in_good_standing()), "username"), "userid")
    )
    standings = OrderedGroups.of(
        first_place_counts, ["mode"], ["first_places"]
    ).running(rank=rank(descending=True), in_mode=group_sum(F.col("first_places")))
    share = (F.col("first_places") / F.col("in_mode")).alias("share")
    return standings.rows.select(
        "mode", "userid", "username", "first_places", share, "rank"
    )
