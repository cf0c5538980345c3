"""Score table maintenance: validation for archiving, purging and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.functions.modes import (
    combined_mode,
    score_table_name,
    variant_supports_mode,
)
from tempoboard.functions.plays import has_time
from tempoboard.functions.times import utc_date
from tempoboard.operators.selections import (
    create_variants_df,
    prepare_for_skew_join,
    build_map_id_lookup,
    on_maps,
    select_players,
    union_by_name,
)
from tempoboard.operators.sieve import prefilter_by_key
from tempoboard.rules import COUNTING, DAY
from tempoboard.storage.scratch import materialize

VALID_STATUS = "ok"

_REQUIRED_FIELDS = ("userid", "beatmap_md5", "play_mode", "completed", "time")


def validate_plays(
    plays: DataFrame, users: DataFrame, beatmaps: DataFrame
) -> DataFrame:
    """Add a validation ``status`` to each play, plus the mode, date and map id for valid plays."""
    has_missing_field = F.greatest(*[F.col(name).isNull() for name in _REQUIRED_FIELDS])
    status = (
        F.when(has_missing_field, "missing_field")
        .when(~variant_supports_mode("play_mode"), "bad_mode")
        .when(~has_time(), "bad_time")
        .when(F.col("user_exists").isNull(), "unknown_user")
        .when(F.col("beatmap_id").isNull(), "unknown_map")
        .otherwise(VALID_STATUS)
    )
    derived_cols = {
        "mode": combined_mode("play_mode"),
        "play_date": utc_date("time"),
        "beatmap_id": F.col("beatmap_id"),
    }
    is_valid = F.col("status") == VALID_STATUS
    return (
        on_maps(plays, build_map_id_lookup(beatmaps), "left")
        .join(select_players(users, F.lit(True).alias("user_exists")), "userid", "left")
        .withColumn("status", status)
        .withColumns(
            {name: F.when(is_valid, value) for name, value in derived_cols.items()}
        )
        .drop("user_exists")
    )


def _should_purge(as_of: int) -> Column:
    return (F.col("completed") < COUNTING) & (F.col("time") < as_of - DAY)


def purge_incomplete_scores(plays: DataFrame, as_of: int) -> DataFrame:
    """Drop non-counting plays older than a day. Keep rows with a null ``completed`` or ``time``."""
    return plays.where(~_should_purge(as_of).eqNullSafe(True))


def build_purge_report(
    before: DataFrame, after: DataFrame, scores_first: DataFrame, as_of: int
) -> DataFrame:
    """Compute purge control totals per score table, including orphaned first places."""
    purged = before.where(_should_purge(as_of)).select(
        "rx", F.col("id").alias("scoreid")
    )
    orphaned_first_places = scores_first.join(purged, ["rx", "scoreid"], "left_semi")
    combined = union_by_name(
        [
            purged,
            after.select("rx", F.col("id").cast("decimal(38,0)").alias("kept_id")),
            orphaned_first_places.select("rx", F.lit(True).alias("lost")),
            create_variants_df(before.sparkSession),
        ]
    )
    totals = combined.groupBy("rx").agg(
        F.count("scoreid").alias("purged_rows"),
        F.count("kept_id").alias("kept_rows"),
        F.zeroifnull(F.sum("kept_id")).alias("kept_id_sum"),
        F.count("lost").alias("first_places_lost"),
    )
    return totals.select(score_table_name(), *totals.drop("rx").columns)


def find_duplicate_submissions(plays: DataFrame) -> DataFrame:
    """Find plays that duplicate a lower-id play in all other columns, with the id to keep.

    Duplicates are rare, so the first pass only counts an eight-byte hash of each row. Full rows
    are shuffled and compared only for hashes that occur more than once.
    """
    content_cols = plays.drop("id").columns
    hashed = plays.select(
        "id",
        F.struct(*content_cols).alias("content"),
        F.xxhash64(*content_cols).alias("fingerprint"),
    )
    duplicate_hashes = materialize(
        hashed.groupBy("fingerprint").count().where(F.col("count") > 1)
    )
    prefiltered = prefilter_by_key(hashed, duplicate_hashes, ["fingerprint"]).possible
    candidates = materialize(
        prefiltered.join(duplicate_hashes, "fingerprint", "left_semi").drop(
            "fingerprint"
        )
    )
    groups = candidates.groupBy("content").agg(
        F.min("id").alias("kept_id"), F.count("*").alias("copies")
    )
    return (
        candidates.join(prepare_for_skew_join(groups), "content")
        .where(F.col("id") != F.col("kept_id"))
        .select("content.rx", "id", "kept_id", "copies")
    )


def compute_ingestion_changes(
    existing_plays: DataFrame, new_plays: DataFrame, as_of: int
) -> DataFrame:
    """Return all new plays and the existing plays to purge, with change flags.

    The flags are ``is_new``, ``is_purged`` and ``deleted``; a play that is deleted but not purged
    is a duplicate submission. Existing plays are already deduplicated and have lower ids, so only
    new plays can be duplicates, and only existing plays with the same player and timestamp as a
    new play need to be compared.
    """
    is_purged = _should_purge(as_of).eqNullSafe(True)
    candidates = new_plays.where(~is_purged)
    existing_candidates = materialize(
        prefilter_by_key(existing_plays, candidates, ["rx", "userid", "time"]).possible
    )
    duplicates = materialize(
        find_duplicate_submissions(existing_candidates.unionByName(candidates))
    )
    possible_duplicates, non_duplicates = prefilter_by_key(
        new_plays, duplicates, ["rx", "id"]
    )
    annotated = union_by_name(
        [possible_duplicates.join(duplicates, ["rx", "id"], "left"), non_duplicates]
    )
    incoming = annotated.withColumn("is_new", F.lit(True))
    return union_by_name([incoming, existing_plays.where(_should_purge(as_of))]).select(
        *new_plays.columns,
        F.isnotnull("is_new").alias("is_new"),
        is_purged.alias("is_purged"),
        (is_purged | F.isnotnull("kept_id")).alias("deleted"),
    )


def build_ingestion_report(
    changes: DataFrame, retained_plays: DataFrame, as_of: int
) -> DataFrame:
    """Compute control totals per score table for the ingestion changes and the retained plays."""
    retained_ids = retained_plays.select(
        "rx", F.col("id").cast("decimal(38,0)").alias("kept_id")
    )
    combined = union_by_name(
        [changes, retained_ids, create_variants_df(changes.sparkSession)]
    )
    totals = combined.groupBy("rx").agg(
        F.count_if("is_new").alias("new_rows"),
        F.count_if("is_purged").alias("purged_rows"),
        F.count_if(F.col("deleted") & ~F.col("is_purged")).alias("repeated_rows"),
        F.count("kept_id").alias("kept_rows"),
        F.zeroifnull(F.sum("kept_id")).alias("kept_id_sum"),
    )
    as_of_col = F.lit(as_of).cast("long").alias("as_of")
    return totals.select(score_table_name(), as_of_col, *totals.drop("rx").columns)
