"""Beatmap jobs: leaderboards, first places, records and popularity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.operators import maps, records, rivalry, similarity, trending
from tempoboard.plans.exports import ingest_export
from tempoboard.settings import DEFAULT_AS_OF
from tempoboard.sources import GameTables, Source, open_tables
from tempoboard.sources.schemas import SCORES_FIRST
from tempoboard.storage.scratch import materialize, scratch_scope
from tempoboard.workspace import Workspace


def _get_personal_bests(tables: GameTables) -> DataFrame:
    return maps.get_personal_bests(tables.plays, tables.users, tables.beatmaps)


def beatmap_leaderboards(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the top ten personal bests per ranked beatmap and mode."""
    return maps.beatmap_leaderboards(_get_personal_bests(open_tables(spark, data_dir)))


def player_best_plays(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each public player's ten best plays per mode, with their rank on the beatmap."""
    return maps.player_best_plays(_get_personal_bests(open_tables(spark, data_dir)))


def beatmap_play_stats(
    spark: SparkSession, data_dir: Source, *, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate play statistics per beatmap."""
    tables = open_tables(spark, data_dir)
    return maps.beatmap_play_stats(tables.plays, tables.beatmaps, as_of)


def reassign_first_places(
    spark: SparkSession, data_dir: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Reassign first places whose holder or play is no longer valid, and return every decision."""
    workspace = ingest_export(
        Workspace.open(spark, data_dir, out_dir), changing=[SCORES_FIRST]
    )
    decisions = materialize(
        records.reassign_first_places(
            workspace.scores_first, workspace.plays, workspace.users
        )
    )
    workspace.replace(
        SCORES_FIRST, decisions.where(F.col("action") != records.DELETED)
    ).publish()
    return decisions


def first_place_standings(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Rank players per mode by the number of first places they hold."""
    tables = open_tables(spark, data_dir)
    return records.first_place_standings(
        tables.scores_first, tables.users, tables.beatmaps
    )


def map_lead_history(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Reconstruct the history of each beatmap's pp leaders, with the duration of each lead."""
    tables = open_tables(spark, data_dir)
    return records.map_lead_history(tables.plays, tables.beatmaps)


def takeover_prestige(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Score players by the prestige of the rivals they overtook as beatmap leader."""
    with scratch_scope(spark) as retain:
        return retain(rivalry.takeover_prestige(map_lead_history(spark, data_dir)))


def top_play_history(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Reconstruct the full history of each rule variant's top play."""
    tables = open_tables(spark, data_dir)
    return records.top_play_history(tables.plays, tables.users, tables.beatmaps)


def trending_backfill(
    spark: SparkSession, data_dir: Source, *, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Backfill the weekly trending list as of every past midnight."""
    tables = open_tables(spark, data_dir)
    return trending.trending_backfill(tables.plays, tables.beatmaps, as_of)


def trending_by_country(
    spark: SparkSession, data_dir: Source, *, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each country's weekly trending beatmaps and how specific they are to that country."""
    tables = open_tables(spark, data_dir)
    return trending.trending_by_country(
        tables.plays, tables.beatmaps, tables.users, as_of
    )


def similar_beatmaps(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find pairs of beatmaps whose player sets largely overlap."""
    tables = open_tables(spark, data_dir)
    return similarity.similar_beatmaps(tables.plays, tables.beatmaps)
