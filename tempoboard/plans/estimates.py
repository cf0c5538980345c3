"""Approximate jobs that accept a bounded error in return for sketches that stay small at scale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.operators import sketches
from tempoboard.operators.leaderboards import get_eligible_ratings
from tempoboard.rules import DAY
from tempoboard.settings import DEFAULT_AS_OF
from tempoboard.sources import Source, open_tables
from tempoboard.storage.spec import TableSpec
from tempoboard.workspace import Workspace

PLAYER_SKETCHES = TableSpec(
    "player_sketches",
    "mode int, day date, plays bigint, players binary",
    key=("mode", "day"),
)
RANK_LOOKUP = TableSpec(
    "rank_lookup",
    "mode int, board_size bigint, from_pp bigint, approx_rank bigint",
    key=("mode", "from_pp"),
)
MAP_SKETCHES = TableSpec(
    "map_sketches",
    "day_end bigint, plays bigint, maps struct<"
    "sketch: binary, maxItemsTracked: int, itemDataType: bigint, itemDataTypeDDL: string>",
    key=("day_end",),
)


def approx_active_players(
    spark: SparkSession, data_dir: Source, *, out_dir: str | None = None, since: int = 0
) -> DataFrame:
    """Store a distinct-player sketch per mode and day, and estimate active players from them.

    Only sketches from the day containing ``since`` onward are recomputed. Earlier sketches are
    retained, so a daily incremental run does not need to rescan the full history.
    """
    workspace = Workspace.open(spark, data_dir, out_dir)
    start_day = since // DAY
    retained_sketches_df = workspace.read(PLAYER_SKETCHES).where(
        F.unix_date("day") < start_day
    )
    new_sketches_df = sketches.build_daily_player_sketches(
        workspace.plays.where(F.col("time") >= start_day * DAY)
    )
    workspace = workspace.replace(
        PLAYER_SKETCHES, retained_sketches_df.unionByName(new_sketches_df)
    ).publish()
    return sketches.approx_active_players(workspace.read(PLAYER_SKETCHES))


def approx_pp_quantiles(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate each ranked map's pp distribution, to find maps that award too much pp."""
    tables = open_tables(spark, data_dir)
    return sketches.approx_pp_quantiles(tables.plays, tables.beatmaps)


def approx_player_rank(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Store a pp-to-rank lookup small enough for a web server, and use it to estimate all ranks."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    ratings_df = get_eligible_ratings(workspace.users, workspace.user_stats, as_of)
    workspace = workspace.replace(
        RANK_LOOKUP, sketches.build_rank_lookup(ratings_df)
    ).publish()
    return sketches.approx_player_rank(ratings_df, workspace.read(RANK_LOOKUP))


def approx_trending(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Store daily top-k sketches of the most played maps, and estimate the weekly ranking from them."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    daily_sketches_df = sketches.build_daily_map_sketches(
        workspace.plays, workspace.beatmaps, as_of
    )
    workspace = workspace.replace(MAP_SKETCHES, daily_sketches_df).publish()
    return sketches.approx_trending(workspace.read(MAP_SKETCHES))
