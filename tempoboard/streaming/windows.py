"""Run the three sliding-window streaming jobs together and snapshot their output over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.operators.selections import union_by_name
from tempoboard.rules import DAY, HALF_HOUR, WEEK
from tempoboard.session import run_concurrently
from tempoboard.settings import DEFAULT_AS_OF
from tempoboard.storage.spec import TableSpec
from tempoboard.streaming import boards, plays
from tempoboard.streaming.runner import (
    REPLAY,
    IngestionMode,
    get_clock_key,
    resolve_as_of,
)
from tempoboard.workspace import Workspace

WINDOW_LISTS = TableSpec(
    "window_lists",
    "as_of bigint, feed string, position int, member string, value double",
    key=("as_of", "feed", "position"),
    split_by="as_of",
)

_STREAM_JOBS = {
    "high_pp": plays.stream_high_pp,
    "trending": plays.stream_trending,
    "country_activity": boards.stream_country_activity,
}


def stream_window_expiry(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF,
    seconds_later: Sequence[int] = (HALF_HOUR, DAY, WEEK, 30 * DAY, 90 * DAY),
    delivery: IngestionMode = REPLAY,
) -> DataFrame:
    """Snapshot the high-pp feeds, trending maps and country list at a series of timestamps.

    The streams catch up at ``as_of``, then resume at each offset in ``seconds_later``. They evict
    expired rows from their stored state without rereading consumed input. Snapshots are persisted,
    so a rerun returns the same rows and computes only the missing timestamps. Raises
    ``ValueError`` if the streams have already passed a timestamp that has no snapshot.
    """
    site, start = Workspace.open(spark, data_dir, out_dir), resolve_as_of(as_of)
    timestamps = sorted({start + offset for offset in (0, *seconds_later)})
    for timestamp in timestamps:
        progress_key = f"{WINDOW_LISTS.name}_{timestamp}"
        if site.has_reached(progress_key, timestamp):
            continue
        if any(
            site.has_reached(get_clock_key(name), timestamp + 1)
            for name in _STREAM_JOBS
        ):
            raise ValueError(
                f"The streams in {site.folder} have already passed the clock {timestamp}"
            )
        options = {"out_dir": site.folder, "as_of": timestamp, "delivery": delivery}
        feeds = run_concurrently(
            spark, lambda job: job(spark, data_dir, **options), _STREAM_JOBS.values()
        )
        snapshot = _union_feeds(*feeds).withColumn(
            "as_of", F.lit(timestamp).cast("long")
        )
        site = site.reopened(data_dir)
        site = (
            site.replace_partitions(WINDOW_LISTS, snapshot, [timestamp])
            .mark(progress_key, timestamp)
            .publish()
        )
    return site.read_partitions(WINDOW_LISTS, timestamps)


def _union_feeds(
    high_pp: DataFrame, trending: DataFrame, countries: DataFrame
) -> DataFrame:
    def normalize_feed(
        df: DataFrame, feed_name: Column, member_col: str, value_col: str
    ) -> DataFrame:
        output_columns = [
            F.col(member_col).cast("string"),
            F.col(value_col).cast("double"),
        ]
        return df.select(feed_name, "position", *output_columns).toDF(
            "feed", "position", "member", "value"
        )

    return union_by_name(
        [
            normalize_feed(
                high_pp, F.concat_ws(":", F.lit("high_pp"), "mode"), "id", "pp"
            ),
            normalize_feed(
                trending, F.lit("trending_beatmaps"), "beatmap_id", "play_count"
            ),
            normalize_feed(countries, F.lit("country_list"), "country", "user_count"),
        ]
    )
