"""Small-file compaction for stored tables that grow through frequent appends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.plans import cycle, delivery, housekeeping
from tempoboard.sinks.schemas import OUTBOX
from tempoboard.sources import Source
from tempoboard.sources.schemas import BOARDS, RAP_LOGS
from tempoboard.streaming import first_places, plays, rating_history
from tempoboard.workspace import Workspace

COMPACTABLE_TABLES = {
    spec.name: spec
    for spec in (
        BOARDS,
        RAP_LOGS,
        OUTBOX,
        cycle.CYCLE_METRICS,
        delivery.DELIVERED_MESSAGES,
        housekeeping.INGEST_RUNS,
        plays.TRENDING_COUNTS,
        first_places.SEEN_PLAYS,
        first_places.FIRST_PLACES,
        rating_history.RATING_CHANGES,
        rating_history.CLOSED_VERSIONS,
    )
}


def compact_table(
    spark: SparkSession, data_dir: Source, *, out_dir: str, table: str = BOARDS.name
) -> DataFrame:
    """Compact a stored table's appends into a single write and return its row count.

    Stop any stream writing to the table first, or one of the writers fails with a ``ConflictError``.
    """
    workspace = Workspace.open(spark, data_dir, out_dir)
    spec = COMPACTABLE_TABLES.get(table)
    if spec is None or not workspace.holds(spec):
        available_tables = [
            name
            for name, table_spec in COMPACTABLE_TABLES.items()
            if workspace.holds(table_spec)
        ]
        raise ValueError(
            f"Tables that can be compacted here: {', '.join(available_tables) or 'none'}"
        )
    compacted_df = workspace.compact(spec).publish().read(spec)
    return compacted_df.agg(
        F.lit(table).alias("table_name"), F.count("*").alias("row_count")
    )
