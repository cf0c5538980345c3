"""Access to the game's tables by name, independent of the storage backend."""

from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.session import run_concurrently
from tempoboard.sources import schemas
from tempoboard.storage.spec import TableSpec


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist."""


def _table(spec: TableSpec) -> property:
    return property(lambda tables: tables.read(spec), doc=f"The table {spec.name}.")


class GameTables(ABC):
    """Base class for table sources. Each table is opened lazily on first access."""

    spark: SparkSession
    # Whether the game is still writing to the tables, so reads may not be repeatable.
    is_live = False

    users = _table(schemas.USERS)
    user_stats = _table(schemas.USER_STATS)
    user_stats_changes = _table(schemas.USER_STATS_CHANGES)
    scores_first = _table(schemas.SCORES_FIRST)
    beatmaps = _table(schemas.BEATMAPS)
    user_badges = _table(schemas.USER_BADGES)
    rap_logs = _table(schemas.RAP_LOGS)
    boards = _table(schemas.BOARDS)
    table_sequences = _table(schemas.TABLE_SEQUENCES)

    @abstractmethod
    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table with exactly its declared columns."""

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists."""
        try:
            self.read(spec)
        except MissingTableError:
            return False
        return True

    @property
    def plays(self) -> DataFrame:
        """The union of the three score tables, with the rule variant in ``rx``.

        Ids are not unique across the tables, so the key of a play is ``(rx, id)``.
        """

        def read_variant(rx: int) -> DataFrame:
            return self.read(schemas.SCORE_TABLES[rx]).withColumn("rx", F.lit(rx))

        return reduce(
            DataFrame.unionByName,
            run_concurrently(self.spark, read_variant, schemas.SCORE_TABLES),
        )
