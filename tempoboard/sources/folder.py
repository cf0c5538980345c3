"""Read tables stored as Parquet in a single directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tempoboard.sources.tables import GameTables, MissingTableError
from tempoboard.storage import files, versions
from tempoboard.storage.spec import TableSpec
from tempoboard.storage.tables import Table


class FolderTables(GameTables):
    """Game tables in a directory, stored as ``NAME.parquet`` exports or upstream job output.

    Each table's files are listed once, so all reads through one instance see the same snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder.rstrip("/")
        self._opened: dict[TableSpec, DataFrame] = {}

    def path_of(self, spec: TableSpec) -> str:
        """Return the expected path of the table's export, which may be a file or a directory."""
        return f"{self._folder}/{spec.name}.parquet"

    def is_export(self, spec: TableSpec) -> bool:
        """Return whether the table exists as an export rather than as job output."""
        return files.exists(self.spark, self.path_of(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        if spec not in self._opened:
            self._opened[spec] = self._open(spec)
        return self._opened[spec]

    def _open(self, spec: TableSpec) -> DataFrame:
        if self.is_export(spec):
            # Passing the schema to the reader would silently fill a missing column with nulls.
            return spec.conform(self.spark.read.parquet(self.path_of(spec)))
        if spec.name not in self._published.tables:
            raise MissingTableError(f"Table {spec.name} is missing from {self._folder}")
        return Table(spec, self._published.folders(spec.name)).read(
            self.spark, self._folder
        )

    @cached_property
    def _published(self) -> versions.Version:
        return versions.read_latest_version(self.spark, self._folder)
