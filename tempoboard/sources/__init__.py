"""Data sources for the game's tables: Parquet directories, a relational database or CSV dumps."""

from pyspark.sql import SparkSession

from tempoboard.sources.database import DatabaseConfig, DatabaseTables
from tempoboard.sources.folder import FolderTables
from tempoboard.sources.tables import GameTables

Source = str | GameTables


def open_tables(spark: SparkSession, source: Source) -> GameTables:
    """Open the tables at a directory or JDBC URL. A ``GameTables`` instance is returned as is."""
    if isinstance(source, GameTables):
        return source
    location = str(source)
    if location.startswith("jdbc:"):
        return DatabaseTables(DatabaseConfig(spark, location))
    return FolderTables(spark, location)


def open_database(spark: SparkSession, source: Source) -> DatabaseTables:
    """Open a source for write-back, raising ``ValueError`` if it is not a database."""
    tables = open_tables(spark, source)
    if not isinstance(tables, DatabaseTables):
        raise ValueError("Writing back needs a JDBC URL as the source")
    return tables
