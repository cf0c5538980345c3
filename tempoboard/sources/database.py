"""Read tables directly from the game's relational database over JDBC."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.sources.schemas import BOARDS, SCORE_TABLES, TABLE_SEQUENCES
from tempoboard.sources.tables import GameTables
from tempoboard.storage.spec import SchemaError, TableSpec

# Maps (table, declared column name) to the database column name where the two differ.
_COLUMN_ALIASES = {("user_badges", "user_id"): "user"}


class _IdRange(NamedTuple):
    rows: int
    lowest: int
    highest: int


@dataclass(frozen=True)
class DatabaseConfig:
    """A database's JDBC URL, connection properties and per-job limit on concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table over a single connection, or over one connection per predicate."""
        reader = self.spark.read.option("fetchsize", 10_000)
        return reader.jdbc(
            self.url, relation, predicates=predicates, properties=dict(self.properties)
        )

    def read_in_ranges(
        self, table: str, column: str, up_to_now: bool = False
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on an integer column.

        Partitions have similar row counts regardless of gaps in the values. With ``up_to_now``, the
        current maximum is a high-water mark: rows inserted above it are excluded from every read.
        """
        quoted_col = self.quoted(column)
        id_ranges = self._stretches(table, quoted_col)
        if not id_ranges:
            return self.read(table, [f"{quoted_col} IS NULL"] if up_to_now else None)
        total_rows = sum(id_range.rows for id_range in id_ranges)
        cumulative_rows = 0
        lower_bounds = {}
        for id_range in id_ranges:
            lower_bounds.setdefault(
                cumulative_rows * self.connections // total_rows, id_range.lowest
            )
            cumulative_rows += id_range.rows
        split_points = list(lower_bounds.values())[1:]
        last_upper = (
            f"{quoted_col} <= {id_ranges[-1].highest}"
            if up_to_now
            else f"{quoted_col} IS NOT NULL"
        )
        first_upper, *other_uppers = [
            *(f"{quoted_col} < {point}" for point in split_points),
            last_upper,
        ]
        predicates = [
            f"{quoted_col} >= {point} AND {upper}"
            for point, upper in zip(split_points, other_uppers)
        ]
        return self.read(
            table, [f"({first_upper} OR {quoted_col} IS NULL)", *predicates]
        )

    def _stretches(self, table: str, quoted_col: str) -> list[_IdRange]:
        """Bisect ranges until each has one value or at most half a connection's share of rows."""
        with self.connect() as connection, closing(
            connection.createStatement()
        ) as statement:

            def query_range_stats(predicate: str) -> list[_IdRange]:
                aggregates = (
                    f"COUNT({quoted_col}), MIN({quoted_col}), MAX({quoted_col})"
                )
                result = statement.executeQuery(
                    f"SELECT {aggregates} FROM {table} WHERE {quoted_col} {predicate}"
                )
                result.next()
                id_range = _IdRange(*[result.getLong(index) for index in (1, 2, 3)])
                return [id_range] if id_range.rows else []

            id_ranges, pending = [], query_range_stats("IS NOT NULL")
            max_rows = sum(id_range.rows for id_range in pending) / (
                2 * self.connections
            )
            while pending:
                row_count, min_id, max_id = id_range = pending.pop()
                if row_count <= max_rows or min_id == max_id:
                    id_ranges.append(id_range)
                else:
                    midpoint = (min_id + max_id) // 2
                    pending += query_range_stats(f"BETWEEN {midpoint + 1} AND {max_id}")
                    pending += query_range_stats(f"BETWEEN {min_id} AND {midpoint}")
            return id_ranges

    @contextmanager
    def connect(self) -> Iterator[Any]:
        """Yield a ``java.sql.Connection`` for statements Spark's reader and writer cannot run."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()

    def quoted(self, identifier: str) -> str:
        """Quote and escape an identifier for this database's SQL dialect."""
        return f"{self._quote}{identifier.replace(self._quote, self._quote * 2)}{self._quote}"

    @cached_property
    def _quote(self) -> str:
        with self.connect() as connection:
            return connection.getMetaData().getIdentifierQuoteString()


class DatabaseTables(GameTables):
    """Game tables backed by a JDBC database.

    Integer widths and identifier casing vary between databases, so columns are matched
    case-insensitively and cast to the declared types. A missing column raises ``SchemaError``.
    Score tables are capped at their maximum id when first opened, so all steps see the same plays.

    Args:
        catalog: The relation that lists each table's next auto-increment id.
    """

    is_live = True

    def __init__(
        self, database: DatabaseConfig, catalog: str = "information_schema.tables"
    ):
        self.spark = database.spark
        self.database = database
        self._catalog = catalog
        self._opened: dict[TableSpec, DataFrame] = {}

    def as_of_now(self) -> "DatabaseTables":
        """Return a new instance that includes plays inserted since the tables were opened."""
        return DatabaseTables(self.database, self._catalog)

    def read(self, spec: TableSpec) -> DataFrame:
        if spec not in self._opened:
            self._opened[spec] = self._open(spec)
        return self._opened[spec]

    def _open(self, spec: TableSpec) -> DataFrame:
        if spec == BOARDS:
            # Boards are not in the database. They start empty and resume from the output directory.
            return spec.empty(self.spark)
        column_mapping = self.column_names(spec)
        if spec == TABLE_SEQUENCES:
            df = self.database.read(self._catalog)
        else:
            partition_col = next(
                f.name for f in spec.schema if f.dataType.simpleString() == "bigint"
            )
            is_score_table = spec in SCORE_TABLES.values()
            df = self.database.read_in_ranges(
                spec.name, column_mapping[partition_col], up_to_now=is_score_table
            )
        renamed_df = df.select(
            [F.col(db_name).alias(name) for name, db_name in column_mapping.items()]
        )
        return renamed_df.to(spec.schema)

    def column_names(self, spec: TableSpec) -> dict[str, str]:
        """Map each declared column to its name in the database."""
        relation = self._catalog if spec == TABLE_SEQUENCES else spec.name
        db_columns = {
            name.lower(): name for name in self.database.read(relation).columns
        }
        column_mapping = {
            name: db_columns.get(name)
            or db_columns.get(_COLUMN_ALIASES.get((spec.name, name)))
            for name in spec.columns
        }
        if missing := [name for name, db_name in column_mapping.items() if not db_name]:
            raise SchemaError(f"Table {spec.name}: {', '.join(missing)} missing")
        return column_mapping
