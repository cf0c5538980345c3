"""Table specifications and schema validation."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Block numbers are taken modulo this count, which bounds the partition count even for sparse ids.
_DEFAULT_BLOCK_COUNT = 1 << 14


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema, key columns and partition columns.

    Tables that are read or overwritten one partition at a time use ``split_by`` instead: a SQL
    expression whose values, which must be numbers or plain words, each get their own directories.
    If the values are block numbers, ``blocks`` is their exclusive upper bound.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    split_by: str | None = None
    blocks: int | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def in_blocks(
        self, column: str, bits: int, num_blocks: int = _DEFAULT_BLOCK_COUNT
    ) -> "TableSpec":
        """Return a copy partitioned into blocks of ``2 ** bits`` consecutive ``column`` values.

        Block numbers are taken modulo ``num_blocks``. An existing table can later switch to a
        divisor of that count.
        """
        split_by = f"pmod(shiftright({column}, {bits}), {num_blocks})"
        return replace(self, split_by=split_by, blocks=num_blocks)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns without casting, raising ``SchemaError`` on a mismatch."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} "
            f"but is {actual_types.get(field.name, 'missing')}"
            for field in self.schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaError(f"Table {self.name}: {'; '.join(mismatches)}")
        return df if list(actual_types) == self.columns else df.select(self.columns)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_exprs = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        ]
        return spark.range(0).limit(0).selectExpr(*null_exprs)
