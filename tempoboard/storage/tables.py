"""Tables stored as lists of immutable Parquet directories."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tempoboard.storage import files
from tempoboard.storage.scratch import materialize
from tempoboard.storage.spec import TableSpec

# A directory relative to the output root, or a DataFrame that has not been written yet.
Part = str | DataFrame

# Sentinel partition value for rows that have not been partitioned.
UNPARTITIONED = ""

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Table:
    """A table defined as the union of its ``parts``."""

    spec: TableSpec
    parts: Sequence[Part] = ()

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read all parts as a single DataFrame."""
        dfs = [
            self.spec.conform(part)
            for part in self.parts
            if isinstance(part, DataFrame)
        ]
        if paths := [f"{root}/{part}" for part in self.parts if isinstance(part, str)]:
            dfs.insert(
                0, self.spec.conform(spark.read.schema(self.spec.ddl).parquet(*paths))
            )
        return reduce(DataFrame.unionByName, dfs or [self.spec.empty(spark)])


def write_part(
    root: str, spec: TableSpec, df: DataFrame, skip_if_empty: bool
) -> list[str]:
    """Write rows to a new directory, or one per partition, and return the relative paths."""
    spark = df.sparkSession
    folder = f"tables/{spec.name}/{uuid.uuid4().hex}"
    path = f"{root}/{folder}"
    if spec.split_by:
        partitioned_df = df.withColumn(_PARTITION_COLUMN, F.expr(spec.split_by)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        partitioned_df.write.parquet(path, partitionBy=_PARTITION_COLUMN)
        folders = [
            f"{folder}/{name}"
            for name in files.names(spark, f"{path}/{_PARTITION_COLUMN}=*")
        ]
    else:
        df.write.parquet(path, partitionBy=list(spec.partition_by) or None)
        should_skip = (
            skip_if_empty and spark.read.schema(spec.ddl).parquet(path).isEmpty()
        )
        folders = [] if should_skip else [folder]
    if not folders:
        files.remove_temp_path(spark, path)
    return folders


def partition_name(spec: TableSpec) -> Column:
    """Return each row's partition value as a string. The table must define ``split_by``."""
    return F.expr(spec.split_by).cast("string")


def materialize_with_partitions(
    df: DataFrame, *specs: TableSpec
) -> tuple[DataFrame, *tuple[set[str], ...]]:
    """Materialize ``df`` and return it along with the partitions it touches in each table.

    Partition values are collected by an ``Observation`` during the write, avoiding an extra scan.
    """
    observation = Observation()
    partition_aggs = [
        F.collect_set(partition_name(spec)).alias(spec.name) for spec in specs
    ]
    materialized_df = materialize(df.observe(observation, *partition_aggs))
    return materialized_df, *[set(observation.get[spec.name]) for spec in specs]


def partition_of(part: Part) -> str:
    """Return a part's ``split_by`` partition value, or ``UNPARTITIONED``."""
    return (
        part.partition(f"/{_PARTITION_COLUMN}=")[2]
        if isinstance(part, str)
        else UNPARTITIONED
    )


def write_of(folder: str) -> str:
    """Return the top-level directory of the write that produced ``folder``."""
    return folder.partition(f"/{_PARTITION_COLUMN}=")[0]


def list_unreferenced_folders(
    spark: SparkSession, root: str, table: str, referenced: set[str]
) -> list[str]:
    """List a table's unreferenced directories: entire writes, or partitions of writes in use."""
    candidates, referenced_writes = [], set(map(write_of, referenced))
    for name in files.names(spark, f"{root}/tables/{table}/*"):
        write_dir = f"tables/{table}/{name}"
        if write_dir in referenced_writes:
            candidates += [
                f"{write_dir}/{n}"
                for n in files.names(spark, f"{root}/{write_dir}/{_PARTITION_COLUMN}=*")
            ]
        else:
            candidates.append(write_dir)
    return [folder for folder in candidates if folder not in referenced]
