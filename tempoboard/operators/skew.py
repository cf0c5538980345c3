"""Data skew utilities: per-task row limits, hot key detection and salting."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.session import get_shuffle_partitions

# Session config for the minimum slice size. Groups up to this size are not worth splitting.
MIN_SLICE_ROWS_CONF = "spark.tempoboard.minSliceRows"
# Session config for the target number of rows per task in heavy sorts and aggregations.
TASK_ROWS_CONF = "spark.tempoboard.taskRows"

SALT_COLUMN = "_salt"

_DEFAULT_MIN_SLICE_ROWS = 20_000
_DEFAULT_TASK_ROWS = 1_000_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 64


def get_min_partitions(spark: SparkSession, total_rows: int) -> int:
    """Return the minimum partition count that keeps rows per task within ``TASK_ROWS_CONF``."""
    return math.ceil(
        total_rows / int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))
    )


def in_bounded_tasks(rows: DataFrame, key: Sequence[str], total_rows: int) -> DataFrame:
    """Repartition by key for a stage that holds ``total_rows`` rows in memory across its tasks.

    Spark sizes tasks by compressed input and never exceeds the session's shuffle partition count,
    so per-task memory would grow with the table. For small stages, Spark still picks the count.
    """
    spark = rows.sparkSession
    min_partitions = get_min_partitions(spark, total_rows)
    if min_partitions <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return rows.repartition(*key)
    return rows.repartition(max(min_partitions, get_shuffle_partitions(spark)), *key)


def get_slice_size(spark: SparkSession, total_rows: int) -> int:
    """Return the number of rows per slice to use when splitting large groups.

    A slice is a fixed fraction of a partition, whose size is capped by ``TASK_ROWS_CONF``. The
    number of split groups and slices therefore depends only on the partition count, so their
    metadata tables can be broadcast.
    """
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_CONF, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    num_partitions = max(
        get_shuffle_partitions(spark), get_min_partitions(spark, total_rows)
    )
    return max(min_slice_rows, total_rows // (_SLICES_PER_PARTITION * num_partitions))


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Detect hot keys by sampling and return them with a ``slices`` count, or None if none exist."""
    row_count = rows.count()
    slice_size = get_slice_size(rows.sparkSession, row_count)
    if row_count <= slice_size:
        return None
    samples_per_slice = min(slice_size, _SAMPLES_PER_SLICE)
    num_slices = F.ceil(F.count("*") / samples_per_slice).alias("slices")
    sample_df = rows.select(*key).sample(samples_per_slice / slice_size, seed=0)
    hot_keys_df = sample_df.groupBy(*key).agg(num_slices).where(F.col("slices") > 1)
    arrow_table = hot_keys_df.toArrow()
    return (
        rows.sparkSession.createDataFrame(arrow_table, hot_keys_df.schema)
        if arrow_table.num_rows
        else None
    )


def add_salt(
    rows: DataFrame, key: Sequence[str], hot_keys_df: DataFrame | None, hash_col: Column
) -> DataFrame:
    """Add ``SALT_COLUMN``: the hash of ``hash_col`` modulo a hot key's slice count, otherwise 0."""
    return _with_salt(
        rows,
        key,
        hot_keys_df,
        lambda num_slices: F.pmod(F.xxhash64(hash_col), num_slices),
    )


def _replicate_per_salt(
    rows: DataFrame, key: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    return _with_salt(
        rows,
        key,
        hot_keys_df,
        lambda num_slices: F.explode(F.sequence(F.lit(0), num_slices - 1)),
    )


def _with_salt(
    rows: DataFrame,
    key: Sequence[str],
    hot_keys_df: DataFrame | None,
    salt_fn: Callable[[Column], Column],
) -> DataFrame:
    if hot_keys_df is None:
        return rows.withColumn(SALT_COLUMN, F.lit(0))
    joined_df = rows.join(
        F.broadcast(hot_keys_df.withColumnRenamed("slices", "_slices")),
        list(key),
        "left",
    )
    return joined_df.withColumn(
        SALT_COLUMN, salt_fn(F.coalesce("_slices", F.lit(1)))
    ).drop("_slices")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for a DataFrame is within the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join a lookup table with few rows per key to a DataFrame whose join key may be skewed.

    The lookup is broadcast if it fits the broadcast threshold. Otherwise both sides are shuffled,
    and hot keys are salted by the ``spread_by`` column, which should vary within each hot key.
    ``how`` must be an inner join or any kind of left join.
    """
    key = list(key)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    hot_keys_df = find_hot_keys(rows, key)
    if hot_keys_df is None:
        return rows.join(lookup_df, key, how)
    salted_df = add_salt(rows, key, hot_keys_df, F.col(spread_by))
    return salted_df.join(
        _replicate_per_salt(lookup_df, key, hot_keys_df), [*key, SALT_COLUMN], how
    ).drop(SALT_COLUMN)


@contextmanager
def kept_by_key(
    rows: DataFrame, key: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition and cache ``rows``, and yield a function that left-joins one row per key to them.

    Use this in loops that join the same large table on every iteration: only the right side is
    shuffled. Hot keys are salted, and the matching right row is replicated for each salt.
    Materialize ``rows`` first, so that a lost cache partition is rebuilt from those files.
    """
    key, hot_keys_df = list(key), find_hot_keys(rows, key)
    join_key = key if hot_keys_df is None else [*key, SALT_COLUMN]
    num_partitions = get_effective_partitions(rows)

    def left_join(lookup_df: DataFrame) -> DataFrame:
        right_df = (
            lookup_df
            if hot_keys_df is None
            else _replicate_per_salt(lookup_df, key, hot_keys_df)
        )
        right_df = right_df.repartition(num_partitions, *join_key)
        return cached_df.join(right_df.hint("merge"), join_key, "left").drop(
            SALT_COLUMN
        )

    salted_df = (
        rows
        if hot_keys_df is None
        else add_salt(rows, key, hot_keys_df, F.struct(*rows.columns))
    )
    cached_df = (
        salted_df.repartition(num_partitions, *join_key)
        .sortWithinPartitions(*join_key)
        .persist()
    )
    try:
        # Spark only knows a cached table's partitioning once the cache is populated.
        cached_df.count()
        yield left_join
    finally:
        cached_df.unpersist()


def get_effective_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, reduced for tables too small to use it."""
    spark, row_count = rows.sparkSession, rows.count()
    num_slices = row_count // get_slice_size(spark, row_count)
    return min(
        get_shuffle_partitions(spark),
        max(num_slices, spark.sparkContext.defaultParallelism),
    )
