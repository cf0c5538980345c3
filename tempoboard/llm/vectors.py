"""Integer vector utilities and a blocked query-vector join with bounded task size.

Vectors are hash-partitioned into pieces and queries into blocks, and each task holds one of each.
Every partition contains vectors of similar dimensionality and is sized accordingly, so neither
high-dimensional data nor a single oversized vector can blow up a task's memory usage.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.session import get_shuffle_partitions

LOWEST_SCORE = np.iinfo(np.int64).min
HIGHEST_SCORE = np.iinfo(np.int64).max

# Each partition emits its own top-k lists, so tiny partitions would shuffle most of their pairs.
_MIN_PARTITION_ROWS = 1024


@dataclass(frozen=True)
class TaskLimits:
    """Upper limits on the average task size. They affect speed and memory, but never the result.

    Attributes:
        piece_rows, block_rows: Maximum number of vectors and queries per task, respectively.
        components: Maximum number of vector components on either side, unless a single vector has
            more. The default is 32 MB per side, and a task needs at most eight times that.
    """

    piece_rows: int = 65_536
    block_rows: int = 32_768
    components: int = 1 << 22


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Map each component to ``floor(scale * x)``, or null if that is NaN or overflows a long."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def search_in_blocks(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    limits: TaskLimits,
    band_filter: Column | None = None,
) -> DataFrame:
    """Apply ``search_fn`` to every pair of non-empty query block and vector partition.

    Both inputs should be file-backed and have ``id``, ``vector`` and ``band``, an integer with at
    most a few hundred distinct values. A query is only sent to partitions whose ``band`` satisfies
    ``band_filter``.
    """
    queries_df = queries_df.withColumn("band", F.lit(0))
    num_tasks = get_shuffle_partitions(vectors_df.sparkSession)
    vector_plan = _plan_partitions(
        vectors_df, limits.piece_rows, limits.components, num_tasks
    )
    query_plan = _plan_partitions(queries_df, limits.block_rows, limits.components, 1)
    if not vector_plan or not query_plan:
        return vectors_df.sparkSession.createDataFrame([], schema)
    replicated_queries_df = (
        queries_df.withColumn("block", _assign_partition(query_plan))
        .withColumn("shares", F.explode(F.lit([list(entry) for entry in vector_plan])))
        .withColumn("band", F.col("shares")[0])
        .where(F.lit(True) if band_filter is None else band_filter)
        .withColumn(
            "piece", F.explode(F.sequence(F.col("shares")[2], F.col("shares")[3]))
        )
        .drop("shares")
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(query_plan[-1].last)))
    replicated_vectors_df = vectors_df.withColumn(
        "piece", _assign_partition(vector_plan)
    ).withColumn("block", block_ids)
    group_keys = ["piece", "block"]
    cogrouped = replicated_queries_df.groupBy(group_keys).cogroup(
        replicated_vectors_df.groupBy(group_keys)
    )
    return cogrouped.applyInArrow(
        lambda block, piece: (
            search_fn(block, piece) if len(block) and len(piece) else pa.table({})
        ),
        schema,
    )


class _PartitionRange(NamedTuple):
    """Inclusive range of partition ids for a band's vectors of up to ``2 ** order`` dimensions."""

    band: int
    order: int
    first: int
    last: int


def _order() -> Column:
    return F.ceil(F.log2(F.greatest(F.size("vector"), F.lit(1)))).cast("int")


def _plan_partitions(
    df: DataFrame, max_rows: int, max_components: int, num_tasks: int
) -> list[_PartitionRange]:
    group_counts = sorted(df.groupBy("band", _order()).count().collect())
    target_rows = max(
        _MIN_PARTITION_ROWS, sum(count for _, _, count in group_counts) / num_tasks
    )
    plan, next_id = [], 0
    for band, order, count in group_counts:
        num_partitions = math.ceil(
            count / max(1, min(max_rows, target_rows, max_components >> order))
        )
        plan.append(_PartitionRange(band, order, next_id, next_id + num_partitions - 1))
        next_id += num_partitions
    return plan


def _assign_partition(plan: list[_PartitionRange]) -> Column:
    group_keys = F.lit([[entry.band, entry.order] for entry in plan])
    id_ranges = F.lit([[entry.first, entry.last - entry.first + 1] for entry in plan])
    id_range = F.map_from_arrays(group_keys, id_ranges)[F.array("band", _order())]
    return (id_range[0] + F.pmod(F.xxhash64("id"), id_range[1])).cast("int")


def get_vector_width(*tables: pa.Table) -> int:
    """Return the dimensions needed for inner products between these tables; at least one."""
    return min(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1 for table in tables
    )


def to_matrix(table: pa.Table, width: int) -> np.ndarray:
    """Convert the vectors to matrix rows, truncated or zero-padded to ``width``."""
    vectors = table["vector"]
    if get_vector_width(table) > width:
        vectors = pc.list_slice(vectors, 0, width)
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def compute_exact_products(
    product_fn: Callable, left: np.ndarray, right: np.ndarray, max_product: float
) -> np.ndarray:
    """Compute integer inner products, clamped to the range of a long.

    ``max_product`` is an upper bound on their magnitude. Float64 arithmetic is much faster, so it
    is used whenever that bound is small enough for the result to be exact.
    """
    float_products = product_fn(left.astype(np.float64), right.astype(np.float64))
    if max_product < 2.0**52:
        return float_products.astype(np.int64)
    clamped = np.sign(float_products).astype(np.int64) * HIGHEST_SCORE
    return np.where(np.abs(float_products) < 2.0**63, product_fn(left, right), clamped)
