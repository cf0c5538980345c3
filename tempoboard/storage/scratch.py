"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Without that setting they go to the session's warehouse, provided that all executors can reach it.
"""

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tempoboard.storage import files

# Environment variable for a directory that local-mode sessions use instead of the warehouse.
LOCAL_SCRATCH_VARIABLE = "TEMPOBOARD_LOCAL_SCRATCH_DIR"

# Beyond this many steps, query planning takes longer than writing a checkpoint.
_CHECKPOINT_INTERVAL = 4

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] == "local" and LOCAL_SCRATCH_VARIABLE in os.environ:
        return os.environ[LOCAL_SCRATCH_VARIABLE].rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{warehouse_dir}/scratch"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{_get_scratch_root(spark)}/tempoboard/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage and read them back, so the result survives executor loss.

    Parquet is used instead of ``checkpoint()`` because it supports column pruning and has
    accurate size statistics, so Spark broadcasts the result only if it really is small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    tracked_paths = _scoped_folders.get()
    if tracked_paths is not None:
        tracked_paths.append(path)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def iterate_with_checkpoints(
    state: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, truncating the lineage periodically and after the last step."""
    for index, step in enumerate(steps):
        state = step(
            materialize(state) if index and index % _CHECKPOINT_INTERVAL == 0 else state
        )
    return materialize(state)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete, on exit, the scratch directories that ``materialize`` created within the scope.

    Yields a ``retain`` function. Passing it a DataFrame preserves the directories that it reads,
    except those read only through a subquery, and transfers them to the enclosing scope.
    """
    parent_paths = _scoped_folders.get()
    tracked_paths = []

    def retain(df: DataFrame) -> DataFrame:
        input_dirs = (
            {file.rsplit("/", 2)[-2] for file in df.inputFiles()}
            if tracked_paths
            else set()
        )
        for path in [
            path for path in tracked_paths if path.rpartition("/")[2] in input_dirs
        ]:
            tracked_paths.remove(path)
            if parent_paths is not None:
                parent_paths.append(path)
        return df

    token = _scoped_folders.set(tracked_paths)
    try:
        yield retain
    finally:
        _scoped_folders.reset(token)
        for temp_path in tracked_paths:
            files.remove_temp_path(spark, temp_path)


def leaves_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to clean up its scratch directories, except those its result reads."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with scratch_scope(rows.sparkSession) as retain:
            return retain(operator(rows, *args, **kwargs))

    return wrapper
