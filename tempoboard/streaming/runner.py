"""Read tables as streams and process each micro-batch with exactly-once semantics."""

import math
import threading
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tempoboard.long_run import IncrementalPublisher
from tempoboard.sources import FolderTables, GameTables
from tempoboard.storage import files
from tempoboard.storage.scratch import scratch_scope
from tempoboard.storage.spec import TableSpec
from tempoboard.workspace import Workspace


def _read_file_stream(
    spark: SparkSession, spec: TableSpec, folder: str, per_batch: int
) -> DataFrame:
    return (
        spark.readStream.schema(spec.ddl)
        .option("maxFilesPerTrigger", per_batch)
        .parquet(folder)
    )


@dataclass(frozen=True)
class Replay:
    """Replay static tables as a stream in roughly ``batches`` micro-batches, then stop."""

    batches: int = 3
    every_seconds = None

    @property
    def trigger(self) -> dict[str, object]:
        return {"availableNow": True}

    def open(self, source: FolderTables, spec: TableSpec, work_dir: str) -> DataFrame:
        spark = source.spark
        df = source.read(spec)
        folder = source.path_of(spec)
        # Micro-batches consist of whole files, so a table with too few files is split first.
        if len(df.inputFiles()) < max(self.batches, 2) or not source.is_export(spec):
            folder = self._portions(df, f"{work_dir}/portions/{spec.name}")
            df = spark.read.schema(spec.ddl).parquet(folder)
        files_per_batch = round(len(df.inputFiles()) / self.batches)
        return _read_file_stream(spark, spec, folder, max(1, files_per_batch))

    def _portions(self, df: DataFrame, root: str) -> str:
        """Return the path of a multi-file copy, written once so resumed streams see the same files."""
        spark = df.sparkSession
        for attempt in files.names(spark, f"{root}/*"):
            if files.exists(spark, f"{root}/{attempt}/_SUCCESS"):
                return f"{root}/{attempt}"
        folder = f"{root}/{uuid.uuid4().hex}"
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / self.batches)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder
        )
        return folder


@dataclass(frozen=True)
class Follow:
    """Ingest the files added to each table's directory since the last batch.

    If ``every_seconds`` is set, the job keeps running at that trigger interval. Otherwise it
    processes the available files and stops.
    """

    every_seconds: int | None = None
    files_per_batch: int = 1000

    @property
    def trigger(self) -> dict[str, object]:
        if self.every_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.every_seconds} seconds"}

    def open(self, source: FolderTables, spec: TableSpec, work_dir: str) -> DataFrame:
        return _read_file_stream(
            source.spark, spec, source.path_of(spec), self.files_per_batch
        )


IngestionMode = Replay | Follow
REPLAY = Replay()

ApplyBatch = Callable[[Workspace, DataFrame], Workspace]
# Takes the workspace, a batch (None if only time has advanced), and the as-of timestamp.
UpdateWindow = Callable[[Workspace, DataFrame | None, int], Workspace]


def resolve_as_of(as_of: int | None, step: int = 1) -> int:
    """Return ``as_of``, or the current time if it is None, floored to a multiple of ``step``."""
    now = int(time.time()) if as_of is None else as_of
    return now - now % step


def get_clock_key(job_name: str) -> str:
    """Return the workspace progress key that stores a sliding-window job's as-of timestamp."""
    return f"stream_{job_name}_clock"


def get_replay_copy_paths(site: Workspace, specs: Sequence[TableSpec]) -> list[str]:
    """Return the paths of the copies of these tables that ``Replay`` wrote to the workspace."""
    job_names = files.names(site.spark, f"{site.folder}/streams/*")
    paths = [
        f"{site.folder}/streams/{job}/portions/{spec.name}"
        for job in job_names
        for spec in specs
    ]
    return [path for path in paths if files.exists(site.spark, path)]


class StreamJob(GameTables):
    """A named streaming job. Its tables are streams; use ``workspace`` for batch reads."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        out_dir: str | None,
        delivery: IngestionMode,
    ):
        self.spark = spark
        self._name = name
        self._data_dir = str(data_dir)
        self._site = Workspace.open(spark, data_dir, out_dir)
        self._work_dir = f"{self._site.folder}/streams/{name}"
        self._delivery = delivery
        self._run = IncrementalPublisher(spark)

    def workspace(self) -> Workspace:
        """Return the workspace with a refreshed file listing, so source changes are visible."""
        self._site = self._site.reopened(self._data_dir)
        return self._site

    def read(self, spec: TableSpec, folder: str | None = None) -> DataFrame:
        """Read a table as a stream from ``folder``, which defaults to the job's data directory."""
        source = FolderTables(self.spark, str(folder or self._data_dir))
        return self._delivery.open(source, spec, self._work_dir)

    def run_windowed(
        self, stream: DataFrame, update: UpdateWindow, as_of: int | None, step: int = 1
    ) -> Workspace:
        """Like ``run``, but for a sliding window that must advance even when no input arrives.

        State bucketed by ``step`` seconds is exact only at bucket boundaries, so the as-of time
        is floored to a multiple of ``step``. It never decreases between batches.
        """
        clock_key = get_clock_key(self._name)

        def advance_window(site: Workspace, batch: DataFrame | None) -> Workspace:
            now = max(resolve_as_of(as_of, step), site.progress(clock_key) or 0)
            return update(site, batch, now).mark(clock_key, now)

        def expire_state() -> None:
            site = self.workspace()
            if not site.has_reached(clock_key, resolve_as_of(as_of, step)):
                with scratch_scope(self.spark):
                    self._run.publish(advance_window(site, None))

        return self.run(stream, advance_window, between_batches=expire_state)

    def run(
        self,
        stream: DataFrame,
        apply_batch: ApplyBatch,
        between_batches: Callable[[], None] = lambda: None,
    ) -> Workspace:
        """Apply each micro-batch until the stream ends, resuming from the checkpoint if one exists.

        A batch contains the new rows or, for an aggregation, the updated groups. Its writes are
        published together with its batch ID, so a batch that Spark replays after a restart is not
        applied twice. ``between_batches`` is called at every trigger interval and once the stream
        has caught up, whether or not there was input.
        """
        progress_key = f"stream_{self._name}"
        lock = threading.Lock()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with lock, scratch_scope(self.spark):
                site = self.workspace()
                if not site.has_reached(progress_key, batch_id):
                    self._run.publish(
                        apply_batch(site, batch).mark(progress_key, batch_id)
                    )
                elif site.progress(progress_key) == batch_id:
                    # Spark's state store only advances if the batch is evaluated.
                    batch.write.format("noop").mode("append").save()
                else:
                    raise RuntimeError(
                        f"The checkpoint of {progress_key} is older than the tables"
                    )

        query = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{self._work_dir}/checkpoint")
            .trigger(**self._delivery.trigger)
            .start()
        )
        try:
            while query.awaitTermination(self._delivery.every_seconds or None) is False:
                with lock:
                    between_batches()
        finally:
            query.stop()
        between_batches()
        return self.workspace()
