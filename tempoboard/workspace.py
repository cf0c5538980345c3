"""A job's view of the data: source tables overlaid with the tables that jobs have written."""

import dataclasses
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.session import run_concurrently
from tempoboard.sources import GameTables, Source, open_tables
from tempoboard.sources.schemas import SOURCE_TABLES
from tempoboard.storage import files, scratch, versions
from tempoboard.storage.spec import TableSpec
from tempoboard.storage.tables import (
    UNPARTITIONED,
    Part,
    Table,
    list_unreferenced_folders,
    partition_name,
    partition_of,
    write_part,
)
from tempoboard.storage.versions import Version

# A DataFrame or, to avoid scanning it, its partition names from ``materialize_with_partitions``.
PartitionSelector = DataFrame | set[str]

_MIN_ID_SENTINEL = -(2**63)
_SOURCE_SPECS = {(spec.name, spec.ddl): spec for spec in SOURCE_TABLES}


def _high_water_mark_key(spec: TableSpec) -> str:
    return f"{spec.name}_covered_to"


@dataclass(frozen=True)
class Workspace(GameTables):
    """A snapshot of the source tables and an output folder.

    The source is read-only. A table that a job modifies is written to the output folder and read
    from there afterwards, so jobs that share that folder build on each other's results.

    Every change returns a new workspace whose reads include that change. Other readers see nothing
    until ``publish`` commits all changes atomically::

        before = Workspace.open(spark, data_dir, out_dir)
        after = before.replace(USERS, users).append(RAP_LOGS, entries).publish()

    ``written`` holds the folders written so far for the pending changes.
    """

    spark: SparkSession
    source: GameTables
    folder: str
    _published: Version
    _changed: Mapping[str, Table] = field(default_factory=dict)
    _marks: Mapping[str, int] = field(default_factory=dict)
    written: frozenset[str] = frozenset()

    @classmethod
    def open(
        cls, spark: SparkSession, source: Source, out_dir: str | None = None
    ) -> "Workspace":
        """Without ``out_dir``, outputs go to a new folder under ``spark.checkpoint.dir``."""
        folder = (
            str(out_dir).rstrip("/")
            if out_dir
            else scratch.new_scratch_path(spark, "output")
        )
        return cls(
            spark,
            open_tables(spark, source),
            folder,
            versions.read_latest_version(spark, folder),
        )

    def reopened(self, source: Source) -> "Workspace":
        """Reopen the output folder at its latest published version, without pending changes."""
        version = versions.get_latest_version_since(
            self.spark, self.folder, self._published
        )
        return Workspace(
            self.spark, open_tables(self.spark, source), self.folder, version
        )

    def read(self, spec: TableSpec) -> DataFrame:
        df = self._table(spec).read(self.spark, self.folder)
        high_water_mark = self.progress(_high_water_mark_key(spec))
        if high_water_mark is None:
            return df
        return df.unionByName(
            self.source.read(spec).where(F.col("id") > high_water_mark)
        )

    def holds(self, spec: TableSpec) -> bool:
        """Return whether a job has stored the table, overriding the source table."""
        return spec.name in self._changed or spec.name in self._published.tables

    def replace(self, spec: TableSpec, df: DataFrame) -> "Workspace":
        """Overwrite the whole table with ``df``."""
        return self._with(Table(spec, [spec.conform(df)]))

    def covering(self, spec: TableSpec, max_id: int | None) -> "Workspace":
        """Advance the high-water mark: the id up to which the stored table overrides its source.

        Pass None if there are no rows. Rows added to the source later have higher ids and are
        unioned with the stored rows on read.
        """
        candidate_ids = [
            id
            for id in (max_id, self.progress(_high_water_mark_key(spec)))
            if id is not None
        ]
        return self.mark(
            _high_water_mark_key(spec), max(candidate_ids, default=_MIN_ID_SENTINEL)
        )

    def standing_alone(self, spec: TableSpec) -> "Workspace":
        """Clear the high-water mark set by ``covering``, so the source is no longer read."""
        return self.mark(_high_water_mark_key(spec), None)

    def stands_alone(self, spec: TableSpec) -> bool:
        """Return whether the table is stored and fully overrides its source."""
        return self.holds(spec) and self.progress(_high_water_mark_key(spec)) is None

    def append(self, spec: TableSpec, df: DataFrame) -> "Workspace":
        """Append rows without rewriting stored data. An empty DataFrame adds no folder."""
        return self._with(Table(spec, [*self._table(spec).parts, spec.conform(df)]))

    def rewrite(
        self,
        spec: TableSpec,
        touched_by: PartitionSelector,
        transform: Callable[[DataFrame], DataFrame],
    ) -> "Workspace":
        """Overwrite the partitions selected by ``touched_by`` with a ``transform`` of their rows.

        This is copy-on-write: other partitions are neither read nor written, and readers have
        nothing to merge, so the cost does not depend on the number of earlier changes. A table
        last stored without this partitioning is repartitioned first, which rewrites all its rows.
        """
        affected = self.partitions(spec, touched_by)
        return self.replace_partitions(
            spec, transform(self.read_partitions(spec, affected)), affected
        )

    def upsert(
        self, spec: TableSpec, changes_df: DataFrame, partitions: set[str] | None = None
    ) -> "Workspace":
        """Upsert rows by key using ``rewrite``. ``changes_df`` may set each key at most once.

        The changes are scanned twice, or three times if their ``partitions`` are not given. A row
        whose optional ``deleted`` column is true deletes its key, unless another row sets that key.
        """
        upserts_df = (
            changes_df.where("NOT deleted")
            if "deleted" in changes_df.columns
            else changes_df
        )

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(
                changes_df, list(spec.key), "left_anti"
            ).unionByName(spec.conform(upserts_df))

        return self.rewrite(
            spec, changes_df if partitions is None else partitions, apply_changes
        )

    def extend(
        self, spec: TableSpec, df: DataFrame, partitions: set[str] | None = None
    ) -> "Workspace":
        """Insert rows with new keys using ``rewrite``. Unlike ``append``, accumulates no folders."""

        def insert_new_rows(existing_df: DataFrame) -> DataFrame:
            return existing_df.unionByName(
                spec.conform(df.join(existing_df, list(spec.key), "left_anti"))
            )

        return self.rewrite(
            spec, df if partitions is None else partitions, insert_new_rows
        )

    def compact(self, spec: TableSpec) -> "Workspace":
        """Compact a table with a full rewrite, making reads cheaper after many small changes."""
        return self.replace(spec, self._table(spec).read(self.spark, self.folder))

    def partitions(
        self, spec: TableSpec, touched_by: PartitionSelector | None = None
    ) -> set[str]:
        """Return the stored partitions of a ``split_by`` table, or those ``touched_by`` affects."""
        existing = set(map(partition_of, self._table(spec).parts))
        if touched_by is None or not spec.split_by or existing <= {UNPARTITIONED}:
            return existing
        if isinstance(touched_by, DataFrame):
            names_df = touched_by.select(partition_name(spec).alias("name"))
            # A SQL string passes thousands of names to the JVM in a single call.
            affected_rows = (
                names_df.where(f"name IN ({', '.join(map(repr, existing))})")
                .distinct()
                .collect()
            )
            touched_by = {row.name for row in affected_rows}
        # Partitions from an earlier layout with more blocks may hold rows of any current block.
        out_of_range = {
            name
            for name in existing - {UNPARTITIONED}
            if spec.blocks and int(name) >= spec.blocks
        }
        return (existing & {*touched_by, UNPARTITIONED}) | out_of_range

    def read_partitions(
        self, spec: TableSpec, partitions: Iterable[str | int]
    ) -> DataFrame:
        """Read only the given partitions, without listing the files of any others."""
        selected = set(map(str, partitions))
        parts = [
            part for part in self._table(spec).parts if partition_of(part) in selected
        ]
        return Table(spec, parts).read(self.spark, self.folder)

    def replace_partitions(
        self, spec: TableSpec, df: DataFrame, partitions: Iterable[str | int]
    ) -> "Workspace":
        """Drop the given partitions and add each row of ``df`` to the partition it belongs to."""
        dropped = set(map(str, partitions))
        retained_parts = [
            part
            for part in self._table(spec).parts
            if partition_of(part) not in dropped
        ]
        return self._with(Table(spec, [*retained_parts, spec.conform(df)]))

    def progress(self, job: str) -> int | None:
        """Return the last clock value or batch number recorded for the job."""
        return self._marks.get(job, self._published.progress.get(job))

    def has_reached(self, job: str, progress: int) -> bool:
        """Return whether the job has recorded this clock value or batch number, or a later one."""
        recorded = self.progress(job)
        return recorded is not None and recorded >= progress

    def mark(self, job: str, progress: int | None) -> "Workspace":
        """Record progress to commit with the tables, so a retry can detect completed work."""
        return dataclasses.replace(self, _marks={**self._marks, job: progress})

    def flush(self, *specs: TableSpec) -> "Workspace":
        """Write pending changes to the given tables (default: all) concurrently, without publishing."""
        tables = [self._changed[spec.name] for spec in specs] or list(
            self._changed.values()
        )
        pending_writes = [
            (table.spec, part, len(table.parts) > 1)
            for table in tables
            for part in table.parts
            if isinstance(part, DataFrame)
        ]
        new_folders = run_concurrently(
            self.spark, lambda args: write_part(self.folder, *args), pending_writes
        )

        def resolve_folders(parts: Iterable[Part]) -> list[str]:
            folders_per_part = [
                [part] if isinstance(part, str) else new_folders.pop(0)
                for part in parts
            ]
            return [
                folder for part_folders in folders_per_part for folder in part_folders
            ]

        flushed = dataclasses.replace(self, written=self.written.union(*new_folders))
        for table in tables:
            flushed = flushed._with(Table(table.spec, resolve_folders(table.parts)))
        return flushed

    def publish(self) -> "Workspace":
        """Write and commit all changes atomically. On failure, none become visible."""
        flushed = self.flush()
        tables = {
            name: {"parts": list(table.parts)}
            for name, table in flushed._changed.items()
        }
        changes = Version(tables=tables, progress=dict(self._marks))
        version = versions.publish(self.spark, self.folder, self._published, changes)
        return Workspace(self.spark, self.source, self.folder, version)

    def used_folders(self) -> set[str]:
        """Return the folders of all published tables, relative to the output folder."""
        version = self._published
        return {folder for name in version.tables for folder in version.folders(name)}

    def unused_folders(self, *specs: TableSpec) -> list[str]:
        """List the obsolete or orphaned paths of the given published tables (default: all).

        Nothing is deleted: a reader may still be using a path, or a running job may be about to
        publish it.
        """
        table_names = [spec.name for spec in specs] or files.names(
            self.spark, f"{self.folder}/tables/*"
        )
        referenced = self.used_folders()
        return [
            f"{self.folder}/{folder}"
            for name in table_names
            for folder in list_unreferenced_folders(
                self.spark, self.folder, name, referenced
            )
        ]

    def _table(self, spec: TableSpec) -> Table:
        if spec.name in self._changed:
            return Table(spec, self._changed[spec.name].parts)
        if spec.name in self._published.tables:
            return Table(spec, self._published.folders(spec.name))
        source_spec = _SOURCE_SPECS.get((spec.name, spec.ddl))
        return Table(spec, [self.source.read(source_spec)] if source_spec else [])

    def _with(self, table: Table) -> "Workspace":
        return dataclasses.replace(
            self, _changed={**self._changed, table.spec.name: table}
        )
