"""Manifests of published Parquet directories, stored as ``versions/NUMBER.json`` under the root.

Readers use the latest manifest and ignore any directory that it does not list. Adding a manifest
is therefore the commit point: all of a job's tables change atomically, and partial output from a
failed job is never visible.
"""

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from tempoboard.storage import files


class ConflictError(RuntimeError):
    """Raised when another job has published a table since this job read it. Rerun to resolve."""


@dataclass(frozen=True)
class Version:
    """A manifest of each table's directories and each resumable job's progress."""

    number: int = 0
    tables: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    def folders(self, table: str) -> list[str]:
        """Return the table's data directories."""
        if self.tables[table].get("patches"):
            raise ValueError(
                f"{table} has the patches of release 0.1; run its compact_table first"
            )
        return self.tables[table]["parts"]


def _file_name(number: int) -> str:
    return f"{number:010d}.json"


def _read(spark: SparkSession, root: str, file_name: str) -> Version:
    return Version(**json.loads(files.read_text(spark, f"{root}/versions/{file_name}")))


def read_latest_version(spark: SparkSession, root: str) -> Version:
    """Return the latest published version under ``root``, or an empty version if there is none."""
    for name in files.names(spark, f"{root}/versions/*.json", last_only=True):
        return _read(spark, root, name)
    return Version()


def get_latest_version_since(
    spark: SparkSession, root: str, known_version: Version
) -> Version:
    """Return the latest version by probing forward from ``known_version``, avoiding a listing."""
    number = known_version.number
    while files.exists(spark, f"{root}/versions/{_file_name(number + 1)}"):
        number += 1
    return (
        known_version
        if number == known_version.number
        else _read(spark, root, _file_name(number))
    )


def publish(spark: SparkSession, root: str, base: Version, changes: Version) -> Version:
    """Commit a new version containing a job's ``changes`` to ``base``.

    Uses optimistic concurrency control, so jobs that write different tables may commit in any order.
    """
    current = base
    while True:
        version = Version(
            current.number + 1,
            current.tables | changes.tables,
            current.progress | changes.progress,
        )
        file_name = _file_name(version.number)
        manifest_json = json.dumps(asdict(version), indent=1)
        if files.create_if_absent(spark, f"{root}/versions", file_name, manifest_json):
            return version

        current = read_latest_version(spark, root)
        if current.number < version.number:
            raise OSError(f"Could not add version {version.number} to {root}")
        for name in changes.tables:
            if current.tables.get(name) != base.tables.get(name):
                raise ConflictError(f"Another job has changed {name} in {root}")
