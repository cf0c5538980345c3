"""Ingestion of new exports of the game's tables, which do not include changes made by the jobs.

A stored table shadows its source table. Each one is therefore saved with a fingerprint of the
source it was derived from, and remains valid only while the export matches that fingerprint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempoboard.operators import accounts
from tempoboard.operators.selections import union_by_name
from tempoboard.sinks.schemas import OUTBOX
from tempoboard.sources.schemas import (
    BEATMAPS,
    SCORE_TABLES,
    SCORES_FIRST,
    USER_BADGES,
    USER_STATS,
    USER_STATS_CHANGES,
    USERS,
)
from tempoboard.sources.tables import GameTables
from tempoboard.storage.spec import TableSpec
from tempoboard.workspace import Workspace

# Tables refreshed by an export. The leaderboards, log and outbox are owned by the jobs and persist.
ACCOUNT_TABLES = (USERS, USER_BADGES)
GAME_TABLES = (USER_STATS, SCORES_FIRST, BEATMAPS)
REFRESHED_TABLES = (*ACCOUNT_TABLES, *GAME_TABLES, USER_STATS_CHANGES)
# Snapshot of the users in the last export, diffed against the next one to detect upstream changes.
EXPORTED_USERS = TableSpec("exported_users", USERS.ddl, USERS.key)


def ingest_export(
    workspace: Workspace,
    changing: Sequence[TableSpec] = ACCOUNT_TABLES,
    among: Sequence[TableSpec] = REFRESHED_TABLES,
) -> Workspace:
    """Refresh each stored table whose source has changed, regardless of which job wrote it.

    Exported users are merged with the stored users, and other tables are overwritten by the export.
    Stored plays are retained, and plays with higher ids are read from the source. A job lists the
    tables it modifies in ``changing``, so that re-ingesting the same export does not undo its work.
    """
    source = workspace.source
    tracked_specs = [
        spec
        for spec in among
        if spec in changing or (workspace.holds(spec) and source.has(spec))
    ]
    source_fingerprints = compute_fingerprints(source, tracked_specs)
    changed_specs = [
        spec
        for spec in tracked_specs
        if source_fingerprints[spec]
        != workspace.progress(_source_fingerprint_key(spec))
    ]
    stored_fingerprints = compute_fingerprints(
        workspace, list(filter(workspace.holds, changed_specs))
    )
    stale_specs = [
        spec
        for spec in stored_fingerprints
        if stored_fingerprints[spec] != source_fingerprints[spec]
    ]
    for spec in stale_specs:
        workspace = workspace.replace(
            spec, _merge_users(workspace) if spec == USERS else source.read(spec)
        )
    if USERS in changed_specs:
        workspace = workspace.replace(EXPORTED_USERS, source.users)
    for spec in changed_specs:
        workspace = workspace.mark(
            _source_fingerprint_key(spec), source_fingerprints[spec]
        )
    for spec in SCORE_TABLES.values():
        if workspace.stands_alone(spec) and source.has(spec):
            workspace = workspace.covering(
                spec, workspace.read(spec).agg(F.max("id")).first()[0]
            )
    return workspace.flush() if stale_specs else workspace


def compute_fingerprints(
    tables: GameTables, specs: Sequence[TableSpec]
) -> dict[TableSpec, int]:
    """Sum each table's row hashes in one scan. The result is independent of row and file order."""

    def hash_rows(spec: TableSpec) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = F.xxhash64(*spec.columns, *map(F.isnull, spec.columns)).cast(
            "decimal(28,0)"
        )
        return tables.read(spec).select(
            F.lit(spec.name).alias("name"), row_hash.alias("hash")
        )

    if not specs:
        return {}
    hash_sums = dict(
        union_by_name(map(hash_rows, specs)).groupBy("name").sum("hash").collect()
    )
    return {spec: int(hash_sums.get(spec.name, 0)) for spec in specs}


def _source_fingerprint_key(spec: TableSpec) -> str:
    return f"{spec.name}_made_from"


def _merge_users(workspace: Workspace) -> DataFrame:
    previous_export_df = workspace.read(
        EXPORTED_USERS if workspace.holds(EXPORTED_USERS) else USERS
    )
    return accounts.merge_export(
        workspace.users,
        previous_export_df,
        workspace.source.users,
        workspace.read(OUTBOX),
    )
