"""Jobs that ingest, validate and clean the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.operators import audits, housekeeping, totals
from tempoboard.operators.selections import build_map_id_lookup, union_by_name
from tempoboard.session import run_concurrently
from tempoboard.settings import DEFAULT_AS_OF, DEFAULT_PUBLISHING, Publishing
from tempoboard.sources import Source, dumps, open_tables
from tempoboard.sources.schemas import DATABASE_TABLES, SCORE_TABLES
from tempoboard.storage.scratch import materialize, scratch_scope
from tempoboard.storage.spec import TableSpec
from tempoboard.workspace import Workspace

_PLAY_BLOCK_BITS = 24

REJECTED_RECORDS = TableSpec(
    "rejected_records", f"table_name string, {dumps.RAW_RECORD} string"
)

INGEST_RUNS = TableSpec(
    "ingest_runs",
    "table_name string, as_of bigint, new_rows bigint, purged_rows bigint, repeated_rows bigint, "
    "kept_rows bigint, kept_id_sum decimal(38,0)",
    key=("table_name", "as_of"),
)

# Archive and quarantine are partitions of the same table, so both are written in a single pass.
ARCHIVE, QUARANTINE = "archive", "quarantine"
PLAY_ARCHIVE = TableSpec(
    "play_archive",
    f"rx int, {SCORE_TABLES[0].ddl}, status string, play_date date, beatmap_id bigint, "
    "section string, mode int, play_month date",
    key=("rx", "id"),
    partition_by=("section", "mode", "play_month"),
)


def _load_dumps(workspace: Workspace, dump_dir: str) -> Workspace:
    def parse_dump(spec: TableSpec) -> DataFrame:
        return materialize(dumps.read_dump(workspace.spark, dump_dir, spec))

    is_valid = F.col(dumps.RAW_RECORD).isNull()
    rejected_dfs = []
    for spec, records in zip(
        DATABASE_TABLES, run_concurrently(workspace.spark, parse_dump, DATABASE_TABLES)
    ):
        workspace = workspace.replace(spec, records.where(is_valid)).standing_alone(
            spec
        )
        table_name = F.lit(spec.name).alias("table_name")
        rejected_dfs.append(
            records.where(~is_valid).select(table_name, dumps.RAW_RECORD)
        )
    return workspace.replace(REJECTED_RECORDS, union_by_name(rejected_dfs))


def load_source_dumps(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load a directory of CSV dumps into typed tables and return control totals per column.

    Records that do not match their table's schema are written to ``rejected_records``. The
    output directory can then be used as the source of any other job.
    """
    with scratch_scope(spark):
        workspace = _load_dumps(
            Workspace.open(spark, data_dir, out_dir), data_dir
        ).publish()
    rejected_counts = workspace.read(REJECTED_RECORDS).groupBy("table_name").count()
    control_totals = union_by_name(
        dumps.compute_control_totals(workspace.read(spec)).withColumn(
            "table_name", F.lit(spec.name)
        )
        for spec in DATABASE_TABLES
    )
    return control_totals.join(rejected_counts, "table_name", "left").select(
        "table_name",
        "column_name",
        "loaded_rows",
        F.zeroifnull("count").alias("rejected_rows"),
        "null_values",
        "control_total",
    )


def build_play_archive(
    spark: SparkSession, data_dir: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Archive valid plays by mode and month, quarantine the rest, and return each play's status."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    section = F.when(F.col("status") == housekeeping.VALID_STATUS, ARCHIVE).otherwise(
        QUARANTINE
    )
    validated = housekeeping.validate_plays(
        workspace.plays, workspace.users, workspace.beatmaps
    )
    partitioned = (
        validated.withColumns(
            {"section": section, "play_month": F.trunc("play_date", "month")}
        )
        # Rebalancing coalesces small partitions and splits skewed ones. Sorting by time enables
        # data skipping for queries that read only a few days of a month.
        .hint("rebalance", *PLAY_ARCHIVE.partition_by).sortWithinPartitions(
            *PLAY_ARCHIVE.partition_by, "time"
        )
    )
    archive = workspace.replace(PLAY_ARCHIVE, partitioned).publish().read(PLAY_ARCHIVE)
    return archive.select("rx", "id", "status", "mode", "play_date", "beatmap_id")


def _get_max_ids(plays: DataFrame) -> dict[int, int]:
    return dict(plays.groupBy("rx").agg(F.max("id")).collect())


def store_cleaned_plays(workspace: Workspace, cleaned_plays: DataFrame) -> Workspace:
    """Overwrite the score tables up to their max ids; later plays are still read from the source."""
    max_ids = _get_max_ids(workspace.plays)
    for rx, spec in SCORE_TABLES.items():
        workspace = workspace.replace(
            spec, cleaned_plays.where(F.col("rx") == rx)
        ).covering(spec, max_ids.get(rx))
    return workspace


def purge_incomplete_scores(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Purge old non-counting plays from the score tables and return a report per table."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    original_plays = workspace.plays
    workspace = store_cleaned_plays(
        workspace, housekeeping.purge_incomplete_scores(original_plays, as_of)
    ).publish()
    return housekeeping.build_purge_report(
        original_plays, workspace.plays, workspace.scores_first, as_of
    )


def repeated_submissions(
    spark: SparkSession, data_dir: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the score tables and return the duplicate submissions that were removed."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    plays = workspace.plays
    with scratch_scope(spark) as retain:
        duplicates = retain(materialize(housekeeping.find_duplicate_submissions(plays)))
    store_cleaned_plays(
        workspace, plays.join(duplicates, ["rx", "id"], "left_anti")
    ).publish()
    return duplicates


def ingest_new_plays(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally load an export into the cleaned score tables and return all runs' metrics.

    Purges old non-counting plays and removes duplicate submissions. Only id blocks with inserts
    or deletes are rewritten. The run is a no-op unless ``as_of`` is later than that of the
    previous run.
    """
    workspace = Workspace.open(spark, data_dir, out_dir)
    if not workspace.has_reached(INGEST_RUNS.name, as_of):
        with scratch_scope(spark):
            workspace = (
                _apply_ingestion(workspace, as_of)
                .mark(INGEST_RUNS.name, as_of)
                .publish()
            )
    return workspace.read(INGEST_RUNS)


def _apply_ingestion(workspace: Workspace, as_of: int) -> Workspace:
    watermark_keys = {
        rx: f"{spec.name}_ingested_to" for rx, spec in SCORE_TABLES.items()
    }
    existing_dfs, new_dfs = [], []
    for rx, spec in SCORE_TABLES.items():
        plays = workspace.read(spec).withColumn("rx", F.lit(rx))
        last_id = workspace.progress(watermark_keys[rx])
        is_ingested = F.lit(False) if last_id is None else F.col("id") <= last_id
        existing_dfs.append(plays.where(is_ingested))
        new_dfs.append(plays.where(~is_ingested))
    # The new plays are read several times, so snapshot a live source to keep the reads consistent.
    new_plays = (
        materialize(union_by_name(new_dfs))
        if workspace.source.is_live
        else union_by_name(new_dfs)
    )
    changes = materialize(
        housekeeping.compute_ingestion_changes(
            union_by_name(existing_dfs), new_plays, as_of
        )
    )

    max_ids = _get_max_ids(changes.where("is_new"))
    for rx, spec in SCORE_TABLES.items():
        table_changes = changes.where(F.col("rx") == rx)
        block_spec = spec.in_blocks("id", _PLAY_BLOCK_BITS)
        if workspace.holds(spec):
            workspace = workspace.upsert(block_spec, table_changes)
        else:
            workspace = workspace.replace(
                block_spec, table_changes.where(~F.col("deleted"))
            )
        workspace = workspace.covering(spec, max_ids.get(rx))
        if rx in max_ids:
            workspace = workspace.mark(watermark_keys[rx], max_ids[rx])
    workspace = workspace.flush()
    return workspace.append(
        INGEST_RUNS,
        housekeeping.build_ingestion_report(changes, workspace.plays, as_of),
    )


def orphan_audit(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count null and orphaned foreign keys, whose rows inner joins would silently drop."""
    tables = open_tables(spark, data_dir)
    play_tables = {spec.name: tables.read(spec) for spec in SCORE_TABLES.values()}
    play_tables["scores_first"] = tables.scores_first
    user_fks = {
        ("user_stats", "user_id"): tables.user_stats,
        ("user_badges", "user_id"): tables.user_badges,
        ("boards", "user_id"): tables.boards,
        ("rap_logs", "userid"): tables.rap_logs,
        **{(name, "userid"): df for name, df in play_tables.items()},
    }
    beatmap_fks = {(name, "beatmap_md5"): df for name, df in play_tables.items()}
    play_fks = {("scores_first", "scoreid"): tables.scores_first}
    return union_by_name(
        [
            audits.count_orphans(user_fks, tables.users, "id"),
            audits.count_orphans(
                beatmap_fks, build_map_id_lookup(tables.beatmaps), "beatmap_md5"
            ),
            audits.count_orphans(play_fks, tables.plays, "id", "rx"),
        ]
    )


def score_counter_reconciliation(
    spark: SparkSession,
    data_dir: Source,
    *,
    publishing: Publishing = DEFAULT_PUBLISHING,
) -> DataFrame:
    """Reconcile the catalog's id counters with the ids and row counts of the score tables."""
    tables = open_tables(spark, data_dir)
    counters = totals.get_catalog_counts(tables.table_sequences, publishing.live_schema)
    return audits.reconcile_score_counters(tables.plays, counters)


def late_play_report(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Report play arrival delays, bucketed to match the refresh interval and the feed windows."""
    return audits.build_late_play_report(open_tables(spark, data_dir).plays)
