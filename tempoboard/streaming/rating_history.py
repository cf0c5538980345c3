"""Maintain an SCD Type 2 history of every rating from out-of-order and duplicate change events.

In-order changes only extend or close a rating's current version. Closed versions and past changes
are partitioned by sequence number range, and are read only as far back as the oldest late change.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.operators.ratings import RATING_KEY, build_rating_versions
from tempoboard.operators.selections import union_by_name
from tempoboard.storage.scratch import materialize
from tempoboard.storage.spec import TableSpec
from tempoboard.streaming.runner import REPLAY, IngestionMode, StreamJob
from tempoboard.workspace import Workspace

_SEQ_BLOCK_BITS, _USER_BLOCK_BITS = 24, 18
_VERSION_SCHEMA = (
    "user_id bigint, mode int, from_seq bigint, to_seq bigint, valid_from bigint, "
    "valid_to bigint, pp bigint, changes bigint"
)

# Every received change is retained, because a late change can split a version at any point.
RATING_CHANGES = TableSpec(
    "rating_changes",
    "user_id bigint, mode int, change_seq bigint, changed_at bigint, pp bigint",
    split_by=f"shiftright(change_seq, {_SEQ_BLOCK_BITS})",
)
CLOSED_VERSIONS = TableSpec(
    "closed_rating_versions",
    _VERSION_SCHEMA,
    key=("user_id", "mode", "from_seq"),
    split_by=f"shiftright(to_seq, {_SEQ_BLOCK_BITS})",
)
CURRENT_VERSIONS = TableSpec(
    "current_rating_versions",
    f"{_VERSION_SCHEMA}, last_seq bigint",
    key=("user_id", "mode"),
    split_by=f"shiftright(user_id, {_USER_BLOCK_BITS})",
)


def update_rating_history(site: Workspace, changes: DataFrame) -> Workspace:
    """Rebuild each changed rating's history from the version containing its earliest new change."""
    changed_keys = materialize(
        changes.groupBy(RATING_KEY).agg(F.min("change_seq").alias("lowest"))
    )
    user_partitions = site.partitions(CURRENT_VERSIONS, touched_by=changed_keys)
    current = site.read_partitions(CURRENT_VERSIONS, user_partitions)

    def filter_affected(df: DataFrame, seq_col: str) -> DataFrame:
        return df.join(changed_keys, RATING_KEY).where(
            F.col(seq_col) >= F.col("lowest")
        )

    min_late_seq = filter_affected(current, "last_seq").agg(F.min("lowest")).first()[0]

    def read_affected(spec: TableSpec, seq_col: str) -> DataFrame:
        partitions = [] if min_late_seq is None else site.partitions(spec)
        df = site.read_partitions(
            spec, [p for p in partitions if int(p) >= min_late_seq >> _SEQ_BLOCK_BITS]
        )
        return filter_affected(df.where(F.col(seq_col) >= min_late_seq), seq_col)

    outdated = read_affected(CLOSED_VERSIONS, "to_seq")
    reopened = union_by_name([current.join(changed_keys, RATING_KEY), outdated])
    replayed = read_affected(RATING_CHANGES, "change_seq").drop("lowest").distinct()
    deduplicated = (
        replayed.unionByName(changes).distinct().withColumn("changes", F.lit(1))
    )
    rebuilt = materialize(
        build_rating_versions(
            deduplicated.unionByName(_collapse_unchanged_prefixes(reopened, replayed))
        )
    )

    seq_partitions = (
        []
        if min_late_seq is None
        else site.partitions(CLOSED_VERSIONS, touched_by=outdated)
    )
    closed = site.read_partitions(CLOSED_VERSIONS, seq_partitions)
    closed = closed.join(outdated, list(CLOSED_VERSIONS.key), "left_anti")
    unchanged = current.join(changed_keys, RATING_KEY, "left_anti")
    is_open = F.isnull("to_seq")
    return (
        site.append(RATING_CHANGES, changes)
        .replace_partitions(
            CLOSED_VERSIONS,
            union_by_name([closed, rebuilt.where(~is_open)]),
            seq_partitions,
        )
        .replace_partitions(
            CURRENT_VERSIONS,
            union_by_name([unchanged, rebuilt.where(is_open)]),
            user_partitions,
        )
    )


def _collapse_unchanged_prefixes(reopened: DataFrame, replayed: DataFrame) -> DataFrame:
    """Return one row per rating that summarizes the reopened changes before ``lowest``.

    These changes all have the same pp, and their count is the reopened count minus the replayed
    count, so they never have to be read, regardless of their age.
    """
    first_change = F.struct(
        F.col("from_seq").alias("change_seq"),
        F.col("valid_from").alias("changed_at"),
        "pp",
    )
    return (
        union_by_name([reopened, replayed.withColumn("changes", F.lit(-1))])
        .groupBy(RATING_KEY)
        .agg(
            F.min_by(first_change, "from_seq").alias("first"),
            F.sum("changes").alias("changes"),
        )
        .where(F.col("changes") > 0)
        .select(*RATING_KEY, "first.*", "changes")
    )


def rating_history(site: Workspace) -> DataFrame:
    """Return all stored rating versions, both closed and current."""
    return site.read(CLOSED_VERSIONS).unionByName(
        site.read(CURRENT_VERSIONS).drop("last_seq")
    )


def stream_rating_history(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    delivery: IngestionMode = REPLAY,
) -> DataFrame:
    """Maintain one row per run of consecutive changes in which a player's rating is unchanged."""
    job = StreamJob(spark, "rating_history", data_dir, out_dir, delivery)
    changes = job.user_stats_changes.select(RATING_CHANGES.columns)
    return rating_history(job.run(changes, update_rating_history))
