"""Test workspace publishing: atomic multi-table commits, immutable files and snapshot isolation."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tempoboard.long_run import IncrementalPublisher
from tempoboard.plans.compaction import compact_table
from tempoboard.sources import open_tables
from tempoboard.sources.schemas import BOARDS, USERS
from tempoboard.storage import files
from tempoboard.storage.scratch import (
    LOCAL_SCRATCH_VARIABLE,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tempoboard.storage.spec import SchemaError, TableSpec
from tempoboard.storage.versions import (
    ConflictError,
    Version,
    read_latest_version,
    publish,
)
from tempoboard.workspace import Workspace
from tests.support import entry, rows_of, user, collect_sorted_values

LEFT, RIGHT = (
    TableSpec(name, "id int, value int", key=("id",)) for name in ("left", "right")
)
RANGE_PARTITIONED_SPEC = LEFT.in_blocks("id", 2)


@pytest.fixture
def reopen(spark, empty, out_dir):
    return lambda: Workspace.open(spark, empty, out_dir)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.sql(
        f"VALUES {', '.join(map(str, rows))} AS t(id, value)"
    )


def test_changes_are_invisible_to_other_readers_until_published(reopen, pairs):
    staged = reopen().replace(LEFT, pairs((1, 1))).flush(LEFT).mark("job", 5)
    assert rows_of(staged.read(LEFT)) == [(1, 1)]
    assert (rows_of(reopen().read(LEFT)), reopen().progress("job")) == ([], None)
    staged.publish()
    assert (rows_of(reopen().read(LEFT)), reopen().progress("job")) == ([(1, 1)], 5)


def test_failed_write_leaves_all_tables_unchanged(reopen, pairs):
    workspace = (
        reopen().replace(LEFT, pairs((1, 1))).replace(RIGHT, pairs((1, 1))).publish()
    )
    failing_df = workspace.read(RIGHT).withColumn(
        "value", F.raise_error("disk full").cast("int")
    )
    with pytest.raises(PySparkException, match="disk full"):
        workspace.replace(LEFT, pairs((2, 2))).replace(RIGHT, failing_df).publish()
    assert rows_of(reopen().read(LEFT)) == rows_of(reopen().read(RIGHT)) == [(1, 1)]


def test_reader_keeps_snapshot_when_table_is_replaced_with_empty_data(reopen, pairs):
    old_snapshot = reopen().replace(LEFT, pairs((1, 1))).publish()
    new_snapshot = old_snapshot.replace(
        LEFT, old_snapshot.read(LEFT).where("id > 1")
    ).publish()
    assert (rows_of(old_snapshot.read(LEFT)), rows_of(new_snapshot.read(LEFT))) == (
        [(1, 1)],
        [],
    )
    (unused_dir,) = new_snapshot.unused_folders()
    assert unused_dir in old_snapshot.read(LEFT).inputFiles()[0]


def test_append_preserves_existing_files(reopen, pairs):
    first_snapshot = reopen().append(LEFT, pairs((1, 1))).publish()
    second_snapshot = first_snapshot.append(LEFT, pairs((1, 1))).publish()
    assert rows_of(second_snapshot.read(LEFT)) == [(1, 1), (1, 1)]
    assert set(first_snapshot.read(LEFT).inputFiles()) < set(
        second_snapshot.read(LEFT).inputFiles()
    )


def test_append_preserves_existing_directories_and_skips_empty_input(
    spark, reopen, pairs, out_dir
):
    existing_dirs = [f"tables/left/{index}" for index in range(5000)]
    publish(
        spark, out_dir, Version(), Version(tables={"left": {"parts": existing_dirs}})
    )
    workspace = reopen().append(LEFT, pairs((1, 1))).publish()
    workspace.append(LEFT, pairs((1, 1)).where("id > 1")).publish()
    assert (
        read_latest_version(spark, out_dir).tables["left"]["parts"][:-1]
        == existing_dirs
    )
    assert len(list(Path(out_dir).glob("tables/left/*"))) == 1


@pytest.mark.parametrize(
    "spec, folders",
    [(LEFT, 1), (RANGE_PARTITIONED_SPEC, 2)],
    ids=["whole", "in_blocks"],
)
def test_upserts_apply_in_order_and_leave_one_directory_per_partition(
    reopen, pairs, spec, folders
):
    workspace = reopen().replace(LEFT, pairs((1, 1), (2, 1), (3, 1))).publish()
    steps = [
        ([(1, 2), (2, 0)], [(1, 2), (3, 1)]),
        ([(1, 0), (2, 3), (2, 0)], [(2, 3), (3, 1)]),
        ([(4, 4), (9, 0), (12, 5)], [(2, 3), (3, 1), (4, 4), (12, 5)]),
        ([(12, 0)], [(2, 3), (3, 1), (4, 4)]),
    ]
    for changes, expected in steps:
        changes_df = pairs(*changes).withColumn("deleted", F.col("value") == 0)
        workspace = workspace.upsert(spec, changes_df).publish()
        assert rows_of(reopen().read(LEFT)) == expected
    assert len(workspace.used_folders()) == folders


def test_files_read_and_stored_stay_constant_across_small_batches(
    spark, reopen, pairs, out_dir
):
    workspace = (
        reopen()
        .replace(RANGE_PARTITIONED_SPEC, pairs(*[(id, 0) for id in range(12)]))
        .publish()
    )
    publisher = IncrementalPublisher(spark)
    partitions_read = []
    file_counts = []

    def increment_values(stored_df):
        partitions_read.append(
            [Path(path).parent.name for path in stored_df.inputFiles()]
        )
        return stored_df.withColumn("value", F.col("value") + 1)

    for _ in range(100):
        workspace = publisher.publish(
            workspace.rewrite(RANGE_PARTITIONED_SPEC, pairs((5, 0)), increment_values)
        )
        file_counts.append(len(list(Path(out_dir).glob("tables/**/*"))))
    assert (
        partitions_read == [["part=1"]] * 100
        and file_counts[1:] == [file_counts[1]] * 99
    )
    assert collect_sorted_values(workspace.read(LEFT), "value") == [0] * 8 + [100] * 4


def test_publisher_deletes_only_its_own_directories_and_retains_two_versions(
    spark, reopen, pairs
):
    base_snapshot = (
        reopen()
        .replace(RANGE_PARTITIONED_SPEC, pairs((0, 0), (4, 0), (8, 0)))
        .publish()
    )
    publisher = IncrementalPublisher(spark)
    snapshots = [base_snapshot]
    for changes in ([(0, 1), (4, 1)], [(0, 2)], [(0, 3)]):
        snapshots.append(
            publisher.publish(
                snapshots[-1].upsert(RANGE_PARTITIONED_SPEC, pairs(*changes))
            )
        )
    assert [
        collect_sorted_values(snapshots[n].read(LEFT), "value") for n in (0, 2, 3)
    ] == [
        [0, 0, 0],
        [0, 1, 2],
        [0, 1, 3],
    ]
    deleted_dirs = [
        f
        for f in snapshots[1].used_folders()
        if not Path(base_snapshot.folder, f).exists()
    ]
    assert [Path(path).name for path in deleted_dirs] == ["part=0"]
    unused_dfs = [spark.read.parquet(path) for path in snapshots[3].unused_folders()]
    assert sorted(rows_of(df, "id", "value") for df in unused_dfs) == [
        [(0, 0)],
        [(0, 2)],
        [(4, 0)],
    ]


def test_reopen_finds_latest_version_without_listing_files(reopen, empty, monkeypatch):
    workspace = reopen().mark("job", 1).publish()
    reopen().mark("job", 2).publish().mark("job", 3).publish()
    monkeypatch.setattr(files, "names", None)
    assert workspace.mark("job", 9).reopened(empty).progress("job") == 3


def test_extend_inserts_only_new_keys(reopen, pairs):
    workspace = reopen().extend(RANGE_PARTITIONED_SPEC, pairs((1, 1))).publish()
    workspace = workspace.extend(
        RANGE_PARTITIONED_SPEC, pairs((1, 2), (2, 2))
    ).publish()
    assert (
        rows_of(workspace.read(LEFT)) == [(1, 1), (2, 2)]
        and len(workspace.used_folders()) == 1
    )


def test_rejects_table_with_legacy_patches(spark, reopen, out_dir):
    publish(
        spark,
        out_dir,
        Version(),
        Version(tables={"left": {"parts": [], "patches": ["x"]}}),
    )
    with pytest.raises(ValueError, match="compact_table"):
        reopen().read(LEFT)


def test_compaction_accepts_only_stored_tables(spark, tables, out_dir):
    data_dir = tables(boards=[entry(1), entry(2)])
    with pytest.raises(ValueError, match="none"):
        compact_table(spark, data_dir, out_dir=out_dir)
    workspace = Workspace.open(spark, data_dir, out_dir)
    workspace.append(BOARDS, workspace.boards.withColumn("mode", F.lit(1))).publish()
    assert rows_of(compact_table(spark, data_dir, out_dir=out_dir)) == [("boards", 4)]


def test_replace_partitions_clears_target_partitions_without_new_rows(reopen, pairs):
    partitioned_spec = TableSpec("split", LEFT.ddl, split_by="id")
    workspace = reopen().replace_partitions(
        partitioned_spec, pairs((1, 1), (2, 1), (11, 1)), [1, 2, 11]
    )
    workspace = (
        workspace.publish()
        .replace_partitions(partitioned_spec, pairs((2, 5)), [1, 2])
        .publish()
    )
    assert rows_of(workspace.read(partitioned_spec)) == [(2, 5), (11, 1)]
    assert workspace.partitions(
        partitioned_spec, touched_by=pairs((1, 0), (11, 0))
    ) == {"11"}


def test_exactly_one_concurrent_publish_succeeds(spark, tmp_path):
    barrier = Barrier(4)

    def try_publish(trial_dir, writer):
        barrier.wait()
        publish(
            spark, trial_dir, Version(), Version(tables={"left": {"parts": [writer]}})
        )

    with ThreadPoolExecutor(4) as pool:
        for trial_dir in (str(tmp_path / str(trial)) for trial in range(100)):
            futures = {
                writer: pool.submit(try_publish, trial_dir, writer) for writer in "abcd"
            }
            errors = {writer: future.exception() for writer, future in futures.items()}
            successful_writers = [
                writer
                for writer in futures
                if not isinstance(errors[writer], ConflictError)
            ]
            assert (
                read_latest_version(spark, trial_dir).tables["left"]["parts"]
                == successful_writers
            )


def test_jobs_conflict_only_if_they_change_the_same_table(reopen, pairs):
    base_snapshot = reopen()
    base_snapshot.replace(LEFT, pairs((1, 1))).publish()
    base_snapshot.replace(RIGHT, pairs((2, 2))).publish()
    with pytest.raises(ConflictError, match="left"):
        base_snapshot.replace(LEFT, pairs((3, 3))).publish()
    assert rows_of(reopen().read(LEFT)) + rows_of(reopen().read(RIGHT)) == [
        (1, 1),
        (2, 2),
    ]


def test_rejects_column_type_mismatch(reopen, pairs):
    with pytest.raises(SchemaError, match="value should be int but is string"):
        reopen().replace(LEFT, pairs((1, "one")))


def test_stored_tables_override_source_and_are_readable_as_source(
    spark, tables, out_dir
):
    data_dir = tables(users=[user(1), user(2)], boards=[entry(1)])
    workspace = Workspace.open(spark, data_dir, out_dir)
    workspace = workspace.replace(USERS, workspace.users.where("id = 2")).publish()
    assert (
        collect_sorted_values(workspace.users, "id")
        == collect_sorted_values(open_tables(spark, out_dir).users, "id")
        == [2]
    )
    assert collect_sorted_values(open_tables(spark, data_dir).users, "id") == [1, 2]
    assert workspace.boards.count() == 1 and not workspace.holds(BOARDS)


def test_scratch_scope_deletes_only_its_own_files_from_shared_directory(spark, pairs):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_scope_df = materialize(pairs((1, 1)))
    paths_before = set(checkpoint_dir.glob("*/*"))
    with scratch_scope(spark):
        materialize(pairs((2, 2)))
        assert len(set(checkpoint_dir.glob("*/*")) - paths_before) == 1
    assert set(checkpoint_dir.glob("*/*")) == paths_before
    assert rows_of(outer_scope_df) == [(1, 1)]


@pytest.mark.parametrize(
    "master, warehouse, expected",
    [
        ("local", "file:/w", "file:/w/"),
        ("yarn", "hdfs:/w", "hdfs:/w/"),
        ("yarn", "file:/w", None),
    ],
)
def test_scratch_path_requires_reachable_warehouse_without_checkpoint_dir(
    monkeypatch, master, warehouse, expected
):
    monkeypatch.delenv(LOCAL_SCRATCH_VARIABLE, raising=False)
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": warehouse}
    )
    with (
        nullcontext()
        if expected
        else pytest.raises(ValueError, match="spark.checkpoint.dir")
    ):
        assert new_scratch_path(session, "step").startswith(expected)
