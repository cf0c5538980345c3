"""Tests for live system integration, using an in-memory database and a fake key-value store."""

import uuid

import pytest
from pyspark.sql import functions as F

from tempoboard.operators.accounts import apply_account_rules
from tempoboard.plans import delivery
from tempoboard.settings import Publishing
from tempoboard.sinks import key_value
from tempoboard.sources import DatabaseConfig, DatabaseTables, open_tables
from tempoboard.sources.schemas import (
    BOARDS,
    DATABASE_TABLES,
    SCORE_TABLES,
    TABLE_SEQUENCES,
    USER_BADGES,
    USERS,
)
from tempoboard.storage.spec import SchemaError
from tempoboard.workspace import Workspace
from tests.fake_store import FakeStore
from tests.support import (
    T,
    make_badge,
    beatmap,
    entry,
    play,
    rating,
    rows_of,
    user,
    collect_sorted_values,
)


def execute(database, statement):
    with database.connect() as connection:
        connection.createStatement().execute(statement)


@pytest.fixture
def database(spark):
    # Prevent embedded Derby from writing its log to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return DatabaseConfig(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )


@pytest.fixture
def live(spark, database):
    """Provide a function that loads tables from a directory into the database and returns a source."""

    def load_tables(data_dir, *specs):
        for spec in specs:
            writer = open_tables(spark, data_dir).read(spec).write
            if spec == TABLE_SEQUENCES:
                # Use VARCHAR like a real catalog, since Spark's default CLOBs are not comparable.
                writer.option(
                    "createTableColumnTypes", spec.ddl.replace("string", "varchar(64)")
                )
            writer.jdbc(database.url, spec.name)
        return DatabaseTables(database, catalog=TABLE_SEQUENCES.name)

    return load_tables


@pytest.fixture
def store(tmp_path):
    return FakeStore(tmp_path / "store")


def test_database_columns_resolve_across_case_integer_width_and_aliases(database):
    execute(database, 'CREATE TABLE user_badges (id INT, "user" INT, BADGE SMALLINT)')
    execute(
        database,
        "INSERT INTO user_badges VALUES (1, 5, 36), (2, NULL, 59), (3, 900, NULL)",
    )
    execute(database, "CREATE TABLE users (id INT)")
    source = DatabaseTables(database)
    assert rows_of(USER_BADGES.conform(source.user_badges)) == [
        (None, 59),
        (5, 36),
        (900, None),
    ]
    with pytest.raises(SchemaError, match="username"):
        source.read(USERS)


def test_commands_are_sent_in_batches_of_at_most_1000_users(spark, store):
    commands_df = spark.range(18_000).selectExpr(
        "string(id % 2) AS board_key",
        "id div 2 AS user_id",
        "'upsert' AS op",
        "id AS pp",
    )
    key_value.send_board_commands(key_value.batch_commands(commands_df), store.connect)
    batches = [
        {user_id for *_, members in pipeline for user_id in members}
        for pipeline in store.pipelines()
    ]
    assert max(map(len, batches)) == 1000 and sum(map(len, batches)) == 9000
    assert sum(map(len, store.content().values())) == 18_000


def test_interrupted_delivery_recovers_even_if_boards_are_reverted(
    spark, tables, out_dir, store, monkeypatch
):
    data_dir = tables(boards=[entry(1, pp=10), entry(2, pp=20)])
    original_send = key_value.send_board_commands

    def send_and_fail(batches, connect):
        original_send(batches, connect)
        raise ConnectionError

    workspace = Workspace.open(spark, data_dir, out_dir)
    updated_boards_df = workspace.boards.withColumn("pp", F.greatest("pp", F.lit(15)))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(key_value, "send_board_commands", send_and_fail)
        delivery.deliver_boards(
            workspace.replace(BOARDS, updated_boards_df).publish(), store.connect
        )
    assert store.content() == {"leaderboard:std": {"1": 15}}

    workspace = Workspace.open(spark, data_dir, out_dir)
    workspace = delivery.deliver_boards(
        workspace.replace(BOARDS, workspace.source.boards).publish(), store.connect
    )
    assert store.content() == {"leaderboard:std": {"1": 10}}
    delivery.deliver_boards(workspace, store.connect)
    assert len(store.pipelines()) == 2


def test_live_cycles_sync_database_and_store_and_notify_moderators(
    spark, tables, live, store, out_dir
):
    data_dir = tables(
        users=[user(1, frozen=T + 1), user(2, privileges=7), user(3, frozen=T)],
        user_stats=[rating(1), rating(2, 200)],
        user_badges=[make_badge(2, 36), make_badge(2, 7)],
        beatmaps=[beatmap(1)],
        scores=[play(1, 2, pp=800.0)],
    )
    source = live(data_dir, *DATABASE_TABLES, TABLE_SEQUENCES)
    options = {
        "out_dir": out_dir,
        "connect": store.connect,
        "post_notice": store.post,
        "publishing": Publishing(
            board_prefix="b:", site_prefix="s:", ban_channel="kick"
        ),
    }
    delivery.run_live_cycle(spark, source, as_of=T, **options)
    assert store.content()["b:leaderboard:std:de"] == {"1": 100, "2": 200}
    delivery.run_live_cycle(spark, source, as_of=T + 1800, **options)

    assert rows_of(source.users, "id", "privileges", "frozen") == [
        (1, 2, 0),
        (2, 3, 0),
        (3, 2, 0),
    ]
    assert rows_of(source.user_badges) == [(2, 7)]
    assert rows_of(source.rap_logs, "userid", "datetime") == [(1, T + 1800), (3, T)]
    content = store.content()
    assert content["b:leaderboard:std"] == content["b:leaderboard:std:de"] == {"2": 200}
    assert (content["country_list"], content["s:top:scores:pp"]) == ({"DE": 2}, "800")
    assert content["kick"] == ["3", "1"] and len(content["webhook"]) == 2


def test_repairs_externally_populated_or_flushed_store(
    spark, tables, tmp_path, out_dir
):
    data_dir = tables(
        users=[
            user(1),
            user(2, privileges=0),
            user(3, frozen=T),
            user(4, frozen=T, country="XX"),
        ],
        user_stats=[rating(1), rating(2), rating(4)],
    )
    populated_store = FakeStore(tmp_path / "filled")
    flushed_store = FakeStore(tmp_path / "flushed")
    external_pipeline = populated_store.pipeline()
    for key in ("leaderboard:std", "relaxboard:ctb:de", "leaderboard:std:xx", "other"):
        external_pipeline.zadd(key, dict.fromkeys("2349", 5))
    external_pipeline.execute()

    def repair_and_read_boards(as_of, store):
        delivery.repair_live_store(
            spark, data_dir, out_dir=out_dir, as_of=as_of, connect=store.connect
        )
        sorted_sets = {
            key: value
            for key, value in store.content().items()
            if isinstance(value, dict)
        }
        assert len(store.content()) - len(sorted_sets) == 35
        return {key: "".join(sorted(members)) for key, members in sorted_sets.items()}

    managed_boards = {
        "leaderboard:std": "1",
        "leaderboard:std:de": "1",
        "country_list": "DE",
    }
    assert repair_and_read_boards(T, populated_store) == managed_boards | {
        "leaderboard:std": "19",
        "relaxboard:ctb:de": "249",
        "leaderboard:std:xx": "2349",
        "other": "2349",
    }
    assert repair_and_read_boards(T + 1800, flushed_store) == managed_boards


def test_jdbc_partitions_are_balanced_across_id_gaps_and_capped_at_initial_max_id(
    spark, tables, live
):
    ids = [*range(20), *range(500_000_000, 500_000_900), *range(2**62, 2**62 + 80)]
    url = live(tables(scores=map(play, ids)), SCORE_TABLES[0]).database.url
    source = DatabaseTables(DatabaseConfig(spark, url, connections=8))
    scores_df = source.read(SCORE_TABLES[0])
    execute(source.database, f'INSERT INTO scores ("id") VALUES ({2**62 + 80})')
    partition_sizes = collect_sorted_values(
        scores_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert (
        sum(partition_sizes) == 1000
        and len(partition_sizes) == 8
        and max(partition_sizes) <= 1.5 * 1000 / 8
    )
    assert source.as_of_now().read(SCORE_TABLES[0]).count() == 1001
