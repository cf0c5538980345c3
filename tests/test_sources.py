"""Tests for source schema validation and lossless round trips of CSV dumps."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tempoboard.plans import housekeeping
from tempoboard.sources import dumps, open_tables
from tempoboard.sources.schemas import DATABASE_TABLES, RAP_LOGS, USER_BADGES
from tempoboard.sources.tables import MissingTableError
from tempoboard.storage.spec import SchemaError
from tempoboard.workspace import Workspace
from tests.support import make_log_entry, query_rows, rows_of


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ("1L AS user_id", "badge should be int but is missing"),
        ("1 AS user_id, 1 AS badge", "but is int"),
    ],
)
def test_missing_or_mistyped_column_raises_schema_error(
    spark, tmp_path, columns, complaint
):
    spark.sql(f"SELECT {columns}").write.parquet(str(tmp_path / "user_badges.parquet"))
    with pytest.raises(SchemaError, match=complaint):
        open_tables(spark, tmp_path).read(USER_BADGES)


def test_undeclared_columns_are_dropped(spark, tmp_path):
    spark.sql("SELECT 7 AS badge, 0 AS id, 1L AS user_id").write.parquet(
        str(tmp_path / "user_badges.parquet")
    )
    assert rows_of(open_tables(spark, tmp_path).user_badges) == [(1, 7)]


def test_loaded_dumps_match_source_tables_and_malformed_records_are_rejected(
    spark, crowded, tmp_path, out_dir
):
    source = open_tables(spark, crowded)
    for spec in DATABASE_TABLES:
        dumps.write_dump(source.read(spec), dumps.get_dump_path(tmp_path, spec))
    # Deliberately malformed: too many fields, integer overflow, too few fields, non-numeric text.
    malformed_lines = ["1,2,3", "1,99999999999", "5", "one,36"]
    Path(dumps.get_dump_path(tmp_path, USER_BADGES), "more.csv").write_text(
        "\n".join(["user_id,badge", *malformed_lines])
    )

    totals = housekeeping.load_source_dumps(spark, str(tmp_path), out_dir=out_dir)
    workspace = Workspace.open(spark, out_dir, out_dir)
    for spec in DATABASE_TABLES:
        assert rows_of(workspace.read(spec)) == rows_of(source.read(spec)), spec.name
    actual = rows_of(workspace.read(housekeeping.REJECTED_RECORDS))
    assert actual == [("user_badges", line) for line in malformed_lines]

    column_metrics = {row[:2]: row[2:] for row in rows_of(totals)}
    for table, column, rejected_count, control_total_expr in [
        ("user_badges", "badge", 4, "sum(badge)"),
        ("scores_ap", "id", 0, "sum(id)::DECIMAL(38, 0)"),
        ("scores", "pp", 0, "count(DISTINCT pp)"),
        ("users", "username", 0, "sum(strlen(username))"),
    ]:
        sql = f"SELECT count(*), {rejected_count}, count(*) - count({column}), {control_total_expr} FROM {table}"
        assert [column_metrics[table, column]] == query_rows(crowded, sql)


def test_dump_round_trip_preserves_arbitrary_text(spark, tables, tmp_path):
    # Synthetic strings that CSV dialects often corrupt.
    texts = [
        None,
        "",
        "null",
        '"',
        '""',
        '"a"',
        "\\",
        '\\"',
        " a ",
        " ",
        "\t",
        "a,b",
        "#",
        "\\N",
    ]
    texts += ["\n", "\r", "a\r\nb", "a\n\nb\n", "\ufeffa", "é🎵", "x" * 50_000]
    data_dir = tables(
        rap_logs=[
            make_log_entry(id, text=text, through=text) for id, text in enumerate(texts)
        ]
    )
    rap_logs = open_tables(spark, data_dir).rap_logs
    dumps.write_dump(rap_logs, dumps.get_dump_path(tmp_path, RAP_LOGS))
    actual = rows_of(dumps.read_dump(spark, tmp_path, RAP_LOGS))
    assert actual == [(*row, None) for row in rows_of(rap_logs)]


def test_missing_dump_raises_error(spark, tmp_path):
    with pytest.raises(MissingTableError, match="user_badges"):
        dumps.read_dump(spark, tmp_path, USER_BADGES)


@pytest.mark.parametrize("header", ["badge,user_id", "user_id", "user_id,badge,extra"])
def test_header_mismatch_raises_error(spark, tmp_path, header):
    Path(dumps.get_dump_path(tmp_path, USER_BADGES)).write_text(f"{header}\n1,2\n")
    with pytest.raises(Py4JJavaError, match="header"):
        dumps.read_dump(spark, tmp_path, USER_BADGES).collect()
