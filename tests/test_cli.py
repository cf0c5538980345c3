"""Tests for parsing CLI options into job arguments and saving job output."""

import json
import time

import pytest

from tempoboard import cli
from tempoboard.settings import Publishing
from tempoboard.streaming.runner import Follow, Replay
from tests.support import T, rating, rows_of, user


def parse_job_arguments(command):
    return cli.get_job_arguments(cli.build_parser().parse_args(command.split()))


def test_cli_options_map_to_job_arguments():
    assert parse_job_arguments(
        "run_cycle --data-dir in --out-dir out --as-of 5 --site-prefix web:"
    ) == {
        "data_dir": "in",
        "out_dir": "out",
        "as_of": 5,
        "publishing": Publishing(site_prefix="web:"),
    }


@pytest.mark.parametrize("missing", ["--data-dir", "--out-dir", "--as-of"])
def test_missing_required_option_exits_with_error(missing, capsys):
    provided_options = [
        f"{option} 1"
        for option in ("--data-dir", "--out-dir", "--as-of")
        if option != missing
    ]
    with pytest.raises(SystemExit):
        parse_job_arguments(f"run_cycle {' '.join(provided_options)}")
    assert f"required: {missing}" in capsys.readouterr().err


def test_environment_variables_provide_option_defaults(monkeypatch):
    monkeypatch.setenv("TEMPOBOARD_DATA_DIR", "ignored")
    monkeypatch.setenv("TEMPOBOARD_AS_OF", "7")
    assert parse_job_arguments("site_totals --data-dir in") == {
        "data_dir": "in",
        "as_of": 7,
    }


def test_as_of_now_is_resolved_for_batch_jobs_and_deferred_for_streams():
    actual = parse_job_arguments("site_totals --data-dir in --as-of now")["as_of"]
    assert actual == pytest.approx(time.time(), abs=60)
    stream_command = "stream_trending --data-dir in --out-dir out --as-of now"
    follow_args = parse_job_arguments(f"{stream_command} --every-seconds 30")
    assert (follow_args["as_of"], follow_args["delivery"]) == (None, Follow(30))
    assert parse_job_arguments(f"{stream_command} --replay-batches 5")[
        "delivery"
    ] == Replay(5)


def test_callable_options_are_resolved_from_import_paths():
    callable_options = "--connect time:time --post-notice json:loads"
    command = f"run_live_cycle --data-dir in --out-dir out --as-of 1 {callable_options}"
    assert (
        parse_job_arguments(command)["connect"],
        parse_job_arguments(command)["post_notice"],
    ) == (time.time, json.loads)


def test_saves_result_as_csv(spark, tables, out_dir):
    data_dir = tables(users=[user(1)], user_stats=[rating(1)])
    command = f"global_leaderboard --data-dir {data_dir} --as-of {T} --save-to {out_dir} --save-as csv"
    cli.run(spark, cli.build_parser().parse_args(command.split()))
    assert rows_of(spark.read.csv(out_dir, header=True), "user_id", "rank") == [
        ("1", "1")
    ]
