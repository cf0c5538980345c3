"""Command-line interface: ``tempoboard JOB --data-dir FOLDER [options]``.

A job's options are derived from its keyword parameters. Each can also be set with an environment
variable, e.g. ``TEMPOBOARD_DATA_DIR`` for ``--data-dir``, to keep passwords out of the process
list.
"""

import argparse
import dataclasses
import inspect
import logging
import os
import pkgutil
import time
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tempoboard.catalog import JOBS
from tempoboard.session import build_session
from tempoboard.settings import Publishing
from tempoboard.storage.scratch import scratch_scope
from tempoboard.streaming.runner import Follow, Replay


def _parse_timestamp(text: str) -> int | None:
    return None if text == "now" else int(text)


def _numbers(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split(",")))


def _add_option(
    parser: argparse.ArgumentParser, name: str, required: bool = False, **kwargs
) -> None:
    env_var = f"TEMPOBOARD_{name.upper()}"
    if env_var in os.environ:
        required, kwargs["default"] = False, os.environ[env_var]
    parser.add_argument(f"--{name.replace('_', '-')}", required=required, **kwargs)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    if name == "data_dir":
        _add_option(
            parser, name, required=True, help="folder or JDBC URL of the source tables"
        )
    elif name == "out_dir":
        _add_option(
            parser, name, required=True, help="folder for stored tables and job state"
        )
    elif name == "as_of":
        _add_option(
            parser,
            name,
            required=True,
            type=_parse_timestamp,
            help="epoch seconds, or 'now'",
        )
    elif name == "last_day":
        _add_option(
            parser,
            name,
            required=True,
            type=int,
            help="a UTC midnight in epoch seconds",
        )
    elif name in ("connect", "post_notice", "sink"):
        is_required = default is parameter.empty
        _add_option(
            parser,
            name,
            is_required,
            type=pkgutil.resolve_name,
            metavar="MODULE:FUNCTION",
        )
    elif name == "publishing":
        for field in dataclasses.fields(Publishing):
            _add_option(
                parser, field.name, default=field.default, help="default: '%(default)s'"
            )
    elif name == "delivery":
        _add_option(
            parser,
            "every_seconds",
            type=int,
            help="keep running instead of catching up",
        )
        _add_option(
            parser, "replay_batches", type=int, help="replay finished tables instead"
        )
    elif isinstance(default, bool):
        parser.add_argument(f"--{name.replace('_', '-')}", action="store_true")
    elif isinstance(default, tuple):
        _add_option(parser, name, type=_numbers, default=default, metavar="N,N,...")
    else:
        arg_type = str if isinstance(default, str) else int
        _add_option(
            parser, name, type=arg_type, default=default, help="default: %(default)s"
        )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tempoboard", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in _get_job_parameters(job):
            _add_parameter(subparser, parameter)
        _add_option(subparser, "scratch_dir", help="sets spark.checkpoint.dir")
        _add_option(
            subparser, "save_to", help="new folder for the result; else a part is shown"
        )
        _add_option(
            subparser, "save_as", choices=["parquet", "csv", "json"], default="parquet"
        )
    return parser


def get_job_arguments(options: argparse.Namespace) -> dict[str, object]:
    """Return the keyword arguments for the selected job, excluding the Spark session."""
    values = dict(vars(options))
    param_names = [
        parameter.name for parameter in _get_job_parameters(JOBS[options.job])
    ]
    if "publishing" in param_names:
        values["publishing"] = Publishing(
            *[values[f.name] for f in dataclasses.fields(Publishing)]
        )
    if "delivery" in param_names:
        replay_batches = options.replay_batches
        values["delivery"] = (
            Replay(replay_batches) if replay_batches else Follow(options.every_seconds)
        )
    elif "as_of" in param_names and options.as_of is None:
        # Streaming jobs read the wall clock per micro-batch; other jobs use one fixed timestamp.
        values["as_of"] = int(time.time())
    return {name: values[name] for name in param_names}


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job, save or show its result, and clean up its scratch data."""
    with scratch_scope(spark):
        result = JOBS[options.job](spark, **get_job_arguments(options))
        if options.save_to:
            result.write.save(options.save_to, format=options.save_as, header=True)
        else:
            result.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. The process exits with a non-zero status if the job fails."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tempoboard").setLevel(logging.INFO)
    spark_conf = (
        {"spark.checkpoint.dir": options.scratch_dir} if options.scratch_dir else {}
    )
    with build_session(f"tempoboard {options.job}", spark_conf) as spark:
        run(spark, options)
