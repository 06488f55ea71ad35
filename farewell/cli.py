"""Run a job from the command line. Job parameters map to options: ``since`` becomes ``--since``.

A dataclass parameter, such as a streaming config, expands to one option per field.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import UTC, datetime
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame

from farewell.plans import (
    audits,
    database,
    evaluation,
    landing,
    profiles,
    providers,
    refresh,
    reports,
    riders,
    scoring,
    series,
    sketches,
    training,
    uploads,
    windows,
)
from farewell.session import build_session
from farewell.sources.csv_files import write_csv
from farewell.sources.database import Database, append_once
from farewell.streaming import demand
from farewell.streaming import riders as live_riders
from farewell.streaming import uploads as live_uploads

Job = Callable[..., DataFrame]

_PROFILE_MODULES = (profiles, series, scoring, refresh)
_BATCH_MODULES = (
    landing,
    uploads,
    database,
    riders,
    providers,
    windows,
    reports,
    audits,
    sketches,
)
_MODEL_MODULES = (training, evaluation)
_STREAM_MODULES = (live_riders, demand, live_uploads)

# A job is any public function defined in these modules whose first parameter is ``spark``.
JOBS: dict[str, Job] = {
    name: function
    for module in (
        *_PROFILE_MODULES,
        *_BATCH_MODULES,
        *_MODEL_MODULES,
        *_STREAM_MODULES,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and next(iter(inspect.signature(function).parameters)) == "spark"
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the selected job, then save its result or show the first rows."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    if args.save_table and not args.jdbc_url:
        parser.error("--save-table needs --jdbc-url")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("farewell").setLevel(logging.INFO)
    job = jobs[args.job]
    result_df = job(
        build_session(),
        **{parameter.name: _value(parameter, args) for parameter in _parameters(job)},
    )
    if args.save_parquet:
        result_df.write.parquet(args.save_parquet)
    elif args.save_csv:
        write_csv(result_df, args.save_csv)
    elif args.save_table:
        append_once(result_df, _database(args), args.save_table)
    else:
        result_df.show(truncate=False)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farewell", description="Run one job. Times are UTC."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _parameters(job):
            _add_option(subparser, parameter)
        _add_destinations(
            subparser, needs_database="database" in inspect.signature(job).parameters
        )
    return parser


def _parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    option_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    if option_type is Database:
        return
    if is_dataclass(option_type):
        for field in inspect.signature(option_type).parameters.values():
            _add_option(parser, field)
    elif parameter.name == "clock":
        now = datetime.now(UTC).replace(tzinfo=None)
        parser.add_argument(
            flag,
            type=datetime.fromisoformat,
            default=now,
            help="default: the present time",
        )
    elif option_type is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, required=True)
    else:
        converter = {datetime: datetime.fromisoformat, int: int, float: float}.get(
            option_type, str
        )
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            flag, type=converter, default=parameter.default, help=help_text
        )


def _add_destinations(parser: argparse.ArgumentParser, needs_database: bool) -> None:
    output_group = parser.add_argument_group(
        "saving the result"
    ).add_mutually_exclusive_group()
    output_group.add_argument(
        "--save-parquet", metavar="FOLDER", help="write it to a new folder as Parquet"
    )
    output_group.add_argument(
        "--save-csv", metavar="FOLDER", help="write it to a new folder as CSV"
    )
    output_group.add_argument(
        "--save-table",
        metavar="TABLE",
        help="append it to a database table, by column name",
    )
    jdbc_group = parser.add_argument_group("database")
    jdbc_group.add_argument("--jdbc-url", required=needs_database)
    jdbc_group.add_argument(
        "--jdbc-properties",
        metavar="FILE",
        help="lines of name=value, such as user and password",
    )
    jdbc_group.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="default: %(default)s",
    )


def _database(args: argparse.Namespace) -> Database:
    lines = (
        Path(args.jdbc_properties).read_text().splitlines()
        if args.jdbc_properties
        else []
    )
    return Database(
        args.jdbc_url,
        dict(line.split("=", 1) for line in lines if line),
        args.connections,
    )


def _value(parameter: inspect.Parameter, args: argparse.Namespace) -> object:
    if parameter.annotation is Database:
        return _database(args)
    if is_dataclass(parameter.annotation):
        fields = inspect.signature(parameter.annotation).parameters
        return parameter.annotation(**{name: getattr(args, name) for name in fields})
    return getattr(args, parameter.name)
