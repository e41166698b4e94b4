"""Command-line interface: one subcommand per job, with the job's parameters as its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from hourloom import catalogue, storage
from hourloom.defaults import Box
from hourloom.errors import JobError
from hourloom.functions.times import UTC
from hourloom.report import JobReport, log
from hourloom.session import build_session
from hourloom.sinks.layout import observe_row_count


def _write_result(name: str, df: DataFrame, output: str) -> JobReport:
    """Write a query result as a new version of the Parquet dataset `output`."""
    df, get_row_count = observe_row_count(df)
    with storage.create_version(df.sparkSession, output) as version_dir:
        df.write.parquet(version_dir)
    return JobReport(name, output, {"rows_written": get_row_count()})


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> JobReport:
    """Run the named query on a directory of input tables and write its result as Parquet."""
    queries = catalogue.discover_queries()
    if name not in queries:
        raise JobError(
            f"there is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return _write_result(name, queries[name](spark, data_dir), output)


def as_command(
    query: Callable[[SparkSession, str], DataFrame],
) -> Callable[..., JobReport]:
    """Create a job that runs `query` on a directory of input tables and writes its result."""

    def command(spark: SparkSession, data_dir: str, output: str) -> JobReport:
        return _write_result(query.__name__, query(spark, data_dir), output)

    command.__doc__ = query.__doc__
    return command


def instant(text: str) -> datetime:
    """Parse an ISO timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def box(text: str) -> Box:
    """Parse a bounding box given as 'west,south,east,north' in degrees."""
    return Box(*map(float, text.split(",")))


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if get_origin(param_type) is Literal:
        return kwargs | {"choices": get_args(param_type)}
    if get_origin(param_type) is list:
        return kwargs | {"nargs": "*"}
    converters = {datetime: instant, date: date.fromisoformat, Box: box}
    return kwargs | {"type": converters.get(param_type, param_type)}


def build_parser(
    commands: dict[str, Callable[..., JobReport]],
) -> argparse.ArgumentParser:
    """Build a parser with subcommands and help text from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="hourloom", description="Jobs for hourly station data."
    )
    parser.add_argument(
        "--master", help="for example local[8]; leave it out under spark-submit"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, job in commands.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            command, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(option, **_build_argument_kwargs(parameter))
    return parser


def main(
    argv: Sequence[str] | None = None,
    commands: dict[str, Callable[..., JobReport]] | None = None,
) -> int:
    """Run a command and print its report as one line of JSON. Return 1 if the job failed."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    commands = commands or catalogue.discover_jobs() | {"run-query": run_query}
    options = vars(build_parser(commands).parse_args(argv))
    command = options.pop("command")
    spark_conf = dict(setting.partition("=")[::2] for setting in options.pop("conf"))
    spark = build_session(options.pop("master"), spark_conf)
    try:
        print(commands[command](spark, **options).to_json())
    except (JobError, PySparkException, Py4JError) as error:
        log.error(
            "%s failed: %s", command, error, exc_info=not isinstance(error, JobError)
        )
        return 1
    return 0
