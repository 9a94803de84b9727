"""Command-line interface. Arguments and help are generated from the functions in ``commands``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from wardbook import session
from wardbook.cli import commands
from wardbook.jobs.refresh import RefreshFailed
from wardbook.operators.quality import TooFewRows
from wardbook.sources.lock import AlreadyRunning

# Errors reported with a short message. Any other exception propagates with a stack trace.
_EXPECTED_ERRORS = (
    AlreadyRunning,
    AnalysisException,
    commands.NotPassed,
    FileExistsError,
    FileNotFoundError,
    RefreshFailed,
    TooFewRows,
    ValueError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 on an expected error or failed check, else 0."""
    args = vars(_build_parser().parse_args(argv))
    command, master, output_path = (
        args.pop(name) for name in ("run", "master", "output")
    )
    spark_conf = dict(setting.split("=", 1) for setting in args.pop("conf"))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardbook").setLevel(logging.INFO)
    try:
        for df in command(session.start(master, spark_conf), **args) or ():
            _write_output(df, output_path)
    except _EXPECTED_ERRORS as error:
        print(f"wardbook: {error}", file=sys.stderr)
        return 1
    return 0


def _write_output(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
        return
    json_df = df.selectExpr("to_json(struct(*), map('ignoreNullFields', 'false'))")
    # Iterate by partition so that large results print in full without exhausting driver memory.
    for (line,) in json_df.toLocalIterator(prefetchPartitions=True):
        print(line)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardbook", description="Hospital analytics on Apache Spark."
    )
    parser.add_argument("--master", help="Spark master URL; by default spark-submit's")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--output", help="a new folder for the result, as Parquet, not printed"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.COMMANDS:
        _add_subcommand(subparsers, command).set_defaults(run=command)

    report_parser = subparsers.add_parser(
        "report", help="Run a standard report or a ready answer."
    )
    report_parser.add_argument("warehouse", help=commands.HELP["warehouse"])
    report_subparsers = report_parser.add_subparsers(required=True, metavar="REPORT")
    for func in commands.REPORTS:
        _add_subcommand(report_subparsers, func).set_defaults(
            run=commands.report, function=func
        )
    return parser


def _add_subcommand(subparsers, func: Callable) -> argparse.ArgumentParser:
    """Add a subcommand based on the signature of ``func``, skipping its first parameter.

    Keyword-only parameters become options; the rest become positional arguments.
    """
    description = inspect.getdoc(func)
    name = func.__name__.replace("_", "-")
    summary = description.splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=description)
    hints = get_type_hints(func)
    for parameter in list(inspect.signature(func).parameters.values())[1:]:
        options = {
            **_get_argument_options(hints[parameter.name]),
            "help": commands.HELP.get(parameter.name),
        }
        if parameter.name in commands.CHOICES:
            choices = commands.CHOICES[parameter.name]
            options.update(
                choices=choices, metavar=parameter.name, help="from: %(choices)s"
            )
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = f"--{parameter.name.replace('_', '-')}"
            if type(parameter.default) in (int, float, str):
                options["help"] = "default: %(default)s"
            parser.add_argument(flag, default=parameter.default, **options)
        else:
            parser.add_argument(parameter.name, **options)
    return parser


def _get_argument_options(hint: type) -> dict:
    if get_origin(hint) is UnionType:
        (hint,) = set(get_args(hint)) - {NoneType}
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(hint) is Sequence:
        return {"nargs": "+"}
    return {"type": date.fromisoformat if hint is date else hint}
