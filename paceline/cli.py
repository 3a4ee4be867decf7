"""Command-line interface generated from the function signatures in :mod:`paceline.commands`."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException

from paceline import commands
from paceline.session import build_session

_PREVIEW_ROW_COUNT = 20


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and either preview its result or write it to Parquet."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command, master, result_path = (
        options.pop(key) for key in ("command", "master", "save")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("paceline").setLevel(logging.INFO)
    spark = build_session(f"paceline {command.__name__}", master)
    try:
        result = command(spark, **options)
    except (ValueError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(_PREVIEW_ROW_COUNT, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function in :mod:`paceline.commands`."""
    parser = argparse.ArgumentParser(
        prog="paceline",
        description="Spark jobs for GPS tracks, ride efforts and blog posts.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in inspect.getmembers(commands, inspect.isfunction):
        if command.__module__ == commands.__name__ and not name.startswith("_"):
            summary = inspect.getdoc(command)
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=summary, description=summary
            )
            _add_arguments(subparser, command)
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., object]
) -> None:
    type_hints = typing.get_type_hints(command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        arg_type = (*typing.get_args(type_hints[name]), type_hints[name])[0]
        flag = "--" + name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(name, type=arg_type)
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            default = parameter.default
            parser.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default}"
            )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--master", help="Spark master, unless run through spark-submit"
    )
    parser.set_defaults(command=command)
