"""Command-line interface that exposes each query as a subcommand and its keyword parameters as options."""

import argparse
import datetime
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from courtside.catalog import discover_queries
from courtside.plans.exports import export_csv
from courtside.reports.ad_hoc import run_sql
from courtside.session import start_session
from courtside.sources.store import Store

EXIT_REJECTED = 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run one query, then show or export its result. The exit status is 1 if a load was rejected."""
    commands = discover_queries() | {"sql": run_sql}
    parser = argparse.ArgumentParser(
        prog="courtside", description="Load, check and analyse basketball league data."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in commands.items():
        summary = inspect.getdoc(function).splitlines()[0]
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=summary), function
        )

    options = vars(parser.parse_args(argv))
    name, num_rows, export_path, explain = map(
        options.pop, ("command", "show", "export", "explain")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("courtside").setLevel(logging.INFO)
    spark = start_session()
    result = commands[name](spark, **options)
    if explain:
        result.explain("formatted")
    if export_path:
        print(export_csv({name: result}, Store(spark, export_path))[name])
    else:
        result.show(num_rows, truncate=60)
    return (
        EXIT_REJECTED
        if "published" in result.columns and not result.first().published
        else 0
    )


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        if parameter.kind is parameter.VAR_KEYWORD:
            continue
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
            continue
        param_type, *nullable = typing.get_args(parameter.annotation) or [
            parameter.annotation
        ]
        converter = (
            datetime.date.fromisoformat if param_type is datetime.date else param_type
        )
        type_kwargs = {
            "type": _parse_limit if param_type is int and nullable else converter
        }
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            help="default: %(default)s",
            **(
                {"action": argparse.BooleanOptionalAction}
                if param_type is bool
                else type_kwargs
            ),
        )
    parser.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    parser.add_argument(
        "--export",
        metavar="STORE",
        help="publish the whole result there as CSV and print its folder",
    )
    parser.add_argument(
        "--explain",
        action="store_true",
        help="also print the physical plan of the result",
    )


def _parse_limit(text: str) -> int | None:
    return None if text == "all" else int(text)
