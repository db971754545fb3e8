"""Command-line interface: ``python -m barloom list`` and ``python -m barloom run NAME INPUT``."""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import os
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom import plans
from barloom.session import create_local_session
from barloom.sources.outputs import Outputs
from barloom.storage import Location


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``barloom.plans`` whose first parameters are a session and an input path."""
    input_params = ("data_dir", "files_dir", "csv_file")
    modules = (
        importlib.import_module(f"{plans.__name__}.{m.name}")
        for m in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2]
        in (["spark", param] for param in input_params)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    entry_points = discover_entry_points()
    parser = argparse.ArgumentParser(
        prog="barloom", description="Analytics for many market series, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every query and job")
    run_parser = subparsers.add_parser("run", help="run a query or job")
    run_parser.add_argument("name", choices=entry_points, metavar="NAME")
    run_parser.add_argument(
        "input", help="the folder of input tables or of delivered files, or a bulk file"
    )
    run_parser.add_argument(
        "--output",
        help="a folder for the job's tables and its result; without it, rows are shown",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_option,
        metavar="KEY=VALUE",
        help="a parameter",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, function in entry_points.items():
            print(f"{name:28} {inspect.getdoc(function).splitlines()[0]}")
        return
    function = entry_points[args.name]
    options = dict(args.set)
    parameters = list(inspect.signature(function).parameters)[2:]
    if unknown := sorted(options.keys() - parameters):
        run_parser.error(
            f"{args.name} has no parameter {', '.join(unknown)}; it takes: {', '.join(parameters) or 'none'}"
        )
    if args.output and "output_dir" in parameters:
        options["output_dir"] = args.output
    spark = _get_or_create_session()
    result_df = function(spark, args.input, **options)
    if args.output:
        Outputs(Location(spark, args.output)).write("result", result_df)
    else:
        result_df.show(truncate=False)


def _option(text: str) -> tuple[str, object]:
    key, _, value = text.partition("=")
    try:
        return key, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return key, value


def _get_or_create_session() -> SparkSession:
    """The session that is running or that spark-submit has configured, or else a local one."""
    configured = SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ
    return SparkSession.builder.getOrCreate() if configured else create_local_session()
