"""Command-line interface: ``python -m fleetlens <job> --data <folder> [options]``.

Each job function in ``plans`` and ``streaming`` becomes a subcommand, with its keyword parameters as options.
"""

import argparse
import functools
import importlib
import inspect
import json
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from types import NoneType, UnionType

from pyspark.sql import DataFrame

from fleetlens import plans, streaming
from fleetlens.session import build_session


@functools.cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all job functions and return them keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter.

    Lists are passed by repeating the option, mappings as JSON, datetimes in ISO format and None as an empty string.
    """
    annotation = parameter.annotation
    allowed_types = (
        typing.get_args(annotation)
        if isinstance(annotation, UnionType)
        else [annotation]
    )
    base_type = typing.get_origin(allowed_types[0]) or allowed_types[0]
    converter = {Sequence: str, Mapping: json.loads, datetime: _utc_time}.get(
        base_type, base_type
    )

    def parse_value(text: str):
        return None if text == "" and NoneType in allowed_types else converter(text)

    kwargs_by_type = {
        bool: {"action": "store_true"},
        Sequence: {"action": "append", "type": parse_value},
    }
    default_help = (
        None
        if parameter.default in (None, parameter.empty)
        else f"default: {parameter.default}"
    )
    parser.add_argument(
        "--" + parameter.name.removesuffix("_dir").replace("_", "-"),
        dest=parameter.name,
        default=argparse.SUPPRESS,
        required=parameter.default is parameter.empty,
        help=(
            "folder for the tables that the job writes"
            if parameter.name == "out_dir"
            else default_help
        ),
        **kwargs_by_type.get(base_type, {"type": parse_value}),
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetlens", description="Inventory, audit and plan a server fleet."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="<job>", required=True)
    for name, job in sorted(jobs().items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the input tables"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print without --save",
        )
        subparser.add_argument(
            "--master", help="Spark master; by default that of spark-submit, else local"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, output_path, num_rows, master = (
        options.pop(name) for name in ("job", "save", "show", "master")
    )
    result = job(build_session(master), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=80)
