"""Command-line interface that exposes each query and job as a subcommand, with its keyword arguments as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from launchcast import plans, streaming
from launchcast.session import create_session
from launchcast.sources.workspace import MissingOutputError

PACKAGES = (plans, streaming)
MAX_DISPLAY_ROWS = 30


def discover_commands(
    packages: Sequence[ModuleType] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``packages`` whose first parameters are ``(spark, data_dir)``, keyed by name."""
    commands = {}
    for package in packages:
        for _, name, _ in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            if name != f"{plans.__name__}.inputs":
                functions = inspect.getmembers(
                    importlib.import_module(name), inspect.isfunction
                )
                commands |= {
                    key: function
                    for key, function in functions
                    if _is_command(function, name)
                }
    return dict(sorted(commands.items()))


def build_parser(packages: Sequence[ModuleType] = PACKAGES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function found by :func:`discover_commands`."""
    parser = argparse.ArgumentParser(
        prog="launchcast", description="Run one query or job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in discover_commands(packages).items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(function=function)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--local-cores", type=int, help="run on this many cores of this machine"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        for param in list(inspect.signature(function).parameters.values())[2:]:
            param_type = (typing.get_args(param.annotation) or [param.annotation])[0]
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if param_type is bool
                else {"type": param_type}
            )
            flag = "--" + param.name.replace("_", "-")
            subparser.add_argument(
                flag, default=param.default, help="default: %(default)s", **kwargs
            )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = PACKAGES
) -> None:
    """Run the selected command and show or save its result."""
    options = vars(build_parser(packages).parse_args(argv))
    function, local_cores, output_path = (
        options.pop(name) for name in ("function", "local_cores", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("launchcast").setLevel(logging.INFO)
    try:
        result = function(create_session(local_cores), **options)
    except MissingOutputError as error:
        raise SystemExit(str(error)) from error
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(MAX_DISPLAY_ROWS)


def _is_command(function: Callable, module_name: str) -> bool:
    is_public_definition = (
        function.__module__ == module_name and not function.__name__.startswith("_")
    )
    return is_public_definition and list(inspect.signature(function).parameters)[
        :2
    ] == ["spark", "data_dir"]
