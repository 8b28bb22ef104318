"""Command-line interface. Each command is a function whose parameters define its options."""

import argparse
import inspect
import logging
import sys
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from reeltrace.commands import COMMANDS
from reeltrace.errors import ReeltraceError
from reeltrace.session import build_session
from reeltrace.storage.versions import publish

Commands = Mapping[str, Sequence[Callable]]

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

_OPTION_HELP = {
    "data_dir": "folder with the input tables, each as TABLE.parquet",
    "landing_dir": "folder in which new Parquet files land, each table's under TABLE.parquet/",
    "output": "folder for what the job stores",
    "every": 'keep running, with an increment at this interval, such as "1 minute"; otherwise stop when caught up',
    "client": "only the dumps of this client",
    "day": "the day of the dumps, as yyyy-mm-dd",
    "resume": "leave out the dumps that the output holds already, unless a failed table can be read now",
    "run_time": "the time of the run with its zone, such as 2025-04-21T00:00Z",
}


def _command_name(function: Callable) -> str:
    return function.__name__.replace("_", "-")


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    # Require an output path: the default is a scratch folder that is removed when this process exits.
    required = parameter.default is parameter.empty or parameter.name == "output"
    kwargs = {"required": True} if required else {"default": parameter.default}
    kwargs["help"] = _OPTION_HELP.get(
        parameter.name, None if required else "default: %(default)s"
    )
    if typing.get_origin(param_type) is tuple:
        kwargs["nargs"] = "+"
    if typing.get_origin(param_type) in (tuple, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    kwargs |= (
        {"action": "store_true"}
        if param_type is bool
        else {"type": _PARSERS[param_type]}
    )
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _format_command_overview(commands: Commands) -> str:
    lines = []
    for topic, functions in commands.items():
        lines.append(f"\n{topic}:")
        lines += [
            f"  {_command_name(function):24}{inspect.getdoc(function).splitlines()[0]}"
            for function in functions
        ]
    return "\n".join(lines).replace("``", "")


def build_parser(
    commands: Commands = COMMANDS, program: str = "reeltrace"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function in ``commands``."""
    parser = argparse.ArgumentParser(
        prog=program,
        epilog=_format_command_overview(commands),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in (
        function for functions in commands.values() for function in functions
    ):
        command = subparsers.add_parser(
            _command_name(function),
            description=inspect.getdoc(function).replace("``", ""),
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(command, parameter)
        command.add_argument(
            "--result",
            help="publish the resulting table in this folder instead of showing its top",
        )
        command.set_defaults(function=function)
    return parser


def main(
    arguments: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> int:
    """Run one command and return its exit code: 0 on success, 1 if the job raises ``ReeltraceError``."""
    options = vars((parser or build_parser()).parse_args(arguments))
    function = options.pop("function")
    destination = options.pop("result")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = function(spark or build_session(), **options)
        if destination:
            publish(result, destination)
        else:
            result.show(truncate=60)
    except ReeltraceError as error:
        print(f"reeltrace: {error}", file=sys.stderr)
        return 1
    return 0
