"""Command-line interface. Arguments and help text are derived from the functions in ``authpulse.commands``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime
from typing import get_args

from authpulse.commands import COMMANDS
from authpulse.scaling.scratch import scratch_scope
from authpulse.session import build_session

_EXIT_BAD_INPUT = 2


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job.

    Positional parameters become positional arguments, and keyword-only parameters become options.
    """
    parser = argparse.ArgumentParser(
        prog="authpulse", description="Prior-authorization analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _session, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    type_args = get_args(parameter.annotation)
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, choices=type_args or None)
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.annotation == Sequence[str]:
        parser.add_argument(option, nargs="+", default=parameter.default)
    else:
        converter = datetime.fromisoformat if datetime in type_args else str
        parser.add_argument(option, type=converter, default=parameter.default)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("authpulse").setLevel(logging.INFO)
    try:
        with scratch_scope():
            return command(build_session(), **args) or 0
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"authpulse: {error}", file=sys.stderr)
        return _EXIT_BAD_INPUT
