"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from probelake.cli import jobs, reports
from probelake.cli.options import Context, add_options
from probelake.runtime import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="probelake")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*jobs.COMMANDS, reports.report):
        summary = command.run.__doc__
        name = command.run.__name__.replace("_", "-")
        add_options(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("probelake").setLevel(logging.INFO)
    context = Context(build_session(), options)
    return options.run(context) or context.reading_status()
