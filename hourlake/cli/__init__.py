"""Land a web shop's action logs in an hourly Parquet lake, keep it healthy and report on it.

Any arguments can be kept in a settings file, one or more per line, and given as @FILE.
"""

import argparse
import logging
import shlex
from collections.abc import Sequence

from hourlake.cli import ingestion, results, upkeep
from hourlake.session import build_session


class _Parser(argparse.ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each sets ``run``, a function of the session and arguments."""
    parser = _Parser(prog="hourlake", description=__doc__, fromfile_prefix_chars="@")
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for group in (ingestion, upkeep, results):
        group.add_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("hourlake").setLevel(logging.INFO)
    args.run(build_session(f"hourlake {args.command}"), args)
