"""Command-line entry point for the corpus operators."""

import sys

from reeltrace.cli import build_parser, main
from reeltrace.llm.commands import COMMANDS

if __name__ == "__main__":
    sys.exit(main(parser=build_parser(COMMANDS, "reeltrace.llm")))
