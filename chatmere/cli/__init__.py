"""Command-line interface with one subcommand per job."""

import logging
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from chatmere.cli.commands import COMMANDS
from chatmere.cli.options import Invocation, build_parser
from chatmere.scratch import tidying_up

__all__ = ["main"]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, awaiting any streaming query so that a query failure fails the process."""
    options = build_parser(COMMANDS).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chatmere").setLevel(logging.INFO)
    with tidying_up():
        result = options.command(Invocation(options))
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
