"""Run a corpus query on a directory of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from cellwake.llm import queries
from cellwake.session import build_session
from cellwake.sources import writers


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="python -m cellwake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "tables"]:
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument(
                "--tables", required=True, help="folder of the input tables"
            )
            subparser.add_argument(
                "--result", required=True, help="folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    writers.write_table(args.query(build_session(), args.tables), args.result)


if __name__ == "__main__":
    main()
