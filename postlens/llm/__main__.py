"""``python -m postlens.llm NAME TABLES OUTPUT`` runs a predefined corpus query and writes its result."""

import argparse
import inspect
from collections.abc import Sequence

from postlens.llm import queries
from postlens.session import build_session
from postlens.sources.folders import require_no_path_overlap
from postlens.sources.tables import store_table

QUERIES = {
    name: member
    for name, member in inspect.getmembers(queries, inspect.isfunction)
    if member.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="postlens.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "--setting",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="for Spark",
    )
    commands = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in QUERIES.items():
        command = commands.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.add_argument(
            "tables", help="the folder with documents, labels, embeddings and benchmark"
        )
        command.add_argument("output", help="where to store the result")
    args = parser.parse_args(argv)
    spark = build_session(dict(args.setting))
    require_no_path_overlap(spark, args.output, args.tables)
    store_table(QUERIES[args.name](spark, args.tables), args.output)


if __name__ == "__main__":
    main()
