"""Run one corpus query and write its result: ``python -m kinetrace.llm <query> <tables> <output>``."""

import argparse
import inspect
from collections.abc import Sequence

from kinetrace.llm import queries
from kinetrace.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="kinetrace.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "tables",
                help="the folder that holds documents.parquet and the other tables",
            )
            subparser.add_argument(
                "output", help="a new folder for the result, as Parquet"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = session_builder().getOrCreate()
    args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
