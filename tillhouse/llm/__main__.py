"""CLI entry point: ``python -m tillhouse.llm <query> <corpus folder> [--output FOLDER]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillhouse.llm.queries import QUERIES
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description="Run one operator on a corpus."
    )
    subparsers = parser.add_subparsers(title="queries", metavar="query", required=True)
    for query in QUERIES:
        query_parser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        query_parser.add_argument(
            "corpus", help="folder that holds each table as <name>.parquet"
        )
        query_parser.add_argument(
            "--output",
            help="new folder to write the result to, instead of showing its first rows",
        )
        query_parser.set_defaults(query=query)
    args = parser.parse_args(argv)

    result_df = args.query(build_session(args.query.__name__), args.corpus)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
