"""Run a corpus query or write token files. See ``python -m gradelake.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from gradelake.llm.queries import QUERIES, read_documents
from gradelake.llm.token_files import write_token_files
from gradelake.llm.tokenization import load_vocabulary
from gradelake.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(
        "folder", help="holds documents.parquet or embeddings.parquet"
    )
    parent_parser.add_argument("output", help="a new folder for the result")
    parser = argparse.ArgumentParser(prog="python -m gradelake.llm")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__, help=query.__doc__, parents=[parent_parser]
        )
        command.set_defaults(query=query)
    command = subparsers.add_parser(
        "tokens", help="Write binary token files.", parents=[parent_parser]
    )
    command.add_argument(
        "--tokenizer", help="a tokenizer file; by default one in TOKENIZER_DIR"
    )
    command.add_argument(
        "--end-id", type=int, default=2, help="the id after each document (2)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = build_session(f"gradelake {options.command}")
    if options.command == "tokens":
        vocabulary = load_vocabulary(spark, options.tokenizer, options.end_id)
        write_token_files(
            read_documents(spark, options.folder), options.output, vocabulary
        )
    else:
        options.query(spark, options.folder).write.parquet(options.output)


if __name__ == "__main__":
    main()
