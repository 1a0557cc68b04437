"""Run a corpus query on a data directory."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kerbstone.catalog import writes_tables, get_public_functions
from kerbstone.llm import queries
from kerbstone.session import local_session, open_session, configure_shuffle_partitions


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, setting `query` to the selected function."""
    parser = ArgumentParser(prog="python -m kerbstone.llm", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in get_public_functions(queries).items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data", required=True, help="a folder of Parquet tables"
        )
        subparser.add_argument(
            "--output", help="a new folder; without one, the first rows are shown"
        )
        subparser.set_defaults(query=query)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the query and write or show its result."""
    configure_shuffle_partitions(spark, args.data)
    if writes_tables(args.query):
        args.query(spark, args.data, output=args.output).show()
    elif args.output:
        args.query(spark, args.data).write.parquet(args.output)
    else:
        args.query(spark, args.data).show()


if __name__ == "__main__":
    arguments = parse_args()
    with (
        local_session(arguments.local) if arguments.local else open_session()
    ) as session:
        run(session, arguments)
