"""Parking-ticket analytics on Apache Spark."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbstone import catalog
from kerbstone.jobs import ingest, reports
from kerbstone.plans.offenders.repeat import REPEAT_THRESHOLD
from kerbstone.plans.tickets import PREPARED_SETTING
from kerbstone.session import local_session, open_session, configure_shuffle_partitions
from kerbstone.sources import csv_exports, csv_headers, search, tables
from kerbstone.sources.agency_list import city_agencies
from kerbstone.sources.sinks import Sink
from kerbstone.streaming import counts
from kerbstone.streaming.offenders import RepeatOffenders
from kerbstone.streaming.patrols import PatrolRounds

STREAMING_TABLES = {
    "time_total": counts.TimeTable,
    "monthly_counts": counts.MonthlyCounts,
    "agency_daily_counts": counts.AgencyDailyCounts,
    "street_surges": counts.StreetSurges,
    "issuer_rounds": PatrolRounds,
    "repeat_offenders": RepeatOffenders,
    "arrival_lag": counts.ArrivalLag,
}
# These go by the time of arrival, which exports do not record.
_FEED_ONLY_TABLES = ("repeat_offenders", "arrival_lag")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a session of its own. Bad arguments are refused before Spark starts."""
    args = parse_args(argv)
    if args.command is None:
        print_queries()
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kerbstone").setLevel(logging.INFO)
    settings = {PREPARED_SETTING: str(args.prepared), **dict(args.conf)}
    with (
        local_session(args.local, settings) if args.local else open_session(settings)
    ) as spark:
        try:
            args.command(spark, args)
        except csv_headers.LayoutError as refusal:
            raise SystemExit(f"nothing was written: {refusal}") from None


def print_queries() -> None:
    """List the queries and what each is for."""
    for subject, queries in catalog.SUBJECTS.items():
        print(f"{subject}:")
        for name, each in queries.items():
            print(f"  {name:32}{catalog.get_query_description(each)}")


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run one report job or all four, replacing their tables."""
    configure_shuffle_partitions(spark, args.exports or args.data)
    if args.exports:
        raw = csv_exports.parse_records(_read_validated_lines(spark, args), args.layout)
    else:
        raw = tables.read_tickets(spark, args.data)
    thresholds = reports.Thresholds(args.repeat_threshold, args.hotspots_above)
    sink = _create_sink(spark, args)
    agencies = _agencies(spark, args)
    run = reports.refresh(raw, sink, args.job, agencies, thresholds, args.missing_day)
    if args.preview:
        for table in sorted(run.schemas):
            print(table)
            run.preview(table, args.preview).show(args.preview, truncate=False)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports into a table, setting badly quoted lines aside."""
    lines = _read_validated_lines(spark, args)
    ingest.load_exports(lines, _create_sink(spark, args), args.layout, args.infer_types)


def inspect(spark: SparkSession, args: Namespace) -> None:
    """Show what CSV exports hold, assuming no header and no types."""
    rows, pieces = ingest.inspect_exports(
        csv_exports.read_lines(spark, args.exports), args.fields
    )
    print(f"input pieces: {pieces}")
    rows.show(args.preview)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query over a data folder, and show or store its result."""
    configure_shuffle_partitions(spark, args.data)
    chosen = catalog.QUERIES[args.name]
    if catalog.writes_tables(chosen):
        chosen(spark, args.data, output=args.output).show(args.preview, truncate=False)
    elif args.output:
        _create_sink(spark, args).overwrite(args.name, chosen(spark, args.data))
    else:
        chosen(spark, args.data).show(args.preview, truncate=False)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table current from the feed, or from CSV exports as they land."""
    options = dict(args.source_option)
    if args.exports:
        lines = csv_exports.stream_lines(spark, args.exports, **options)
        lines = csv_headers.check_stream_layout(lines, args.layout)
        source = csv_exports.parse_records(lines, args.layout)
    else:
        source = tables.stream_feed(spark, args.data, **options)
    kind = STREAMING_TABLES[args.table]
    lookups = [_agencies(spark, args)] if kind is counts.AgencyDailyCounts else []
    kind(spark, args.output, *lookups).start(source, args.every).awaitTermination()


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """The arguments, with the function that carries them out as `command`."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is stream and args.exports and args.table in _FEED_ONLY_TABLES:
        parser.error(f"{args.table} needs the feed: give --data instead of --exports")
    if args.command is query and catalog.writes_tables(catalog.QUERIES[args.name]):
        if args.format != "parquet" or args.option:
            parser.error(
                f"{args.name} keeps its own tables and takes no --format or --option"
            )
    return args


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kerbstone", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    _add_key_value_arg(parser, "--conf", "a Spark setting")
    parser.set_defaults(prepared=False)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help=print_queries.__doc__).set_defaults(command=None)

    def add(command: Callable[[SparkSession, Namespace], None]) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    sub = add(refresh)
    sub.add_argument("job", choices=[*reports.JOBS, reports.ALL_JOBS])
    _add_input_args(sub)
    _add_output_args(sub, required=True)
    _add_layout_args(sub, by_header=True)
    sub.add_argument(
        "--missing-day",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="timestamp undated tickets on this day, which tells them apart by their clocks",
    )
    _add_int_arg(
        sub, "--repeat-threshold", REPEAT_THRESHOLD, "tickets of a repeat offender"
    )
    _add_int_arg(
        sub, "--hotspots-above", 0, "keep only streets, counties and months with more"
    )
    _add_int_arg(sub, "--preview", 0, "rows of each table to show")

    sub = add(load)
    sub.add_argument("exports", help="a CSV file, or a folder of them")
    _add_output_args(sub, required=True)
    _add_layout_args(sub, by_header=True)
    sub.add_argument(
        "--infer-types", action="store_true", help="store numeric columns as numbers"
    )

    sub = add(inspect)
    sub.add_argument("exports", help="a CSV file, or a folder of them")
    _add_int_arg(sub, "--fields", len(tables.TICKET_COLUMNS), "fields to show")
    _add_int_arg(sub, "--preview", 5, "rows to show")

    sub = add(query)
    sub.add_argument(
        "name", choices=catalog.QUERIES, metavar="NAME", help="see `kerbstone list`"
    )
    sub.add_argument(
        "--data", required=True, metavar="FOLDER", help="a folder of Parquet tables"
    )
    sub.add_argument(
        "--prepared", action="store_true", help="read the folder's clean_tickets"
    )
    _add_output_args(sub, required=False)
    _add_int_arg(sub, "--preview", 20, "rows to show")

    sub = add(stream)
    sub.add_argument("table", choices=STREAMING_TABLES)
    _add_input_args(sub)
    sub.add_argument(
        "--output", required=True, help="the folder of the table and its checkpoint"
    )
    _add_layout_args(sub, by_header=False)
    sub.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. every '1 minute'"
    )
    _add_key_value_arg(sub, "--source-option", "an option of Spark's file source")
    return parser


def _add_input_args(parser: ArgumentParser) -> None:
    either = parser.add_mutually_exclusive_group(required=True)
    either.add_argument("--exports", metavar="PATH", help="CSV exports")
    either.add_argument("--data", metavar="FOLDER", help="a folder of Parquet tables")
    parser.add_argument(
        "--agencies", metavar="PATH", help="a Parquet table of agency names"
    )


def _add_layout_args(parser: ArgumentParser, by_header: bool) -> None:
    either = parser.add_mutually_exclusive_group()
    either.add_argument(
        "--layout",
        type=_layout,
        metavar="HEADER",
        help="the columns of all exports, in order",
    )
    if by_header:
        either.add_argument(
            "--by-header",
            dest="layout",
            action="store_const",
            const=csv_exports.BY_HEADER,
            help="find each export's columns by its own header",
        )
    parser.set_defaults(layout=tables.TICKET_COLUMNS)


def _add_output_args(parser: ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--output", required=required, help="a folder, or a search service's URL"
    )
    parser.add_argument(
        "--format",
        default="parquet",
        help="any format that Spark writes, 'search' or 'bulk'",
    )
    _add_key_value_arg(parser, "--option", "an option of that format")


def _add_int_arg(parser: ArgumentParser, flag: str, default: int, meaning: str) -> None:
    parser.add_argument(
        flag, type=int, default=default, metavar="N", help=f"{meaning} ({default})"
    )


def _add_key_value_arg(parser: ArgumentParser, flag: str, meaning: str) -> None:
    parser.add_argument(
        flag, type=_pair, action="append", default=[], metavar="KEY=VALUE", help=meaning
    )


def _pair(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _layout(header: str) -> list[str]:
    try:
        return csv_headers.parse_header_layout(header)
    except csv_headers.LayoutError as refusal:
        raise ArgumentTypeError(str(refusal)) from None


def _read_validated_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    lines = csv_exports.read_lines(spark, args.exports)
    if args.layout is not csv_exports.BY_HEADER:
        csv_headers.check_layout(lines, args.layout)
    return lines


def _create_sink(spark: SparkSession, args: Namespace) -> Sink:
    options = dict(args.option)
    if args.format == "search":
        return search.SearchServiceSink(spark, args.output, options)
    if args.format == "bulk":
        return search.BulkFileSink(spark, args.output, options)
    return Sink(spark, args.output, args.format, options)


def _agencies(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.agencies:
        return spark.read.schema(tables.AGENCY_SCHEMA).parquet(args.agencies)
    return tables.read_agencies(spark, args.data) if args.data else city_agencies(spark)
