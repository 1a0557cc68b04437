"""Builders for small test input tables. All plates, streets and agencies are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kerbstone.sources import tables

SCHEMAS = {
    "tickets": tables.TICKET_SCHEMA,
    "ticket_lines": tables.LINE_SCHEMA,
    "ticket_feed": tables.FEED_SCHEMA,
    "ticket_corrections": tables.CORRECTION_SCHEMA,
    "agencies": tables.AGENCY_SCHEMA,
}
HEADER_LINE = (
    ",".join(tables.TICKET_COLUMNS).replace("_", " ").title().replace(" Id,", " ID,")
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_VALID_TICKET = {
    "plate_id": "ABC1234",
    "registration_state": "ZA",
    "plate_type": "PAS",
    "issue_date": "01/31/2024",
    "violation_code": "21",
    "vehicle_make": "VORAN",
    "issuing_agency": "T",
    "issuer_code": "100",
    "violation_time": "0752A",
    "violation_county": "NY",
    "street_name": "ELM ST",
}


def make_ticket(summons_number, **fields):
    """Build a valid ticket row, with `fields` overriding the defaults."""
    return {"summons_number": summons_number, **_VALID_TICKET, **fields}


def make_delivery(feed_id, received_at="2024-02-01 08:00", **fields):
    """Build a ticket feed row."""
    received_ts = datetime.fromisoformat(received_at)
    return {
        "feed_id": feed_id,
        "received_at": received_ts,
        **make_ticket(feed_id),
        **fields,
    }


def make_amendment(correction_id, summons_number, corrected_at="2024-07-01", **fields):
    """Build a correction row that replaces a ticket's values."""
    return {
        **make_void(correction_id, summons_number, corrected_at),
        "voided": False,
        **make_ticket(summons_number, **fields),
    }


def make_void(correction_id, summons_number, corrected_at="2024-07-01"):
    """Build a correction row that voids a ticket."""
    return {
        "correction_id": correction_id,
        "corrected_at": datetime.fromisoformat(corrected_at),
        "voided": True,
        "summons_number": summons_number,
    }


def csv_line(row, quote_all=False):
    """Serialize a ticket as a CSV line in the standard export layout."""

    def format_field(value):
        text = "" if value is None else str(value)
        needs_quotes = quote_all or "," in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(format_field(row.get(column)) for column in tables.TICKET_COLUMNS)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the named table's schema. Missing fields are null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table_name, rows):
    """Build a DataFrame from dicts using the named table's schema. Missing fields are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_data_folder(data_dir, **rows):
    """Write all input tables, empty where no rows are given, and return the directory path."""
    for table_name in SCHEMAS:
        add_file(data_dir, table_name, rows.get(table_name, []))
    return str(data_dir)


def add_file(data_dir, table_name, rows):
    """Append a Parquet part file to a table in the data directory."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
