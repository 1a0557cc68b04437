"""Tests for search index publishing, using a fake Elasticsearch connector. All tickets are synthetic."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)
from pyspark.sql.readwriter import DataFrameWriter

from kerbstone.jobs import queries, reports
from kerbstone.sources import search, tables
from tests.support.compare import row_multiset
from tests.support.tables import make_df, make_ticket, write_data_folder

SERVICE_URL = "http://search.invalid"


@pytest.fixture
def indexes(spark, tmp_path):
    """Register a fake connector that stores each index as a JSON file of documents keyed by ID."""
    index_dir = tmp_path / "indexes"
    index_dir.mkdir()

    class FakeWriter(DataSourceWriter):
        def __init__(self, options, overwrite):
            self.index = Path(index_dir, options["path"])
            self.id_field = options["es.mapping.id"]
            self.overwrite = overwrite

        def write(self, iterator):
            message = WriterCommitMessage()
            documents = [row.asDict() for row in iterator]
            message.documents = {
                document.pop(self.id_field): document for document in documents
            }
            return message

        def commit(self, messages):
            is_new = self.overwrite or not self.index.exists()
            documents_by_id = {} if is_new else json.loads(self.index.read_text())
            for message in messages:
                documents_by_id |= message.documents
            self.index.write_text(json.dumps(documents_by_id))

    class FakeReader(DataSourceReader):
        def __init__(self, options, schema):
            self.index = Path(index_dir, options["path"])
            self.names = schema.names

        def read(self, partition):
            for document in json.loads(self.index.read_text()).values():
                yield tuple(document[name] for name in self.names)

    class FakeConnector(DataSource):
        @classmethod
        def name(cls):
            return "org.elasticsearch.spark.sql"

        def writer(self, schema, overwrite):
            return FakeWriter(self.options, overwrite)

        def reader(self, schema):
            return FakeReader(self.options, schema)

    spark.dataSource.register(FakeConnector)
    return index_dir


def test_republishing_replaces_previous_documents(spark, indexes, tmp_path, set_conf):
    def publish(run_name, num_tickets, **fields):
        tickets = [
            make_ticket(n, violation_code=str(n), **fields) for n in range(num_tickets)
        ]
        data_dir = write_data_folder(tmp_path / run_name, tickets=tickets)
        summary_rows = row_multiset(queries.search_index_publish(spark, data_dir))
        docs_by_index = {
            index.name: json.loads(index.read_text()) for index in indexes.iterdir()
        }
        assert set(summary_rows) == {
            (index, len(docs_by_index[index]), "service") for index in docs_by_index
        }
        return docs_by_index

    set_conf(search.NODES_SETTING, SERVICE_URL)
    overrides = {
        "issue_date": "02/01/2024",
        "violation_time": "0100P",
        "violation_county": "K",
    }
    first = publish("first", 7, street_name="OLD RD", issuing_agency="P", **overrides)
    second = publish("second", 5)
    assert len(first) == len(second) == 9
    assert all(
        second[index] and not second[index].keys() & first[index].keys()
        for index in first
    )
    sink = search.SearchServiceSink(spark, SERVICE_URL)
    streets_df = sink.read("hotspots_street", "street_name string, count long")
    assert row_multiset(streets_df) == {("ELM ST", 5): 1}


def test_metrics_are_complete_when_connector_writes_through_rdd(spark, monkeypatch):
    row_counts = {}

    def save_through_rdd(writer, index, **options):
        row_counts[index] = writer._df.rdd.count()

    monkeypatch.setattr(DataFrameWriter, "save", save_through_rdd)
    tickets = [make_ticket(n, violation_code=str(n % 5)) for n in range(8)]
    sink = search.SearchServiceSink(spark, SERVICE_URL)
    run = reports.refresh(make_df(spark, "tickets", tickets), sink)
    assert run.metrics["time_total"] == {"duplicates_dropped": 3}
    assert run.metrics["repeat_offenders"] == {
        "duplicates_dropped": 3,
        "repeat_rows_written": 5,
    }
    assert dict(run.summary().select("table_name", "row_count").collect()) == row_counts


def test_bulk_export_includes_requests_to_recreate_index(spark, awkward_dir, tmp_path):
    summary_df = queries.search_index_publish(spark, awkward_dir, str(tmp_path))
    for index, _, delivery in summary_df.collect():
        assert delivery == "bulk_files"
        requests = (tmp_path / index / search.REPLACE_STEP).read_text().splitlines()
        assert requests == [f"DELETE /{index}?ignore_unavailable=true", f"PUT /{index}"]


def test_published_bulk_files_compress_losslessly_to_under_one_third(spark, tmp_path):
    def read_payloads(dir_name):
        return [path.read_bytes() for path in (tmp_path / dir_name).glob("*/part-*")]

    def parse_requests(payloads):
        lines = b"".join(payloads).splitlines()
        return sorted(zip(lines[::2], lines[1::2], strict=True))

    tickets = [
        make_ticket(n, plate_id=f"P{n % 300}", street_name=f"RUE É {n}")
        for n in range(2000)
    ]
    data_dir = write_data_folder(tmp_path / "in", tickets=tickets)
    summary_df = queries.search_index_publish(
        spark, data_dir, str(tmp_path / "published")
    )
    sink = search.BulkFileSink(spark, str(tmp_path / "plain"))
    agencies_df = tables.read_agencies(spark, data_dir)
    reports.refresh(tables.read_tickets(spark, data_dir), sink, agencies=agencies_df)

    compressed = read_payloads("published")
    uncompressed = read_payloads("plain")
    assert 3 * sum(map(len, compressed)) < sum(map(len, uncompressed))
    assert parse_requests(map(gzip.decompress, compressed)) == parse_requests(
        uncompressed
    )
    assert sum(row.documents for row in summary_df.collect()) == len(
        parse_requests(uncompressed)
    )
