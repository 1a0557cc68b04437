"""Tests for reading CSV exports and writing tables to each sink type. All test data is synthetic."""

import gzip
import json
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from kerbstone import scratch
from kerbstone.sources import csv_exports, search
from kerbstone.sources.agency_list import city_agencies
from kerbstone.sources.sinks import Sink
from kerbstone.sources.tables import with_batch_limit
from kerbstone.sources.versioned import KeyedTable
from tests.support.compare import row_multiset
from tests.support.tables import HEADER_LINE, csv_line, make_ticket
from tests.support.watching import list_scratch_tables

SCHEMA = "name string, count bigint"
ROWS = [(' "Elm", \\ st\n😀 ', 3), ("", 2), (None, 1), ('{"index":{', None)]


def test_reads_exports_with_mixed_line_endings_and_compression(spark, tmp_path):
    first = csv_line(make_ticket(1, street_name='A "B", C'))
    second = csv_line(make_ticket(2), quote_all=True)
    (tmp_path / "a.csv").write_text(f"\ufeff{HEADER_LINE}\r\n{first}\r\n", newline="")
    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "b.csv.gz").write_bytes(
        gzip.compress(f'3,"open\n\n{second}'.encode())
    )
    records_df = csv_exports.parse_records(csv_exports.read_lines(spark, str(tmp_path)))
    assert records_df.schema == csv_exports.RECORD_SCHEMA
    columns = [
        "summons_number",
        "street_name",
        "violation_time",
        "violation_description",
    ]
    actual = row_multiset(records_df, *columns)
    assert actual == Counter(
        [("1", 'A "B", C', "0752A", None), ("2", "ELM ST", "0752A", None)]
    )


def test_layout_allows_extra_and_missing_columns(spark, tmp_path):
    header = "Summons Number,Street Code1,Street Name,Plate ID"
    (tmp_path / "wide.csv").write_text(f"{header}\n7,0,A,P1\n")
    layout = ["summons_number", "street_code1", "street_name", "plate_id"]
    (record,) = csv_exports.parse_records(
        csv_exports.read_lines(spark, str(tmp_path)), layout
    ).collect()
    non_null = {
        column: value for column, value in record.asDict().items() if value is not None
    }
    assert non_null == {"summons_number": "7", "street_name": "A", "plate_id": "P1"}


def test_builtin_agency_list_has_every_code_except_8(spark):
    names_by_code = dict(city_agencies(spark).collect())
    assert "".join(sorted(names_by_code)) == "12345679ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    assert names_by_code["T"] == "TRAFFIC"


@pytest.mark.parametrize("kind", ["parquet", "orc", "json", "csv", "bulk"])
def test_overwrite_replaces_table_and_round_trips_rows(spark, tmp_path, kind):
    output_dir = str(tmp_path)
    sink = (
        search.BulkFileSink(spark, output_dir)
        if kind == "bulk"
        else Sink(spark, output_dir, kind)
    )
    sink.overwrite("streets", spark.createDataFrame([("old", 9)], SCHEMA))
    sink.overwrite("streets", spark.createDataFrame(ROWS, SCHEMA))
    assert row_multiset(sink.read("streets", SCHEMA)) == Counter(ROWS)


def test_bulk_files_contain_complete_requests_with_deterministic_ids(spark, tmp_path):
    sink = search.BulkFileSink(spark, str(tmp_path), {"maxRecordsPerFile": "3"})

    def write_and_read_documents(partitions):
        sink.overwrite(
            "streets", spark.createDataFrame(ROWS, SCHEMA).repartition(partitions)
        )
        documents = {}
        for path in (tmp_path / "streets").glob("part-*"):
            lines = [json.loads(line) for line in path.read_text().splitlines()]
            for action, document in zip(lines[::2], lines[1::2], strict=True):
                assert action["index"]["_index"] == "streets"
                documents[action["index"]["_id"]] = document
        return documents

    documents = write_and_read_documents(partitions=1)
    assert len(documents) == len(ROWS)
    assert write_and_read_documents(partitions=2) == documents


def test_search_sink_configures_connector_to_overwrite_target_index(spark, tmp_path):
    call_log_path = str(tmp_path / "call.json")

    class NoOpWriter(DataSourceWriter):
        def write(self, iterator):
            return WriterCommitMessage()

    class RecordingConnector(DataSource):
        """Test double for the Elasticsearch connector, which requires a running service."""

        @classmethod
        def name(cls):
            return "org.elasticsearch.spark.sql"

        def writer(self, schema, overwrite):
            call = {"overwrite": overwrite, "columns": schema.names, **self.options}
            Path(call_log_path).write_text(json.dumps(call))
            return NoOpWriter()

    spark.dataSource.register(RecordingConnector)
    sink = search.SearchServiceSink(
        spark, "http://search.invalid", {"es.nodes.wan.only": "false"}
    )
    sink.overwrite("streets", spark.createDataFrame(ROWS, SCHEMA).coalesce(1))
    call = json.loads(Path(call_log_path).read_text())
    assert (call["path"], call["overwrite"]) == ("streets", True)
    assert (call["es.nodes"], call["es.nodes.wan.only"]) == (
        "http://search.invalid",
        "false",
    )
    assert call["es.index.auto.create"] == "true"
    assert call["columns"] == ["name", "count", call["es.mapping.id"]]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], snapshot_every=3)
    batches = [
        ({"a": 1, None: 1}, []),
        ({"b": 2, None: 2}, ["a"]),
        ({"a": 3}, ["b", "never stored"]),
        ({"c": 4}, [None]),
        ({}, ["c"]),
    ]
    expected = {}
    for version, (upserts, deletes) in enumerate(batches):
        deletes_df = spark.createDataFrame([(name,) for name in deletes], "name string")
        table.merge(
            version, spark.createDataFrame(list(upserts.items()), SCHEMA), deletes_df
        )
        expected = {
            name: n for name, n in (expected | upserts).items() if name not in deletes
        }
        assert row_multiset(table.read()) == Counter(expected.items())
    assert row_multiset(table.read(before=2)) == Counter([("b", 2), (None, 2)])
    # A snapshot row that matches the filter must not reappear after a later change supersedes it.
    assert table.read(before=2, only=lambda df: df.filter("count = 1")).isEmpty()
    with pytest.raises(ValueError, match="older"):
        table.merge(2, table.read())


def test_run_expires_only_its_own_superseded_versions(spark, tmp_path):
    def run_merges(versions):
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], snapshot_every=2)
        for version in versions:
            table.merge(
                version,
                spark.sql(f"SELECT 'k{version % 3}' AS name, {version}L AS count"),
            )
        version_dirs = {
            str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/version=*")
        }
        return table, version_dirs

    _, first_run_dirs = run_merges(range(2))
    table, version_dirs = run_merges(range(2, 10))
    snapshot_dirs = {f"snapshots/version={n}" for n in (6, 8)}
    assert version_dirs == first_run_dirs | snapshot_dirs | {
        f"changes/version={n}" for n in (7, 8, 9)
    }
    assert row_multiset(table.read()) == Counter([("k1", 7), ("k2", 8), ("k0", 9)])
    assert row_multiset(table.read(before=8)) == Counter(
        [("k1", 7), ("k2", 5), ("k0", 6)]
    )


def test_streams_use_default_batch_limit_unless_configured(spark):
    assert with_batch_limit(spark, {}) == {"maxBytesPerTrigger": str(2 * 2**30)}
    assert with_batch_limit(spark, {"maxFilesPerTrigger": "1"}) == {
        "maxFilesPerTrigger": "1"
    }


def test_scope_exit_deletes_temporary_tables_but_preserves_inputs(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    initial_tables = list_scratch_tables(spark)
    with scratch.temporary_tables():
        with scratch.temporary_tables() as retain:
            retained_df = retain(
                scratch.materialize(scratch.materialize(input_df, "first"), "second")
            )
        assert len(list_scratch_tables(spark) - initial_tables) == 1
        assert retained_df.count() == 3
    scratch.release(input_df)
    assert list_scratch_tables(spark) == initial_tables
    assert input_df.count() == 3


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.merge(0, spark.createDataFrame([("a", 1)], SCHEMA))
    table.merge(1, spark.createDataFrame([("a", 2), ("b", 2)], SCHEMA))
    (tmp_path / "changes" / "version=1" / "_SUCCESS").unlink()
    assert row_multiset(table.read()) == Counter([("a", 1)])
    table.merge(table.next_version(), spark.createDataFrame([("a", 3)], SCHEMA))
    assert row_multiset(table.read()) == Counter([("a", 3)])


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialized_df.count() == 3
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())


def test_raises_on_cluster_without_checkpoint_dir():
    class ClusterSession:
        conf = {}
        sparkContext = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_path(ClusterSession(), "numbers")
