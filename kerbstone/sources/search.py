"""Sinks that publish result tables as Elasticsearch indexes for dashboards.

Document IDs are content hashes. Rows in a result table are unique, so writes are idempotent: a
retried task or a reloaded file overwrites its own documents instead of duplicating them.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone import files
from kerbstone.sources.sinks import Sink

CONNECTOR_FORMAT = "org.elasticsearch.spark.sql"
# Session setting that gives the connector the Elasticsearch address.
NODES_SETTING = "spark.es.nodes"

_ID = "document_id"
# Connect only to the configured nodes, create missing indexes, and use explicit document IDs.
_CONNECTOR_OPTIONS = {
    "es.nodes.discovery": "false",
    "es.nodes.wan.only": "true",
    "es.index.auto.create": "true",
    "es.mapping.id": _ID,
    "es.mapping.exclude": _ID,
    # Round-trip timestamps and empty strings as strings; read a missing index as an empty table.
    "es.mapping.date.rich": "false",
    "es.field.read.empty.as.null": "false",
    "es.index.read.missing.as.empty": "true",
}
# About 10 MB per file, small enough for a single bulk request.
_BULK_OPTIONS = {"maxRecordsPerFile": "40000"}
# Request bodies repeat the index and field names for each document, so the fastest compression
# level is enough. Elasticsearch accepts the compressed files as is with `Content-Encoding: gzip`.
GZIP_BODIES = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
REPLACE_STEP = "_replace.http"


class SearchServiceSink(Sink):
    """Overwrites the index named after each table, writing from all executors.

    The Elasticsearch connector for the cluster's Spark version must be on the classpath.
    """

    def __init__(
        self, spark: SparkSession, nodes: str, options: Mapping[str, str] | None = None
    ):
        all_options = {**_CONNECTOR_OPTIONS, "es.nodes": nodes, **(options or {})}
        super().__init__(spark, nodes, CONNECTOR_FORMAT, all_options)

    def path(self, table: str) -> str:
        return table

    def overwrite(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        super().overwrite(table, df.withColumn(_ID, _document_id(_document())))


class BulkFileSink(Sink):
    """Writes each index as `_bulk` API request bodies, for when Spark cannot reach Elasticsearch.

    The bulk requests do not delete stale documents, so each directory also gets a REPLACE_STEP
    file of requests that recreate the index and must be sent first. That file is written last, so
    it exists only when the bulk files are complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(
            spark, output_dir, "text", {**_BULK_OPTIONS, **(options or {})}
        )

    def overwrite(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        document = F.col("document")
        action = F.concat(
            F.lit(_action_start(table)), _document_id(document), F.lit('"}}')
        )
        # Write an action and its document as one record so they are never split across files.
        request = F.concat_ws("\n", action, document)
        super().overwrite(
            table, df.select(_document().alias("document")).select(request)
        )
        recreate_requests = f"DELETE /{table}?ignore_unavailable=true\nPUT /{table}\n"
        files.write_text(
            self.spark, f"{self.path(table)}/{REPLACE_STEP}", recreate_requests
        )

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        lines = super().read(table, "value string")
        documents = lines.filter(~F.col("value").startswith(_action_start(table)))
        return documents.select(F.from_json("value", schema).alias("document")).select(
            "document.*"
        )


def _document() -> Column:
    return F.to_json(F.struct("*"))


def _document_id(document: Column) -> Column:
    return F.sha2(document, 256)


def _action_start(index: str) -> str:
    return '{"index":{"_index":"' + index + '","_id":"'
