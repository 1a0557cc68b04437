"""Sinks for named result tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbstone.scratch import materialize, new_path, temporary_tables
from kerbstone.session import default_settings

# Formats that round-trip losslessly and are cheap to read back.
_COLUMNAR_FORMATS = ("parquet", "orc")
_FILE_FORMATS = (*_COLUMNAR_FORMATS, "avro", "csv", "json", "text", "xml")

# By default Spark's CSV writer trims whitespace, and its reader cannot parse multiline values.
_DEFAULT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
}
# The CSV reader also treats quoted empty strings as null unless a distinct `nullValue` is set.
_READ_OPTIONS = {"csv": {"nullValue": "\0"}}


@dataclass(frozen=True)
class Sink:
    """Stores each table at `<location>/<table>`, in any format Spark can write."""

    spark: SparkSession
    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.location}/{table}"

    def overwrite(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create the table, replacing any output from a previous or interrupted run.

        For connector formats, `df` is materialized first. The table is then truncated only after
        the new rows exist, and metrics observed on `df` are complete even if the connector writes
        through the RDD API.
        """
        with temporary_tables():
            if self.format not in _FILE_FORMATS:
                df, partition_by = materialize(df, table), None
            writer = df.write.format(self.format).options(**self._all_options())
            writer.mode("overwrite").save(self.path(table), partitionBy=partition_by)

    def divide(self, table: str, df: DataFrame, by: str) -> DataFrame:
        """Overwrite the table, partitioned on the low-cardinality column `by`, and read it back."""
        # With a concurrent writer per partition value, tasks can skip sorting before the write.
        with default_settings(
            self.spark, {"spark.sql.maxConcurrentOutputFileWriters": "4"}
        ):
            self.overwrite(table, df, partition_by=by)
        return self.read(table, df.schema)

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the stored table with the given schema."""
        options = {**_READ_OPTIONS.get(self.format, {}), **self._all_options()}
        reader = self.spark.read.format(self.format).options(**options)
        return reader.schema(schema).load(self.path(table))

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table, and return an exact copy that can be read without recomputing."""
        if self.format in _COLUMNAR_FORMATS:
            self.overwrite(table, df)
            return self.read(table, df.schema)
        materialized_df = materialize(df, table)
        self.overwrite(table, materialized_df)
        return materialized_df

    def _all_options(self) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS.get(self.format, {}), **self.options}


def parquet_sink(spark: SparkSession, location: str | None) -> Sink:
    """Create a Parquet sink at `location`, defaulting to a new scratch directory."""
    return Sink(spark, location or new_path(spark, "tables"))
