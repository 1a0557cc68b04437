"""Base classes and helpers for streaming tables: checkpointing, storage and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbstone.session import default_settings
from kerbstone.sources.versioned import KeyedTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MIN_CLUSTER_PARTITIONS = 200
_ADAPTIVE = "spark.sql.adaptive.enabled"

# Held while a stream's settings are applied to the session, so that concurrent starts cannot reset
# each other's settings.
_STARTING = Lock()


class LiveTable(ABC):
    """A table maintained by a streaming query and stored with its checkpoint under `location`.

    Restarting with the same location resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the writer that streams `source` into the table."""

    def start(self, source: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query with trigger interval `every`, such as '1 minute'.

        Without an interval, process the currently available data and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(source).option(
            "checkpointLocation", f"{self.location}/checkpoint"
        )
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(_state_partitions(self.spark))
        }
        # A streaming query captures the session settings at startup.
        with _STARTING, default_settings(
            self.spark, {**_STATE_SETTINGS, **shuffle_settings}
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all available data in `source` and return the table."""
        self.start(source).awaitTermination()
        return self.read()


class UpsertedTable(LiveTable):
    """A live table in which each micro-batch upserts only the affected rows.

    The batch ID is the table version, which makes writes idempotent: a batch replayed after a
    restart overwrites its previous attempt, so nothing is double-counted.
    """

    schema: str
    keys: Sequence[str]
    partition_by: str | None = None

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._table = KeyedTable(
            spark,
            f"{location}/table",
            self.schema,
            self.keys,
            partition_by=self.partition_by,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _updates(self, source: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `_store`."""

    def _store(self, updates: DataFrame, batch: int) -> None:
        self._table.merge(batch, updates)

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        writer = self._updates(source).writeStream
        return writer.outputMode("update").foreachBatch(self._store)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` within the context, so joins are planned with accurate statistics."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def adaptive_execution(batch: DataFrame) -> Iterator[None]:
    """Temporarily enable adaptive query execution (AQE) for queries on the micro-batch `batch`.

    A stateful stream runs in its own session with AQE disabled, where Spark ignores rebalance
    hints. The micro-batch itself is already planned, so its state partitioning is unaffected.
    """
    conf = batch.sparkSession.conf
    previous_value = conf.get(_ADAPTIVE)
    conf.set(_ADAPTIVE, "true")
    try:
        yield
    finally:
        conf.set(_ADAPTIVE, previous_value)


def _state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions: one per core, subject to a minimum on clusters.

    The first run fixes the partition count, so the minimum leaves room to scale out.
    """
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else _MIN_CLUSTER_PARTITIONS
    return max(sc.defaultParallelism, min_partitions)
