"""Versioned Parquet tables with atomic appends and upserts.

Each write goes to its own version directory and becomes visible only once Spark has written the
success marker. Earlier versions are immutable, so write cost is proportional to the change, readers
never see partial versions, and an interrupted write can be retried. Assumes a single writer.
"""

from collections.abc import Callable, Iterator, Sequence
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone import files
from kerbstone.operators.joins import anti_join
from kerbstone.operators.ranking import top_n_per_group

_VERSION, _DELETED = "version", "deleted"

RowFilter = Callable[[DataFrame], DataFrame]


def _all_rows(rows: DataFrame) -> DataFrame:
    return rows


class AppendTable:
    """An append-only table in which each numbered version stores only the rows it adds.

    `partition_by` must be the last column of the schema. Filters on it use partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = partition_by
        self._written: set[int] = set()

    def versions(self, after: int = -1, before: float = inf) -> Iterator[int]:
        """Yield the committed versions strictly between `after` and `before`, newest first."""
        names = files.list_directory(self.spark, self.path)
        numbers = [
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{_VERSION}=")
        ]
        for version in sorted(numbers, reverse=True):
            if after < version < before and files.is_write_complete(
                self.spark, self._folder(version)
            ):
                yield version

    def write(self, version: int, rows: DataFrame) -> None:
        """Write a version, overwriting any previous attempt."""
        if self._partition_by:
            # Sort explicitly: Spark skips its own sort while another thread has concurrent writers
            # enabled, and the write fails if they are disabled again before it executes.
            rows = rows.hint("rebalance", self._partition_by)
            rows = rows.sortWithinPartitions(self._partition_by)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(
            self._folder(version), partitionBy=self._partition_by
        )
        self._written.add(version)

    def expire(self, before: int) -> None:
        """Delete versions below `before` written by this instance, leaving those of earlier runs."""
        for version in sorted(version for version in self._written if version < before):
            files.remove(self.spark, self._folder(version))
            self._written.remove(version)

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions."""
        return self.read_numbered(versions).drop(_VERSION)

    def read_numbered(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the `version` column."""
        schema = f"{self.schema}, {_VERSION} bigint"
        if not versions:
            return self.spark.range(0).to(StructType.fromDDL(schema)).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, versions))

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION}={version}"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as snapshots plus a changelog.

    Every `snapshot_every` versions, changes are compacted into a new snapshot to keep reads fast.
    Versions older than the two latest snapshots are no longer read and are deleted by the run that
    wrote them. Snapshots are partitioned by `partition_by`, if given.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 25,
        partition_by: str | None = None,
    ):
        self.keys = keys
        self.snapshot_every = snapshot_every
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema, partition_by)
        self._changes = AppendTable(
            spark, f"{path}/changes", f"{schema}, {_DELETED} boolean"
        )

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return 1 + max(
            next(table.versions(), -1) for table in (self._snapshots, self._changes)
        )

    def read(self, before: float = inf, only: RowFilter = _all_rows) -> DataFrame:
        """Read the current table, or its state prior to version `before`.

        `only` filters rows, for example with a semi join. It is applied before the changes are
        merged with the snapshot, so the merge does not shuffle the excluded snapshot rows.
        """
        return self._overlay(
            next(self._snapshots.versions(before=before), -1), before, only
        )

    def upserted_in(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in `version`."""
        if version == 0:
            return self._snapshots.read([0])
        return self._changes.read([version]).filter(~F.col(_DELETED)).drop(_DELETED)

    def merge(
        self, version: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Atomically apply `upserts` and delete the keys in `deletes`.

        Keys must be unique across both inputs. Merging the latest version again overwrites it.
        """
        if version < self.next_version() - 1:
            raise ValueError(f"version {version} is older than the table's latest")
        if version == 0:
            self._snapshots.write(0, upserts)
            return
        changes = upserts.withColumn(_DELETED, F.lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, F.lit(True).alias(_DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.write(version, changes)
        if version % self.snapshot_every == 0:
            previous_snapshot = next(self._snapshots.versions(before=version), -1)
            self._snapshots.write(
                version, self._overlay(previous_snapshot, before=version + 1)
            )
            self._snapshots.expire(before=previous_snapshot)
            self._changes.expire(before=previous_snapshot + 1)

    def _overlay(
        self, snapshot_version: int, before: float, only: RowFilter = _all_rows
    ) -> DataFrame:
        snapshot = only(
            self._snapshots.read([snapshot_version] if snapshot_version >= 0 else [])
        )
        change_versions = list(
            self._changes.versions(after=snapshot_version, before=before)
        )
        if not change_versions:
            return snapshot
        latest_changes = changes = self._changes.read_numbered(change_versions)
        if len(change_versions) > 1:
            latest_changes = top_n_per_group(changes, self.keys, [F.desc(_VERSION)], 1)
        upserts = only(latest_changes.filter(~F.col(_DELETED)).select(snapshot.columns))
        return anti_join(snapshot, changes, self.keys).unionByName(upserts)
