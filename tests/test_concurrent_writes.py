"""Tests that an in-progress write is unaffected by Spark config changes from another thread."""

import time
from concurrent.futures import ThreadPoolExecutor

from kerbstone.sources.versioned import AppendTable
from tests.support.compare import row_multiset
from tests.support.settings import changed_setting


def test_partitioned_write_succeeds_when_concurrent_writers_are_disabled_mid_write(
    spark, tmp_path
):
    started_marker = tmp_path / "started"
    disabled_marker = tmp_path / "switched-off"

    def block_until_disabled(batches):
        started_marker.touch()
        while not disabled_marker.exists():
            time.sleep(0.05)
        yield from batches

    schema = "id bigint, part bigint"
    table = AppendTable(spark, str(tmp_path / "table"), schema, partition_by="part")
    unsorted_df = spark.range(0, 100, 1, 1).selectExpr("id", "id % 10 AS part")
    with ThreadPoolExecutor(1) as pool:
        with changed_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", 4):
            write_future = pool.submit(
                table.write, 0, unsorted_df.mapInArrow(block_until_disabled, schema)
            )
            while not (started_marker.exists() or write_future.done()):
                time.sleep(0.05)
        disabled_marker.touch()
        write_future.result()
    assert row_multiset(table.read([0])) == row_multiset(unsorted_df)
