"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts lineage and outlives any executor. Unlike a checkpoint it is also read by
column, and it gives the planner a true size, so Spark broadcasts it in a join only if it is small.

A table lasts until it is released, or else until the application ends.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kerbstone import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Paths of the tables written by `materialize`. `release` never deletes any other path.
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary: ContextVar[list[DataFrame]] = ContextVar("temporary")


def new_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory, which is deleted when the application ends."""
    scratch_dir = _application_folder(
        spark, spark.conf.get(SHARED_FOLDER_SETTING, None)
    )
    return f"{scratch_dir}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    path = new_path(spark, label)
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _paths[table] = path
    _temporary.get([]).append(table)
    return table


def materialize_measured(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the table with the metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df, label), observation.get


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`, ignoring any other DataFrame."""
    for table in tables:
        if path := _paths.pop(table, None):
            files.remove(table.sparkSession, path)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the tables this thread materializes inside the block and release them on exit.

    Yields a `keep` function that moves a table to the enclosing scope and returns it.
    """
    outer_tables = _temporary.get([])
    scoped_tables = []

    def keep(table: DataFrame) -> DataFrame:
        scoped_tables.remove(table)
        outer_tables.append(table)
        return table

    token = _temporary.set(scoped_tables)
    try:
        yield keep
    finally:
        _temporary.reset(token)
        release(*scoped_tables)


@cache
def _application_folder(spark: SparkSession, configured: str | None) -> str:
    sc = spark.sparkContext
    shared_dir = configured or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    scratch_dir = f"{shared_dir.rstrip('/')}/kerbstone-{uuid.uuid4().hex}"
    files.create_temp_dir(spark, scratch_dir)
    return scratch_dir
