"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under the paths matching a glob, or 0 if none."""
    file_system, path = _resolve_path(spark, pattern)
    matches = file_system.globStatus(path) or []
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    file_system, marker = _resolve_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return file_system.exists(marker)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file."""
    file_system, path = _resolve_path(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())


def create_temp_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory that is deleted on application exit. It must not already exist."""
    file_system, path = _resolve_path(spark, folder)
    if file_system.exists(path) or not file_system.mkdirs(path):
        raise OSError(f"cannot create a new folder at {folder}")
    file_system.deleteOnExit(path)


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory written by this application."""
    file_system, path = _resolve_path(spark, folder)
    file_system.delete(path, True)


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
