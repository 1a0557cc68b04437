"""SparkSession setup for the CLI and for local runs.

Results do not depend on these settings: every function also works with a caller-provided session,
regardless of its time zone or ANSI mode.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from kerbstone import files

_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_INPUT_BYTES_PER_PARTITION = 128 * 2**20
# Above this limit, tracking shuffle blocks costs more than spilling larger partitions.
_MAX_PARTITIONS = 100_000

_DEFAULTS = {
    "spark.app.name": "kerbstone",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join if every build-side partition fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master specified by `spark-submit` or `settings`."""
    return SparkSession.builder.config(
        map={**_DEFAULTS, **(settings or {})}
    ).getOrCreate()


def local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for inputs of up to a few gigabytes."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        _PARTITIONS: str(cores),
        # Batch jobs need JVM throughput rather than short GC pauses.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        # Local files are cheap to open and to list.
        "spark.sql.files.openCostInBytes": str(256 * 1024),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Reports share their first stages, so generated code can be reused across them.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    return open_session({**local_settings, **(settings or {})})


def configure_shuffle_partitions(spark: SparkSession, input_path: str) -> None:
    """Set the initial shuffle partition count from the input size, unless already configured.

    Spark's default of 200 suits tens of gigabytes. Adaptive query execution coalesces small
    partitions of an aggregation, but never splits oversized ones.
    """
    if any(
        spark.conf.get(setting, None) for setting in (_PARTITIONS, _INITIAL_PARTITIONS)
    ):
        return
    target_partitions = (
        files.total_bytes(spark, input_path) // _INPUT_BYTES_PER_PARTITION
    )
    min_partitions = max(
        int(spark.conf.get(_PARTITIONS)), spark.sparkContext.defaultParallelism
    )
    spark.conf.set(
        _INITIAL_PARTITIONS,
        min(max(target_partitions, min_partitions), _MAX_PARTITIONS),
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
