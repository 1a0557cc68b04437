"""Context manager for temporarily overriding Spark session configuration."""

from contextlib import contextmanager


@contextmanager
def changed_setting(spark, key, value):
    original_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)
