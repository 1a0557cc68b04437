"""Tests that the shuffle partition count is derived from input size unless the user has set it."""

import pytest

from kerbstone import files
from kerbstone.session import configure_shuffle_partitions

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def terabyte(monkeypatch, tmp_path):
    """Return a directory whose size is mocked as 1 TiB."""
    monkeypatch.setattr(files, "total_bytes", lambda spark, pattern: 2**40)
    return str(tmp_path)


def test_total_bytes_handles_nested_directories_and_globs(spark, tmp_path):
    (tmp_path / "june").mkdir()
    (tmp_path / "june" / "a.csv").write_text("12345")
    (tmp_path / "b.csv").write_text("12")
    sizes = [
        files.total_bytes(spark, str(tmp_path / pattern))
        for pattern in ("", "*.csv", "july")
    ]
    assert sizes == [7, 2, 0]


def test_shuffle_partitions_scale_with_input_size(spark, terabyte):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    configure_shuffle_partitions(session, terabyte)
    assert session.conf.get(INITIAL_PARTITIONS_KEY) == "8192"


def test_user_configured_shuffle_partitions_are_not_overridden(spark, terabyte):
    configure_shuffle_partitions(spark, terabyte)
    assert spark.conf.get(INITIAL_PARTITIONS_KEY, None) is None
