"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack

import pytest

from kerbstone.session import local_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.settings import changed_setting
from tests.support.tables import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry failed tasks, as on a cluster.
        "spark.master": "local[8,2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "3",
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    with local_session(8, settings) as session:
        yield session


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides a session setting for the duration of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(changed_setting(spark, key, value))


@pytest.fixture(scope="session")
def sample_dir():
    """Sample dataset of about 20,000 tickets over one year, with exports, a feed and corrections."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Dataset ten times the size of the sample, large enough to evaluate estimates and models."""
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case dataset with nulls, duplicates, hot keys and malformed values."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset in which every table is empty."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


def _data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
