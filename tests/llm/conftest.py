"""Fixtures for the corpus operators."""

import pytest

from kerbstone.llm.rows import MAX_BROADCAST_SETTING
from kerbstone.operators.skew import ROWS_PER_PART_SETTING
from tests.llm.corpus import edge_case_documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return edge_case_documents(spark)


@pytest.fixture
def as_if_large(set_conf):
    """Force large-corpus query plans on small inputs: split hot keys and disable broadcasts."""
    set_conf(ROWS_PER_PART_SETTING, 5)
    set_conf(MAX_BROADCAST_SETTING, 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
