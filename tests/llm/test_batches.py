"""Test that Arrow batches passed to Python are bounded in size and lose no rows."""

import pyarrow as pa
import pytest

from kerbstone.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    limit_arrow_batch_size,
)


@pytest.mark.parametrize("chosen_bytes, most_rows", [(None, 5), (3 * BATCH_BYTES, 13)])
def test_batch_size_respects_default_or_session_limit(
    spark, set_conf, chosen_bytes, most_rows
):
    def count_batch_rows(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows]})

    set_conf(BATCH_BYTES_SETTING, chosen_bytes or BATCH_BYTES)
    if chosen_bytes is None:
        spark.conf.unset(BATCH_BYTES_SETTING)
    texts = spark.range(0, 30, 1, 1).selectExpr(
        f"rpad(id, {BATCH_BYTES // 4}, 'x') AS text"
    )
    counts = [
        n
        for (n,) in limit_arrow_batch_size(texts)
        .mapInArrow(count_batch_rows, "rows bigint")
        .collect()
    ]
    assert sum(counts) == 30
    assert most_rows - 1 <= max(counts) <= most_rows
