"""Tests that row keys are unique, ordered by document id, and assigned without partition skew."""

from collections import Counter

from pyspark.sql import functions as F

from kerbstone.llm.rows import with_row_keys


def test_key_assignment_distributes_duplicate_rows_across_tasks(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "6")
    docs_df = spark.range(0, 6000, 1, 24).selectExpr(
        "if(id % 3 = 0, id, 3001) AS doc_id", "'a' text"
    )
    keyed_rows = (
        with_row_keys(docs_df)
        .select("row", "document.doc_id", F.input_file_name())
        .collect()
    )
    keys, ids, files = zip(*sorted(keyed_rows))
    assert len(set(keys)) == 6000
    assert list(ids) == sorted(row.doc_id for row in docs_df.collect())
    assert max(Counter(files).values()) < 2000
