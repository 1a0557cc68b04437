"""Test the command-line interface for the corpus queries."""

import pytest
from pyspark.errors import AnalysisException

from kerbstone.llm.__main__ import parse_args, run


@pytest.mark.parametrize("name", ["unigram_token_counts", "shard_index"])
def test_query_writes_output_and_rejects_existing_path(
    spark, sample_dir, tmp_path, name
):
    args = parse_args([name, "--data", sample_dir, "--output", str(tmp_path / "out")])
    run(spark, args)
    with pytest.raises(AnalysisException, match="already exists"):
        run(spark, args)
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert spark.read.parquet(args.output).count() == documents.count()


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        parse_args(["shards", "--data", "in"])
