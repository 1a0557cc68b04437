"""Unique row keys for joining decisions computed on narrow tables back to the documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.scratch import materialize, materialize_measured

# Each decision row holds only a few numbers, so this limit caps a broadcast at tens of megabytes.
MAX_BROADCAST_SETTING = "spark.kerbstone.maxBroadcastDecisions"
DEFAULT_MAX_BROADCAST = 500_000


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Wrap each row in a `document` struct and add a unique `row` key that increases with `doc_id`.

    The key is `doc_id` itself unless any id is null or duplicated. In that case, surrogate keys are
    generated and the rows are materialized to a scratch table to keep the keys stable across reads.
    """
    id_counts = docs.groupBy("doc_id").count()
    document = F.struct("*").alias("document")
    if id_counts.filter((F.col("count") > 1) | F.isnull("doc_id")).isEmpty():
        return docs.select(F.col("doc_id").cast("bigint").alias("row"), document)
    # Break ties by source partition so the sort can spread duplicate rows across partitions.
    tagged_docs = docs.select(document, F.spark_partition_id().alias("origin"))
    sorted_docs = tagged_docs.orderBy(
        "document.doc_id", F.xxhash64("document.text"), "origin"
    )
    keyed_docs = sorted_docs.select(
        F.monotonically_increasing_id().alias("row"), "document"
    )
    return materialize(keyed_docs, "numbered")


def join_decisions(
    keyed_docs: DataFrame, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to the narrow `decisions` table on the `row` key.

    The decisions are materialized and counted. If they fit within the broadcast limit, they are
    broadcast to avoid shuffling the texts. Otherwise the texts are shuffled once on their unique
    key, so the join cannot be skewed.
    """
    limit = int(
        keyed_docs.sparkSession.conf.get(
            MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST)
        )
    )
    stored, metrics = materialize_measured(decisions, "decisions", rows=F.count("*"))
    return keyed_docs.join(
        F.broadcast(stored) if metrics["rows"] <= limit else stored, "row", how
    )
