"""Queries that run each corpus operator with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm import (
    exact_dedup,
    mixing,
    pii,
    quality_classifier,
    quality_rules,
    recipe,
    sharding,
    simhash,
    token_counts,
    url_filter,
)
from kerbstone.llm.pii_mentions import SEED_KINDS
from kerbstone.llm.pretokens import resolve_tokenizer_path
from kerbstone.llm.tables import read_documents, read_labels, read_pages
from kerbstone.llm.text import text_or_empty
from kerbstone.scratch import new_path


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the seed spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return pii.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram model."""
    path = resolve_tokenizer_path(recipe.COUNTING_VOCABULARY, tokenizer_dir)
    model = token_counts.UnigramModel.from_sentencepiece(path, scores_are_ranks=True)
    return token_counts.count_tokens(read_documents(spark, data_dir), model)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rules, falling back to host reputation."""
    return url_filter.classify_urls(read_pages(spark, data_dir), recipe.URL_POLICY)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on heuristic labels."""
    docs = read_documents(spark, data_dir)
    return quality_classifier.score_quality(docs, quality_classifier.train_scorer(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which document in the group is kept."""
    groups = exact_dedup.find_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece when packed into 2,048-token sequences."""
    return recipe.build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    docs = read_documents(spark, data_dir)
    plan = mixing.plan_mix(docs, recipe.assign_source_weights(docs))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base and learned quality rules."""
    docs = read_documents(spark, data_dir)
    return quality_rules.apply_quality_rules(
        docs, quality_rules.learn_rules(docs, read_labels(spark, data_dir))
    )


def shard_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to 64 shards and return an index of each shard's contents."""
    docs = read_documents(spark, data_dir)
    sharded_docs = sharding.write_shards(docs, output or new_path(spark, "shards"))
    text = text_or_empty()
    return sharded_docs.select(
        "doc_id",
        "shard",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        F.crc32(text).alias("text_crc32"),
    )
