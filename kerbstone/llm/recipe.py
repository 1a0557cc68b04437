"""Production corpus configuration shared by the queries and the pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm import packing
from kerbstone.llm.pretokens import resolve_tokenizer_path
from kerbstone.llm.url_filter import ALLOW, BLOCK, Rule, UrlPolicy
from kerbstone.operators.joins import semi_join
from kerbstone.operators.ranking import with_running_total

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

SOURCE_WEIGHT_CYCLE = (3, 1, 2)

URL_POLICY = UrlPolicy(
    rules=(
        Rule(ALLOW, "com"),
        Rule(BLOCK, "example.com", "/en/"),
        Rule(ALLOW, "www.example.com", "/en/"),
        Rule(BLOCK, "net", "/es/"),
        Rule(BLOCK, "net", "/fr/"),
    )
)


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign each `source` a `weight` from SOURCE_WEIGHT_CYCLE.

    Weights are assigned round-robin, with sources in code point order and nulls last.
    """
    sources = docs.groupBy(F.col("source").cast("string")).count()
    ranked = with_running_total(
        sources, [F.asc_nulls_last("source")], "count", "documents"
    )
    weight_idx = (F.col("place") - 1) % len(SOURCE_WEIGHT_CYCLE)
    return ranked.select(
        "source", F.lit(list(SOURCE_WEIGHT_CYCLE))[weight_idx].alias("weight")
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each piece a position in a sequence, replacing its token ids with their checksum."""
    return packing.pack_pieces(
        _tokenize_with_checksums(docs, tokenizer_dir).drop("ids")
    )


def build_sequences_from_plan(
    plan: DataFrame, docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build packed sequences from a `build_packing_plan` result.

    `docs` must contain the plan's documents. See `packing.build_sequences` for the output.
    """
    texts = docs.select("doc_id", "text")
    pieces = _tokenize_with_checksums(semi_join(texts, plan, ["doc_id"]), tokenizer_dir)
    join_key = F.struct("doc_id", "piece", "ids_crc32").alias("key")
    token_ids = pieces.groupBy(join_key).agg(F.first("ids").alias("ids"))
    return packing.build_sequences(plan.select("*", join_key).join(token_ids, "key"))


def _tokenize_with_checksums(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
