"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
PAGE_SCHEMA = "page_id bigint, url string, html string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents with their text, language and source."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents; `quality` is 1 for good and 0 for bad."""
    return spark.read.schema(LABEL_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages with their raw HTML."""
    return spark.read.schema(PAGE_SCHEMA).parquet(f"{data_dir}/pages.parquet")
