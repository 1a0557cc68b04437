"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are materialized as Parquet in the
shared directory, so losing an executor never requires recomputing more than part of one stage.

Every stage treats null text as empty, and rows with null or duplicate ids as separate documents.
Extra columns pass through until packing, whatever their names. Empty input yields empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbstone.llm import exact_dedup, mixing, quality_classifier, recipe, simhash
from kerbstone.llm.tables import read_documents
from kerbstone.scratch import materialize, release, temporary_tables
from kerbstone.session import local_session, open_session, configure_shuffle_partitions


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on `docs` and filter out low-quality and empty documents."""
    return quality_classifier.filter_by_score(
        docs, quality_classifier.train_scorer(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, including identical rows, keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source meets its target."""
    return mixing.mix_sources(docs, recipe.assign_source_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk a position in a sequence. Documents sampled twice are packed twice."""
    return recipe.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packing plan."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with temporary_tables() as retain:
            result = retain(materialize(stage(spark, docs, sf_dir), name))
        release(docs)
        docs = result
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Run the pipeline and write the sequences, with their token ids, to a new directory."""
    with temporary_tables():
        plan = run(spark, sf_dir)
        recipe.build_sequences_from_plan(
            plan, read_documents(spark, sf_dir)
        ).write.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = ArgumentParser(description=write_sequences.__doc__)
    parser.add_argument("data", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    with local_session(args.local) if args.local else open_session() as spark:
        configure_shuffle_partitions(spark, f"{args.data}/documents.parquet")
        write_sequences(spark, args.data, args.output)


if __name__ == "__main__":
    main()
