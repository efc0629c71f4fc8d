"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of standard tables. All
stages except the last return unmodified rows of `docs`. Each result is materialised in the shared
directory, so losing an executor only requires recomputing the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pagemill.llm import exact_dedup, mixing, plans, simhash, toxicity
from pagemill.runtime import build_session, work_folder
from pagemill.sources.tables import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return toxicity.drop_toxic(docs, plans.toxicity_model(spark, docs, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document in each SimHash cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Upsampled rows keep their original id."""
    return mixing.resample_documents(docs, plans.SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into sequences, one row per chunk."""
    return plans.sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. An empty table produces an empty result."""
    docs = plans.read_table(spark, sf_dir)
    work_dir = work_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="the Parquet table of pieces to create"
    )
    args = parser.parse_args()
    write_table(run(build_session(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
