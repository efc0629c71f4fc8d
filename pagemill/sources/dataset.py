"""Readers for the labelled dataset, the score log, and the class and stop word lookup tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from pagemill import schemas
from pagemill.runtime import collect_bounded
from pagemill.sources import storage
from pagemill.taxonomy import MAX_CLASSES, SPLITS, Categories

MAX_STOP_WORDS = 100_000

# Column holding the hash of a scan's Parquet file path. Filtering on it enables file pruning.
PART = "_part"


def scan_labeled_dataset(
    spark: SparkSession, location: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Read labelled scans and add the `PART` column.

    The input is either one directory per split or a single table with a `split` column.
    """

    def read_scans(path: str) -> DataFrame:
        scans_df = spark.read.schema(schemas.SCANS).parquet(path)
        return scans_df.withColumn(PART, xxhash64("_metadata.file_path"))

    split_dfs = [
        read_scans(f"{location}/{split}").withColumn("split", lit(split))
        for split in splits
        if storage.is_folder(spark, location)
        and storage.exists(spark, f"{location}/{split}")
    ]
    return (
        reduce(DataFrame.unionByName, split_dfs) if split_dfs else read_scans(location)
    )


def scan_scores(spark: SparkSession, location: str) -> DataFrame:
    """Read the log of predicted class probabilities by page and model."""
    return spark.read.schema(schemas.SCORES).parquet(location, recursiveFileLookup=True)


def stream_scores(spark: SparkSession, location: str) -> DataFrame:
    """Read the score log as a streaming DataFrame."""
    return storage.file_stream_reader(spark, schemas.SCORES).parquet(location)


def read_categories(spark: SparkSession, location: str) -> Categories:
    """Read the mapping from label to class name."""
    classes_df = spark.read.schema(schemas.DOC_CLASSES).parquet(location)
    return dict(sorted(collect_bounded(classes_df, MAX_CLASSES, "classes")))


def read_stop_words(spark: SparkSession, location: str | None = None) -> list[str]:
    """Read stop words from `location`, defaulting to Spark's built-in English list."""
    if location is None:
        return sorted(StopWordsRemover.loadDefaultStopWords("english"))
    words_df = spark.read.schema(schemas.STOP_WORDS).parquet(location)
    return sorted(
        row.word for row in collect_bounded(words_df, MAX_STOP_WORDS, "stop words")
    )
