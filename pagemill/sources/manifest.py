"""Read and write the manifest, stored as Parquet partitioned by split."""

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    try_url_decode,
    when,
)

from pagemill import schemas
from pagemill.errors import MissingInputError
from pagemill.sources import storage


def write_manifest(manifest_df: DataFrame, location: str) -> None:
    """Write `manifest_df`, overwriting any existing manifest."""
    storage.require_replaceable(manifest_df.sparkSession, location)
    manifest_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(location, partitionBy="split")


def append_manifest(df: DataFrame, location: str) -> None:
    """Append rows to the manifest, creating it if it does not exist."""
    # The committer publishes all task output found under its attempt ID. A unique ID prevents it
    # from committing leftover output from a killed run, which would duplicate those rows.
    attempt_id = random.SystemRandom().randrange(1, 2**31)
    df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    ).parquet(location, partitionBy="split")


def gather_fragments(spark: SparkSession, location: str) -> DataFrame:
    """Read all `*.parquet` files under `location` into one DataFrame, matching columns by name.

    `split` is parsed from the innermost `split=...` directory and is null if there is none. Spark's
    built-in partition discovery would reject fragments at different depths.
    """
    fragments_df = _read_fragments(spark, location)
    if not _has_files(fragments_df):
        raise MissingInputError(f"there is no Parquet fragment under {location}")
    return fragments_df.drop("added_in_run")


def scan_manifest(
    spark: SparkSession, location: str, *, finished: bool = True
) -> DataFrame:
    """Read the manifest, filling unknown splits with ''.

    If `finished` is true, the directory must contain at least one fragment or a `_SUCCESS` marker.
    """
    fragments_df = _read_fragments(spark, location)
    if finished and not (
        storage.exists(spark, f"{location}/_SUCCESS") or _has_files(fragments_df)
    ):
        raise MissingInputError(f"there is no manifest under {location}")
    return fragments_df.select(
        "image_path", "split", "category", "label", "added_in_run"
    ).fillna({"split": ""})


def _read_fragments(spark: SparkSession, location: str) -> DataFrame:
    if not storage.exists(spark, location):
        raise MissingInputError(f"there is no manifest at {location}")
    fragments_df = spark.read.schema(schemas.MANIFEST_FRAGMENT).parquet(
        location, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return fragments_df.withColumn(
        "split", _parse_split_partition(col("_metadata.file_path"))
    )


def _has_files(df: DataFrame) -> bool:
    """Return whether `df` has input files, counting in the JVM to avoid copying paths to Python."""
    return len(df._jdf.inputFiles()) > 0


def _parse_split_partition(file_uri: Column) -> Column:
    value = regexp_extract(file_uri, r"^.*/split=([^/]*)/", 1)
    # The value is percent-encoded twice: once in the partition directory name and again in the URI.
    for _ in range(2):
        value = coalesce(try_url_decode(replace(value, lit("+"), lit("%2B"))), value)
    return when(~value.isin("", "__HIVE_DEFAULT_PARTITION__"), value)
