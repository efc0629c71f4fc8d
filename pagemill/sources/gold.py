"""Read and write the gold table, which has one row per page with its class and text."""

from pyspark.sql import DataFrame, SparkSession

from pagemill import schemas
from pagemill.errors import MissingInputError
from pagemill.sources import storage
from pagemill.sources.tables import KeyedTable

# `ocr_failed` distinguishes OCR failures from blank pages, `ocr_error` identifies the error, and
# `action` is the last merge action applied to the row. All are null in tables from other tools.
STORED_GOLD = f"{schemas.GOLD}, ocr_failed boolean, ocr_error string, action string"


def write_gold(pages: DataFrame, location: str) -> None:
    """Write `pages` as plain, unpartitioned Parquet, overwriting any existing table."""
    storage.require_replaceable(pages.sparkSession, location)
    pages.write.mode("overwrite").parquet(location)


def gold_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open an existing gold table for reading and merging."""
    if not storage.exists(spark, location):
        raise MissingInputError(f"there is no gold table at {location}")
    return KeyedTable(spark, location, STORED_GOLD, keys=["image_path"])


def scan_gold(spark: SparkSession, location: str) -> DataFrame:
    """Read the gold pages with all merges applied."""
    return gold_table(spark, location).read("category", "label", "split", "ocr_text")
