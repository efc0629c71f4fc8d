"""Jobs that run OCR on stored images and maintain the gold table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from pagemill.functions.ocr import OcrEngine
from pagemill.functions.paths import strip_prefix
from pagemill.functions.text import has_text
from pagemill.operators.pages import ocr_columns
from pagemill.operators.raw_zone import (
    MANIFEST_COLUMNS,
    with_manifest_columns,
    is_listed,
)
from pagemill.operators.relational import count_by, with_column_once
from pagemill.runtime import checkpoint
from pagemill.sources.file_stores import FileStore
from pagemill.sources.gold import gold_table, scan_gold, write_gold
from pagemill.sources.manifest import scan_manifest
from pagemill.sources.tables import VERSION

log = logging.getLogger(__name__)


def extract_gold(
    spark: SparkSession,
    manifest_path: str,
    zone: FileStore,
    engine: OcrEngine,
    gold_path: str,
    store_uri: str = "",
) -> DataFrame:
    """Run OCR on every image in the manifest, overwrite the gold table and return its rows.

    File paths are resolved by stripping the `store_uri` prefix from `image_path`. Rows for missing
    or corrupt images are kept with empty text and `ocr_failed` set. The reason is written to the
    table's `ocr_error` column.
    """
    path = strip_prefix(col("image_path"), store_uri).alias("path")
    manifest = scan_manifest(spark, manifest_path).select(*MANIFEST_COLUMNS, path)
    columns = ocr_columns(col("text"), col("found"))
    ocr_results = zone.attach_content(manifest, "path", "text", engine).withColumns(
        columns
    )
    write_gold(ocr_results.select(*MANIFEST_COLUMNS, *columns), gold_path)
    return gold_table(spark, gold_path).read(
        "split", "category", "label", "ocr_text", "ocr_failed"
    )


def extract_gold_rows(
    zone: FileStore, engine: OcrEngine, since: datetime | None = None
) -> DataFrame:
    """Build gold rows directly from the zone's files that match `is_listed`, without a manifest.

    If `since` is given, only files modified at or after that time are included.
    """
    relative_path = zone.relative(col("path"))
    file_filter = is_listed(relative_path)
    if since is not None:
        file_filter &= col("modified_at") >= since
    files = with_manifest_columns(zone.files(file_filter), relative_path)
    ocr_results = with_column_once(files, "text", engine(col("content")))
    columns = ocr_columns(col("text"))
    return ocr_results.withColumns(columns).select(*MANIFEST_COLUMNS, *columns)


def merge_into_gold(
    spark: SparkSession,
    zone: FileStore,
    engine: OcrEngine,
    gold_path: str,
    store_uri: str = "",
    since: datetime | None = None,
) -> DataFrame:
    """Upsert the zone's pages into the gold table, prefixing their paths with `store_uri`.

    If `since` is given, only files modified at or after that time are merged. An existing row is
    left unchanged if OCR fails on its new image, so a corrupt rescan never erases text.

    Returns the merged table with each row's `action`: 'inserted', 'updated' or 'kept'.
    """
    table = gold_table(spark, gold_path)
    pages = extract_gold_rows(zone, engine, since).withColumn(
        "image_path", concat(lit(store_uri), "image_path")
    )
    is_new = col("known").isNull()
    version = table.upsert(
        pages.join(table.read(lit(True).alias("known")), "image_path", "left")
        .filter(is_new | ~col("ocr_failed"))
        .withColumn("action", when(is_new, "inserted").otherwise("updated"))
    )
    action = (
        when(col(VERSION) == version, col("action")).otherwise("kept").alias("action")
    )
    log.info("merged into gold: %s", count_by(table.read(action), "action"))
    return table.read("category", "label", "split", "ocr_text", action)


def retry_blank_pages(
    spark: SparkSession,
    zone: FileStore,
    engine: OcrEngine,
    gold_path: str,
    store_uri: str = "",
) -> DataFrame:
    """Retry OCR on gold pages that have no text and upsert the recovered rows.

    Returns `image_path, outcome, ocr_text` for each retried page, where `outcome` is 'missing',
    'broken', 'timeout', 'still_blank' or 'recovered'.
    """
    blank_pages = checkpoint(
        scan_gold(spark, gold_path)
        .filter(~has_text(col("ocr_text")))
        .withColumn("path", strip_prefix(col("image_path"), store_uri))
    )
    retry_outcome = when(has_text(col("ocr_text")), "recovered").otherwise(
        "still_blank"
    )
    retried = checkpoint(
        zone.attach_content(blank_pages, "path", "text", engine)
        .withColumns(ocr_columns(col("text"), col("found")))
        .withColumn("outcome", coalesce("ocr_error", retry_outcome))
        .drop("text")
    )
    recovered = retried.filter(col("outcome") == "recovered")
    gold_table(spark, gold_path).upsert(
        recovered.withColumnRenamed("outcome", "action")
    )
    return retried.select("image_path", "outcome", "ocr_text")
