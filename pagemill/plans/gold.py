"""Plans for building, repairing and inspecting the gold table of page text."""

from pyspark.sql import DataFrame, SparkSession

from pagemill.functions import ocr
from pagemill.jobs import gold
from pagemill.jobs.raw_zone import list_zone, rebuild_manifest
from pagemill.operators import pages
from pagemill.operators.raw_zone import with_manifest_columns
from pagemill.plans.warehouse import STORE_URI, Warehouse
from pagemill.runtime import work_folder


def extract_gold_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw zone manifest, extract each image's text layer and write the gold table."""
    raw_zone = Warehouse(spark, data_dir).raw_zone()
    work_dir = work_folder(spark, "extract")
    rebuild_manifest(list_zone(raw_zone), f"{work_dir}/manifest")
    return gold.extract_gold(
        spark,
        f"{work_dir}/manifest",
        raw_zone,
        ocr.text_layer(spark),
        f"{work_dir}/gold",
    )


def ocr_from_pixels(
    spark: SparkSession, data_dir: str, command: str = "tesseract"
) -> DataFrame:
    """Build gold rows by running OCR on every listed image. Fails if Tesseract is not installed."""
    raw_zone = Warehouse(spark, data_dir).raw_zone()
    engine = ocr.tesseract(spark, command)
    return gold.extract_gold_rows(raw_zone, engine).drop("ocr_error")


def ocr_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored images that have no text in the gold table yet, to size the next OCR run."""
    warehouse = Warehouse(spark, data_dir)
    manifest_files = with_manifest_columns(warehouse.raw_zone().listing()).filter(
        "listed"
    )
    return pages.ocr_backlog(manifest_files, warehouse.gold(), STORE_URI)


def upsert_gold_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw zone pages into a copy of the gold table and return each row's merge action."""
    warehouse = Warehouse(spark, data_dir)
    return gold.merge_into_gold(
        spark,
        warehouse.raw_zone(),
        ocr.text_layer(spark),
        warehouse.copy_of_gold(),
        STORE_URI,
    )


def retry_failed_ocr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry OCR on pages without text, update a copy of the gold table and return the outcomes."""
    warehouse = Warehouse(spark, data_dir)
    return gold.retry_blank_pages(
        spark,
        warehouse.raw_zone(),
        ocr.text_layer(spark),
        warehouse.copy_of_gold(),
        STORE_URI,
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gold pages dropped before training because their OCR text is null or blank."""
    return pages.cleaning_report(Warehouse(spark, data_dir).gold())


def preview_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five readable gold pages with their category and a text snippet."""
    return pages.preview(Warehouse(spark, data_dir).gold())


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gold table's label-to-category mappings and validate them against the class list."""
    warehouse = Warehouse(spark, data_dir)
    return pages.label_dictionary(warehouse.gold(), warehouse.categories())


def ocr_yield_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's blank OCR rate and the median text length of its non-blank pages."""
    warehouse = Warehouse(spark, data_dir)
    return pages.ocr_yield(warehouse.gold(), warehouse.categories())
