"""Batch classification of image files. OCR runs once per image."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    octet_length,
    size,
    try_divide,
)

from pagemill.functions.common import sha256
from pagemill.functions.ocr import OcrEngine, ocr_text_or_null
from pagemill.functions.paths import normalize_category
from pagemill.functions.scores import confidence_fraction
from pagemill.functions.text import strip_text, text_snippet, tokenize
from pagemill.ml.classifier import DocumentClassifier
from pagemill.operators.pages import run_ocr
from pagemill.operators.relational import with_column_once
from pagemill.operators.scans import normalize_images
from pagemill.operators.uploads import uploaded_images
from pagemill.sources.file_stores import FileStore
from pagemill.sources.tables import write_report

# Length of the OCR text preview shown to the uploader.
KEYWORDS_LENGTH = 300


def classify_store(
    store: FileStore,
    classifier: DocumentClassifier,
    engine: OcrEngine,
    output_path: str,
) -> DataFrame:
    """Write and return `path, outcome, category, confidence` for every file, regardless of name."""
    classified = classifier.classify(run_ocr(store.files(), engine))
    return write_report(classified.drop("ocr_text"), output_path)


def classify_uploads(
    landing: FileStore, classifier: DocumentClassifier, engine: OcrEngine
) -> DataFrame:
    """Return the classification of each uploaded image, with its size and SHA-256 checksum."""
    content = col("content")
    pages = with_column_once(
        uploaded_images(landing), "ocr_text", engine(content)
    ).select(
        "path",
        octet_length(content).cast("bigint").alias("size_bytes"),
        sha256(content).alias("sha256"),
        "ocr_text",
    )
    classified = classifier.classify(pages).drop("ocr_text")
    return classified.withColumn("fraction", confidence_fraction(col("confidence")))


def analyze_uploads(
    landing: FileStore, classifier: DocumentClassifier, engine: OcrEngine
) -> DataFrame:
    """Return a user-facing summary per upload: text preview, classification and archive folder."""
    text = strip_text(ocr_text_or_null(col("ocr_text")))
    return classifier.classify(run_ocr(uploaded_images(landing), engine)).select(
        "path",
        "outcome",
        text_snippet(text, KEYWORDS_LENGTH).alias("keywords"),
        "category",
        "confidence",
        normalize_category(col("category")).alias("archive_folder"),
    )


def measure_compression_loss(
    landing: FileStore, classifier: DocumentClassifier, engine: OcrEngine
) -> DataFrame:
    """Compare each upload's OCR and classification results before and after normalisation.

    Images are downscaled and recompressed in the same way as training scans. `terms_kept` is the
    fraction of the original's distinct tokens that are still recognised afterwards. This is only
    meaningful with a pixel-based OCR engine, since recompression drops any embedded text layer.
    """
    pages = normalize_images(
        uploaded_images(landing).select("path", "content"), "content"
    )
    pages = pages.filter(col("outcome") == "ok").select("path", "content", "jpeg")
    for suffix, image_col in (("before", "content"), ("after", "jpeg")):
        ocr_results = with_column_once(pages, "ocr_text", engine(col(image_col)))
        pages = classifier.classify(ocr_results).select(
            *(name for name in pages.columns if name != image_col),
            octet_length(image_col).cast("bigint").alias(f"bytes_{suffix}"),
            array_distinct(tokenize(col("ocr_text"))).alias(f"terms_{suffix}"),
            col("category").alias(f"category_{suffix}"),
            col("confidence").alias(f"confidence_{suffix}"),
        )
    n_retained_terms = size(array_intersect("terms_before", "terms_after"))
    return pages.withColumns(
        {
            "terms_kept": try_divide(n_retained_terms, size("terms_before")),
            "category_changed": ~col("category_before").eqNullSafe(
                col("category_after")
            ),
        }
    ).drop("terms_before", "terms_after")
