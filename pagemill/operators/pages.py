"""OCR, cleaning, filtering and profiling of page text."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from pagemill.functions.ocr import OcrEngine, ocr_failure_reason
from pagemill.functions.scores import lookup_by_label
from pagemill.functions.text import clean_ocr_text, has_text, text_snippet
from pagemill.operators.relational import with_column_once
from pagemill.runtime import collect_bounded, create_small_dataframe
from pagemill.taxonomy import LABELS, MAX_CLASSES, Categories

PREVIEW_PAGES = 5
PREVIEW_LENGTH = 200


def run_ocr(files: DataFrame, engine: OcrEngine) -> DataFrame:
    """Return each file's `path` and raw `ocr_text`, which is null for a corrupt image."""
    return with_column_once(files, "ocr_text", engine(col("content"))).select(
        "path", "ocr_text"
    )


def ocr_columns(text: Column, file_exists: Column | bool = True) -> dict[str, Column]:
    """Build the gold table's OCR columns from an engine's output.

    When `ocr_failed` is true, `ocr_error` is 'missing', 'broken' or 'timeout' and `ocr_text` is ''.
    """
    error = when(lit(file_exists), ocr_failure_reason(text)).otherwise("missing")
    cleaned = when(error.isNull(), clean_ocr_text(text)).otherwise("")
    return {"ocr_text": cleaned, "ocr_failed": error.isNotNull(), "ocr_error": error}


def readable_pages(pages: DataFrame) -> DataFrame:
    """Filter out pages with null or blank text, without modifying the text."""
    return pages.filter(has_text(col("ocr_text")))


def select_split(df: DataFrame, split: str) -> DataFrame:
    """Filter rows to one of the dataset's predefined splits."""
    return df.filter(col("split") == split)


def usable_pages(
    pages: DataFrame, split: str | None = None, labels: Collection[int] = LABELS
) -> DataFrame:
    """Return readable pages with a label in `labels`, optionally restricted to one split."""
    usable = readable_pages(pages.filter(col("label").isin(list(labels))))
    return usable if split is None else select_split(usable, split)


def selection_report(pages: DataFrame, labels: Collection[int] = LABELS) -> DataFrame:
    """Return one row counting the pages that `usable_pages` keeps and removes, by reason."""
    is_readable = has_text(col("ocr_text"))
    label = col("label")
    n_usable = count_if(is_readable & label.isin(list(labels)))
    return pages.agg(
        F.count("*").alias("loaded"),
        n_usable.alias("kept"),
        (F.count("*") - n_usable).alias("removed"),
        count_if(~is_readable).alias("removed_unreadable"),
        count_if(is_readable & label.isNull()).alias("removed_unlabelled"),
        (count_if(is_readable & label.isNotNull()) - n_usable).alias(
            "removed_other_class"
        ),
    )


def discover_categories(pages: DataFrame) -> Categories:
    """Map each label in readable pages to its most frequent category, breaking ties by name."""
    counts = (
        readable_pages(pages)
        .dropna(subset="label")
        .groupBy("label", "category")
        .count()
    )
    modes = counts.groupBy("label").agg(
        min_by("category", struct(-col("count"), "category"))
    )
    return dict(sorted(collect_bounded(modes, MAX_CLASSES, "classes")))


def cleaning_report(pages: DataFrame) -> DataFrame:
    """Return one row counting the pages that `readable_pages` keeps and removes."""
    text = col("ocr_text")
    counts = pages.agg(
        F.count("*").alias("loaded"),
        count_if(has_text(text)).alias("kept"),
        count_if(text.isNull()).alias("removed_null"),
    )
    n_removed = col("loaded") - col("kept")
    n_blank = (n_removed - col("removed_null")).alias("removed_blank")
    return counts.select(
        "loaded", "kept", n_removed.alias("removed"), "removed_null", n_blank
    )


def preview(pages: DataFrame, n: int = PREVIEW_PAGES) -> DataFrame:
    """Return the first `n` readable pages by path, each with a leading text snippet."""
    snippet = text_snippet(col("ocr_text"), PREVIEW_LENGTH, always_mark=True)
    first_pages = readable_pages(pages).orderBy("image_path").limit(n)
    return first_pages.select("image_path", "category", snippet.alias("snippet"))


def label_dictionary(pages: DataFrame, categories: Categories) -> DataFrame:
    """Count readable pages per label and category, flagging pairs that match `categories`."""
    labelled = readable_pages(pages).dropna(subset="label")
    is_standard = lookup_by_label(col("label"), categories) == col("category")
    return (
        labelled.groupBy("label", "category")
        .agg(F.count("*").alias("n_pages"))
        .withColumn("is_standard", is_standard.eqNullSafe(True))
    )


def ocr_yield(pages: DataFrame, categories: Categories) -> DataFrame:
    """Compute the blank page count and exact median text length of non-blank pages per class.

    The median is computed from a length histogram, whose size does not grow with the page count.
    """
    text = col("ocr_text")
    length = col("length")
    count = col("count")
    histogram = (
        pages.filter(col("label").isin(list(categories)))
        .groupBy("label", when(has_text(text), F.length(text)).alias("length"))
        .count()
    )
    label_window = Window.partitionBy("label")
    n_readable = when(length.isNotNull(), count)
    cumulative = histogram.withColumns(
        {
            "up_to_here": F.sum(n_readable).over(label_window.orderBy("length")),
            "half": F.sum(n_readable).over(label_window) / 2,
        }
    )
    lower_median = F.min(when(col("up_to_here") >= col("half"), length))
    upper_median = F.min(when(col("up_to_here") > col("half"), length))
    label_stats = cumulative.groupBy("label").agg(
        F.sum(count).alias("n_pages"),
        F.sum(when(length.isNull(), count)).alias("n_blank"),
        (lower_median / 2 + upper_median / 2).alias("median_chars"),
    )
    classes = create_small_dataframe(
        pages.sparkSession, categories.items(), "label int, category string"
    )
    blank_rate = try_divide("n_blank", "n_pages").alias("blank_rate")
    return (
        classes.join(label_stats, "label", "left")
        .fillna(0, ["n_pages", "n_blank"])
        .select("label", "category", "n_pages", "n_blank", blank_rate, "median_chars")
    )


def ocr_backlog(
    listed_files: DataFrame, pages: DataFrame, store_uri: str = ""
) -> DataFrame:
    """Count the listed files and bytes that still need OCR per split, given the gold `pages`.

    `state` is 'unread' without a gold row, 'blank' if that row has no text, and otherwise 'read'.
    """
    ocr_status = pages.select("image_path", has_text(col("ocr_text")).alias("has_text"))
    files = listed_files.withColumn("image_path", concat(lit(store_uri), "image_path"))
    state = (
        when(col("has_text"), "read")
        .when(~col("has_text"), "blank")
        .otherwise("unread")
    )
    return (
        files.join(ocr_status, "image_path", "left")
        .groupBy("split", state.alias("state"))
        .agg(F.count("*").alias("n_files"), F.sum("size_bytes").alias("total_bytes"))
    )
