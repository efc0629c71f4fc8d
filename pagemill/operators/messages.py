"""Decoding, validation and reporting for messages on the image topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    map_from_arrays,
    max_by,
    octet_length,
    percentile_approx,
    when,
)

from pagemill.functions import wire
from pagemill.functions.paths import raw_image_path
from pagemill.operators.ordering import running_totals, with_previous
from pagemill.operators.relational import latest_per_key_wide_rows, with_column_once
from pagemill.runtime import checkpoint
from pagemill.taxonomy import SPLITS

# Categories are used in storage paths, so restrict them to path-safe characters.
SAFE_CATEGORY = r"^[A-Za-z0-9_ ]+\z"

# Number of stored messages between consumer progress reports.
MILESTONE_INTERVAL = 500

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

PAGE_KEY = ("split", "image_id")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate batch or streaming messages, adding their fields as typed columns.

    `reason` is null for a valid message and otherwise names the first failed check: 'json', 'id',
    'split', 'label', 'category' or 'image_bytes'. `content` (the decoded file) and `size_bytes`
    (its length) are populated only for valid messages.
    """
    parsed = with_column_once(
        messages, "m", wire.parse_message(col("value"), wire.IMAGE_MESSAGE_SCHEMA)
    )
    payload = col("m.image_bytes")
    checks = {
        "json": col("m").isNotNull(),
        "id": col("m.id") >= 0,
        "split": col("m.split").isin(*SPLITS),
        "label": col("m.label") >= 0,
        "category": col("m.category").rlike(SAFE_CATEGORY),
        "image_bytes": wire.is_valid_payload(payload),
    }
    failures = (when(~passed.eqNullSafe(True), name) for name, passed in checks.items())
    is_valid = col("reason").isNull()
    return with_column_once(parsed, "reason", coalesce(*failures)).select(
        *messages.columns,
        "reason",
        col("m.id").alias("image_id"),
        "m.split",
        "m.label",
        "m.category",
        "m.width",
        "m.height",
        when(is_valid, length(payload)).cast("bigint").alias("size_bytes"),
        when(is_valid, wire.decode_payload(payload)).alias("content"),
    )


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation."""
    return decoded.filter(col("reason").isNull())


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their failure reason and raw bytes."""
    return decoded.filter(col("reason").isNotNull()).select(
        "offset", "sent_at", "reason", "value"
    )


def clear_valid_raw_values(decoded: DataFrame) -> DataFrame:
    """Set `value` to null except for dead letters, to avoid storing each image twice."""
    return decoded.withColumn("value", when(col("reason").isNotNull(), col("value")))


def storage_path(root: str | None = None) -> Column:
    """Build a decoded message's storage path under `root`, or a relative path if `root` is None."""
    path = raw_image_path(*map(col, ("split", "category", "label", "image_id")))
    return path if root is None else concat(lit(root.rstrip("/") + "/"), path)


def latest_files(pages: DataFrame, root: str | None = None) -> DataFrame:
    """Return `path, offset, sent_at, content`, deduplicated to the latest offset for each path."""
    files_df = pages.select(
        storage_path(root).alias("path"), "offset", "sent_at", "content"
    )
    return latest_per_key_wide_rows(files_df, ["path"], "offset")


def progress_milestones(
    pages: DataFrame, interval: int = MILESTONE_INTERVAL
) -> DataFrame:
    """Return cumulative counts per split every `interval` valid messages and at the last one."""
    offsets_df = checkpoint(pages.select("offset", "split"))
    counters = {f"n_{split}": (col("split") == split).cast("int") for split in SPLITS}
    cumulative_df = running_totals(
        offsets_df, [], ["offset"], n_saved=lit(1), **counters
    )
    is_milestone = (col("n_saved") % interval == 0) | (
        col("n_saved") == offsets_df.count()
    )
    return cumulative_df.filter(is_milestone).select("n_saved", "offset", *counters)


def missing_id_ranges(pages: DataFrame) -> DataFrame:
    """Find the ranges of missing ids between each split's minimum and maximum id.

    Gaps are detected by comparing adjacent ids, so the cost does not depend on gap size.
    """
    lagged_df = with_previous(
        pages.select(*PAGE_KEY).distinct(), ["split"], "image_id", "previous"
    )
    n_missing = col("image_id") - col("previous") - 1
    return lagged_df.filter(n_missing > 0).select(
        "split",
        (col("previous") + 1).alias("first_id"),
        (col("image_id") - 1).alias("last_id"),
        n_missing.alias("n_missing"),
    )


def stale_images(pages: DataFrame, root: str) -> DataFrame:
    """Find stale files left in an old class directory after a page was resent with a new class."""
    page_paths = pages.groupBy(*PAGE_KEY, storage_path(root).alias("path")).agg(
        F.max("offset").alias("last_offset")
    )
    page_paths = checkpoint(page_paths)
    current_paths = page_paths.groupBy(*PAGE_KEY).agg(
        max_by("path", "last_offset").alias("current_path"),
        F.max("last_offset").alias("current_offset"),
        count("*").alias("n_paths"),
    )
    return (
        page_paths.join(current_paths.filter(col("n_paths") > 1), list(PAGE_KEY))
        .filter(col("path") != col("current_path"))
        .withColumnRenamed("path", "stale_path")
        .select(
            "stale_path", *PAGE_KEY, "current_path", "last_offset", "current_offset"
        )
    )


def size_percentiles(
    pages: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of message ('wire') and image ('payload') size per split."""
    measures = {
        "wire": octet_length("value").cast("bigint"),
        "payload": col("size_bytes"),
    }
    sizes = pages.select(
        "split", *(size.alias(name) for name, size in measures.items())
    )
    fractions = [percent / 100 for percent in percents]
    stats_df = (
        sizes.unpivot("split", list(measures), "measure", "size")
        .groupBy("split", "measure")
        .agg(
            count("*").alias("n_messages"),
            F.max("size").alias("max_bytes"),
            percentile_approx("size", fractions, PERCENTILE_ACCURACY).alias("sizes"),
        )
    )
    percentiles = explode(map_from_arrays(lit(list(percents)), "sizes"))
    return stats_df.select("*", percentiles.alias("percent", "size_bytes")).select(
        "split", "measure", "percent", "n_messages", "max_bytes", "size_bytes"
    )
