"""Manifest generation, file validation and reporting for the raw zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
)

from pagemill.functions import images, paths
from pagemill.functions.common import ratio_or_zero
from pagemill.functions.scores import lookup_by_label
from pagemill.functions.wire import encode_image_message
from pagemill.operators.relational import with_column_once
from pagemill.runtime import create_small_dataframe
from pagemill.taxonomy import SPLITS, Categories

MANIFEST_COLUMNS = ("image_path", "split", "category", "label")

# Any id of this many digits fits in 64 bits.
MAX_ID_DIGITS = 18


def is_listed(relative_path: Column) -> Column:
    """Return whether a file belongs in the manifest: neither empty nor hidden within the zone."""
    return (col("size_bytes") != 0) & ~paths.is_hidden(relative_path)


def with_manifest_columns(
    files: DataFrame, relative_path: Column | None = None
) -> DataFrame:
    """Add the manifest columns and a `listed` flag, which is false for empty and hidden files.

    Metadata is parsed from `relative_path`, the path below the zone's root, so that a folder above
    the root is never mistaken for a split. It defaults to the full path.
    """
    relative_path = col("path") if relative_path is None else relative_path
    return files.withColumns(
        {
            "listed": is_listed(relative_path),
            "image_path": col("path"),
            "split": paths.extract_split(relative_path),
            "category": paths.extract_category(relative_path),
            "label": paths.extract_label(relative_path),
        }
    )


def build_manifest(files: DataFrame, relative_path: Column | None = None) -> DataFrame:
    """Return one row per listed file. Unparseable paths are kept, with '' and null metadata."""
    return (
        with_manifest_columns(files, relative_path)
        .filter("listed")
        .select(*MANIFEST_COLUMNS)
    )


def class_folder_counts(manifest: DataFrame, categories: Categories) -> DataFrame:
    """Return each expected class folder's file count and share of its split, even if empty."""
    expected = create_small_dataframe(
        manifest.sparkSession,
        [
            (split, label, name)
            for split in SPLITS
            for label, name in categories.items()
        ],
        "split string, label int, category string",
    )
    keys = expected.columns
    matched = manifest.join(broadcast(expected), keys, "left_semi").select(
        *keys, lit(1)
    )
    counts = (
        expected.withColumn("n", lit(0))
        .union(matched)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n_files"))
    )
    per_split = counts.groupBy("split").agg(
        F.sum("n_files").alias("total"),
        collect_list(struct("label", "category", "n_files")).alias("classes"),
    )
    return per_split.select("split", "total", inline("classes")).select(
        *keys,
        paths.class_folder(col("split"), col("category"), col("label")).alias("folder"),
        "n_files",
        ratio_or_zero(col("n_files"), col("total")).alias("share"),
    )


def validate_files(
    files: DataFrame, categories: Categories, relative_path: Column | None = None
) -> DataFrame:
    """Validate files against the ingest conventions, returning `path, problem` per violation."""
    images.register(files.sparkSession)
    listed = col("listed")
    label = col("label")
    image_format = col("format")
    format_expr = when(listed, images.validated_image_header(col("content"))["format"])
    expected_name = lookup_by_label(label, categories)
    checks = {
        "no_split": col("split") == "",
        "no_label": label.isNull(),
        "unknown_label": label.isNotNull() & expected_name.isNull(),
        "wrong_category": expected_name != col("category"),
        "bad_name": paths.extract_id_digits(col("path")) == "",
        "broken": image_format.isNull(),
        "not_jpeg": image_format != "jpeg",
    }
    failures = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    problems = when(listed, failures).otherwise(array(lit("unlisted")))
    inspected = with_column_once(
        with_manifest_columns(files, relative_path), "format", format_expr
    )
    return inspected.select("path", explode(problems).alias("problem"))


def folder_usage(files: DataFrame) -> DataFrame:
    """Count files and bytes per folder recursively, exploding only folder totals to ancestors."""
    folder_totals = files.groupBy(paths.parent_folder(col("path")).alias("parent")).agg(
        count("*").alias("n"),
        F.sum("size_bytes").alias("bytes"),
        F.max("size_bytes").alias("largest"),
        F.max("modified_at").alias("modified"),
    )
    is_direct = col("parent") == col("folder")
    return (
        folder_totals.withColumn(
            "folder", explode(paths.folder_and_ancestors(col("parent")))
        )
        .groupBy("folder")
        .agg(
            F.sum("n").alias("n_files"),
            F.sum(when(is_direct, col("n")).otherwise(0)).alias("n_direct"),
            F.sum("bytes").alias("total_bytes"),
            F.max("largest").alias("largest_bytes"),
            F.max("modified").alias("last_modified"),
        )
    )


def is_replayable() -> Column:
    """Return whether a listed file's path has all message metadata. Requires manifest columns."""
    n_digits = length(paths.extract_id_digits(col("path")))
    has_class = (col("split") != "") & col("label").isNotNull()
    return col("listed") & has_class & n_digits.between(1, MAX_ID_DIGITS)


def replay_messages(files_with_metadata: DataFrame) -> DataFrame:
    """Encode each replayable file's original bytes and actual dimensions as a message `value`."""
    images.register(files_with_metadata.sparkSession)
    header = images.validated_image_header(col("content"))
    image_id = paths.extract_id_digits(col("path")).cast("bigint")
    fields = ("split", "label", "category", "real.width", "real.height", "content")
    return with_column_once(
        files_with_metadata.filter(is_replayable()), "real", header
    ).select(encode_image_message(image_id, *map(col, fields)).alias("value"))
