"""Jobs that archive scored pages and maintain the archive index."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from pagemill.functions.common import sha256
from pagemill.functions.paths import (
    archive_path,
    file_name,
    is_storable,
    parent_folder,
    strip_prefix,
)
from pagemill.runtime import checkpoint
from pagemill.sources.file_stores import FileStore, FolderStore
from pagemill.sources.tables import KeyedTable, write_report

log = logging.getLogger(__name__)


def copy_into_archive(
    claims: DataFrame, source: FileStore, archive: FolderStore
) -> int:
    """Copy each `source_path` into the parent folder of its `archive_path`, without overwriting.

    Each file is read and written by the same task. Returns the number of files copied.
    """
    folder = parent_folder(col("archive_path")).alias("folder")
    destination = concat_ws("/", "folder", file_name(col("path"))).alias("archive_path")
    n_copied = 0
    for files in source.fetch(claims.select(col("source_path").alias("path"), folder)):
        copies = archive.put(
            files.select(destination, "content"), "archive_path", overwrite=False
        )
        n_copied += copies.filter("written").count()
    return n_copied


def archive_pages(
    pages: DataFrame,
    zone: FileStore,
    archive: FolderStore,
    skipped_path: str,
    store_uri: str = "",
) -> DataFrame:
    """Copy each page's file into its `folder`, keeping the earliest scored page on name collisions.

    Pages that cannot be archived are reported at `skipped_path`, with `reason` set to 'missing' or
    'unstorable_name'. Returns `archive_path, source_path, n_turned_away` for each destination,
    where `n_turned_away` counts the pages dropped because of a collision.
    """
    source_path = strip_prefix(col("image_path"), store_uri)
    destination = archive_path(col("folder"), file_name(col("source_path")))
    reason = when(~col("found"), "missing").when(
        ~is_storable(destination), "unstorable_name"
    )
    checked = zone.probe(pages.withColumn("source_path", source_path), "source_path")
    checked = checkpoint(checked.withColumn("reason", reason))
    skipped = write_report(
        checked.select("image_path", "reason").dropna(subset="reason"), skipped_path
    )
    copy_plan = checkpoint(
        checked.filter(col("reason").isNull())
        .groupBy(destination.alias("archive_path"))
        .agg(
            min_by("source_path", struct("scored_at", "image_path")).alias(
                "source_path"
            ),
            (count("*") - 1).alias("n_turned_away"),
        )
    )
    n_copied = copy_into_archive(copy_plan, zone, archive.create())
    log.info("%d files archived, %d left out", n_copied, skipped.count())
    return copy_plan


def audit(results: DataFrame, archive: FileStore, archive_root: str) -> DataFrame:
    """Reconcile archived files with an agent's results. Read-only; file content is not shuffled.

    Considers results marked `stored` with an `archive_path`, which is relative to `archive_root`.
    These are deduplicated and counted per path in `n_claims`. Files are never overwritten, so the
    earliest result for a path determines its expected checksum.

    Returns each recorded or existing `path` with its `state`: 'lost', 'unrecorded', 'unverified'
    (no recorded `sha256`), 'altered' or 'intact'.
    """
    path = concat(lit(archive_root.rstrip("/") + "/"), "archive_path").alias("path")
    expected_files = (
        results.filter(col("stored") & col("archive_path").isNotNull())
        .select(path, "offset", "sha256")
        .distinct()
        .groupBy("path")
        .agg(
            count("*").alias("n_claims"),
            F.min("offset").alias("offset"),
            min_by("sha256", "offset").alias("recorded_sha256"),
        )
    )
    actual_files = archive.files().select(
        "path", sha256(col("content")).alias("found_sha256")
    )
    expected_sha256 = col("recorded_sha256")
    actual_sha256 = col("found_sha256")
    state = (
        when(actual_sha256.isNull(), "lost")
        .when(col("n_claims").isNull(), "unrecorded")
        .when(expected_sha256.isNull(), "unverified")
        .when(expected_sha256 != actual_sha256, "altered")
        .otherwise("intact")
    )
    n_claims = zeroifnull("n_claims").alias("n_claims")
    return expected_files.join(actual_files, "path", "full").select(
        "path", state.alias("state"), n_claims, "offset", expected_sha256, actual_sha256
    )


def archive_index(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table that maps each page to its archive folder."""
    return KeyedTable(
        spark, location, "image_path string, folder string", keys=["image_path"]
    )


def upsert_archive_index(
    index: KeyedTable, assignments: DataFrame, moves_path: str
) -> DataFrame:
    """Upsert a newer model's folder assignments and write the required moves to `moves_path`.

    Returns `image_path, old_folder, folder, action` for every page, where `action` is 'added',
    'not_rescored', 'stayed' or 'moved'.
    """
    old, new = col("old_folder"), col("folder")
    action = (
        when(old.isNull(), "added")
        .when(new.isNull(), "not_rescored")
        .when(old == new, "stayed")
        .otherwise("moved")
    )
    merged = checkpoint(
        index.read(new.alias("old_folder"))
        .join(assignments, "image_path", "full")
        .select(
            "image_path",
            old,
            coalesce(new, old).alias("folder"),
            action.alias("action"),
        )
    )
    # Write the moves first: a rerun cannot recompute them once the index has been updated.
    write_report(merged.filter(col("action") == "moved").drop("action"), moves_path)
    index.upsert(merged.filter(col("action").isin("added", "moved")))
    return merged
