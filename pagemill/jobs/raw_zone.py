"""Jobs that maintain the raw zone and its manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, when

from pagemill import schemas
from pagemill.functions.common import sha256
from pagemill.operators import messages
from pagemill.operators.raw_zone import build_manifest, validate_files
from pagemill.runtime import ensure_parallelism, work_folder
from pagemill.sources import storage
from pagemill.sources.file_stores import FileStore
from pagemill.sources.manifest import append_manifest, scan_manifest, write_manifest
from pagemill.sources.tables import KeyedTable, write_report, write_table
from pagemill.sources.topics import Topic
from pagemill.taxonomy import Categories


def list_zone(zone: FileStore) -> DataFrame:
    """Build manifest rows for the files currently in the zone."""
    return build_manifest(zone.listing(), zone.relative(col("path")))


def rebuild_manifest(listed: DataFrame, location: str) -> DataFrame:
    """Overwrite the manifest with the output of `list_zone` and return the written rows."""
    write_manifest(listed, location)
    return scan_manifest(listed.sparkSession, location).drop("added_in_run")


def refresh_manifest(
    listed: DataFrame, location: str, run_id: int | None = None
) -> DataFrame:
    """Append the `list_zone` rows that are not yet in the manifest and return the full manifest.

    New rows have `added_in_run` set to `run_id`, which defaults to the current maximum plus one.
    """
    spark = listed.sparkSession
    storage.make_folder(spark, location)
    existing = scan_manifest(spark, location, finished=False)
    if run_id is None:
        run_id = (existing.agg(F.max("added_in_run")).first()[0] or 0) + 1
    new_rows = listed.join(existing, "image_path", "left_anti")
    append_manifest(new_rows.withColumn("added_in_run", lit(run_id)), location)
    return scan_manifest(spark, location)


def validate_zone(
    zone: FileStore, categories: Categories, report_path: str
) -> DataFrame:
    """Write and return `path, problem` for every invalid file, without modifying the zone."""
    problems = validate_files(zone.files(), categories, zone.relative(col("path")))
    return write_report(problems, report_path)


def upsert_file_table(
    spark: SparkSession,
    topic: Topic,
    table_path: str,
    zone_root: str,
    dead_letter_path: str,
) -> DataFrame:
    """Upsert the topic's messages into a table-backed zone, always overwriting existing files.

    Returns `path, action, size_bytes, sha256` for every file in the updated table, where `action`
    is 'inserted', 'replaced', 'identical' or 'untouched'. The upsert itself does not read existing
    files; the returned DataFrame compares old and new versions by checksum.
    """
    table = KeyedTable(spark, table_path, schemas.FILES, keys=["path"])
    size = octet_length("content").cast("bigint").alias("size_bytes")
    fingerprint = struct(size, sha256(col("content")).alias("sha256"))
    existing = table.read(fingerprint.alias("old"))
    decoded = messages.decode_messages(ensure_parallelism(topic.read()))
    staged = write_table(
        messages.clear_valid_raw_values(decoded), work_folder(spark, "inbox")
    )
    write_report(messages.dead_letters(staged), dead_letter_path)
    updates = messages.latest_files(messages.filter_valid_messages(staged), zone_root)
    version = table.upsert(
        updates.select("*", col("sent_at").alias("modified_at"), size)
    )
    upserted = table.committed(version).select("path", fingerprint.alias("new"))

    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "untouched")
        .when(old == new, "identical")
        .otherwise("replaced")
    )
    merged = existing.join(upserted, "path", "full").withColumn(
        "final", coalesce(new, old)
    )
    return merged.select("path", action.alias("action"), "final.*")
