"""Management of the raw zone's images and their manifest."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagemill.functions.common import sha256
from pagemill.jobs import publish
from pagemill.jobs import raw_zone as jobs
from pagemill.operators import raw_zone
from pagemill.operators.messages import decode_messages
from pagemill.plans.warehouse import Warehouse
from pagemill.runtime import work_folder
from pagemill.sources.topics import FolderTopic

FIRST_REFRESH = datetime(2024, 3, 11, tzinfo=timezone.utc)


def build_image_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the raw zone manifest of path, split, category and label."""
    raw_store = Warehouse(spark, data_dir).raw_zone()
    return jobs.rebuild_manifest(
        jobs.list_zone(raw_store), work_folder(spark, "manifest")
    )


def refresh_manifest(
    spark: SparkSession, data_dir: str, first_refresh: datetime = FIRST_REFRESH
) -> DataFrame:
    """Refresh a manifest three times and return each entry with the run that added it.

    The first run only includes files modified before `first_refresh`.
    """
    manifest_path = work_folder(spark, "manifest")
    files_df = Warehouse(spark, data_dir).raw_zone().listing()
    snapshots = (
        files_df.filter(col("modified_at") < first_refresh),
        files_df,
        files_df,
    )
    for run_no, snapshot_df in enumerate(snapshots, start=1):
        manifest_df = jobs.refresh_manifest(
            raw_zone.build_manifest(snapshot_df), manifest_path, run_no
        )
    return manifest_df


def class_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files per expected split and class folder to detect empty classes and imbalance."""
    warehouse = Warehouse(spark, data_dir)
    return raw_zone.class_folder_counts(
        jobs.list_zone(warehouse.raw_zone()), warehouse.categories()
    )


def validate_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files whose path or content violates the ingest format, before running costly OCR."""
    warehouse = Warehouse(spark, data_dir)
    report_path = work_folder(spark, "findings")
    return jobs.validate_zone(warehouse.raw_zone(), warehouse.categories(), report_path)


def raw_zone_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recursive file counts and byte totals for every folder in the raw zone."""
    return raw_zone.folder_usage(Warehouse(spark, data_dir).raw_zone().listing())


def replay_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored images to a topic and return its messages with payload checksums."""
    topic = FolderTopic(spark, work_folder(spark, "topic"))
    publish.replay_files(Warehouse(spark, data_dir).raw_zone(), topic)
    fields = ("split", "image_id", "label", "category", "width", "height")
    return decode_messages(topic.read()).select(
        *fields, sha256(col("content")).alias("sha256")
    )
