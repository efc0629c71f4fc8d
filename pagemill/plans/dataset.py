"""Plans for preparing the labelled dataset and publishing it to the image topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagemill.functions import images, wire
from pagemill.jobs import publish, workflows
from pagemill.operators import scans
from pagemill.operators.relational import with_column_once
from pagemill.plans.warehouse import Warehouse
from pagemill.runtime import ensure_parallelism, work_folder
from pagemill.sources.topics import FolderTopic

TRIAL_CAP = 20
AUDIT_MAX_BYTES = 4000


def profile_dataset_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image count and distinct labels for each split of the labelled dataset."""
    return scans.split_profile(Warehouse(spark, data_dir).scans())


def cap_images_per_split(
    spark: SparkSession, data_dir: str, cap: int = TRIAL_CAP
) -> DataFrame:
    """Select up to `cap` scans per split for a trial ingest, with the same IDs as a full run."""
    keys = Warehouse(spark, data_dir).scans().select("split", "scan_id", "label")
    return scans.assign_image_ids(keys, cap).select(
        "split", "image_id", "scan_id", "label"
    )


def ingest_audit(
    spark: SparkSession, data_dir: str, max_bytes: int = AUDIT_MAX_BYTES
) -> DataFrame:
    """Dry-run a strict size limit: count seen, sendable and skipped scans by split and overall."""
    return scans.ingest_audit(Warehouse(spark, data_dir).scans(), max_bytes)


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each scan's format, colour mode and dimensions, and validate its declared size."""
    return scans.decode_images(ensure_parallelism(Warehouse(spark, data_dir).scans()))


def normalize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert scans to RGB JPEGs for publishing, with mean pixel intensity as a sanity check."""
    normalized = scans.normalize_images(
        ensure_parallelism(Warehouse(spark, data_dir).scans())
    )
    mean_intensity = images.mean_pixel_intensity(col("jpeg")).alias("mean_level")
    return normalized.select(
        "scan_id", "outcome", "out_width", "out_height", "jpeg", mean_intensity
    )


def publish_dataset_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dataset and join each scan's outcome to the message read back from the topic."""
    topic = FolderTopic(spark, work_folder(spark, "topic"))
    outcomes = publish.publish_dataset(Warehouse(spark, data_dir).scans(), topic)
    message = wire.parse_message(col("value"), wire.IMAGE_MESSAGE_SCHEMA)
    published = with_column_once(topic.read(), "message", message).select("message.*")
    jpeg_header = images.image_header(wire.decode_payload(col("image_bytes")))
    delivered = with_column_once(published, "jpeg", jpeg_header).select(
        "split",
        col("id").alias("image_id"),
        "label",
        "category",
        "width",
        "height",
        col("jpeg.width").alias("jpeg_width"),
        col("jpeg.height").alias("jpeg_height"),
    )
    joined = outcomes.join(delivered, ["split", "image_id"], "left")
    return joined.select(*outcomes.columns, *delivered.columns[2:])


def run_dataset_to_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dataset through the topic, raw zone and manifest, and report results per folder."""
    work_dir = work_folder(spark, "workflow")
    return workflows.dataset_to_manifest(Warehouse(spark, data_dir).scans(), work_dir)
