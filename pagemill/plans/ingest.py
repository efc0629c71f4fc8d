"""Ingestion, validation and monitoring of the image topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, octet_length, zeroifnull

from pagemill.functions import ocr
from pagemill.functions.common import sha256
from pagemill.jobs import raw_zone
from pagemill.operators import messages
from pagemill.operators.ordering import split_in_half
from pagemill.plans.warehouse import RAW_ZONE_ROOT, Warehouse
from pagemill.runtime import create_small_dataframe, ensure_parallelism, work_folder
from pagemill.sources.file_stores import FolderStore
from pagemill.sources.topics import FolderTopic
from pagemill.streaming import ingest, monitors


def ingest_image_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty raw zone and return the written files with checksums."""
    root = work_folder(spark, "ingest")
    raw_store = FolderStore(spark, f"{root}/raw")
    consumer = ingest.ImageIngest(raw_store, f"{root}/progress")
    consumer.start(Warehouse(spark, data_dir).image_topic()).awaitTermination()
    path = concat(lit(f"{RAW_ZONE_ROOT}/"), raw_store.relative(col("path"))).alias(
        "path"
    )
    return raw_store.files().select(
        path, "size_bytes", sha256(col("content")).alias("sha256")
    )


def resume_image_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate consumer restarts and return ingestion metrics for each run.

    The three runs process the first half of the topic, the second half, and no new messages.
    """
    root = work_folder(spark, "ingest")
    source_topic = Warehouse(spark, data_dir).image_topic()
    topic = FolderTopic(spark, f"{root}/topic")
    raw_store = FolderStore(spark, f"{root}/raw")
    run_metrics = []
    previous_totals = ingest.IngestTally()
    for run_no, batch_df in enumerate(
        [*split_in_half(source_topic.read(), "offset"), None], start=1
    ):
        if batch_df is not None:
            topic.forward(batch_df)
        consumer = ingest.ImageIngest(raw_store, f"{root}/progress")
        consumer.start(topic).awaitTermination()
        totals = consumer.tally()
        n_stored = totals.n_stored - previous_totals.n_stored
        n_rejected = totals.n_rejected - previous_totals.n_rejected
        file_stats = (
            raw_store.listing().agg(count("*"), zeroifnull(F.sum("size_bytes"))).first()
        )
        run_metrics.append(
            (run_no, n_stored + n_rejected, n_stored, n_rejected, *file_stats)
        )
        previous_totals = totals
    return create_small_dataframe(
        spark,
        run_metrics,
        "run_no int, n_read bigint, n_stored bigint, n_rejected bigint, n_files bigint, "
        "total_bytes bigint",
    )


def quarantine_image_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the image stream and return the dead-letter records with rejection reasons."""
    root = work_folder(spark, "quarantine")
    source_topic = Warehouse(spark, data_dir).image_topic()
    valid_topic = FolderTopic(spark, f"{root}/ok")
    ingest.start_quarantine(spark, source_topic, valid_topic, root).awaitTermination()
    value_bytes = octet_length("value").cast("bigint").alias("value_bytes")
    dead_letters_df = ingest.dead_letter_log(spark, root).read()
    return _with_msg_offset(dead_letters_df.select("offset", "reason", value_bytes))


def decode_image_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a typed table from the topic and return its rows with payload checksums."""
    root = work_folder(spark, "backfill")
    topic = Warehouse(spark, data_dir).image_topic()
    table = ingest.image_table(spark, f"{root}/images")
    ingest.start_backfill(topic, table, root).awaitTermination()
    content = col("content")
    metadata_cols = {
        "size_bytes": octet_length(content).cast("bigint"),
        "sha256": sha256(content),
    }
    return _with_msg_offset(table.read().withColumns(metadata_cols).drop("content"))


def upsert_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a copy of the raw zone and return the action taken for each file."""
    warehouse = Warehouse(spark, data_dir)
    root = work_folder(spark, "zone")
    warehouse.raw_zone().files().write.parquet(f"{root}/files")
    return raw_zone.upsert_file_table(
        spark,
        warehouse.image_topic(),
        f"{root}/files",
        RAW_ZONE_ROOT,
        f"{root}/dead_letters",
    )


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each page's latest text and class from the stream directly into a gold table."""
    root = work_folder(spark, "live-gold")
    topic = Warehouse(spark, data_dir).image_topic()
    gold_table = ingest.live_gold_table(spark, f"{root}/gold")
    ingest.start_gold_upsert(
        topic, ocr.text_layer(spark), gold_table, root
    ).awaitTermination()
    return _with_msg_offset(gold_table.read().drop("ocr_error"))


def running_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running message counts, per split and in total, once the stream has caught up."""
    root = work_folder(spark, "counts")
    topic = Warehouse(spark, data_dir).image_topic()
    counts_table = monitors.split_count_table(spark, f"{root}/counts")
    monitors.start_split_counts(topic, counts_table, root).awaitTermination()
    return counts_table.read()


def hourly_ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly totals of messages, distinct pages, serialized bytes and image bytes."""
    root = work_folder(spark, "throughput")
    topic = Warehouse(spark, data_dir).image_topic()
    throughput_table = monitors.throughput_table(spark, f"{root}/hours")
    monitors.start_hourly_throughput(topic, throughput_table, root).awaitTermination()
    return throughput_table.read()


def progress_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative counts per split at every 500th valid message and at the last one."""
    return _with_msg_offset(
        messages.progress_milestones(_load_valid_messages(spark, data_dir))
    )


def missing_image_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image ID ranges with no valid message, so the producer can resend them."""
    return messages.missing_id_ranges(_load_valid_messages(spark, data_dir))


def find_stale_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files left in an old class folder after their page was resent with another class."""
    return messages.stale_images(_load_valid_messages(spark, data_dir), RAW_ZONE_ROOT)


def approx_payload_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message and image size percentiles for setting validation and broker size limits."""
    return messages.size_percentiles(_load_valid_messages(spark, data_dir))


def _load_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    topic = Warehouse(spark, data_dir).image_topic()
    return messages.filter_valid_messages(
        messages.decode_messages(ensure_parallelism(topic.read()))
    )


def _with_msg_offset(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("offset", "msg_offset")
