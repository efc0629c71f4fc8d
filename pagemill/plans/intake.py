"""Processing of uploads in the landing folder and their notification events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagemill.functions import ocr
from pagemill.functions.paths import file_name
from pagemill.operators import terms, uploads
from pagemill.operators.ordering import split_in_half
from pagemill.operators.pages import run_ocr, readable_pages
from pagemill.plans.warehouse import INTAKE_ROOT, Warehouse
from pagemill.runtime import work_folder
from pagemill.sources.topics import FolderTopic
from pagemill.streaming import intake


def announce_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an event for each image in the landing folder and return the decoded events."""
    root = work_folder(spark, "announce")
    landing_store = Warehouse(spark, data_dir).uploads()
    topic = FolderTopic(spark, f"{root}/topic")
    intake.start_announcing(
        landing_store, topic.create(), INTAKE_ROOT, root
    ).awaitTermination()
    file_name_col = file_name(col("file_path")).alias("file_name")
    return uploads.decode_events(topic.read()).select(
        "file_path", "status", file_name_col
    )


def tail_inbound_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events received by subscribing at the latest offset halfway through the topic."""
    root = work_folder(spark, "tail")
    topic = FolderTopic(spark, f"{root}/topic")
    event_log = intake.event_log(spark, f"{root}/events")
    for batch_df in split_in_half(
        Warehouse(spark, data_dir).event_topic().read(), "offset"
    ):
        topic.forward(batch_df)
        intake.start_event_tail(topic, event_log, root, "latest").awaitTermination()
    return event_log.read().withColumnRenamed("offset", "event_offset")


def resolve_inbound_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each event to its uploaded file, keeping malformed and unmatched events."""
    warehouse = Warehouse(spark, data_dir)
    targets_df = uploads.event_targets(warehouse.event_topic().read(), INTAKE_ROOT)
    resolved_df = uploads.resolve_events(targets_df, warehouse.uploads())
    return resolved_df.withColumnRenamed("offset", "event_offset")


def reconcile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile uploads with events, flagging missing or duplicate events and missing files."""
    warehouse = Warehouse(spark, data_dir)
    targets_df = uploads.event_targets(warehouse.event_topic().read(), INTAKE_ROOT)
    return uploads.reconcile(warehouse.uploads().listing(), targets_df)


def match_uploads_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the file and event streams to measure each upload's notification latency."""
    warehouse = Warehouse(spark, data_dir)
    matcher = intake.UploadMatcher(spark, work_folder(spark, "match"))
    matcher.start(
        warehouse.uploads(), warehouse.event_topic(), INTAKE_ROOT
    ).awaitTermination()
    return matcher.summary()


def upload_keywords_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five TF-IDF terms of each streamed upload, using the training vocabulary."""
    warehouse = Warehouse(spark, data_dir)
    root = work_folder(spark, "keywords")
    keyword_log = intake.keyword_log(spark, f"{root}/keywords")
    intake.start_upload_keywords(
        warehouse.uploads(),
        warehouse.fit_vectorizer(),
        ocr.text_layer(spark),
        keyword_log,
        root,
    ).awaitTermination()
    return keyword_log.read()


def upload_term_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms whose document frequency differs most between uploads and training pages.

    Large drift suggests that the model needs retraining.
    """
    warehouse = Warehouse(spark, data_dir)
    images_df = uploads.uploaded_images(warehouse.uploads())
    ocr_df = run_ocr(images_df, ocr.text_layer(spark))
    live_df = readable_pages(
        ocr_df.withColumn("ocr_text", ocr.ocr_text_or_null(col("ocr_text")))
    )
    return terms.term_drift(warehouse.pages("train"), live_df, warehouse.stop_words())
