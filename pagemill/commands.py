"""CLI commands that wrap the jobs. Each parameter name maps to an option in `cli.OPTIONS`.

A command returns a DataFrame to display, a StreamingQuery to await, or None.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagemill import java
from pagemill.functions.ocr import OcrEngine
from pagemill.jobs import archive as archive_jobs
from pagemill.jobs import classify as classify_jobs
from pagemill.jobs import gold as gold_jobs
from pagemill.jobs import publish as publish_jobs
from pagemill.jobs import raw_zone, training, workflows
from pagemill.jobs import scores as score_jobs
from pagemill.ml.forest import ForestSettings
from pagemill.ml.registry import ModelRegistry, load_model
from pagemill.ml.selection import N_FOLDS
from pagemill.operators.predictions import assign_archive_folders
from pagemill.operators.scans import split_profile
from pagemill.plans.catalog import PLANS
from pagemill.sources.dataset import scan_scores, stream_scores
from pagemill.sources.file_stores import FileStore, FolderStore, TableStore
from pagemill.sources.gold import gold_table, scan_gold
from pagemill.sources.tables import write_report
from pagemill.sources.topics import Start, Topic
from pagemill.streaming import ingest as consumers
from pagemill.streaming import intake, monitors
from pagemill.streaming.agent import ArchiveAgent, result_log
from pagemill.taxonomy import CATEGORIES


def profile(dataset: DataFrame) -> DataFrame:
    """Count the images and classes in each split of a labelled dataset."""
    return split_profile(dataset)


def publish(dataset: DataFrame, topic: Topic, cap: int | None = None) -> None:
    """Normalise the scans in a labelled dataset and publish them as messages."""
    publish_jobs.publish_dataset(dataset, topic, cap)


def replay(files: FileStore, topic: Topic) -> None:
    """Republish stored images as messages without modifying their bytes."""
    publish_jobs.replay_files(files, topic)


def ingest(
    topic: Topic, zone: FolderStore, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Store each image message as a file in the raw zone."""
    return consumers.ImageIngest(zone, progress).start(topic, interval)


def quarantine(
    spark: SparkSession,
    topic: Topic,
    accepted: Topic,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Forward valid image messages and quarantine malformed ones as dead letters."""
    return consumers.start_quarantine(spark, topic, accepted, progress, interval)


def backfill(
    spark: SparkSession,
    topic: Topic,
    table: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Backfill the image topic into a single typed table instead of individual files."""
    return consumers.start_backfill(
        topic, consumers.image_table(spark, table), progress, interval
    )


def upsert_zone(
    spark: SparkSession, topic: Topic, table: str, zone_root: str, dead_letters: str
) -> DataFrame:
    """Upsert image messages into a raw zone stored as a file table."""
    files = raw_zone.upsert_file_table(spark, topic, table, zone_root, dead_letters)
    return files.groupBy("action").count()


def validate(files: FileStore, output: str) -> DataFrame:
    """Report stored files with an invalid path or invalid content."""
    return raw_zone.validate_zone(files, CATEGORIES, output).groupBy("problem").count()


def build_manifest(files: FileStore, manifest: str) -> None:
    """Rebuild the manifest from a listing of the raw zone."""
    raw_zone.rebuild_manifest(raw_zone.list_zone(files), manifest)


def refresh_manifest(files: FileStore, manifest: str) -> None:
    """Add new files to the manifest."""
    raw_zone.refresh_manifest(raw_zone.list_zone(files), manifest)


def extract(
    spark: SparkSession,
    manifest: str,
    files: FileStore,
    gold: str,
    engine: OcrEngine,
    store_uri: str = "",
) -> None:
    """Run OCR on every image in the manifest and rebuild the gold table."""
    gold_jobs.extract_gold(spark, manifest, files, engine, gold, store_uri)


def merge_gold(
    spark: SparkSession,
    files: FileStore,
    gold: str,
    engine: OcrEngine,
    store_uri: str = "",
    since: datetime | None = None,
) -> None:
    """Run OCR on stored images and merge their text into the gold table."""
    gold_jobs.merge_into_gold(spark, files, engine, gold, store_uri, since)


def retry_ocr(
    spark: SparkSession,
    files: FileStore,
    gold: str,
    engine: OcrEngine,
    store_uri: str = "",
) -> DataFrame:
    """Retry OCR for pages in the gold table that have no text."""
    retried_df = gold_jobs.retry_blank_pages(spark, files, engine, gold, store_uri)
    return retried_df.groupBy("outcome").count()


def compact_gold(spark: SparkSession, gold: str) -> None:
    """Compact the gold table into a plain Parquet snapshot and print its path."""
    print(gold_table(spark, gold).snapshot())


def compact_zone(spark: SparkSession, table: str) -> None:
    """Compact a file table into a plain Parquet snapshot and print its path."""
    print(TableStore(spark, table).table().snapshot())


def stream_gold(
    spark: SparkSession,
    topic: Topic,
    table: str,
    progress: str,
    engine: OcrEngine,
    interval: str | None = None,
) -> StreamingQuery:
    """Run OCR directly on the image topic and upsert the page text into a table."""
    sink = consumers.live_gold_table(spark, table)
    return consumers.start_gold_upsert(topic, engine, sink, progress, interval)


def train(
    spark: SparkSession,
    gold: str,
    model: str,
    reports: str,
    stop_words: list[str],
    folds: int = N_FOLDS,
    trees: int = ForestSettings.n_trees,
    depth: int = ForestSettings.max_depth,
    max_pages: int | None = ForestSettings.max_training_pages,
    classes: str = "standard",
) -> None:
    """Cross-validate, train, test and save the classifier."""
    settings = ForestSettings(
        n_trees=trees, max_depth=depth, max_training_pages=max_pages
    )
    pages_df = scan_gold(spark, gold)
    categories = CATEGORIES if classes == "standard" else None
    training.train_classifier(
        pages_df, stop_words, model, reports, settings, folds, categories
    )


def tune(
    spark: SparkSession, gold: str, model: str, stop_words: list[str]
) -> DataFrame:
    """Tune the tree count and depth on the validation split and save the best model."""
    return training.tune_classifier(scan_gold(spark, gold), stop_words, model)


def retrain(
    spark: SparkSession, gold: str, model: str, stop_words: list[str]
) -> DataFrame:
    """Retrain the classifier and promote it only if it outperforms the serving model."""
    pages_df = scan_gold(spark, gold)
    registry = ModelRegistry(spark, model)
    current = training.load_serving_candidate(registry)
    retrained = training.train_candidate(pages_df, stop_words)
    return training.promote_if_better(current, retrained, pages_df, registry)


def promote(spark: SparkSession, model: str, version: int) -> None:
    """Promote a saved classifier version to serving, for example to roll back."""
    ModelRegistry(spark, model).promote(version)


def messages_to_model(
    spark: SparkSession,
    topic: Topic,
    root: str,
    engine: OcrEngine,
    stop_words: list[str],
    folds: int = N_FOLDS,
) -> DataFrame:
    """Train and save a model from the image topic, resuming any interrupted run."""
    return workflows.messages_to_model(
        spark, topic, root, engine, stop_words, folds=folds
    )


def dataset_to_manifest(
    dataset: DataFrame, root: str, cap: int | None = None
) -> DataFrame:
    """Build a raw zone and its manifest from a labelled dataset, resuming any interrupted run."""
    return workflows.dataset_to_manifest(dataset, root, cap)


def announce(
    files: FileStore,
    topic: Topic,
    intake_root: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish an inbound event for each new image in a landing directory."""
    return intake.start_announcing(files, topic, intake_root, progress, interval)


def tail_events(
    spark: SparkSession,
    topic: Topic,
    table: str,
    progress: str,
    start: Start = "latest",
    interval: str | None = None,
) -> StreamingQuery:
    """Log inbound events to a table, starting from the latest offset by default."""
    return intake.start_event_tail(
        topic, intake.event_log(spark, table), progress, start, interval
    )


def keywords(
    spark: SparkSession,
    files: FileStore,
    model: str,
    table: str,
    progress: str,
    engine: OcrEngine,
    interval: str | None = None,
) -> StreamingQuery:
    """Log the highest-weighted terms in each upload, using the serving model's vocabulary."""
    vectorizer = load_model(spark, model).vectorizer
    sink = intake.keyword_log(spark, table)
    return intake.start_upload_keywords(
        files, vectorizer, engine, sink, progress, interval
    )


def analyze(
    spark: SparkSession, files: FileStore, model: str, output: str, engine: OcrEngine
) -> DataFrame:
    """Report each upload's text snippet, category, confidence and archive directory."""
    classifier = load_model(spark, model)
    return write_report(
        classify_jobs.analyze_uploads(files, classifier, engine), output
    )


def classify(
    spark: SparkSession, files: FileStore, model: str, output: str, engine: OcrEngine
) -> DataFrame:
    """Classify every file in a file store."""
    return classify_jobs.classify_store(files, load_model(spark, model), engine, output)


def classify_uploads(
    spark: SparkSession, files: FileStore, model: str, output: str, engine: OcrEngine
) -> DataFrame:
    """Recursively classify the images in a landing directory and record their content hashes."""
    classifier = load_model(spark, model)
    return write_report(
        classify_jobs.classify_uploads(files, classifier, engine), output
    )


def backfill_scores(
    spark: SparkSession,
    scores: str,
    files: FileStore,
    model: str,
    model_name: str,
    engine: OcrEngine,
    store_uri: str = "",
) -> DataFrame:
    """Score every page in the score log with the serving model and add the scores to the log."""
    pages_df = score_jobs.backfill_scores(
        spark, scores, files, engine, model, model_name, store_uri
    )
    return pages_df.groupBy("outcome").count()


def agent(
    topic: Topic,
    files: FileStore,
    intake_root: str,
    model: str,
    archive: FolderStore,
    progress: str,
    engine: OcrEngine,
    start: Start = "earliest",
    interval: str | None = None,
) -> StreamingQuery:
    """Classify each inbound event's upload and copy it to its category's archive directory."""
    archive_agent = ArchiveAgent(model, engine, files, intake_root, archive, progress)
    return archive_agent.start(topic, start, interval)


def uploads_to_archive(
    files: FileStore,
    model: str,
    archive: FolderStore,
    progress: str,
    engine: OcrEngine,
    intake_root: str = "/",
) -> DataFrame:
    """Publish events for uploads added since the last run, then classify and archive the files."""
    results_df = workflows.uploads_to_archive(
        files, intake_root, model, engine, archive, progress
    )
    return results_df.groupBy("outcome").count()


def audit_archive(
    spark: SparkSession, files: FileStore, archive_root: str, progress: str, output: str
) -> DataFrame:
    """Reconcile archived files against the result log in an agent's progress directory."""
    audit_df = archive_jobs.audit(
        result_log(spark, progress).read(), files, archive_root
    )
    return write_report(audit_df, output).groupBy("state").count()


def archive_scored(
    spark: SparkSession,
    scores: str,
    model_name: str,
    files: FileStore,
    archive: FolderStore,
    output: str,
    store_uri: str = "",
) -> None:
    """Archive the images that a model has already scored and report any that are missing."""
    pages_df = assign_archive_folders(
        scan_scores(spark, scores), model_name, CATEGORIES
    )
    archive_jobs.archive_pages(pages_df, files, archive, output, store_uri)


def refile(
    spark: SparkSession, scores: str, model_name: str, table: str, output: str
) -> DataFrame:
    """Upsert a model's predictions into the archive index and report the pages to move."""
    pages_df = assign_archive_folders(
        scan_scores(spark, scores), model_name, CATEGORIES
    )
    merged_df = archive_jobs.upsert_archive_index(
        archive_jobs.archive_index(spark, table), pages_df, output
    )
    return merged_df.groupBy("action").count()


def watch_counts(
    spark: SparkSession,
    topic: Topic,
    table: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a running count of image messages per split."""
    sink = monitors.split_count_table(spark, table)
    return monitors.start_split_counts(topic, sink, progress, interval)


def watch_throughput(
    spark: SparkSession,
    topic: Topic,
    table: str,
    progress: str,
    interval: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Track hourly message, page and byte counts for the image topic."""
    sink = monitors.throughput_table(spark, table)
    return monitors.start_hourly_throughput(topic, sink, progress, interval, lateness)


def watch_uploads(
    spark: SparkSession,
    files: FileStore,
    topic: Topic,
    intake_root: str,
    progress: str,
    interval: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Match incoming uploads to their inbound events."""
    matcher = intake.UploadMatcher(spark, progress)
    return matcher.start(files, topic, intake_root, interval, lateness)


def unannounced(spark: SparkSession, progress: str) -> DataFrame:
    """Show uploads for which watch-uploads found no event within the time window."""
    return (
        intake.UploadMatcher(spark, progress)
        .summary()
        .filter("n_events = 0")
        .select("path")
    )


def watch_models(
    spark: SparkSession,
    scores: str,
    table: str,
    progress: str,
    interval: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Track each model's daily volume, confidence and accuracy."""
    scores_df = stream_scores(spark, scores)
    sink = monitors.model_health_table(spark, table)
    return monitors.start_model_monitor(scores_df, sink, progress, interval, lateness)


def build_jar(spark: SparkSession, jar: str) -> None:
    """Compile the Java classes into a JAR for machines without a JDK."""
    with open(jar, "xb") as jar_file:
        jar_file.write(java.build_jar(spark).read_bytes())


def run(
    spark: SparkSession, plan: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined plan on a directory of standard tables."""
    result_df = PLANS[plan](spark, data_dir)
    return result_df if output is None else write_report(result_df, output)
