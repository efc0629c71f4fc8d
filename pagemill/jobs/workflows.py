"""Resumable workflows that chain jobs under one root, each reading the previous job's output.

Each completed stage records its counts in `stages/`. Rerunning a workflow with the same root
skips completed stages and restarts the interrupted one.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pagemill.errors import MissingInputError
from pagemill.functions.ocr import OcrEngine
from pagemill.functions.paths import extract_id_digits
from pagemill.jobs.gold import extract_gold
from pagemill.jobs.publish import publish_dataset
from pagemill.jobs.raw_zone import list_zone, rebuild_manifest
from pagemill.jobs.training import train_classifier
from pagemill.ml.forest import ForestSettings
from pagemill.ml.selection import N_FOLDS
from pagemill.operators.pages import readable_pages
from pagemill.operators.relational import count_by
from pagemill.runtime import create_small_dataframe
from pagemill.sources import storage
from pagemill.sources.file_stores import FileStore, FolderStore
from pagemill.sources.gold import scan_gold
from pagemill.sources.manifest import scan_manifest
from pagemill.sources.topics import FolderTopic, Topic
from pagemill.streaming.agent import ArchiveAgent
from pagemill.streaming.ingest import ImageIngest
from pagemill.streaming.intake import start_announcing

log = logging.getLogger(__name__)

Counts = dict[str, float | None]


def messages_to_model(
    spark: SparkSession,
    topic: Topic,
    root: str,
    engine: OcrEngine,
    stop_words: Collection[str],
    settings: ForestSettings = ForestSettings(),
    folds: int = N_FOLDS,
) -> DataFrame:
    """Ingest messages, build the manifest, run OCR, clean the pages, then train and test a model.

    Writes `raw`, `manifest`, `gold`, `reports` and `model` under `root`. `folds=0` skips
    cross-validation. Returns `stage, n_rows, accuracy`.
    """
    run = _WorkflowRun(spark, root)
    gold_path = f"{root}/gold"

    def extract_text() -> Counts:
        pages = extract_gold(spark, run.manifest, run.zone, engine, gold_path)
        return {"readable": readable_pages(pages).count()}

    def train() -> Counts:
        result = train_classifier(
            scan_gold(spark, gold_path),
            stop_words,
            f"{root}/model",
            f"{root}/reports",
            settings,
            folds,
        )
        n_tested, _, accuracy = result.test
        return {"trained": result.n_trained, "tested": n_tested, "accuracy": accuracy}

    counts = run.store_and_list(topic)
    counts |= run.stage("read", extract_text, yields="readable")
    counts |= run.stage("train", train, yields="trained")
    accuracy = counts.pop("accuracy")
    rows = [
        (stage, n, accuracy if stage == "tested" else None)
        for stage, n in counts.items()
    ]
    return create_small_dataframe(
        spark, rows, "stage string, n_rows bigint, accuracy double"
    )


def dataset_to_manifest(
    scans: DataFrame, root: str, cap: int | None = None
) -> DataFrame:
    """Publish the scans, ingest them into the raw zone and build the manifest.

    Writes `topic`, `raw` and `manifest` under `root`. Returns the file count and ID range for each
    split and class.
    """
    run = _WorkflowRun(scans.sparkSession, root)
    topic = FolderTopic(run.spark, f"{root}/topic")

    def publish() -> Counts:
        outcomes = count_by(
            publish_dataset(scans, topic, cap, token="dataset"), "outcome"
        )
        return {"sent": outcomes.pop("sent", 0), "skipped": sum(outcomes.values())}

    run.stage("publish", publish, yields="sent")
    run.store_and_list(topic)
    image_id = extract_id_digits(col("image_path")).try_cast("bigint")
    return (
        scan_manifest(run.spark, run.manifest)
        .groupBy("split", "category", "label")
        .agg(
            count("*").alias("n_files"),
            F.min(image_id).alias("first_id"),
            F.max(image_id).alias("last_id"),
        )
    )


def uploads_to_archive(
    landing: FileStore,
    intake_root: str,
    model: str,
    engine: OcrEngine,
    archive: FolderStore,
    progress: str,
) -> DataFrame:
    """Publish events for uploads received since the last run, then classify and archive them.

    Returns the agent's results across all runs, one row per upload. The events and both streams'
    checkpoints are stored under `progress`.
    """
    agent = ArchiveAgent(
        model, engine, landing, intake_root, archive, f"{progress}/agent"
    )
    events = FolderTopic(archive.spark, f"{progress}/events").create()
    start_announcing(
        landing, events, intake_root, f"{progress}/announcer"
    ).awaitTermination()
    agent.start(events).awaitTermination()
    return agent.results.read()


@dataclass(frozen=True)
class _WorkflowRun:
    """Runs workflow stages under a root directory and tracks which have completed."""

    spark: SparkSession
    root: str

    @property
    def zone(self) -> FolderStore:
        return FolderStore(self.spark, f"{self.root}/raw")

    @property
    def manifest(self) -> str:
        return f"{self.root}/manifest"

    def stage(self, name: str, stage_fn: Callable[[], Counts], yields: str) -> Counts:
        """Run `stage_fn`, or return the saved counts if the stage has already completed.

        `yields` is the key of the next stage's input row count, which must be nonzero.
        """
        marker_path = f"{self.root}/stages/{name}.json"
        if storage.exists(self.spark, marker_path):
            log.info("stage %s is already finished", name)
            return storage.read_json(self.spark, marker_path)
        counts = stage_fn()
        if not counts[yields]:
            raise MissingInputError(
                f"stage {name} left nothing to go on with: {counts}"
            )
        log.info("stage %s: %s", name, counts)
        storage.commit_json(self.spark, marker_path, counts)
        return counts

    def store_and_list(self, topic: Topic) -> Counts:
        def ingest_images() -> Counts:
            ingest = ImageIngest(self.zone, f"{self.root}/ingest")
            ingest.start(topic).awaitTermination()
            stats = ingest.tally()
            n_files = self.zone.listing().count()
            return {
                "received": stats.n_read,
                "rejected": stats.n_rejected,
                "stored": n_files,
            }

        def list_files() -> Counts:
            return {
                "listed": rebuild_manifest(list_zone(self.zone), self.manifest).count()
            }

        ingest_counts = self.stage("store", ingest_images, yields="stored")
        return ingest_counts | self.stage("list", list_files, yields="listed")
