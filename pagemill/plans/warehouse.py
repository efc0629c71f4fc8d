"""Access to the standard warehouse tables, each stored as `NAME.parquet` in one folder."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from pagemill import schemas
from pagemill.functions.paths import strip_prefix
from pagemill.ml.classifier import DocumentClassifier
from pagemill.ml.registry import save_model
from pagemill.ml.vectorizer import Vectorizer
from pagemill.operators.pages import usable_pages
from pagemill.runtime import ensure_parallelism, work_folder
from pagemill.sources.dataset import (
    read_categories,
    read_stop_words,
    scan_labeled_dataset,
    scan_scores,
    stream_scores,
)
from pagemill.sources.file_stores import FolderStore, TableStore
from pagemill.sources.gold import scan_gold, write_gold
from pagemill.sources.topics import FolderTopic
from pagemill.taxonomy import Categories

# Base locations for the paths stored in the tables.
RAW_ZONE_ROOT = "/data/raw/scans"
INTAKE_ROOT = "/srv/intake"
ARCHIVE_ROOT = "/srv/archive"
STORE_URI = "hdfs://store.invalid:9000"

# Names in the score log of the model currently used for archiving and its predecessor.
CURRENT_MODEL = "forest_v3"
PREVIOUS_MODEL = "forest_v2"


@dataclass(frozen=True)
class Warehouse:
    """Exposes the tables in `folder` as the source types that jobs expect."""

    spark: SparkSession
    folder: str

    def location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def categories(self) -> Categories:
        return read_categories(self.spark, self.location("doc_classes"))

    def stop_words(self) -> list[str]:
        return read_stop_words(self.spark, self.location("stop_words"))

    def scans(self) -> DataFrame:
        return scan_labeled_dataset(self.spark, self.location("source_scans"))

    def image_topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self.location("image_messages"), "msg_offset")

    def raw_zone(self) -> TableStore:
        return TableStore(self.spark, self.location("raw_files"))

    def uploads(self) -> TableStore:
        return TableStore(self.spark, self.location("upload_files"))

    def land_uploads(
        self, landing_store: FolderStore, file_filter: Column | None = None
    ) -> None:
        """Write uploaded and dropped files to `landing_store`, using it as the intake root."""
        relative_path = strip_prefix(col("path"), f"{INTAKE_ROOT}/")
        for table in ("upload_files", "dropped_files"):
            files_df = TableStore(self.spark, self.location(table)).files(file_filter)
            landing_store.create().put(
                files_df.withColumn("path", relative_path), "path", overwrite=True
            ).count()

    def archive(self) -> TableStore:
        return TableStore(self.spark, self.location("archive_files"))

    def agent_results(self) -> DataFrame:
        reader = self.spark.read.schema(schemas.AGENT_RESULTS)
        results_df = reader.parquet(self.location("agent_results"))
        return results_df.withColumnRenamed("event_offset", "offset")

    def event_topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self.location("inbound_events"), "event_offset")

    def scores(self) -> DataFrame:
        return scan_scores(self.spark, self.location("page_scores"))

    def score_stream(self) -> DataFrame:
        return stream_scores(self.spark, self.location("page_scores"))

    def gold(self) -> DataFrame:
        return scan_gold(self.spark, self.location("gold_pages"))

    def pages(self, split: str | None = None) -> DataFrame:
        """Return usable gold pages for one or all splits, partitioned for text processing."""
        return ensure_parallelism(usable_pages(self.gold(), split))

    def copy_of_gold(self) -> str:
        """Copy the gold table for a job that modifies it and return the copy's path."""
        gold_path = work_folder(self.spark, "gold")
        write_gold(self.gold(), gold_path)
        return gold_path

    def fit_vectorizer(self) -> Vectorizer:
        return Vectorizer.fit(self.pages("train"), self.stop_words())

    def train_classifier(self) -> DocumentClassifier:
        return DocumentClassifier.train(
            self.pages("train"), self.stop_words(), categories=self.categories()
        )

    def train_and_save(self) -> str:
        """Train and save a model for a serving job and return its path."""
        model_path = work_folder(self.spark, "model")
        save_model(self.spark, self.train_classifier(), model_path)
        return model_path
