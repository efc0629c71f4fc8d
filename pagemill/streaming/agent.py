"""Streaming agent that consumes upload events, then classifies and archives each file."""

import logging
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import StreamingQuery

from pagemill.functions.common import sha256
from pagemill.functions.ocr import OcrEngine
from pagemill.functions.paths import archive_path, file_name, is_storable
from pagemill.jobs.archive import copy_into_archive
from pagemill.ml.registry import load_model
from pagemill.operators.ordering import with_position
from pagemill.operators.relational import lookup_distinct_keys
from pagemill.operators.uploads import event_targets
from pagemill.runtime import cached
from pagemill.sources import storage
from pagemill.sources.file_stores import FileStore, FolderStore
from pagemill.sources.tables import BatchLog
from pagemill.sources.topics import Start, Topic
from pagemill.streaming.runner import OCR_FILES_PER_CORE, Batch, start_stream

log = logging.getLogger(__name__)

FAILED_OUTCOMES = ("malformed", "missing", "broken", "timeout")

# Each offset range has a fixed overhead of a few dozen Spark stages and store-wide lookups, so
# ranges grow up to this target duration. It is also how much work is repeated after a crash.
RANGE_SECONDS = 60

CLASSIFICATIONS = (
    "target string, first_offset bigint, outcome string, category string, confidence double, "
    "archive_path string, sha256 string"
)
RESULTS = (
    "offset bigint, outcome string, target string, file_name string, category string, "
    "confidence double, archive_path string, stored boolean, refusal string, sha256 string"
)


def result_log(spark: SparkSession, progress: str) -> BatchLog:
    """Return the per-event result log of the agent with this `progress` location."""
    return BatchLog(spark, f"{progress}/results", RESULTS)


class ArchiveAgent:
    """Copies each upload to its predicted category's folder. On a name conflict, the first wins.

    Events are processed in ascending offset ranges. A range is one bounded-size chunk, or as many
    chunks as fit in `RANGE_SECONDS` at the previous range's throughput, capped at the number of
    chunks timed so far. Each range goes through three steps, and a restart resumes after the last
    completed step:

    1. Read and classify each distinct file once, and write to the `verdicts` log.
    2. Write one row per event to the `results` log, where `stored` marks events that claim an
       unused archive path. Other events with an archive path get a `refusal` of 'name_taken' or
       'unstorable_name'. Results are committed before anything is copied, so that a retried range
       cannot mistake its own copies for pre-existing files.
    3. Copy the files marked `stored`.

    The model is loaded in the constructor to fail fast if it is missing.
    """

    def __init__(
        self,
        model: str,
        engine: OcrEngine,
        uploads: FileStore,
        intake_root: str,
        archive: FolderStore,
        progress: str,
    ):
        spark = archive.spark
        self.classifier = load_model(spark, model)
        self.engine = engine
        self.uploads = uploads
        self.intake_root = intake_root
        self.archive = archive
        self.progress = progress
        self.verdicts = BatchLog(spark, f"{progress}/verdicts", CLASSIFICATIONS)
        self.results = result_log(spark, progress)

    def start(
        self, topic: Topic, start: Start = "earliest", interval: str | None = None
    ) -> StreamingQuery:
        """Consume the event topic from the checkpoint, or from `start` on the first run."""
        self.archive.create()
        events = topic.in_offset_order().subscribe(self.progress, start)
        targets = event_targets(events, self.intake_root)
        return start_stream(
            targets.drop("sent_at"), self._file_batch, self.progress, interval
        )

    def _file_batch(self, batch: Batch) -> None:
        with cached(batch.rows) as events:
            bounds = self._lot_bounds(events, batch.name)
            range_names = [f"{batch.name}-from{bound}" for bound in bounds]
            start_idx, n_chunks, n_timed_chunks = 0, 1, 0
            while start_idx < len(bounds) - 1:
                range_name, start_time = range_names[start_idx], time.perf_counter()
                end_idx = self._range_end(
                    range_name, min(start_idx + n_chunks, len(bounds) - 1)
                )
                is_new = not self.verdicts.holds(range_name)
                # If the next range has results, this range's files have already been copied.
                if not self.results.holds(range_names[end_idx]):
                    in_range = col("offset").between(
                        bounds[start_idx], bounds[end_idx] - 1
                    )
                    self._file_range(events.filter(in_range), range_name)
                if is_new:
                    n_timed_chunks += end_idx - start_idx
                    chunks_per_second = (end_idx - start_idx) / (
                        time.perf_counter() - start_time
                    )
                    n_chunks = max(
                        1, min(n_timed_chunks, int(chunks_per_second * RANGE_SECONDS))
                    )
                start_idx = end_idx

    def _range_end(self, name: str, proposed_end: int) -> int:
        """Return the exclusive end chunk index, persisted so a retry covers the same events."""
        spark = self.archive.spark
        range_path = f"{self.progress}/ranges/{name}.json"
        if not storage.exists(spark, range_path):
            storage.commit_json(spark, range_path, {"end": proposed_end})
        return storage.read_json(spark, range_path)["end"]

    def _lot_bounds(self, events: DataFrame, batch_name: str) -> list[int]:
        """Return chunk boundary offsets, persisted since the core count may change on restart."""
        spark = self.archive.spark
        bounds_path = f"{self.progress}/ranges/{batch_name}.json"
        n_events, min_offset, max_offset = events.agg(
            count("*"), F.min("offset"), F.max("offset")
        ).first()
        if not storage.exists(spark, bounds_path):
            chunk_size = OCR_FILES_PER_CORE * spark.sparkContext.defaultParallelism
            starts = [min_offset]
            if n_events > chunk_size:
                numbered = with_position(
                    events.select("offset"), [], ["offset"], "position"
                )
                boundary_rows = numbered.filter(col("position") % chunk_size == 0)
                starts = sorted(row.offset for row in boundary_rows.collect())
            storage.commit_json(
                spark, bounds_path, [*starts, max_offset + 1] if n_events else []
            )
        return storage.read_json(spark, bounds_path)

    def _file_range(self, events: DataFrame, name: str) -> None:
        if not self.verdicts.holds(name):
            self.verdicts.append(name, self._classify(events))
        if not self.results.holds(name):
            self.results.append(name, self._settle(events, self.verdicts.read(name)))
        to_copy = (
            self.results.read(name)
            .filter("stored")
            .withColumnRenamed("target", "source_path")
        )
        n_copied = copy_into_archive(to_copy, self.uploads, self.archive)
        log.info("%s: %d files archived", name, n_copied)

    def _classify(self, events: DataFrame) -> DataFrame:
        first_offset = F.min("offset").alias("first_offset")
        files = events.dropna(subset="target").groupBy("target").agg(first_offset)
        ocr_df = self.uploads.attach_content(files, "target", "file", self._read_file)
        # Repartition because a range's OCR text is so small that Spark would score it in one task.
        ocr_df = ocr_df.repartition(self.archive.spark.sparkContext.defaultParallelism)
        return self.classifier.classify(
            ocr_df.select("*", "file.*").drop("file")
        ).withColumns(
            {
                "outcome": when(col("found"), col("outcome")).otherwise("missing"),
                "archive_path": archive_path(col("category"), file_name(col("target"))),
            }
        )

    def _read_file(self, content: Column) -> Column:
        return struct(
            self.engine(content).alias("ocr_text"), sha256(content).alias("sha256")
        )

    def _settle(self, events: DataFrame, classifications: DataFrame) -> DataFrame:
        earliest_per_path = (
            classifications.filter(is_storable(col("archive_path")))
            .groupBy("archive_path")
            .agg(F.min("first_offset").alias("offset"))
        )
        stored_flags = self.archive.probe(earliest_per_path, "archive_path").select(
            "offset", (~col("found")).alias("stored")
        )
        rejection_reason = when(is_storable(col("archive_path")), "name_taken").when(
            col("archive_path").isNotNull(), "unstorable_name"
        )
        return (
            lookup_distinct_keys(
                events,
                "target",
                "offset",
                lambda keys: keys.join(classifications, "target"),
            )
            .join(stored_flags, "offset", "left")
            .fillna({"outcome": "malformed", "stored": False})
            .withColumn("file_name", file_name(col("target")))
            .withColumn("refusal", when(~col("stored"), rejection_reason))
        )
