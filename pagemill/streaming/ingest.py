"""Image topic consumers. Each routes malformed messages to a dead-letter log and continues."""

import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from pagemill import schemas
from pagemill.functions.ocr import OcrEngine
from pagemill.functions.paths import is_storable, normalize_category
from pagemill.operators import messages
from pagemill.operators.pages import ocr_columns
from pagemill.operators.relational import latest_per_key_wide_rows, with_column_once
from pagemill.runtime import cached, ensure_parallelism
from pagemill.sources import storage
from pagemill.sources.file_stores import FolderStore
from pagemill.sources.tables import BatchLog, KeyedTable
from pagemill.sources.topics import Topic
from pagemill.streaming.runner import Batch, start_stream

log = logging.getLogger(__name__)

IMAGE_TABLE = (
    "offset bigint, image_id bigint, split string, label int, category string, width int, "
    "height int, content binary"
)
LIVE_GOLD = (
    "split string, image_id bigint, offset bigint, label int, category string, ocr_text string, "
    "ocr_failed boolean, ocr_error string"
)


def dead_letter_log(spark: SparkSession, progress: str) -> BatchLog:
    """Return the log of messages rejected by the consumer with this `progress` location."""
    return BatchLog(spark, f"{progress}/dead_letters", schemas.DEAD_LETTERS)


@dataclass(frozen=True)
class IngestTally:
    """Ingestion metrics: stored message counts by split, the rejected count, and offset range."""

    stored: dict[str, int] = field(default_factory=dict)
    n_rejected: int = 0
    lowest_offset: int | None = None
    highest_offset: int | None = None

    @classmethod
    def of(cls, decoded: DataFrame) -> "IngestTally":
        """Count decoded messages. Collects at most four rows: one per split and one for rejects."""
        counts_df = decoded.groupBy(when(col("reason").isNull(), col("split"))).agg(
            F.count("*"), F.min("offset"), F.max("offset")
        )
        group_metrics = (
            cls({split: count}, 0, *offsets) if split else cls({}, count, *offsets)
            for split, count, *offsets in counts_df.collect()
        )
        return sum(group_metrics, cls())

    def __add__(self, other: "IngestTally") -> "IngestTally":
        if not (self.n_read and other.n_read):
            return self if self.n_read else other
        return IngestTally(
            dict(Counter(self.stored) + Counter(other.stored)),
            self.n_rejected + other.n_rejected,
            min(self.lowest_offset, other.lowest_offset),
            max(self.highest_offset, other.highest_offset),
        )

    def reaches_back_into(self, prior: "IngestTally") -> bool:
        """Return whether any message is out of order, i.e. below the highest offset in `prior`."""
        return (
            bool(self.n_read and prior.n_read)
            and self.lowest_offset < prior.highest_offset
        )

    @property
    def n_stored(self) -> int:
        return sum(self.stored.values())

    @property
    def n_read(self) -> int:
        return self.n_stored + self.n_rejected


class ImageIngest:
    """Writes each message as a file in the raw zone, keeping the highest offset for each path.

    The checkpoint, dead letters, cumulative metrics and a ledger of written offsets are stored
    under `progress`. The ledger is read only when a batch arrives out of order, so on an ordered
    topic the cost per batch does not grow with the job's history.
    """

    def __init__(self, zone: FolderStore, progress: str):
        self.spark = zone.spark
        self.zone = zone
        self.progress = progress
        self.dead_letters = dead_letter_log(self.spark, progress)
        self.ledger = BatchLog(
            self.spark, f"{progress}/ledger", "path string, offset bigint"
        )
        self._tallies = f"{progress}/tallies"

    def start(self, topic: Topic, interval: str | None = None) -> StreamingQuery:
        """Consume the topic from the checkpoint, or from the earliest offset on the first run."""
        self.zone.create()
        stream = topic.in_bounded_batches().subscribe(self.progress, "earliest")
        write_batch = partial(self._store_batch, in_order=topic.batches_in_order)
        return start_stream(stream, write_batch, self.progress, interval)

    def tally(self) -> IngestTally:
        """Return the cumulative metrics across all runs."""
        batches = storage.numbered_entries(self.spark, self._tallies)
        return self._tally_after(batches[-1][0] if batches else -1)

    def _store_batch(self, batch: Batch, in_order: bool) -> None:
        """Write a micro-batch. Its metrics are committed last and act as the completion marker."""
        if storage.exists(self.spark, self._tally_path(batch.number)):
            return
        prior_totals = self._tally_after(batch.number - 1)
        # A category can be well-formed and still too long for a folder name.
        reason = coalesce("reason", when(~is_storable(messages.storage_path()), "path"))
        validated = messages.decode_messages(ensure_parallelism(batch.rows)).withColumn(
            "reason", reason
        )
        with cached(messages.clear_valid_raw_values(validated)) as decoded:
            batch_metrics = IngestTally.of(decoded)
            if batch_metrics.n_rejected:
                self.dead_letters.append(batch.name, messages.dead_letters(decoded))
            if batch_metrics.n_stored:
                files = messages.latest_files(messages.filter_valid_messages(decoded))
                if not in_order and batch_metrics.reaches_back_into(prior_totals):
                    files = self._not_superseded(files, batch_metrics.lowest_offset)
                self.ledger.append(
                    batch.name, self.zone.put(files, "path", overwrite=True)
                )
        totals = prior_totals + batch_metrics
        storage.commit_json(self.spark, self._tally_path(batch.number), asdict(totals))
        log.info("stored %s, rejected %d", totals.stored, totals.n_rejected)

    def _not_superseded(self, files: DataFrame, lowest_offset: int) -> DataFrame:
        written_offsets = (
            self.ledger.read()
            .filter(col("offset") > lowest_offset)
            .groupBy("path")
            .agg(F.max("offset").alias("written_offset"))
        )
        is_newer = col("written_offset").isNull() | (
            col("offset") > col("written_offset")
        )
        return (
            files.join(written_offsets, "path", "left")
            .filter(is_newer)
            .drop("written_offset")
        )

    def _tally_path(self, batch_number: int) -> str:
        return f"{self._tallies}/{storage.numbered_name(batch_number, 'tally.json')}"

    def _tally_after(self, batch_number: int) -> IngestTally:
        if batch_number < 0:
            return IngestTally()
        return IngestTally(
            **storage.read_json(self.spark, self._tally_path(batch_number))
        )


def start_quarantine(
    spark: SparkSession,
    source: Topic,
    accepted: Topic,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Forward valid messages to `accepted` and write the rest to the dead-letter log."""
    dead_letters = dead_letter_log(spark, progress)

    def route_batch(batch: Batch) -> None:
        validated = messages.decode_messages(ensure_parallelism(batch.rows)).select(
            *batch.rows.columns, "reason"
        )
        with cached(validated) as decoded:
            dead_letters.append(batch.name, messages.dead_letters(decoded))
            accepted.forward(messages.filter_valid_messages(decoded), batch.name)

    stream = source.in_bounded_batches().subscribe(progress)
    return start_stream(stream, route_batch, progress, interval)


def image_table(spark: SparkSession, location: str) -> BatchLog:
    """Return the typed table of valid messages, with images in `content` and duplicates kept."""
    return BatchLog(spark, location, IMAGE_TABLE)


def start_backfill(
    topic: Topic, images: BatchLog, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Write the topic to a single table instead of one file per image."""
    return _start_consumer(images.spark, topic, images.append, progress, interval)


def live_gold_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the page text table keyed by split and image ID, where the highest offset wins."""
    return KeyedTable(
        spark, location, LIVE_GOLD, keys=messages.PAGE_KEY, newest="offset"
    )


def start_gold_upsert(
    topic: Topic,
    engine: OcrEngine,
    gold: KeyedTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate each batch by page key, run OCR, and upsert the results into `gold`."""

    def upsert_batch(_batch_name: str, pages: DataFrame) -> None:
        category = normalize_category(col("category")).alias("category")
        page_versions = pages.select(
            *messages.PAGE_KEY, "offset", "label", category, "content"
        )
        latest_pages = latest_per_key_wide_rows(
            page_versions, messages.PAGE_KEY, "offset"
        )
        ocr_df = with_column_once(latest_pages, "text", engine(col("content")))
        gold.upsert(ocr_df.withColumns(ocr_columns(col("text"))))

    return _start_consumer(gold.spark, topic, upsert_batch, progress, interval)


def _start_consumer(
    spark: SparkSession,
    topic: Topic,
    store: Callable[[str, DataFrame], None],
    progress: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `store` with each batch's name and valid messages, and dead-letter the rest."""
    dead_letters = dead_letter_log(spark, progress)

    def process_batch(batch: Batch) -> None:
        validated = messages.decode_messages(ensure_parallelism(batch.rows))
        with cached(messages.clear_valid_raw_values(validated)) as decoded:
            dead_letters.append(batch.name, messages.dead_letters(decoded))
            store(batch.name, messages.filter_valid_messages(decoded))

    stream = topic.in_bounded_batches().subscribe(progress)
    return start_stream(stream, process_batch, progress, interval)
