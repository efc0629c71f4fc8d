"""Streaming jobs for the landing folder and its upload event topic."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from pagemill.functions.ocr import OcrEngine
from pagemill.ml.vectorizer import Vectorizer
from pagemill.operators.relational import pre_aggregate_batches
from pagemill.operators.uploads import (
    accepted_uploads,
    build_upload_events,
    decode_events,
    event_targets,
)
from pagemill.sources.file_stores import FileStore
from pagemill.sources.tables import BatchLog
from pagemill.sources.topics import Start, Topic
from pagemill.streaming.arrivals import FileArrivalStream
from pagemill.streaming.runner import (
    OCR_FILES_PER_CORE,
    Batch,
    with_optional_watermark,
    start_stream,
)

# An event matches an upload if it is sent within this window around the file's modification time.
EARLIEST_ANNOUNCEMENT = timedelta(minutes=-1)
LATEST_ANNOUNCEMENT = timedelta(minutes=10)


def start_announcing(
    landing: FileStore,
    topic: Topic,
    intake_root: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish one event for each new image file. File contents are not read."""
    arrivals = FileArrivalStream(landing, progress)
    events = build_upload_events(arrivals.stream(), intake_root)
    query = start_stream(
        events, lambda batch: topic.publish(batch.rows, batch.name), progress, interval
    )
    return arrivals.keep_polling(query, interval)


def event_log(spark: SparkSession, location: str) -> BatchLog:
    """Return the output table of `start_event_tail`."""
    return BatchLog(spark, location, "offset bigint, file_path string, status string")


def start_event_tail(
    topic: Topic,
    received: BatchLog,
    progress: str,
    start: Start = "latest",
    interval: str | None = None,
) -> StreamingQuery:
    """Log valid events that arrive after the first start, or all of them with "earliest"."""
    events = decode_events(topic.subscribe(progress, start)).dropna(subset="file_path")
    return start_stream(
        events,
        lambda batch: received.append(batch.name, batch.rows),
        progress,
        interval,
    )


def keyword_log(spark: SparkSession, location: str) -> BatchLog:
    """Return the output table of `start_upload_keywords`."""
    return BatchLog(
        spark, location, "path string, position int, term string, weight double"
    )


def start_upload_keywords(
    landing: FileStore,
    vectorizer: Vectorizer,
    engine: OcrEngine,
    keywords: BatchLog,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Log the highest-weighted terms in each upload, using an already fitted vocabulary."""

    def write_keywords(batch: Batch) -> None:
        pages = landing.attach_content(
            batch.rows.select("path"), "path", "ocr_text", engine
        )
        keywords.append(batch.name, vectorizer.heaviest_terms(pages, "path"))

    arrivals = FileArrivalStream(landing, progress, OCR_FILES_PER_CORE)
    query = start_stream(
        accepted_uploads(arrivals.stream()), write_keywords, progress, interval
    )
    return arrivals.keep_polling(query, interval)


class UploadMatcher:
    """Matches uploads to events with a stream-stream interval join; either may arrive first.

    By default both sides stay in the join state, so late rows are never dropped. Passing
    `lateness` to `start` sets a watermark that allows older state to be evicted.
    """

    def __init__(self, spark: SparkSession, progress: str):
        self.progress = progress
        self.matches = BatchLog(
            spark,
            f"{progress}/matches",
            "path string, n_events bigint, first struct<delay_micros: bigint, offset: bigint>",
        )

    def start(
        self,
        landing: FileStore,
        topic: Topic,
        intake_root: str,
        interval: str | None = None,
        lateness: str | None = None,
    ) -> StreamingQuery:
        """Log each upload on arrival, and each match once both sides have arrived."""
        arrivals = FileArrivalStream(landing, self.progress)
        uploads = arrivals.stream().select("path", "modified_at")
        targets = event_targets(topic.subscribe(self.progress), intake_root)
        events = targets.withColumn("n_events", lit(1).cast("bigint"))
        aggregated_events = pre_aggregate_batches(events, n_events="sum", offset="min")
        matches = _join_within_window(
            with_optional_watermark(uploads, "modified_at", lateness),
            with_optional_watermark(aggregated_events, "sent_at", lateness),
        )
        matches_and_uploads = matches.unionByName(
            uploads.select("path", lit(0).alias("n_events")), allowMissingColumns=True
        )
        query = start_stream(matches_and_uploads, self._record, self.progress, interval)
        return arrivals.keep_polling(query, interval)

    def summary(self) -> DataFrame:
        """Return each upload's match count, and the offset and delay of its earliest match."""
        return _aggregate_matches(self.matches.read()).select(
            "path",
            "n_events",
            col("first.offset").alias("first_offset"),
            "first.delay_micros",
        )

    def _record(self, batch: Batch) -> None:
        if self.matches.holds(batch.name):
            # A retried batch must still be evaluated, or the join would not commit its state.
            batch.rows.write.mode("append").format("noop").save()
        self.matches.append(batch.name, _aggregate_matches(batch.rows))


def _join_within_window(uploads: DataFrame, targets: DataFrame) -> DataFrame:
    """Join on path and time bucket, which reduces skew by spreading a hot path across tasks.

    A bucket is as long as an upload's match window, so each window overlaps exactly two buckets.
    """
    bucket_micros = (LATEST_ANNOUNCEMENT - EARLIEST_ANNOUNCEMENT) // timedelta(
        microseconds=1
    )

    def to_bucket(timestamp: Column) -> Column:
        micros = unix_micros(timestamp)
        return micros - pmod(micros, lit(bucket_micros))

    window_start = col("modified_at") + EARLIEST_ANNOUNCEMENT
    window_end = col("modified_at") + LATEST_ANNOUNCEMENT
    files = uploads.withColumn(
        "slot", explode(array(to_bucket(window_start), to_bucket(window_end)))
    )
    events = targets.withColumnRenamed("target", "path").withColumn(
        "slot", to_bucket(col("sent_at"))
    )
    delay = (unix_micros("sent_at") - unix_micros("modified_at")).alias("delay_micros")
    return (
        files.join(events, ["path", "slot"])
        .filter(col("sent_at").between(window_start, window_end))
        .select("path", "n_events", struct(delay, "offset").alias("first"))
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("path").agg(
        F.sum("n_events").alias("n_events"), F.min("first").alias("first")
    )
