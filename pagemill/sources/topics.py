"""Message topics backed by Kafka, or by a folder of Parquet segments when there is no broker.

Both are read with the columns `offset, sent_at, value`. Offsets are unique, increase in arrival
order and may have gaps.
"""

import uuid
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import ClassVar, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    shiftleft,
)

from pagemill.errors import MissingInputError
from pagemill.functions.wire import MAX_MESSAGE_BYTES
from pagemill.sources import storage

Start = Literal["earliest", "latest"]

# How long a producer waits for the broker's acknowledgement.
ACKNOWLEDGEMENT_TIMEOUT_MS = 30_000

# Default size limits for a micro-batch of images, used unless the topic sets its own.
BATCH_BYTES_PER_CORE = 128 << 20
BATCH_MESSAGES_PER_CORE = 500

# Low-order bits reserved for the partition ID, to make Kafka offsets unique across partitions.
_PARTITION_BITS = 18


class Topic(ABC):
    """An ordered log of unkeyed messages."""

    # Whether a subscriber's micro-batches are guaranteed to arrive in message order.
    batches_in_order: ClassVar[bool]

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    @abstractmethod
    def subscribe(self, progress: str, start: Start = "earliest") -> DataFrame:
        """Read the topic as a stream. `start` applies only the first time `progress` is used."""

    @abstractmethod
    def in_bounded_batches(self) -> "Topic":
        """Return the topic with a micro-batch size limit, to consume a backlog incrementally."""

    @abstractmethod
    def in_offset_order(self) -> "Topic":
        """Return the topic configured so that no micro-batch skips an available earlier message."""

    @abstractmethod
    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        """Publish the `value` column. `token` is an idempotency key for detecting retries."""

    @abstractmethod
    def forward(self, records: DataFrame, token: str | None = None) -> None:
        """Forward messages read from another topic."""


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector.

    As in Kafka itself, offsets reflect message order only within a partition.
    """

    batches_in_order = True

    spark: SparkSession
    servers: str
    name: str
    max_messages_per_batch: int | None = None

    def read(self) -> DataFrame:
        return self.as_messages(
            self.spark.read.load(format="kafka", **self.reader_options())
        )

    def subscribe(self, progress: str, start: Start = "earliest") -> DataFrame:
        options = self.reader_options(start)
        return self.as_messages(self.spark.readStream.load(format="kafka", **options))

    def in_bounded_batches(self) -> "KafkaTopic":
        default_limit = (
            BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return replace(
            self, max_messages_per_batch=self.max_messages_per_batch or default_limit
        )

    def in_offset_order(self) -> "KafkaTopic":
        return self

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        messages.select("value").write.save(format="kafka", **self.writer_options())

    def forward(self, records: DataFrame, token: str | None = None) -> None:
        """Republish `records`. The broker assigns new offsets, in arbitrary order within a call."""
        self.publish(records, token)

    def reader_options(self, start: Start = "earliest") -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.max.request.size": str(MAX_MESSAGE_BYTES),
            "kafka.request.timeout.ms": str(ACKNOWLEDGEMENT_TIMEOUT_MS),
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka connector records to the schema shared by all topics."""
        offset = shiftleft("offset", _PARTITION_BITS) + col("partition")
        return records.select(
            offset.alias("offset"), col("timestamp").alias("sent_at"), "value"
        )


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A Parquet-backed topic for one publisher at a time. Writes are idempotent per token."""

    # Spark processes files by modification time, which may differ from offset order.
    batches_in_order = False

    spark: SparkSession
    location: str
    offset_column: str = "offset"
    max_bytes_per_batch: int | None = None

    def read(self) -> DataFrame:
        return self._read(self.location)

    def subscribe(self, progress: str, start: Start = "earliest") -> DataFrame:
        if start not in ("earliest", "latest"):
            raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
        if not storage.exists(self.spark, self.location):
            raise MissingInputError(f"there is no topic at {self.location}")
        subscription_path = f"{progress}/subscription.json"
        if not storage.exists(self.spark, subscription_path):
            last_offset = (
                self._last_offset(self.location) if start == "latest" else None
            )
            storage.commit_json(
                self.spark, subscription_path, {"after_offset": last_offset}
            )
        after_offset = storage.read_json(self.spark, subscription_path)["after_offset"]

        reader = storage.file_stream_reader(self.spark, self._schema)
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        stream = reader.parquet(self.location).withColumnRenamed(
            self.offset_column, "offset"
        )
        return (
            stream
            if after_offset is None
            else stream.filter(col("offset") > after_offset)
        )

    def in_bounded_batches(self) -> "FolderTopic":
        default_limit = (
            BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return replace(
            self, max_bytes_per_batch=self.max_bytes_per_batch or default_limit
        )

    def in_offset_order(self) -> "FolderTopic":
        """Remove the batch limit: any file may hold any offset, so a batch needs all new files."""
        return replace(self, max_bytes_per_batch=None)

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        offset = monotonically_increasing_id() + self._next_offset()
        records = messages.select(
            offset.alias("offset"), current_timestamp().alias("sent_at"), "value"
        )
        self.forward(records, token)

    def forward(self, records: DataFrame, token: str | None = None) -> None:
        """Append `records`, preserving their offsets and timestamps."""
        token = token or uuid.uuid4().hex
        segments = storage.numbered_entries(self.spark, self.location)
        if all(
            name != storage.numbered_name(number, token) for number, name in segments
        ):
            name = storage.numbered_name(storage.next_number(segments), token)
            segment = records.select(
                col("offset").alias(self.offset_column), "sent_at", "value"
            )
            storage.commit_parquet(segment, f"{self.location}/{name}")

    def create(self) -> "FolderTopic":
        """Create the topic folder so that consumers can subscribe before anything is published."""
        storage.make_folder(self.spark, self.location)
        return self

    @property
    def _schema(self) -> str:
        return f"`{self.offset_column}` bigint, sent_at timestamp, value binary"

    def _read(self, location: str) -> DataFrame:
        records = self.spark.read.schema(self._schema).parquet(
            location, recursiveFileLookup=True
        )
        return records.withColumnRenamed(self.offset_column, "offset")

    def _last_offset(self, location: str) -> int | None:
        return self._read(location).agg(F.max("offset")).first()[0]

    def _next_offset(self) -> int:
        """Return the next offset to assign, usually reading only the latest segment."""
        self.create()
        segments = storage.numbered_entries(self.spark, self.location)
        paths_newest_first = [
            f"{self.location}/{name}" for _, name in reversed(segments)
        ]
        last_offsets = map(self._last_offset, [*paths_newest_first, self.location])
        return next((offset + 1 for offset in last_offsets if offset is not None), 0)
