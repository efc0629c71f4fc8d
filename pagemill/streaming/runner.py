"""Helpers for starting streaming queries with a `foreachBatch` handler."""

import threading
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagemill.runtime import SMALL_READ_BATCHES, session_settings
from pagemill.sources import storage

# State grows with the data for as long as late rows are accepted, so store it off-heap.
DISK_BACKED_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Streams commit after reading this many images per core, which limits reprocessing after a crash.
OCR_FILES_PER_CORE = 1000

_start_lock = threading.Lock()


class Batch(NamedTuple):
    """A micro-batch. If interrupted, it is replayed with the same rows, number and name.

    The name also distinguishes batches from different streams that write to the same sink.
    """

    rows: DataFrame
    number: int
    name: str


def start_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[Batch], None],
    progress: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `batch_handler` on each micro-batch, resuming from the checkpoint under `progress`.

    With a trigger `interval` such as '30 seconds', the query runs until stopped. Without one, it
    processes all available data and terminates.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = f"{progress}/checkpoint"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = storage.read_json(spark, f"{checkpoint_dir}/metadata")["id"]
        batch_handler(
            Batch(batch_df, batch_id, storage.numbered_name(batch_id, stream_id))
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    # A query copies the session config at startup, so the overrides can be reverted afterwards.
    with _start_lock, session_settings(spark, _stream_settings(spark)):
        return writer.start(checkpointLocation=checkpoint_dir)


def with_optional_watermark(
    stream_df: DataFrame, event_time_col: str, lateness: str | None
) -> DataFrame:
    """Set a watermark so Spark can drop state and rows beyond `lateness`. No-op if it is None."""
    return (
        stream_df
        if lateness is None
        else stream_df.withWatermark(event_time_col, lateness)
    )


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming config. Values set on the session take precedence."""
    defaults = DISK_BACKED_STATE | SMALL_READ_BATCHES
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and Spark's default of 200 is too high in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}
