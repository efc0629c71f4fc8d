"""Streaming source for new files in a file store.

Spark's file source skips empty files and names that start with `_` or `.`, and tracks every seen
file name on the driver. This module instead anti-joins the store's listing with a ledger of
previously seen paths, and streams from that ledger.
"""

import logging
import threading
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagemill.runtime import checkpoint
from pagemill.sources import storage
from pagemill.sources.file_stores import FileStore

log = logging.getLogger(__name__)

_SEEN_FILES_SCHEMA = "path string, modified_at timestamp, size_bytes bigint"


@dataclass(frozen=True)
class FileArrivalStream:
    """Emits each path in `store` exactly once across all runs that share a `progress` location.

    If set, `files_per_core` limits the micro-batch size. A file is picked up as soon as it is
    listed, so slow writers should write to a temporary path and rename the file into place.
    """

    store: FileStore
    progress: str
    files_per_core: int = 0

    def stream(self) -> DataFrame:
        """Stream `path, modified_at, size_bytes` for existing files and those later polls find."""
        self.poll()
        reader = storage.file_stream_reader(self.store.spark, _SEEN_FILES_SCHEMA)
        if self.files_per_core:
            n_cores = self.store.spark.sparkContext.defaultParallelism
            reader = reader.option("maxFilesPerTrigger", n_cores)
        return reader.parquet(self._ledger)

    def poll(self) -> None:
        """Append files that are new since the last poll to the ledger."""
        spark = self.store.spark
        listing = self.store.listing()
        storage.make_folder(spark, self._ledger)
        seen = spark.read.schema(_SEEN_FILES_SCHEMA).parquet(
            self._ledger, recursiveFileLookup=True
        )
        new_files = checkpoint(listing.join(seen, "path", "left_anti"))
        if not new_files.isEmpty():
            poll_number = storage.next_number(
                storage.numbered_entries(spark, self._ledger)
            )
            poll_path = f"{self._ledger}/{storage.numbered_name(poll_number, 'poll')}"
            storage.commit_parquet(
                new_files, poll_path, rows_per_file=self.files_per_core
            )

    def keep_polling(
        self, query: StreamingQuery, interval: str | None
    ) -> StreamingQuery:
        """Poll in the background every `interval`, if set, while `query` runs. Return `query`."""
        if interval:
            trigger = self.store.spark._jvm.org.apache.spark.sql.streaming.Trigger
            seconds = max(1, trigger.ProcessingTime(interval).intervalMs()) / 1000
            threading.Thread(
                target=self._poll_during, args=(query, seconds), daemon=True
            ).start()
        return query

    @property
    def _ledger(self) -> str:
        return f"{self.progress}/arrivals"

    def _poll_during(self, query: StreamingQuery, interval_seconds: float) -> None:
        """Poll until `query` terminates.

        A failed poll loses no data, and a query failure is still raised to callers awaiting it.
        """
        with suppress(StreamingQueryException):
            while not query.awaitTermination(interval_seconds):
                try:
                    self.poll()
                except Exception:
                    log.exception(
                        "could not list %s; trying again", self.store.location
                    )
