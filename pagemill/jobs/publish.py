"""Jobs that publish messages to the image topic."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from pagemill.operators.raw_zone import (
    with_manifest_columns,
    is_replayable,
    replay_messages,
)
from pagemill.operators.relational import MAX_DISTINCT_VALUES
from pagemill.operators.scans import prepare_messages
from pagemill.runtime import collect_bounded, run_concurrently, work_folder
from pagemill.sources.file_stores import FileStore
from pagemill.sources.topics import Topic

log = logging.getLogger(__name__)

# Batches of about a million scans are prepared concurrently, each broadcasting its own IDs.
MAX_CONCURRENT_BATCHES = 8


def publish_dataset(
    scans: DataFrame, topic: Topic, cap: int | None = None, token: str | None = None
) -> DataFrame:
    """Normalise and publish labelled scans, optionally limited to `cap` per split.

    Scans that cannot be sent are skipped. Returns `scan_id, split, image_id, outcome`. Messages are
    materialised once in the shared work folder, so these columns are read without the payloads.
    """
    is_sent = col("outcome") == "sent"
    messages = _write_outbox(prepare_messages(scans, cap))
    topic.publish(messages.filter(is_sent), token)
    outcomes = messages.drop("value")
    counts = outcomes.rollup("split").agg(count_if(is_sent), count_if(~is_sent))
    for split, n_sent, n_skipped in collect_bounded(
        counts, MAX_DISTINCT_VALUES, "splits"
    ):
        log.info("%s: %d scans sent, %d skipped", split or "total", n_sent, n_skipped)
    return outcomes


def replay_files(zone: FileStore, topic: Topic) -> dict[str, int]:
    """Republish stored images byte for byte. Returns the 'sent' and 'left_out' file counts."""
    observation = Observation()
    files = with_manifest_columns(zone.files(), zone.relative(col("path"))).observe(
        observation,
        count_if(is_replayable()).alias("sent"),
        count_if(~is_replayable()).alias("left_out"),
    )
    topic.publish(replay_messages(files))
    log.info("%(sent)d files replayed, %(left_out)d left out", observation.get)
    return observation.get


def _write_outbox(batches: list[DataFrame]) -> DataFrame:
    spark = batches[0].sparkSession
    outbox_path = work_folder(spark, "outbox")

    def write_batch(index: int) -> None:
        batches[index].write.parquet(f"{outbox_path}/lot-{index}")

    run_concurrently(spark, write_batch, range(len(batches)), MAX_CONCURRENT_BATCHES)
    return spark.read.schema(batches[0].schema).parquet(
        outbox_path, recursiveFileLookup=True
    )
