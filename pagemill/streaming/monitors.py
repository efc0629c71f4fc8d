"""Streaming metrics for the image topic and the score log.

By default, late rows are always counted. Passing a `lateness` such as '3 days' sets a watermark,
which bounds the job's state but drops rows that arrive beyond that threshold.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    shiftright,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from pagemill.functions import scores as probabilities
from pagemill.functions.common import to_utc_date
from pagemill.operators.messages import decode_messages, filter_valid_messages
from pagemill.operators.relational import pre_aggregate_batches
from pagemill.runtime import cached
from pagemill.sources.tables import KeyedTable
from pagemill.sources.topics import Topic
from pagemill.streaming.runner import Batch, with_optional_watermark, start_stream
from pagemill.taxonomy import SPLITS

_HOUR_KEY = ("hour_start", "split")
_TRAFFIC_METRICS = ("n_messages", "n_pages", "wire_bytes", "payload_bytes")
_THROUGHPUT_SCHEMA = "hour_start timestamp, split string, " + ", ".join(
    f"{metric} bigint" for metric in _TRAFFIC_METRICS
)


def split_count_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the output table for `start_split_counts`."""
    return KeyedTable(
        spark, location, "split string, n_messages bigint", keys=["split"]
    )


def start_split_counts(
    topic: Topic, counts: KeyedTable, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Write valid message counts per split, plus a 'total' row, after each micro-batch."""
    counts_df = filter_valid_messages(
        decode_messages(topic.in_bounded_batches().subscribe(progress))
    ).agg(
        *(count_if(col("split") == split).alias(split) for split in SPLITS),
        count("*").alias("total"),
    )

    def write_counts(batch: Batch) -> None:
        counts.replace(batch.rows.unpivot([], counts_df.columns, "split", "n_messages"))

    return start_stream(
        counts_df, write_counts, progress, interval, output_mode="complete"
    )


def throughput_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the output table for `start_hourly_throughput`."""
    return KeyedTable(spark, location, _THROUGHPUT_SCHEMA, keys=_HOUR_KEY)


def start_hourly_throughput(
    topic: Topic,
    hours: KeyedTable,
    progress: str,
    interval: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain message, distinct page and byte counts per UTC hour and split.

    To count distinct IDs exactly without collecting an hour's IDs in one group, the state holds
    a bitmask for each block of 64 consecutive IDs. After each micro-batch, the affected hours
    are re-aggregated from their blocks.
    """
    block_key = (*_HOUR_KEY, "block")
    schema = f"{_THROUGHPUT_SCHEMA}, block bigint"
    block_table = KeyedTable(
        hours.spark, f"{progress}/blocks", schema, block_key, newest="n_messages"
    )
    id_bit = expr("shiftleft(1L, int(image_id & 63))")
    messages_df = filter_valid_messages(
        decode_messages(topic.in_bounded_batches().subscribe(progress))
    )
    block_metrics_df = (
        with_optional_watermark(messages_df, "sent_at", lateness)
        .groupBy(
            window("sent_at", "1 hour"),
            "split",
            shiftright("image_id", 6).alias("block"),
        )
        .agg(
            count("*").alias("n_messages"),
            bit_count(bit_or(id_bit)).alias("n_pages"),
            F.sum(octet_length("value")).alias("wire_bytes"),
            F.sum("size_bytes").alias("payload_bytes"),
        )
        .withColumn("hour_start", col("window.start"))
    )

    def upsert_hourly_metrics(batch: Batch) -> None:
        with cached(batch.rows) as updates_df:
            block_table.upsert(updates_df)
            min_hour_start = updates_df.agg(F.min(unix_seconds("hour_start"))).first()[
                0
            ]
            affected_blocks_df = (
                block_table.read()
                .filter(col("hour_start") >= timestamp_seconds(lit(min_hour_start)))
                .join(
                    updates_df.select(*_HOUR_KEY).distinct(),
                    list(_HOUR_KEY),
                    "left_semi",
                )
            )
            hours.upsert(
                affected_blocks_df.groupBy(*_HOUR_KEY).agg(
                    *(F.sum(metric).alias(metric) for metric in _TRAFFIC_METRICS)
                )
            )

    return start_stream(
        block_metrics_df,
        upsert_hourly_metrics,
        progress,
        interval,
        output_mode="update",
    )


def model_health_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the output table for `start_model_monitor`."""
    schema = (
        "model_name string, day date, n_scored bigint, n_unreadable bigint, "
        "mean_confidence double, n_labelled bigint, accuracy double"
    )
    return KeyedTable(spark, location, schema, keys=["model_name", "day"])


def start_model_monitor(
    scores: DataFrame,
    days: KeyedTable,
    progress: str,
    interval: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Track volume, unreadable page count, confidence and accuracy per model and UTC day.

    `scores` is a streaming DataFrame of the score log. Duplicate rows are counted once.
    """
    probs, label = col("probs"), col("label")
    has_valid_probs = probabilities.has_valid_probabilities(probs)
    is_correct = (probabilities.likeliest_label(probs) == label).cast("int")
    page_metrics_df = scores.select(
        "model_name",
        "image_path",
        "scored_at",
        probs.isNull().alias("unreadable"),
        when(has_valid_probs, array_max(probs)).alias("top"),
        when(has_valid_probs & probabilities.is_known_label(label), is_correct).alias(
            "right"
        ),
    )
    daily_metrics_df = (
        with_optional_watermark(
            pre_aggregate_batches(page_metrics_df), "scored_at", lateness
        )
        .dropDuplicates(["model_name", "image_path", "scored_at"])
        .groupBy("model_name", to_utc_date(col("scored_at")).alias("day"))
        .agg(
            count("*").alias("n_scored"),
            count_if("unreadable").alias("n_unreadable"),
            (avg("top") * 100).alias("mean_confidence"),
            count("right").alias("n_labelled"),
            avg("right").alias("accuracy"),
        )
    )
    return start_stream(
        daily_metrics_df,
        lambda batch: days.upsert(batch.rows),
        progress,
        interval,
        "update",
    )
