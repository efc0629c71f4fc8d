"""Tests for batch logs, keyed tables and topics."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from pagemill.errors import MissingInputError, OutputExistsError
from pagemill.sources import storage
from pagemill.sources.tables import (
    VERSION,
    BatchLog,
    KeyedTable,
    read_report,
    write_report,
)
from pagemill.sources.topics import FolderTopic, KafkaTopic
from tests.builders import RECORDS, at, make_records

SCHEMA = "key string, n int"


def test_batch_log_append_is_idempotent(spark, frame, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), SCHEMA)
    assert log.read().collect() == []
    for batch_name, n in [("first", 1), ("second", 2), ("first", 3)]:
        log.append(batch_name, frame(SCHEMA, [("a", n)]))
    assert sorted(log.read().collect()) == [("a", 1), ("a", 2)]
    assert log.read("second").collect() == [("a", 2)]


def test_upsert_into_plain_parquet_succeeds_after_failed_upsert(spark, frame, tmp_path):
    location = str(tmp_path / "table")
    frame(SCHEMA, [("a", 1), ("b", 2)]).write.parquet(location)
    table = KeyedTable(spark, location, SCHEMA, ["key"])
    pre_upsert_df = table.read()
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(2).select(lit("a").alias("key"), raise_error("no").alias("n"))
        )
    version = table.upsert(frame(SCHEMA, [("b", None), ("c", 3)]))
    rows = table.read("n", VERSION).orderBy("key").collect()
    assert rows == [("a", 1, 0), ("b", None, version), ("c", 3, version)]
    assert sorted(pre_upsert_df.collect()) == [("a", 1), ("b", 2)]


def test_ordering_column_selects_latest_row_across_compaction(spark, frame, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "t"), SCHEMA, ["key"], newest="n", max_pending=1
    )
    assert table.read().collect() == []
    for rows in ([("a", 5)], [("a", 4), ("b", 1)], [("a", 3), ("b", 2)]):
        table.upsert(frame(SCHEMA, rows))
    assert sorted(table.read().collect()) == [("a", 5), ("b", 2)]
    assert len(table.superseded()) == 2


def test_small_upserts_are_compacted_without_full_table_rewrite(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["key"], max_pending=2)
    expected = {str(i): 0 for i in range(100)}
    table.replace(frame(SCHEMA, expected.items()))
    for n, key in enumerate(["1", "1", "new", "2", "1"], start=1):
        table.upsert(frame(SCHEMA, [(key, n)]))
        expected[key] = n
    assert sorted(table.read().collect()) == sorted(expected.items())
    commit_types = [folder.rpartition("-")[2] for folder in table.superseded()]
    assert commit_types == [
        "changes",
        "changes",
        "merged",
        "changes",
        "merged",
        "changes",
    ]


def test_upsert_does_not_list_past_commits(spark, frame, tmp_path, monkeypatch):
    monkeypatch.delattr(storage, "numbered_entries")
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["key"], max_pending=2)
    for n in range(4):
        table.upsert(frame(SCHEMA, [("a", n)]))
    assert table.read().collect() == [("a", 3)]


@pytest.mark.parametrize("last", [0, 1, 2, 3, 7, 8, 2880])
def test_last_number_search_is_logarithmic(last):
    probes = []
    assert storage.last_number(lambda n: probes.append(n) or n <= last) == last
    assert len(probes) <= 2 * last.bit_length() + 1


def test_publish_continues_from_externally_written_offsets(spark, frame, tmp_path):
    frame(RECORDS, make_records({41: b"old"})).write.parquet(str(tmp_path / "topic"))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.publish(frame("value binary", [(b"new",)]))
    assert sorted(topic.read().select("offset", "value").collect()) == [
        (41, b"old"),
        (42, b"new"),
    ]


def test_committed_files_are_never_overwritten(spark, tmp_path):
    location = str(tmp_path / "a" / "note.json")
    storage.commit_json(spark, location, {"é": 1})
    with pytest.raises(OutputExistsError):
        storage.commit_json(spark, location, {})
    assert storage.read_json(spark, location) == {"é": 1}


def test_reports_are_versioned_and_read_returns_latest(spark, frame, tmp_path):
    with pytest.raises(MissingInputError):
        read_report(spark, str(tmp_path))
    first, second = (
        write_report(frame(SCHEMA, [("a", n)]), str(tmp_path)) for n in (1, 2)
    )
    assert first.collect() == [("a", 1)]
    assert second.collect() == read_report(spark, str(tmp_path)).collect() == [("a", 2)]


def test_subscribe_to_missing_topic_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        FolderTopic(spark, str(tmp_path / "none")).subscribe(str(tmp_path / "progress"))


def test_publish_assigns_increasing_offsets_and_deduplicates_by_token(
    spark, frame, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for token, values in [
        ("x", [b"1"] * 9),
        ("y", []),
        ("x", [b"again"]),
        (None, [b"2"] * 9),
    ]:
        topic.publish(frame("value binary", zip(values)), token)
    rows = topic.read().orderBy("offset").collect()
    assert [row.value for row in rows] == [b"1"] * 9 + [b"2"] * 9
    assert len({row.offset for row in rows}) == 18


def test_kafka_options_and_record_schema(spark, frame):
    """Check the connector options and record conversion without connecting to a broker."""
    topic = KafkaTopic(spark, "broker.invalid:9092", "scans", max_messages_per_batch=10)
    read_options = {
        "subscribe": "scans",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "10",
    }
    assert (
        read_options.items()
        <= topic.in_bounded_batches().reader_options("latest").items()
    )
    write_options = {"topic": "scans", "kafka.max.request.size": "10485760"}
    assert write_options.items() <= topic.writer_options().items()
    kafka_df = frame(
        "partition int, offset bigint, timestamp timestamp, value binary",
        [(0, 2**33, at(0), b"c"), (1, 5, at(0), b"b"), (0, 5, at(0), b"a")],
    )
    messages = topic.as_messages(kafka_df).orderBy("offset")
    assert messages.columns == ["offset", "sent_at", "value"]
    assert [row.value for row in messages.collect()] == [b"a", b"b", b"c"]
