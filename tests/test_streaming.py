"""Tests for streaming jobs under restarts, crashes, task failures and varying batch boundaries."""

import json
import os
import random
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import octet_length, sha2

from pagemill import schemas
from pagemill.errors import MissingInputError
from pagemill.functions.wire import MAX_PAYLOAD_BYTES
from pagemill.plans import evaluation_sql, ingest_sql, intake_sql
from pagemill.plans.warehouse import INTAKE_ROOT, Warehouse
from pagemill.sources import file_tree, storage, topics
from pagemill.sources.file_stores import FolderStore, TableStore
from pagemill.sources.topics import FolderTopic
from pagemill.streaming import agent, ingest, intake, monitors, runner
from tests import odd_tables
from tests.builders import (
    RECORDS,
    make_event,
    make_file_rows,
    jpeg,
    make_message,
    read_files,
    make_records,
    write_files,
)
from tests.comparison import assert_same_table, connect


class IncrementalTableSource:
    """A test warehouse that receives the edge-case tables' rows in three shuffled batches."""

    def __init__(self, spark, odd_dir: str, folder: Path):
        self.source = odd_dir
        self.warehouse = Warehouse(spark, str(folder))

    def deliver(self, *table_names: str):
        for part in range(3):
            for name in table_names:
                table = pq.read_table(f"{self.source}/{name}.parquet")
                indices = random.Random(name).sample(
                    range(table.num_rows), table.num_rows
                )
                folder = Path(self.warehouse.location(name))
                folder.mkdir(parents=True, exist_ok=True)
                pq.write_table(table.take(indices[part::3]), folder / f"{part}.parquet")
            yield part

    def assert_matches(self, actual_df, expected_sql: str):
        with connect(self.source) as conn:
            expected = conn.sql(expected_sql).to_arrow_table()
        assert_same_table(actual_df.toDF(*expected.column_names).toArrow(), expected)


@pytest.fixture
def arriving(spark, odd_dir, tmp_path):
    return IncrementalTableSource(spark, odd_dir, tmp_path / "arriving")


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


@pytest.fixture
def run(monkeypatch):
    """Run a stream to completion. With `crash`, the first attempt fails just before committing."""

    def start_failing_stream(stream, handler, *args, **kwargs):
        def process_then_fail(batch):
            handler(batch)
            raise RuntimeError("made-up crash")

        return runner.start_stream(stream, process_then_fail, *args, **kwargs)

    def run_to_completion(start_query, *args, crash=False):
        if crash:
            with monkeypatch.context() as patch:
                for module in (agent, ingest, intake, monitors):
                    patch.setattr(module, "start_stream", start_failing_stream)
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    start_query(*args).awaitTermination()
        start_query(*args).awaitTermination()

    return run_to_completion


def test_ingest_is_independent_of_batch_boundaries(
    spark, arriving, run, odd_dir, tmp_path
):
    def make_consumer(name):
        return ingest.ImageIngest(
            FolderStore(spark, f"{tmp_path}/{name}"), f"{tmp_path}/_{name}"
        )

    run(make_consumer("unbroken").start, Warehouse(spark, odd_dir).image_topic())
    for part in arriving.deliver("image_messages"):
        run(
            make_consumer("pieced").start,
            arriving.warehouse.image_topic(),
            crash=part == 1,
        )
    assert read_files(tmp_path / "pieced") == read_files(tmp_path / "unbroken")
    assert make_consumer("pieced").tally() == make_consumer("unbroken").tally()
    assert (
        make_consumer("pieced").dead_letters.read().count()
        == make_consumer("pieced").tally().n_rejected
    )


def test_backfill_uses_bounded_batches(
    spark, arriving, tmp_path, progress, monkeypatch
):
    monkeypatch.setattr(topics, "BATCH_BYTES_PER_CORE", 1)
    n_files = len(list(arriving.deliver("image_messages")))
    images = ingest.image_table(spark, str(tmp_path / "images"))
    query = ingest.start_backfill(arriving.warehouse.image_topic(), images, progress)
    query.awaitTermination()
    assert len(query.recentProgress) == n_files
    hashed_df = images.read().select("*", octet_length("content"), sha2("content", 256))
    arriving.assert_matches(hashed_df.drop("content"), ingest_sql.DECODED_MESSAGES)


def test_ingest_recovers_from_task_failure_and_mid_batch_crash(
    spark, frame, run, tmp_path, progress, monkeypatch
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    values = {
        1: make_message(1, b"a"),
        2: b"{x",
        3: make_message(2, b"b"),
        4: make_message(category="c" * 300),
    }
    topic.forward(frame(RECORDS, make_records(values)))
    consumer = ingest.ImageIngest(FolderStore(spark, str(tmp_path / "raw")), progress)
    original_commit_json = storage.commit_json

    class FailFirstAttemptTree(file_tree.Tree):
        def write(self, name, content):
            super().write(name, content)
            assert TaskContext.get().attemptNumber() > 0, "made-up executor loss"

    def fail_on_metrics_commit(session, location, document):
        assert not location.endswith("tally.json"), "made-up crash"
        original_commit_json(session, location, document)

    consumer.zone.tree = FailFirstAttemptTree("file://", consumer.zone.location)
    with monkeypatch.context() as patch:
        patch.setattr(storage, "commit_json", fail_on_metrics_commit)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run(consumer.start, topic)
    run(consumer.start, topic)
    assert read_files(tmp_path / "raw") == {
        "train/memo_class_15/img_1.jpg": b"a",
        "train/memo_class_15/img_2.jpg": b"b",
    }
    assert consumer.tally() == ingest.IngestTally(
        {"train": 2}, n_rejected=2, lowest_offset=1, highest_offset=4
    )
    dead_letters = (
        consumer.dead_letters.read().select("offset", "reason", "value").collect()
    )
    assert sorted(dead_letters) == [(2, "json", values[2]), (4, "path", values[4])]


def test_max_size_payload_is_ingested_intact(spark, frame, run, tmp_path, progress):
    content = b"\xff" + b"x" * (MAX_PAYLOAD_BYTES - 2) + b"\0"
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.publish(frame("value binary", [(make_message(1, content),)]))
    run(
        ingest.ImageIngest(FolderStore(spark, str(tmp_path / "raw")), progress).start,
        topic,
    )
    assert list(read_files(tmp_path / "raw").values()) == [content]


def test_each_message_is_routed_to_exactly_one_sink(
    spark, arriving, run, tmp_path, progress
):
    source = arriving.warehouse.image_topic()
    accepted = FolderTopic(spark, str(tmp_path / "ok"))
    for part in arriving.deliver("image_messages"):
        run(ingest.start_quarantine, spark, source, accepted, progress, crash=part == 1)
    rejected_df = ingest.dead_letter_log(spark, progress).read().drop("reason")
    combined_df = accepted.read().union(rejected_df)
    assert (
        combined_df.orderBy("offset").collect()
        == source.read().orderBy("offset").collect()
    )


def test_gold_upsert_ignores_stale_messages(
    spark, arriving, run, engine, tmp_path, progress
):
    topic = arriving.warehouse.image_topic()
    gold = ingest.live_gold_table(spark, str(tmp_path / "gold"))
    for part in arriving.deliver("image_messages"):
        run(ingest.start_gold_upsert, topic, engine, gold, progress, crash=part == 1)
    arriving.assert_matches(gold.read().drop("ocr_error"), ingest_sql.LATEST_PAGE_TEXTS)


@pytest.mark.parametrize(
    ("open_table", "start", "statement"),
    [
        (
            monitors.split_count_table,
            monitors.start_split_counts,
            ingest_sql.SPLIT_COUNTS,
        ),
        (
            monitors.throughput_table,
            monitors.start_hourly_throughput,
            ingest_sql.HOURLY_THROUGHPUT,
        ),
    ],
    ids=["split counts", "throughput"],
)
def test_counters_survive_restarts(
    spark, arriving, run, progress, open_table, start, statement
):
    table = open_table(spark, f"{progress}-table")
    for part in arriving.deliver("image_messages"):
        run(start, arriving.warehouse.image_topic(), table, progress, crash=part == 1)
    arriving.assert_matches(table.read(), statement)


def test_scores_are_deduplicated_across_batches(
    spark, arriving, run, tmp_path, progress
):
    health_table = monitors.model_health_table(spark, str(tmp_path / "days"))
    for part in arriving.deliver("page_scores"):
        scores = arriving.warehouse.score_stream()
        run(
            monitors.start_model_monitor,
            scores,
            health_table,
            progress,
            crash=part == 1,
        )
    arriving.assert_matches(health_table.read(), evaluation_sql.DAILY_MODEL_HEALTH)


def test_upload_event_join_survives_restarts(spark, arriving, run, progress):
    matcher = intake.UploadMatcher(spark, progress)
    tables = arriving.warehouse
    for part in arriving.deliver("upload_files", "inbound_events"):
        run(
            matcher.start,
            tables.uploads(),
            tables.event_topic(),
            INTAKE_ROOT,
            crash=part == 1,
        )
    arriving.assert_matches(matcher.summary(), intake_sql.ANNOUNCEMENT_DELAYS)


@pytest.mark.parametrize("job", ["throughput", "scores", "matches"])
def test_watermark_evicts_state_and_keeps_on_time_rows(
    spark, arriving, odd_dir, progress, job
):
    tables = Warehouse(spark, odd_dir)
    output_path = f"{progress}-table"
    if job == "throughput":
        hourly_table = monitors.throughput_table(spark, output_path)
        start = partial(
            monitors.start_hourly_throughput,
            tables.image_topic(),
            hourly_table,
            progress,
        )
        read = hourly_table.read
        expected_sql = ingest_sql.HOURLY_THROUGHPUT
    elif job == "scores":
        health_table = monitors.model_health_table(spark, output_path)
        start = partial(
            monitors.start_model_monitor, tables.score_stream(), health_table, progress
        )
        read = health_table.read
        expected_sql = evaluation_sql.DAILY_MODEL_HEALTH
    else:
        matcher = intake.UploadMatcher(spark, progress)
        start = partial(
            matcher.start, tables.uploads(), tables.event_topic(), INTAKE_ROOT
        )
        read = matcher.summary
        expected_sql = intake_sql.ANNOUNCEMENT_DELAYS
    query = start(lateness="1 hour")
    query.awaitTermination()
    assert sum(state.numRowsRemoved for state in query.lastProgress.stateOperators) > 0
    arriving.assert_matches(read(), expected_sql)


def test_stream_with_trigger_interval_keeps_running(spark, frame, tmp_path, progress):
    topic = FolderTopic(spark, str(tmp_path / "topic")).create()
    consumer = ingest.ImageIngest(FolderStore(spark, str(tmp_path / "raw")), progress)
    query = consumer.start(topic, interval="100 milliseconds")
    try:
        for content in (b"first", b"second"):
            topic.publish(frame("value binary", [(make_message(1, content),)]))
            query.processAllAvailable()
            assert list(read_files(tmp_path / "raw").values()) == [content]
    finally:
        query.stop()


def test_keywords_are_recorded_once_per_upload(
    spark, arriving, run, odd_dir, engine, progress
):
    vectorizer = Warehouse(spark, odd_dir).fit_vectorizer()
    keywords = intake.keyword_log(spark, f"{progress}-keywords")
    args = (arriving.warehouse.uploads(), vectorizer, engine, keywords, progress)
    for part in arriving.deliver("upload_files"):
        run(intake.start_upload_keywords, *args, crash=part == 1)
    arriving.assert_matches(keywords.read(), intake_sql.UPLOAD_KEYWORDS)


def test_file_events_are_published_once_regardless_of_file_age(
    spark, run, tmp_path, progress
):
    landing = FolderStore(spark, str(tmp_path / "in"))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    write_files(tmp_path / "in", {"s1/100%20 #[表].PNG": b"x", "s1/a.pdf": b"x"})
    run(intake.start_announcing, landing, topic, str(tmp_path), progress, crash=True)
    write_files(tmp_path / "in", {"s2/b.jpg": b"x"})
    os.utime(tmp_path / "in/s2/b.jpg", (1e9, 1e9))
    run(intake.start_announcing, landing, topic, str(tmp_path), progress, crash=True)
    assert [
        json.loads(row.value) for row in topic.read().orderBy("offset").collect()
    ] == [
        {"file_path": "in/s1/100%20 #[表].PNG", "status": "INBOUND"},
        {"file_path": "in/s2/b.jpg", "status": "INBOUND"},
    ]


def read_published_paths(topic) -> list[str]:
    return sorted(json.loads(row.value)["file_path"] for row in topic.read().collect())


@pytest.mark.parametrize("kind", [FolderStore, TableStore])
def test_hidden_empty_and_upserted_uploads_each_emit_one_event(
    spark, frame, run, tmp_path, progress, kind
):
    landing = kind(spark, f"{tmp_path}/in")
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    frame(schemas.FILES, []).write.parquet(landing.location)
    for files in (
        {"_DSC0001.jpg": b"x", ".b.png": b"x"},
        {"_a/empty.jpg": b"", ".b.png": b"new"},
    ):
        if kind is FolderStore:
            write_files(tmp_path / "in", files)
        else:
            landing.table().upsert(
                frame(schemas.FILES, make_file_rows(files, landing.location))
            )
        run(
            intake.start_announcing,
            landing,
            topic,
            landing.location,
            progress,
            crash=True,
        )
    assert read_published_paths(topic) == [".b.png", "_DSC0001.jpg", "_a/empty.jpg"]


def test_running_watcher_detects_new_files(spark, tmp_path, progress):
    landing = FolderStore(spark, f"{tmp_path}/in").create()
    topic = FolderTopic(spark, f"{tmp_path}/topic").create()
    query = intake.start_announcing(
        landing, topic, landing.location, progress, "200 milliseconds"
    )
    try:
        write_files(tmp_path / "in", {"_late.jpg": b""})
        deadline = time.monotonic() + 60
        while not read_published_paths(topic) and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        query.stop()
    assert read_published_paths(topic) == ["_late.jpg"]


def test_upload_backlog_is_read_in_bounded_batches(
    spark, arriving, odd_dir, engine, progress, monkeypatch
):
    monkeypatch.setattr(intake, "OCR_FILES_PER_CORE", 1)
    tables = Warehouse(spark, odd_dir)
    keywords = intake.keyword_log(spark, f"{progress}-keywords")
    args = (tables.uploads(), tables.fit_vectorizer(), engine, keywords, progress)
    query = intake.start_upload_keywords(*args)
    query.awaitTermination()
    assert len(query.recentProgress) > 2
    arriving.assert_matches(keywords.read(), intake_sql.UPLOAD_KEYWORDS)


@pytest.mark.parametrize(
    ("start", "seen"), [("latest", [2, 3]), ("earliest", [1, 2, 3])]
)
def test_starting_offsets_apply_only_to_first_run(
    spark, frame, run, progress, start, seen
):
    topic = FolderTopic(spark, f"{progress}-topic")
    event_log = intake.event_log(spark, f"{progress}-events")
    for offset in (1, 2, 3):
        topic.forward(frame(RECORDS, make_records({offset: make_event("a.jpg")})))
        run(intake.start_event_tail, topic, event_log, progress, start)
    assert sorted(row.offset for row in event_log.read().collect()) == seen


def test_agent_archives_first_file_on_name_collision(
    spark, frame, run, saved_model, engine, tmp_path, progress
):
    first = jpeg("invoice total due")
    second = jpeg("remit total due")
    files = {"1/a.jpg": second, "2/a.jpg": first, "3/a.jpg": second, "taken.jpg": first}
    files |= {"blank.jpg": odd_tables.BLANK, "cut.jpg": odd_tables.TRUNCATED_INVOICE}
    uploads = FolderStore(spark, write_files(tmp_path / "in", files))
    archive = FolderStore(
        spark, write_files(tmp_path / "archive", {"invoice/taken.jpg": b"old"})
    )
    write_files(tmp_path, {"private.jpg": first})
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    batches = [
        {1: "2/a.jpg", 2: "1/a.jpg", 3: "2/a.jpg", 4: "taken.jpg", 5: None},
        {6: "3/a.jpg", 7: "blank.jpg", 8: "cut.jpg", 9: "../private.jpg"},
    ]
    agent_args = (saved_model, engine, uploads, uploads.location, archive, progress)
    for paths in batches:
        topic.forward(
            frame(
                RECORDS,
                make_records({n: make_event(path) for n, path in paths.items()}),
            )
        )
        worker = agent.ArchiveAgent(*agent_args)
        run(worker.start, topic, crash=True)
    results = (
        worker.results.read()
        .orderBy("offset")
        .select("outcome", "archive_path", "stored")
    )
    assert results.collect() == [
        ("classified", "invoice/a.jpg", True),
        ("classified", "invoice/a.jpg", False),
        ("classified", "invoice/a.jpg", False),
        ("classified", "invoice/taken.jpg", False),
        ("malformed", None, False),
        ("classified", "invoice/a.jpg", False),
        ("unreadable", "unreadable/blank.jpg", True),
        ("broken", None, False),
        ("missing", None, False),
    ]
    assert read_files(tmp_path / "archive") == {
        "invoice/a.jpg": first,
        "invoice/taken.jpg": b"old",
        "unreadable/blank.jpg": odd_tables.BLANK,
    }


@pytest.mark.parametrize("files_per_core", [1, 1000])
def test_agent_processes_backlog_in_offset_order(
    spark,
    frame,
    run,
    saved_model,
    engine,
    tmp_path,
    progress,
    monkeypatch,
    files_per_core,
):
    monkeypatch.setattr(agent, "OCR_FILES_PER_CORE", files_per_core)
    names = {n: f"{n}/{'ab'[n % 2]}.jpg" for n in range(1, 10)} | {10: "x" * 300}
    files = {name: jpeg(f"invoice total due {n}") for n, name in names.items()}
    frame(schemas.FILES, make_file_rows(files, "/in")).write.parquet(
        f"{tmp_path}/uploads"
    )
    topic = FolderTopic(spark, f"{tmp_path}/topic", max_bytes_per_batch=1)
    for offsets in ([9, 4, 10], [8, 3, 6], [5, 2, 7, 1]):
        topic.forward(
            frame(RECORDS, make_records({n: make_event(names[n]) for n in offsets}))
        )
    uploads = TableStore(spark, f"{tmp_path}/uploads")
    archive = FolderStore(spark, f"{tmp_path}/a")
    worker = agent.ArchiveAgent(saved_model, engine, uploads, "/in", archive, progress)
    run(worker.start, topic, crash=True)
    assert worker.results.read().orderBy("offset").select(
        "stored", "refusal"
    ).collect() == [
        *[(True, None)] * 2,
        *[(False, "name_taken")] * 7,
        (False, "unstorable_name"),
    ]
    expected = {"invoice/b.jpg": files["1/b.jpg"], "invoice/a.jpg": files["2/a.jpg"]}
    assert read_files(tmp_path / "a") == expected
    assert len(os.listdir(worker.results.location)) == (3 if files_per_core == 1 else 1)


@pytest.mark.parametrize(("seconds", "n_ranges"), [(0, 4), (3600, 3)])
def test_offset_ranges_grow_when_fast_and_keep_bounds_after_crash(
    spark,
    frame,
    saved_model,
    engine,
    tmp_path,
    progress,
    monkeypatch,
    seconds,
    n_ranges,
):
    monkeypatch.setattr(agent, "OCR_FILES_PER_CORE", 1)
    monkeypatch.setattr(agent, "RANGE_SECONDS", seconds)
    offsets = range(4 * spark.sparkContext.defaultParallelism)
    files = {f"{n}.jpg": jpeg(f"invoice total due {n}") for n in offsets}
    frame(schemas.FILES, make_file_rows(files, "/in")).write.parquet(
        f"{tmp_path}/uploads"
    )
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    topic.forward(
        frame(RECORDS, make_records({n: make_event(f"{n}.jpg") for n in offsets}))
    )
    uploads = TableStore(spark, f"{tmp_path}/uploads")
    archive = FolderStore(spark, f"{tmp_path}/a")
    worker = agent.ArchiveAgent(saved_model, engine, uploads, "/in", archive, progress)
    original_copy, calls = agent.copy_into_archive, []

    def fail_on_third_range(*args):
        calls.append(args)
        if len(calls) == 3:
            raise OSError("the archive is away")
        return original_copy(*args)

    monkeypatch.setattr(agent, "copy_into_archive", fail_on_third_range)
    with pytest.raises(Exception, match="the archive is away"):
        worker.start(topic).awaitTermination()
    worker.start(topic).awaitTermination()
    results = worker.results.read().select("offset", "stored")
    assert sorted(results.collect()) == [(n, True) for n in offsets]
    assert read_files(tmp_path / "a") == {
        f"invoice/{name}": content for name, content in files.items()
    }
    assert len(os.listdir(worker.results.location)) == n_ranges


def test_agent_raises_when_model_is_missing(spark, engine, tmp_path, progress):
    store = FolderStore(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        agent.ArchiveAgent(str(tmp_path / "none"), engine, store, "/", store, progress)
