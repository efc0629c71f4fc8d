"""Tests for jobs that persist tables: idempotency, failure recovery and stored output."""

import shutil

import pytest
from pyspark.sql.functions import col, raise_error, sha2, when

from pagemill import schemas
from pagemill.errors import MissingInputError, OutputExistsError
from pagemill.jobs import archive, gold, raw_zone
from pagemill.plans.warehouse import RAW_ZONE_ROOT, STORE_URI, Warehouse
from pagemill.sources.file_stores import FolderStore, TableStore
from pagemill.sources.gold import gold_table, scan_gold, write_gold
from pagemill.sources.manifest import gather_fragments, scan_manifest
from pagemill.sources.tables import read_report
from tests.builders import at, make_file_rows, jpeg, read_files, write_files

FILES = {
    "train/memo_class_15/img_1.jpg": jpeg(" a\nb \f"),
    "loose.jpg": b"broken",
    "_work/img_2.jpg": jpeg(),
    "empty.jpg": b"",
}


@pytest.fixture
def zone_root(tmp_path):
    """Return a root path whose segments look like hidden, split and class directories."""
    return tmp_path / "_data" / "test" / "form_class_1"


@pytest.fixture
def zone(spark, zone_root):
    return FolderStore(spark, write_files(zone_root, FILES))


def test_rebuild_manifest_removes_stale_rows(spark, zone, zone_root, tmp_path):
    location = tmp_path / "manifest"
    raw_zone.rebuild_manifest(
        raw_zone.list_zone(zone).replace("train", "test"), str(location)
    )
    assert set(
        raw_zone.rebuild_manifest(raw_zone.list_zone(zone), str(location)).collect()
    ) == {
        (f"{zone_root}/train/memo_class_15/img_1.jpg", "train", "memo", 15),
        (f"{zone_root}/loose.jpg", "", "", None),
    }
    assert (location / "split=train").is_dir() and not (
        location / "split=test"
    ).exists()


@pytest.mark.parametrize("write", [raw_zone.rebuild_manifest, write_gold])
@pytest.mark.parametrize("target", [".", "loose.jpg"])
def test_write_does_not_overwrite_non_table_paths(zone, zone_root, write, target):
    with pytest.raises(OutputExistsError):
        write(raw_zone.list_zone(zone), str(zone_root / target))
    assert read_files(zone_root) == FILES


def test_interrupted_refresh_does_not_duplicate_rows(zone, zone_root, tmp_path):
    location = tmp_path / "manifest"
    raw_zone.rebuild_manifest(raw_zone.list_zone(zone), str(tmp_path / "finished task"))
    stale_task_dir = location / "_temporary" / "0" / "task_202403110000_0001_m_000000"
    shutil.copytree(tmp_path / "finished task", stale_task_dir)
    assert (
        raw_zone.refresh_manifest(raw_zone.list_zone(zone), str(location)).count() == 2
    )
    write_files(zone_root, {"test/new.jpg": b"x"})
    manifest_df = raw_zone.refresh_manifest(raw_zone.list_zone(zone), str(location))
    rows = sorted(manifest_df.select("split", "added_in_run").collect())
    assert rows == [("", 1), ("test", 2), ("train", 1)]


def test_gather_fragments_reads_recursively(spark, frame, tmp_path):
    schema = "image_path string, category string, split string"
    fragment_df = frame(schema, [("a", "", "train"), ("b", None, "x y+z/100%")])
    fragment_df.write.parquet(str(tmp_path / "deep" / "er"), partitionBy="split")
    frame("label int, image_path string", [(3, "c")]).write.mode("append").parquet(
        str(tmp_path)
    )
    write_files(tmp_path, {"notes.txt": b"x", "deep/old.parquet.bak": b"x"})
    assert gather_fragments(spark, str(tmp_path)).orderBy("image_path").collect() == [
        ("a", "", None, "train"),
        ("b", None, None, "x y+z/100%"),
        ("c", None, 3, None),
    ]


@pytest.mark.parametrize("read", [gather_fragments, scan_manifest])
@pytest.mark.parametrize("folder", ["absent", "other files"])
def test_missing_manifest_raises(spark, tmp_path, read, folder):
    write_files(tmp_path, {"other files/notes.txt": b"x"})
    with pytest.raises(MissingInputError):
        read(spark, str(tmp_path / folder))


def test_gold_keeps_rows_for_missing_and_corrupt_files(
    spark, frame, zone, engine, tmp_path
):
    schema = "image_path string, split string, category string, label int"
    listing_df = raw_zone.list_zone(zone).union(
        frame(schema, [("/gone.jpg", "test", "form", 1)])
    )
    raw_zone.rebuild_manifest(listing_df, str(tmp_path / "manifest"))
    pages = gold.extract_gold(
        spark, str(tmp_path / "manifest"), zone, engine, str(tmp_path / "g")
    )
    assert sorted(pages.select("split", "ocr_text", "ocr_failed").collect()) == [
        ("", "", True),
        ("test", "", True),
        ("train", "a b", False),
    ]


def test_merge_into_gold_is_idempotent(spark, odd_dir, engine):
    warehouse = Warehouse(spark, odd_dir)
    location = warehouse.copy_of_gold()
    args = (spark, warehouse.raw_zone(), engine, location, STORE_URI)
    first, second = (gold.merge_into_gold(*args).collect() for _ in range(2))
    stored_rows = set(scan_gold(spark, location).collect())
    assert {row[:-1] for row in first} == {row[:-1] for row in second} == stored_rows
    assert {row.action for row in second} == {"updated", "kept"}


def test_merged_gold_snapshot_is_readable_as_plain_parquet(spark, odd_dir, engine):
    warehouse = Warehouse(spark, odd_dir)
    table = gold_table(spark, warehouse.copy_of_gold())
    assert table.snapshot() == table.location
    merged_df = gold.merge_into_gold(
        spark, warehouse.raw_zone(), engine, table.location, STORE_URI
    )
    snapshot_df = spark.read.parquet(folder := table.snapshot()).select(
        "image_path", "ocr_text"
    )
    assert dict(snapshot_df.collect()) == dict(
        merged_df.select(snapshot_df.columns).collect()
    )
    assert (
        table.snapshot() == folder == f"{table.location}/_versions/0000000002-snapshot"
    )


def test_incremental_merge_only_processes_recent_files(spark, odd_dir, engine):
    warehouse = Warehouse(spark, odd_dir)
    zone = warehouse.raw_zone()
    location = warehouse.copy_of_gold()
    merged_df = gold.merge_into_gold(spark, zone, engine, location, since=at(75))
    changed_df = merged_df.filter(col("action") != "kept").select("image_path")
    assert changed_df.collect() == [(f"{RAW_ZONE_ROOT}/notes/train",)]


def test_retry_blank_pages_only_updates_recovered_text(spark, odd_dir, engine):
    warehouse = Warehouse(spark, odd_dir)
    location = warehouse.copy_of_gold()

    def fail_on_reprocessed_page(content):
        text = engine(content)
        return when(text.startswith("dear"), raise_error("read again")).otherwise(text)

    gold.retry_blank_pages(
        spark, warehouse.raw_zone(), fail_on_reprocessed_page, location, STORE_URI
    )
    before = set(warehouse.gold().collect())
    after = set(scan_gold(spark, location).collect())
    [old_row], [new_row] = before - after, after - before
    assert new_row == (*old_row[:-1], "Invoice total due\r  remit café")


def test_upsert_file_table_is_idempotent(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, odd_dir)
    table = str(tmp_path / "files")
    warehouse.raw_zone().files().write.parquet(table)
    args = (
        spark,
        warehouse.image_topic(),
        table,
        RAW_ZONE_ROOT,
        str(tmp_path / "dead"),
    )
    first, second = (raw_zone.upsert_file_table(*args).collect() for _ in range(2))
    checksums = (
        TableStore(spark, table).files().select("path", sha2("content", 256)).collect()
    )
    for report in (first, second):
        assert sorted((row.path, row.sha256) for row in report) == sorted(checksums)
    assert {row.action for row in second} == {"identical", "untouched"}
    assert read_report(spark, str(tmp_path / "dead")).count() == 27


def test_archive_keeps_earliest_file_and_reports_missing_files(spark, frame, tmp_path):
    files = {"1/a.jpg": b"late", "2/a.jpg": b"early", "b.jpg": b"new", "c.jpg": b""}
    zone = FolderStore(spark, write_files(tmp_path / "zone", files))
    store = FolderStore(
        spark, write_files(tmp_path / "archive", {"memo/b.jpg": b"old"})
    )
    minutes = {"1/a.jpg": 2, "2/a.jpg": 1, "gone/a.jpg": 0, "b.jpg": 0, "c.jpg": 0}
    assignments_df = frame(
        "image_path string, scored_at timestamp, folder string",
        [
            (f"{zone.location}/{name}", at(minute), "memo")
            for name, minute in minutes.items()
        ],
    )
    for _ in range(2):
        archive.archive_pages(assignments_df, zone, store, str(tmp_path / "missing"))
        archived = read_files(tmp_path / "archive")
        assert archived == {
            "memo/a.jpg": b"early",
            "memo/b.jpg": b"old",
            "memo/c.jpg": b"",
        }
    missing = read_report(spark, str(tmp_path / "missing")).collect()
    assert missing == [(f"{zone.location}/gone/a.jpg", "missing")]


def test_archive_reports_invalid_file_name(spark, frame, tmp_path):
    name = "x" * 300
    frame(schemas.FILES, make_file_rows({name: b"a"})).write.parquet(f"{tmp_path}/zone")
    schema = "image_path string, scored_at timestamp, folder string"
    stores = TableStore(spark, f"{tmp_path}/zone"), FolderStore(
        spark, f"{tmp_path}/archive"
    )
    assignments_df = frame(schema, [(f"/{name}", at(0), "memo")])
    archive.archive_pages(assignments_df, *stores, f"{tmp_path}/out")
    assert read_report(spark, f"{tmp_path}/out").collect() == [
        (f"/{name}", "unstorable_name")
    ]


def test_archive_index_upsert_persists_rows_and_reports_moves(spark, frame, tmp_path):
    schema = "image_path string, folder string"
    moves_path = str(tmp_path / "moves")
    index = archive.archive_index(spark, str(tmp_path / "index"))
    archive.upsert_archive_index(
        index, frame(schema, [("a", "memo"), ("b", "memo"), ("c", "memo")]), moves_path
    )
    updates_df = frame(schema, [("b", "memo"), ("c", "form"), ("d", "form")])
    for expected_moves in ([("c", "memo", "form")], []):
        archive.upsert_archive_index(index, updates_df, moves_path)
        assert read_report(spark, moves_path).collect() == expected_moves
        assert dict(index.read().collect()) == {
            "a": "memo",
            "b": "memo",
            "c": "form",
            "d": "form",
        }
