"""Tests for directory-backed and table-backed file stores."""

import pytest
from pyarrow import fs as arrow_fs
from pyspark.sql.functions import col, concat, lit, octet_length

from pagemill import schemas
from pagemill.errors import MissingInputError
from pagemill.operators import relational
from pagemill.sources import file_stores, file_tree
from pagemill.sources.file_stores import FolderStore, TableStore
from tests.builders import make_file_rows, read_files, write_files

FILES = {
    "a/all bytes.jpg": bytes(range(256)),
    "a/b/it's 100%20 #1: [表].gz": b"not gzip",
    "a/b/empty": b"",
    "_hidden/.too": b"x",
}


@pytest.fixture
def root(tmp_path):
    (tmp_path / "outside").write_bytes(b"private")
    return write_files(tmp_path / "my store", FILES)


@pytest.fixture(params=["folder", "table", "table too large to broadcast"])
def store(request, spark, frame, root, tmp_path, monkeypatch):
    if request.param == "folder":
        return FolderStore(spark, f"file:{root}/")
    if request.param != "table":
        monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    frame(schemas.FILES, make_file_rows(FILES, root)).write.parquet(
        str(tmp_path / "table")
    )
    return TableStore(spark, str(tmp_path / "table"))


def test_lists_and_reads_all_files(store, root):
    size_by_path = {row.path: row.size_bytes for row in store.listing().collect()}
    assert size_by_path == {
        f"{root}/{name}": len(content) for name, content in FILES.items()
    }
    content_by_path = {row.path: row.content for row in store.files().collect()}
    assert content_by_path == {
        f"{root}/{name}": content for name, content in FILES.items()
    }


@pytest.mark.parametrize(
    "absent", [["gone"], ["gone", "a/b", "../outside", "a/../../outside"]]
)
def test_preserves_rows_with_missing_files(store, root, frame, absent):
    names = ["a/b/empty", *absent]
    paths_df = frame(
        "name string, p string", [(n, f"{root}/{n}") for n in names] + [("null", None)]
    )
    expected = {
        ("a/b/empty", True, 0),
        *((name, False, None) for name in [*absent, "null"]),
    }
    sizes_df = store.attach_content(paths_df, "p", "size", octet_length)
    assert set(sizes_df.select("name", "found", "size").collect()) == expected
    probed_df = store.probe(paths_df, "p").select("name", "found")
    assert set(probed_df.collect()) == {row[:2] for row in expected}


def test_lists_large_tree_in_multiple_passes(spark, tmp_path):
    files = {f"{a}/{b}/{c}": b"" for a in "abc" for b in "def" for c in "ghij"}
    tree = file_tree.Tree.at(spark, write_files(tmp_path, files))
    listing_df = file_tree.list_files(spark, tree, entries_per_task=2)
    assert sorted(row.name for row in listing_df.collect()) == sorted(files)


def test_partition_count_scales_with_file_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_stores, "MAX_FILES_PER_TASK", 2)
    store = FolderStore(spark, write_files(tmp_path, {str(n): b"" for n in range(30)}))
    assert store.files().rdd.getNumPartitions() == 15


def test_fetch_returns_latest_version_at_any_row_position(spark, frame, tmp_path):
    columns = {"path": concat(lit("/"), "id"), "content": lit(b"old")}
    spark.range(70_000, numPartitions=1).withColumns(columns).write.parquet(
        f"{tmp_path}/table"
    )
    store = TableStore(spark, f"{tmp_path}/table")
    for content in (b"newer", b"newest"):
        store.table().upsert(frame(schemas.FILES, make_file_rows({"8": content})))
    requested_paths = [f"/{n}" for n in (0, 7, 8, 32_767, 32_768, 69_999)]
    [files_df] = store.fetch(frame("path string", zip(requested_paths)))
    expected = dict.fromkeys(requested_paths, b"old") | {"/8": b"newest"}
    assert sorted(files_df.collect()) == sorted(expected.items())


def test_reads_content_in_size_limited_batches(spark, frame, root, monkeypatch):
    monkeypatch.setattr(file_tree, "CONTENT_BATCH_BYTES", 5)
    names_df = frame("name string", zip(FILES)).coalesce(1)
    contents_df = file_tree.read_files(
        names_df, file_tree.Tree.at(spark, root), col("name")
    )
    assert dict(contents_df.collect()) == FILES


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        FolderStore(spark, str(tmp_path / "none")).listing()


@pytest.mark.parametrize("overwrite", [True, False])
def test_put_only_writes_under_root(spark, frame, root, tmp_path, overwrite):
    names = [
        "new/file",
        "a/b/empty",
        "../outside",
        str(tmp_path / "outside"),
        "x" * 256,
    ]
    files_df = frame("name string, content binary", [(name, b"new") for name in names])
    result_df = FolderStore(spark, root).put(files_df, "name", overwrite=overwrite)
    assert [row.written for row in result_df.collect()] == [
        True,
        overwrite,
        False,
        False,
        False,
    ]
    changes = {"new/file": b"new", "a/b/empty": b"new" if overwrite else b""}
    assert read_files(tmp_path / "my store") == FILES | changes
    assert (tmp_path / "outside").read_bytes() == b"private"


def test_retrying_interrupted_write_leaves_no_temp_file(tmp_path):
    class FailOnRenameFileSystem(arrow_fs.LocalFileSystem):
        def move(self, source, target):
            raise KeyboardInterrupt

    failing_tree = file_tree.Tree("file://", str(tmp_path))
    vars(failing_tree)["_connection"] = FailOnRenameFileSystem(), str(tmp_path)
    with pytest.raises(KeyboardInterrupt):
        failing_tree.write("a/b", b"first try")
    assert not (tmp_path / "a/b").exists()
    file_tree.Tree("file://", str(tmp_path)).write("a/b", b"second try")
    assert read_files(tmp_path) == {"a/b": b"second try"}


def test_lists_non_local_file_systems_via_hadoop(spark, tmp_path):
    files = {"a/b/it's 100%20 #[表]": b"123", "a/empty": b"", "_hidden/.too": b"x"}
    mount_uri = f"file://{write_files(tmp_path, files)}"
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./in", mount_uri
    )
    listing_df = (
        FolderStore(spark, "viewfs://remote/in").listing().select("path", "size_bytes")
    )
    assert sorted(listing_df.collect()) == sorted(
        (f"/in/{n}", len(c)) for n, c in files.items()
    )


def test_reads_non_local_file_systems_via_arrow(root):
    tree = file_tree.Tree("other://", "/a")
    vars(tree)["_connection"] = (
        arrow_fs.SubTreeFileSystem(root, arrow_fs.LocalFileSystem()),
        "a",
    )
    assert (
        list(tree.each(tree.read, ["b/empty", "b", None] * 20))
        == [b"", None, None] * 20
    )
