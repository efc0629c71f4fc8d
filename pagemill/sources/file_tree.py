"""Distributed listing, reading and writing of individual files in a directory tree.

Spark's `binaryFile` source keeps the whole listing on the driver, skips empty and hidden files,
cannot read paths from a column and cannot write. This module implements each operation as a
`mapInArrow` over a DataFrame of relative paths.
"""

import hashlib
import itertools
import os
import posixpath
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, when

from pagemill import java
from pagemill.functions.paths import is_storable
from pagemill.runtime import checkpoint, create_small_dataframe
from pagemill.sources import storage

# Depth and entry limits per listing task. Past the entry limit, a task stops recursing and fetching
# sizes and modification times. In a raw zone, the first task finds the class directories, the next
# tasks only list their file names, and the per-file stat calls are distributed across all tasks.
LEVELS_PER_LISTING_TASK = 2
ENTRIES_PER_LISTING_TASK = 1000

# Limits on how much a task buffers before emitting a batch.
LISTING_BATCH_ROWS = 10_000
CONTENT_BATCH_BYTES = 32 << 20

# Concurrent requests per task, since remote storage calls are I/O-bound.
REMOTE_REQUESTS = 16

_ENTRY = pa.schema(
    [
        ("name", pa.string()),
        ("is_folder", pa.bool_()),
        ("size_bytes", pa.int64()),
        ("modified_micros", pa.int64()),
    ]
)
_ENTRY_DDL = "name string, is_folder boolean, size_bytes bigint, modified_micros bigint"
_NAME = "_relative_path"

Entry = tuple[str, bool, int | None, int | None]


@dataclass(frozen=True)
class Tree:
    """Single-file operations under a root directory, for use inside Spark tasks."""

    file_system_uri: str
    root: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Tree":
        """Create a tree rooted at `location`, resolved against Spark's default file system."""
        return cls(*storage.qualify(spark, location))

    @property
    def is_local(self) -> bool:
        """Whether the tree is on a local file system, which must be mounted on every node."""
        return self.file_system_uri == "file://"

    @cached_property
    def _connection(self) -> tuple[arrow_fs.FileSystem, str]:
        if self.is_local:
            return arrow_fs.LocalFileSystem(), self.root
        uri = self.file_system_uri.replace("s3a://", "s3://", 1)
        file_system, bucket = arrow_fs.FileSystem.from_uri(uri + "/")
        return file_system, bucket.rstrip("/") + self.root

    def entries(self, folder: str) -> Iterator[tuple[str, bool]]:
        """Yield the root-relative path and `is_folder` flag of each entry in a local directory."""
        with os.scandir(f"{self.root}/{folder}") as dir_entries:
            for entry in dir_entries:
                if (
                    is_folder := entry.is_dir(follow_symlinks=False)
                ) or entry.is_file():
                    yield posixpath.join(folder, entry.name), is_folder

    def describe(self, name: str) -> Entry | None:
        """Return a file's entry with its size and modification time, or None if it is missing."""
        file_system, base = self._connection
        info = file_system.get_file_info(f"{base}/{name}")
        return (name, False, info.size, info.mtime_ns // 1000) if info.is_file else None

    def each(self, operation: Callable, *columns: Iterable) -> Iterator:
        """Map `operation` over `columns`, using concurrent requests for remote storage."""
        if self._connection[0].type_name == "local":
            yield from map(operation, *columns)
            return
        call_args = zip(*columns)
        with ThreadPoolExecutor(REMOTE_REQUESTS) as pool:
            while batch := list(itertools.islice(call_args, REMOTE_REQUESTS)):
                yield from pool.map(operation, *zip(*batch))

    def holds(self, name: str | None) -> bool:
        """Return whether `name` exists and is a file rather than a directory."""
        file_system, base = self._connection
        return name is not None and file_system.get_file_info(f"{base}/{name}").is_file

    def read(self, name: str | None) -> bytes | None:
        """Return a file's bytes, or None if it is missing. Storage errors fail the task."""
        if not self.holds(name):
            return None
        file_system, base = self._connection
        with file_system.open_input_stream(
            f"{base}/{name}", compression=None
        ) as stream:
            return stream.read()

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        file_system, base = self._connection
        return file_system.open_input_file(f"{base}/{name}")

    def write(self, name: str, content: bytes) -> None:
        """Write a file atomically, overwriting any existing file."""
        with self.create(name) as stream:
            stream.write(content)

    @contextmanager
    def create(self, name: str, attempt_id: str = "") -> Iterator[pa.NativeFile]:
        """Yield an output stream that is committed to `name` when the block exits successfully.

        Concurrent writers, such as a straggler task and its speculative attempt, must each pass a
        unique `attempt_id`.
        """
        file_system, base = self._connection
        target_path = staging_path = f"{base}/{name}"
        # Object stores publish a file only once it is complete. Other file systems use a
        # deterministic staging path, so a retry reuses the partial file of an interrupted write.
        if attempt_id or file_system.type_name not in ("s3", "gcs"):
            parent = posixpath.dirname(target_path)
            file_system.create_dir(parent)
            staging_path = f"{parent}/.{hashlib.sha256((name + attempt_id).encode()).hexdigest()}.partial"
        with file_system.open_output_stream(staging_path, compression=None) as stream:
            yield stream
        if staging_path != target_path:
            file_system.move(staging_path, target_path)


def list_files(
    spark: SparkSession, tree: Tree, entries_per_task: int = ENTRIES_PER_LISTING_TASK
) -> DataFrame:
    """Recursively list files as `name, modified_at, size_bytes`, including empty and hidden ones.

    The traversal runs in rounds. Between rounds, unvisited directories and the files of large
    directories are redistributed across the cluster. No task holds a full directory listing in
    memory; remote listings are paginated by the Hadoop file system.
    """

    def walk(input_entries: Iterable[dict]) -> Iterator[Entry | None]:
        queue, n_seen = deque(), 0
        for entry in input_entries:
            if entry["is_folder"]:
                queue.append((entry["name"], 0))
            else:
                yield tree.describe(entry["name"])
        while queue:
            folder, depth = queue.popleft()
            if depth == LEVELS_PER_LISTING_TASK or (
                depth and n_seen >= entries_per_task
            ):
                yield folder, True, 0, 0
                continue
            for name, is_folder in tree.entries(folder):
                n_seen += 1
                if is_folder:
                    queue.append((name, depth + 1))
                elif n_seen <= entries_per_task:
                    yield tree.describe(name)
                else:
                    yield name, False, None, None

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = filter(
            None, walk(entry for batch in batches for entry in batch.to_pylist())
        )
        while chunk := list(itertools.islice(entries, LISTING_BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=_ENTRY
            )

    listing_dfs = []
    is_pending = col("is_folder") | col("size_bytes").isNull()
    pending_df = create_small_dataframe(
        spark, [("", True)], "name string, is_folder boolean"
    )
    n_pending = 1
    while n_pending:
        n_partitions = min(n_pending, spark.sparkContext.defaultParallelism)
        repartitioned_df = pending_df.repartition(n_partitions)
        entries_df = (
            repartitioned_df.mapInArrow(list_partition, _ENTRY_DDL)
            if tree.is_local
            else _list_remote_folders(repartitioned_df, tree)
        )
        checkpointed_df = checkpoint(entries_df)
        listing_dfs.append(checkpointed_df.filter(~is_pending))
        pending_df = checkpointed_df.filter(is_pending).select("name", "is_folder")
        n_pending = pending_df.count()
    return reduce(DataFrame.union, listing_dfs).select(
        "name", timestamp_micros("modified_micros").alias("modified_at"), "size_bytes"
    )


def _list_remote_folders(folders_df: DataFrame, tree: Tree) -> DataFrame:
    """List the remote directories in `folders_df` and rebalance the entries across partitions."""
    spark = folders_df.sparkSession
    lister = java.new_instance(spark, "FolderListing")
    lister.under(tree.file_system_uri + tree.root, spark._jsc.hadoopConfiguration())
    sql = spark._jvm.org.apache.spark.sql
    encoder = sql.Encoders.row(sql.types.StructType.fromDDL(_ENTRY_DDL))
    return DataFrame(folders_df._jdf.flatMap(lister, encoder), spark).hint("rebalance")


def read_files(df: DataFrame, tree: Tree, name: Column) -> DataFrame:
    """Read the file `name` into a `content` column, null if it is missing or outside the root."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, content in enumerate(
                tree.each(tree.read, batch[_NAME].to_pylist()), start=1
            ):
                contents.append(content)
                buffered_bytes += len(content or b"")
                if buffered_bytes >= CONTENT_BATCH_BYTES or end == batch.num_rows:
                    chunk = batch.slice(
                        end - len(contents), len(contents)
                    ).drop_columns(_NAME)
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    schema = df.withColumn("content", lit(None).cast("binary")).schema
    return _named(df, name).mapInArrow(read_partition, schema)


def probe_files(df: DataFrame, tree: Tree, name: Column) -> DataFrame:
    """Add a `found` column indicating whether the file `name` exists, without opening it."""

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(tree.each(tree.holds, batch[_NAME].to_pylist()))
            yield batch.drop_columns(_NAME).append_column(
                "found", pa.array(found, pa.bool_())
            )

    schema = df.withColumn("found", lit(None).cast("boolean")).schema
    return _named(df, name).mapInArrow(probe_partition, schema)


def write_files(
    df: DataFrame, tree: Tree, name: Column, *, overwrite: bool
) -> DataFrame:
    """Write each row's `content` to the file `name`, which must be unique across rows.

    Writes are lazy and run when the returned DataFrame is evaluated. It replaces `content` with
    `written`, which is false if an existing file was skipped, the content is null or the path is
    not valid under the root. Writes are idempotent, so task retries are safe.
    """

    def write_file(path: str | None, content: pa.BinaryScalar) -> bool:
        if path is None or not content.is_valid or (not overwrite and tree.holds(path)):
            return False
        tree.write(path, content.as_py())
        return True

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = tree.each(write_file, batch[_NAME].to_pylist(), batch["content"])
            written = pa.array(list(results), pa.bool_())
            yield batch.drop_columns([_NAME, "content"]).append_column(
                "written", written
            )

    schema = df.drop("content").withColumn("written", lit(None).cast("boolean")).schema
    return _named(df, name).mapInArrow(write_partition, schema)


def _named(df: DataFrame, name: Column) -> DataFrame:
    """Add the relative path column, nulling invalid paths to prevent traversal outside the root."""
    return df.withColumn(_NAME, when(is_storable(name), name))
