"""Directory-level operations on any Hadoop-compatible file system.

These helpers are for commit markers and small JSON documents. Process data files in tasks instead;
see `file_tree`. Nothing here deletes or overwrites: new content is committed by atomic rename.
"""

import bisect
import json
import uuid
from collections.abc import Callable
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from pagemill.errors import OutputExistsError

METADATA_FILE = "_note.json"

# Markers left in a table directory by completed and interrupted Spark writes, respectively.
_TABLE_MARKERS = ("_SUCCESS", "_temporary")


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify(spark: SparkSession, location: str) -> tuple[str, str]:
    """Split a location into its file system URI and absolute path, as Spark would resolve it."""
    file_system, path = _get_fs_and_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}", uri.getPath().rstrip("/")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a directory. HDFS rejects lookups of paths under a file."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.isDirectory(path)


def require_replaceable(spark: SparkSession, location: str) -> None:
    """Raise OutputExistsError unless `location` is missing, empty or a Spark output directory."""
    file_system, path = _get_fs_and_path(spark, location)
    if (
        not file_system.exists(path)
        or not file_system.listStatusIterator(path).hasNext()
    ):
        return
    markers_present = (
        exists(spark, f"{location}/{marker}") for marker in _TABLE_MARKERS
    )
    if not (is_folder(spark, location) and any(markers_present)):
        raise OutputExistsError(
            f"{location} holds something other than an earlier output"
        )


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if `location` does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        file_system.mkdirs(path)


def numbered_entries(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Return sorted `(number, name)` pairs for entries in `folder` named by `numbered_name`."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of three per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    names = (entry.rpartition("/")[2] for entry in joined_paths.split("\0"))
    candidates = ((name.partition("-")[0], name) for name in names)
    return sorted(
        (int(prefix), name) for prefix, name in candidates if prefix.isdecimal()
    )


def numbered_name(number: int, suffix: str) -> str:
    """Return an entry name prefixed with a zero-padded sequence number for sorting."""
    return f"{number:010d}-{suffix}"


def next_number(entries: list[tuple[int, str]]) -> int:
    """Return the sequence number after the last entry, or 1 if `entries` is empty."""
    return entries[-1][0] + 1 if entries else 1


def last_number(is_used: Callable[[int], bool]) -> int:
    """Find the last used number in the sequence 1, 2, ... by exponential search, or 0 if none."""
    upper = 1
    while is_used(upper):
        upper *= 2
    return (
        bisect.bisect(range(upper), False, upper // 2 + 1, key=lambda n: not is_used(n))
        - 1
    )


def commit_parquet(
    df: DataFrame, folder: str, metadata: Any = None, rows_per_file: int = 0
) -> None:
    """Atomically write `df` to a new Parquet directory.

    If given, `metadata` is written as JSON to `METADATA_FILE` in the same commit. A nonzero
    `rows_per_file` caps the number of rows in each file.
    """
    if exists(df.sparkSession, folder):
        raise OutputExistsError(f"{folder} already exists")
    staging_path = _staging_name(folder)
    write_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    df.write.options(**write_options).parquet(staging_path)
    if metadata is not None:
        commit_json(df.sparkSession, f"{staging_path}/{METADATA_FILE}", metadata)
    _rename_new(df.sparkSession, staging_path, folder)


def commit_json(spark: SparkSession, location: str, document: Any) -> None:
    """Atomically write `document` to a new JSON file."""
    staging_path = _staging_name(location)
    file_system, path = _get_fs_and_path(spark, staging_path)
    stream = file_system.create(path, False)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()
    _rename_new(spark, staging_path, location)


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a document written by `commit_json`."""
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a stream reader that discovers new files recursively.

    `maxFileAge` is raised because by default Spark skips new files modified more than a week ago.
    """
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )


def _staging_name(location: str) -> str:
    """Return a staging path next to `location`, underscore-prefixed so Spark's listing skips it."""
    parent, slash, _ = location.rstrip("/").rpartition("/")
    return f"{parent}{slash}_staging-{uuid.uuid4().hex}"


def _rename_new(spark: SparkSession, source: str, target: str) -> None:
    file_system, target_path = _get_fs_and_path(spark, target)
    if file_system.exists(target_path):
        raise OutputExistsError(f"{target} already exists")
    if not file_system.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")
