"""Read and write standard WARC files, streaming one record at a time within each task."""

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from itertools import chain, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagemill.errors import MissingInputError, OutputExistsError
from pagemill.llm.warc import RECORD_END
from pagemill.runtime import checkpoint
from pagemill.sources import storage
from pagemill.sources.file_tree import CONTENT_BATCH_BYTES, Tree, list_files

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "head": pa.binary(),
        "payload": pa.binary(),
    }
)
_MAX_HEADER_BYTES = 1 << 20
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `folder` as `file, position, head, payload` rows.

    `position` is the zero-based index of a record within its file. A truncated or malformed file
    fails the job with an error that reports the file name and record position.
    """
    if not storage.exists(spark, folder):
        raise MissingInputError(f"there is no folder {folder}")
    tree = Tree.at(spark, folder)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = (name for batch in batches for name in batch["name"].to_pylist())
        records, buffered_bytes = [], 0
        for record in chain.from_iterable(_parse_records(tree, name) for name in names):
            records.append(record)
            buffered_bytes += len(record["head"]) + len(record["payload"])
            if buffered_bytes >= CONTENT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    files = (
        list_files(spark, tree)
        .filter(col("name").rlike(r"\.warc(\.gz)?$"))
        .select("name")
    )
    return files.repartition(max(1, files.count())).mapInArrow(
        parse_files, "file string, position long, head binary, payload binary"
    )


def write_warc_files(records: DataFrame, folder: str) -> DataFrame:
    """Write rows from `read_archive` to a new folder and return `file, n_records` for each file.

    Each partition becomes a `.warc.gz` file sorted by `file, position`, with one gzip member per
    record as the standard recommends. A retried task overwrites its own file.
    """
    if storage.exists(records.sparkSession, folder):
        raise OutputExistsError(f"{folder} already exists")
    storage.make_folder(records.sparkSession, folder)
    tree = Tree.at(records.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (record.as_py() for batch in batches for record in batch["record"])
        if (first := next(values, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        with tree.create(name, uuid.uuid4().hex) as stream:
            for n_records, record in enumerate(chain([first], values), start=1):
                stream.write(gzip.compress(record, compresslevel=6, mtime=0))
        yield pa.record_batch({"file": [name], "n_records": [n_records]})

    ordered = records.sortWithinPartitions("file", "position").select("record").dropna()
    return checkpoint(
        ordered.mapInArrow(write_partition, "file string, n_records long")
    )


def _parse_records(tree: Tree, name: str) -> Iterator[dict]:
    with tree.open(name) as raw:
        buffered = io.BufferedReader(raw, 1 << 20)
        stream = gzip.GzipFile(fileobj=buffered) if name.endswith(".gz") else buffered
        for position in count():
            header = b""
            while not header.endswith(RECORD_END):
                if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
                    break
                header += line
            if not header:
                return
            length_match = (
                _CONTENT_LENGTH_PATTERN.search(header)
                if header.startswith(b"WARC/")
                else None
            )
            block = stream.read(int(length_match[1])) if length_match else None
            if block is None or stream.read(len(RECORD_END)) != RECORD_END:
                raise ValueError(f"record {position} of {name} is cut off or malformed")
            separator = (
                _BLANK_LINE_PATTERN.search(block)
                if _HTTP_CONTENT_TYPE_PATTERN.search(header)
                else None
            )
            payload_offset = separator.end() if separator else 0
            head, payload = header + block[:payload_offset], block[payload_offset:]
            yield {"file": name, "position": position, "head": head, "payload": payload}
