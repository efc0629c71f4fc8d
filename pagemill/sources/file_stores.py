"""File stores backed by either a directory tree or a Parquet table with one row per file.

Both backends expose the `schemas.FILES` schema, so every job can run on either.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    lit,
    octet_length,
    shiftright,
    substring,
    when,
    xxhash64,
)

from pagemill import schemas
from pagemill.errors import MissingInputError
from pagemill.functions.paths import strip_prefix, strip_scheme
from pagemill.operators.relational import JOIN_ROW_BYTES, plan_broadcast_batches
from pagemill.runtime import checkpoint, ensure_parallelism
from pagemill.sources import file_tree, storage
from pagemill.sources.tables import KeyedTable

Extractor = Callable[[Column], Column]

# Opening files costs more than shuffling their paths, so paths are split into small partitions.
# This keeps task retries cheap, even if each file takes seconds of OCR.
TASKS_PER_CORE = 2
MAX_FILES_PER_TASK = 1000

# Size of one Spark bitmap, which covers 32,768 row positions.
_BITMAP_BYTES = 4096


class FileStore(ABC):
    """Interface for a collection of files addressed by absolute path."""

    spark: SparkSession
    location: str

    @abstractmethod
    def relative(self, path: Column) -> Column:
        """Return `path` relative to the store root. Only this part encodes metadata."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return `path, modified_at, size_bytes` for every file without reading its content."""

    @abstractmethod
    def files(self, predicate: Column | None = None) -> DataFrame:
        """Filter the listing by `predicate` and add `content`. Excluded files are not opened."""

    @abstractmethod
    def probe(self, df: DataFrame, path: str) -> DataFrame:
        """Add a `found` column indicating whether the file in column `path` exists."""

    @abstractmethod
    def fetch(self, requests_df: DataFrame) -> Iterator[DataFrame]:
        """Add `content` to the distinct requests whose `path` exists, without shuffling content.

        Other columns in `requests_df` should have low cardinality, such as a category. Results are
        yielded in batches, which should be evaluated sequentially.
        """

    @abstractmethod
    def attach_content(
        self,
        df: DataFrame,
        path: str,
        name: str,
        extract: Extractor = lambda content: content,
    ) -> DataFrame:
        """Add `found` and the column `name`, computed by applying `extract` to each row's file.

        Rows with a missing file are kept, with null in `name`. `df` may be evaluated more than once
        and should have few duplicate paths; otherwise see `relational.lookup_distinct_keys`.
        """


class FolderStore(FileStore):
    """Directory-backed store. Paths may be relative to the root; those outside it are not found."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.tree = file_tree.Tree.at(spark, location)

    def relative(self, path: Column) -> Column:
        return strip_prefix(strip_scheme(path), self.tree.root + "/")

    def listing(self) -> DataFrame:
        if not storage.exists(self.spark, self.location):
            raise MissingInputError(f"there is no folder {self.location}")
        path = concat(lit(self.tree.root + "/"), "name").alias("path")
        return file_tree.list_files(self.spark, self.tree).select(
            path, "modified_at", "size_bytes"
        )

    def files(self, predicate: Column | None = None) -> DataFrame:
        listing_df = (
            self.listing() if predicate is None else self.listing().filter(predicate)
        )
        return next(self.fetch(listing_df))

    def fetch(self, requests_df: DataFrame) -> Iterator[DataFrame]:
        yield self._read(requests_df, "path").filter(col("content").isNotNull())

    def probe(self, df: DataFrame, path: str) -> DataFrame:
        """Add `found`. No files are opened, so partitions need no size cap or extra row count."""
        repartitioned_df = df.repartition(self.spark.sparkContext.defaultParallelism)
        return file_tree.probe_files(
            repartitioned_df, self.tree, self.relative(col(path))
        )

    def attach_content(
        self,
        df: DataFrame,
        path: str,
        name: str,
        extract: Extractor = lambda content: content,
    ) -> DataFrame:
        found = col("content").isNotNull()
        value = when(found, extract(col("content")))
        return self._read(df, path).select(
            *df.columns, found.alias("found"), value.alias(name)
        )

    def put(self, df: DataFrame, path: str, *, overwrite: bool) -> DataFrame:
        """Write `content` to the relative path in column `path`; see `file_tree.write_files`."""
        return file_tree.write_files(df, self.tree, col(path), overwrite=overwrite)

    def create(self) -> "FolderStore":
        """Create the root directory if it does not exist."""
        storage.make_folder(self.spark, self.location)
        return self

    def _read(self, df: DataFrame, path: str) -> DataFrame:
        return file_tree.read_files(self._deal(df), self.tree, self.relative(col(path)))

    def _deal(self, df: DataFrame) -> DataFrame:
        n_files = df.count()
        cores = self.spark.sparkContext.defaultParallelism
        min_partitions = min(n_files, TASKS_PER_CORE * cores)
        return df.repartition(
            max(1, min_partitions, math.ceil(n_files / MAX_FILES_PER_TASK))
        )


class TableStore(FileStore):
    """Parquet-backed store with one row per file, which avoids the small files problem."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def relative(self, path: Column) -> Column:
        return path

    def listing(self) -> DataFrame:
        return self.table().read("modified_at", "size_bytes")

    def files(self, predicate: Column | None = None) -> DataFrame:
        files_df = self.table().read()
        return ensure_parallelism(
            files_df if predicate is None else files_df.filter(predicate)
        )

    def probe(self, df: DataFrame, path: str) -> DataFrame:
        existing_df = self.listing().select(
            col("path").alias(path), lit(True).alias("found")
        )
        return df.join(existing_df, path, "left").fillna({"found": False})

    def fetch(self, requests_df: DataFrame) -> Iterator[DataFrame]:
        """Fetch content using file pruning and broadcast row bitmaps.

        Requests are first joined to just the table's paths to find their Parquet part file and row
        index. Only those part files are then read, and the bitmaps filter rows within the scan
        task. Each batch covers as many part files as one broadcast can hold bitmaps for.
        """
        table = self.table()
        row_number = col("_metadata.row_index") + 1
        position_cols = (
            xxhash64("_metadata.file_path").alias("_part"),
            bitmap_bucket_number(row_number).alias("_bucket"),
            bitmap_bit_position(row_number).cast("int").alias("_bit"),
        )
        extra_cols = [name for name in requests_df.columns if name != "path"]
        grouped = (
            table.read(*position_cols)
            .join(requests_df, "path")
            .groupBy("_part", "_bucket", *extra_cols)
        )
        bitmaps_df = checkpoint(
            grouped.agg(bitmap_construct_agg("_bit").alias("_bitmap"))
        )
        row_bytes = (
            octet_length(concat_ws("", *extra_cols)) + _BITMAP_BYTES + JOIN_ROW_BYTES
        )
        byte = substring("_bitmap", shiftright("_bit", 3) + 1, 1)
        is_bit_set = (
            bit_get(conv(F.hex(byte), 16, 10).cast("int"), col("_bit") % 8) == 1
        )
        for part_ids in plan_broadcast_batches(
            dict(bitmaps_df.groupBy("_part").agg(F.sum(row_bytes)).collect())
        ):
            in_batch = expr(f"_part IN ({', '.join(map(str, part_ids)) or 'NULL'})")
            scan_df = table.unreconciled("path", "content", *position_cols).filter(
                in_batch
            )
            joined_df = scan_df.join(
                broadcast(bitmaps_df.filter(in_batch)), ["_part", "_bucket"]
            )
            yield joined_df.filter(is_bit_set).select(*requests_df.columns, "content")

    def attach_content(
        self,
        df: DataFrame,
        path: str,
        name: str,
        extract: Extractor = lambda content: content,
    ) -> DataFrame:
        """Apply `extract` to the requested files on the scan side and join only its result."""
        found = lit(True).alias("found")
        value = extract(col("content")).alias(name)
        batches = list(self.fetch(df.select(col(path).alias("path"))))
        extracted_dfs = (
            ensure_parallelism(batch).select(col("path").alias(path), found, value)
            for batch in batches
        )
        values_df = reduce(
            DataFrame.union,
            map(checkpoint, extracted_dfs) if batches[1:] else extracted_dfs,
        )
        # Compressed file size is a poor estimate of extracted size, so force a sort-merge join
        # to prevent a broadcast.
        return df.join(values_df.hint("merge"), path, "left").fillna({"found": False})

    def table(self) -> KeyedTable:
        """Return the underlying table, raising MissingInputError if it does not exist."""
        if not storage.exists(self.spark, self.location):
            raise MissingInputError(f"there is no file table at {self.location}")
        return KeyedTable(self.spark, self.location, schemas.FILES, keys=["path"])
