"""Parquet result tables. Each write atomically commits a new folder; files are never deleted."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pagemill.errors import MissingInputError
from pagemill.operators.relational import latest_per_key, measure_keys, with_join_hint
from pagemill.runtime import create_small_dataframe
from pagemill.sources import storage

# Metadata column available in `KeyedTable.read`: the version of the commit that wrote the row.
VERSION = "_version"

# Commit types: a full snapshot, a single upsert, or all upserts since the last snapshot, compacted.
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_MERGED = "merged"

# Auto-compaction rewrites the whole table only once changes reach this fraction of its rows.
REWRITE_SHARE = 0.2


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one folder per micro-batch, which makes retries idempotent."""

    spark: SparkSession
    location: str
    schema: str

    def holds(self, batch_name: str) -> bool:
        """Return whether the batch has been committed."""
        return storage.exists(self.spark, f"{self.location}/{batch_name}")

    def append(self, batch_name: str, df: DataFrame) -> None:
        """Commit a batch. If it is already committed, `df` is not evaluated."""
        if not self.holds(batch_name):
            columns = StructType.fromDDL(self.schema).names
            storage.commit_parquet(df.select(*columns), f"{self.location}/{batch_name}")

    def read(self, batch_name: str = "") -> DataFrame:
        """Read the given batch, or all batches by default."""
        path = f"{self.location}/{batch_name}"
        if not storage.exists(self.spark, path):
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            path, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts without a full rewrite.

    Any plain Parquet folder is a valid table. An upsert writes only the changed rows to a folder
    under `_versions`, and `read` returns the latest row per key. Failed writes are never visible
    and nothing is deleted, so concurrent readers are unaffected. Only one writer is supported at a
    time. Each commit records the commits it depends on, so reads and upserts never list the
    history. Other Parquet readers do not see upserts; use `snapshot` to give them the current rows.

    `newest` is the ordering column used to deduplicate each key; by default the latest commit
    wins. Upserts are compacted once `max_pending` accumulate, so reads open few folders.
    """

    spark: SparkSession
    location: str
    schema: str
    keys: Sequence[str]
    newest: str = VERSION
    max_pending: int = 50

    def read(self, *value_cols: Column | str) -> DataFrame:
        """Read the key columns and `value_cols`, which default to all other columns.

        `value_cols` are evaluated before deduplication, so a large column that is only needed
        for its hash is not shuffled. They may reference `VERSION`.
        """
        columns = (
            [*self.keys, *value_cols]
            if value_cols
            else StructType.fromDDL(self.schema).names
        )
        commit_dfs = self._live_parts() or [
            create_small_dataframe(self.spark, [], f"{self.schema}, {VERSION} int")
        ]
        if len(commit_dfs) == 1:
            return commit_dfs[0].select(*columns)
        if self.newest != VERSION:
            return self._newest_rows(commit_dfs, columns)
        # Changes always override the snapshot, so a small change set avoids shuffling the snapshot.
        snapshot_df, *change_dfs = commit_dfs
        changed_keys = reduce(DataFrame.union, change_dfs).select(*self.keys)
        changed_keys = with_join_hint(
            changed_keys, size_bytes=measure_keys(changed_keys)[1]
        )
        unchanged_df = snapshot_df.select(*columns).join(
            changed_keys, list(self.keys), "left_anti"
        )
        return self._newest_rows(change_dfs, columns).unionByName(unchanged_df)

    def unreconciled(self, *columns: Column | str) -> DataFrame:
        """Select `columns` from all active commits, superseded rows included, without a shuffle."""
        return reduce(
            DataFrame.union, (df.select(*columns) for df in self._live_parts())
        )

    def committed(self, version: int) -> DataFrame:
        """Read the rows written by the given commit."""
        return self.spark.read.schema(self.schema).parquet(self._folder_of(version))

    def upsert(self, df: DataFrame) -> int:
        """Upsert `df`, which must have unique keys, and return the commit version."""
        n_folders = len(self._live_folders())
        if n_folders > self.max_pending:
            self._merge_changes()
        return self._commit(df, _CHANGES if n_folders else _SNAPSHOT)

    def replace(self, df: DataFrame) -> int:
        """Replace the table's contents with `df` and return the commit version."""
        return self._commit(df, _SNAPSHOT)

    def snapshot(self) -> str:
        """Return the path of an immutable plain Parquet folder with exactly the current rows.

        Pending upserts are compacted into a new snapshot, which `read` scans without a shuffle.
        """
        if len(self._live_folders()) != 1:
            self.replace(self.read())
        return self._live_folders()[0][1]

    def superseded(self) -> list[str]:
        """List the version folders that are no longer read, for a retention policy to expire."""
        active = dict(self._live_commits())
        versions_dir = f"{self.location}/_versions"
        entries = storage.numbered_entries(self.spark, versions_dir)
        return [
            f"{versions_dir}/{name}"
            for version, name in entries
            if version not in active
        ]

    def _merge_changes(self) -> None:
        snapshot_df, *change_dfs = self._live_parts()
        if (
            reduce(DataFrame.union, change_dfs).count()
            >= REWRITE_SHARE * snapshot_df.count()
        ):
            self.snapshot()
        else:
            self._commit(
                self._newest_rows(change_dfs, snapshot_df.drop(VERSION).columns),
                _MERGED,
            )

    def _live_parts(self) -> list[DataFrame]:
        return [
            self.spark.read.schema(self.schema)
            .parquet(path)
            .withColumn(VERSION, lit(version))
            for version, path in self._live_folders()
        ]

    def _newest_rows(
        self, commit_dfs: list[DataFrame], columns: list[Column | str]
    ) -> DataFrame:
        if len(commit_dfs) == 1:
            return commit_dfs[0].select(*columns)
        ranked_dfs = (
            df.select(*columns, col(self.newest).alias("_rank")) for df in commit_dfs
        )
        return latest_per_key(
            reduce(DataFrame.union, ranked_dfs), self.keys, "_rank"
        ).drop("_rank")

    def _folder(self, version: int, kind: str) -> str:
        """Return a commit's path. Version 0 is the table's original plain Parquet folder."""
        name = storage.numbered_name(version, kind)
        return f"{self.location}/_versions/{name}" if version else self.location

    def _folder_of(self, version: int) -> str | None:
        candidates = (
            self._folder(version, kind) for kind in (_CHANGES, _SNAPSHOT, _MERGED)
        )
        return next(
            (path for path in candidates if storage.exists(self.spark, path)), None
        )

    def _live_commits(self) -> list[Sequence]:
        """Return the version and kind of the latest snapshot and of the changes committed since."""
        if not storage.exists(self.spark, self.location):
            return []
        is_folder = storage.is_folder(self.spark, self.location)
        if not (latest := is_folder and storage.last_number(self._folder_of)):
            return [(0, _SNAPSHOT)]
        return storage.read_json(
            self.spark, f"{self._folder_of(latest)}/{storage.METADATA_FILE}"
        )

    def _live_folders(self) -> list[tuple[int, str]]:
        return [
            (version, self._folder(version, kind))
            for version, kind in self._live_commits()
        ]

    def _commit(self, df: DataFrame, kind: str) -> int:
        active_commits = self._live_commits()
        version = storage.next_number(active_commits)
        parents = {
            _SNAPSHOT: [],
            _MERGED: active_commits[:1],
            _CHANGES: active_commits,
        }[kind]
        typed_df = df.to(StructType.fromDDL(self.schema))
        storage.commit_parquet(
            typed_df, self._folder(version, kind), [*parents, (version, kind)]
        )
        return version


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Write `df` as a new plain Parquet table and read it back."""
    storage.commit_parquet(df, location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_report(df: DataFrame, location: str) -> DataFrame:
    """Write a run's report to the next numbered folder under `location` and read it back."""
    run_number = storage.next_number(
        storage.numbered_entries(df.sparkSession, location)
    )
    return write_table(df, f"{location}/{storage.numbered_name(run_number, 'run')}")


def read_report(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest report written by `write_report`."""
    runs = storage.numbered_entries(spark, location)
    if not runs:
        raise MissingInputError(f"there is no report under {location}")
    return spark.read.parquet(f"{location}/{runs[-1][1]}")
