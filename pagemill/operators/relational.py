"""Join and aggregation helpers that handle data skew."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    explode_outer,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from pagemill.runtime import collect_bounded

MAX_BROADCAST_BYTES = 64 << 20
MAX_DISTINCT_VALUES = 1000

# Conservative size estimate for a row of fixed-width columns in a join's hash table.
JOIN_ROW_BYTES = 64

# Up to this `k`, Spark limits each task's rows to `k` per group before a top-k shuffle.
MAX_PARTIAL_TOP_K = 1000

# Maximum number of salt buckets per key.
N_SALT_BUCKETS = 1024


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter that uses it. It does not inline
    through a generator, so the value is wrapped in a one-element `explode`.
    """
    return df.withColumn(name, explode(array(value)))


def with_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size is small enough, otherwise a sort-merge join."""
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df.hint("merge")


def plan_broadcast_batches(bytes_by_key: Mapping[int, int]) -> list[list[int]]:
    """Group keys into batches whose rows fit within the broadcast size limit.

    At least one batch is always returned. A key that exceeds the limit gets its own batch.
    """
    batches, batch_bytes = [[]], 0
    for key, size_bytes in sorted(bytes_by_key.items()):
        if batches[-1] and batch_bytes + size_bytes > MAX_BROADCAST_BYTES:
            batches.append([])
            batch_bytes = 0
        batches[-1].append(key)
        batch_bytes += size_bytes
    return batches


def measure_keys(keys: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated size in bytes of a table of join keys.

    Spark's own estimate uses file size, which is inaccurate for keys projected from an image table.
    """
    key_bytes = octet_length(concat_ws("", *keys.columns))
    return tuple(
        keys.agg(count("*"), zeroifnull(F.sum(key_bytes + JOIN_ROW_BYTES))).first()
    )


def count_by(df: DataFrame, kind: Column | str) -> dict:
    """Count rows per value of a low-cardinality column, such as an outcome."""
    return dict(
        sorted(
            collect_bounded(
                df.groupBy(kind).count(), MAX_DISTINCT_VALUES, "kinds of row"
            )
        )
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest `order_by` per key, aggregating map-side before shuffling."""
    values = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(values, order_by).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)


def latest_per_key_wide_rows(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Deduplicate like `latest_per_key`, optimised for wide, materialised rows.

    Keys must be non-null and `order_by` unique. Only the keys are shuffled to find duplicates. If
    the duplicate keys fit in a broadcast, older rows are filtered out without a further shuffle.
    """
    duplicates = (
        df.groupBy(*keys)
        .agg(F.max(order_by).alias("_highest"), count("*").alias("_copies"))
        .filter(col("_copies") > 1)
        .drop("_copies")
    )
    n_duplicate_keys, size_bytes = measure_keys(duplicates)
    if not n_duplicate_keys:
        return df
    if size_bytes > MAX_BROADCAST_BYTES:
        return latest_per_key(df, keys, order_by)
    is_latest = col("_highest").isNull() | (col(order_by) == col("_highest"))
    return (
        df.join(broadcast(duplicates), list(keys), "left")
        .filter(is_latest)
        .select(*df.columns)
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group with their one-based `position`."""
    if k > MAX_PARTIAL_TOP_K:
        raise ValueError(
            f"above {MAX_PARTIAL_TOP_K} rows per group, use ordering.with_position"
        )
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def draw(keys: DataFrame, n_keys: int, k: int, seed: int = 0) -> DataFrame:
    """Deterministically sample `k` of `n_keys` distinct keys by taking the lowest hashes.

    A hash threshold prefilters to about `2 * k` keys. Otherwise the final task would receive `k`
    rows from every upstream task.
    """
    key_hash = xxhash64(lit(seed), *keys.columns)
    threshold = min(2**64 - 1, 2**64 * (2 * k + 100) // max(1, n_keys)) - 2**63
    return keys.filter(key_hash <= threshold).orderBy(key_hash, *keys.columns).limit(k)


def lookup_distinct_keys(
    df: DataFrame, key: str, row_id: str, lookup_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Left-join `df` to the result of `lookup_fn` for each distinct non-null `key`.

    `lookup_fn` receives one row per key and must preserve its input columns. The join is salted by
    `row_id`, and each result is replicated only to the salt buckets its key uses. This spreads a
    hot key over many tasks and adds no overhead for a key that occurs once.
    """
    salted = _with_salt(df, row_id)
    keys = (
        salted.dropna(subset=key).groupBy(key).agg(collect_set("_salt").alias("_salt"))
    )
    salted_lookup = lookup_fn(keys).withColumn("_salt", explode_outer("_salt"))
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level `aggregates` to each row, like a window function but for groups of any size.

    Rows with a null key and groups whose aggregates fail `having` are dropped. The join is salted
    as in `lookup_distinct_keys`. `df` is computed twice.
    """
    salted = _with_salt(df, row_id)
    groups = salted.groupBy(*keys).agg(
        collect_set("_salt").alias("_salt"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    if having is not None:
        groups = groups.filter(having)
    salted_groups = groups.withColumn("_salt", explode_outer("_salt"))
    return salted.join(salted_groups, [*keys, "_salt"]).drop("_salt")


def _with_salt(df: DataFrame, row_id: str) -> DataFrame:
    return df.withColumn("_salt", pmod(xxhash64(row_id), lit(N_SALT_BUCKETS)))


def pre_aggregate_batches(
    df: DataFrame, **aggregates: Literal["sum", "min"]
) -> DataFrame:
    """Pre-aggregate each Arrow batch, grouping by all columns not in `aggregates`.

    Streaming joins and `dropDuplicates` have no map-side aggregation, so every duplicate of a hot
    key would otherwise be shuffled to the single task that holds its state.
    """
    columns = df.columns
    keys = [name for name in columns if name not in aggregates]
    result_cols = [
        f"{name}_{aggregates[name]}" if name in aggregates else name for name in columns
    ]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(keys, use_threads=False)
            aggregated = groups.aggregate(list(aggregates.items()))
            yield from aggregated.select(result_cols).rename_columns(
                columns
            ).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema)
