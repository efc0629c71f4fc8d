"""Compare skew-safe operators with plain Python on data dominated by one hot key."""

import itertools
import random

import pytest
from pyspark.sql.functions import (
    col,
    count,
    desc,
    length,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from pagemill.operators import ordering, relational

SCHEMA = "g string, k bigint, v int"
pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    keys = rng.sample(range(-(10**12), 10**12), 600)
    groups = rng.choices(["hot", "cold", None], [8, 1, 1], k=599) + ["single"]
    return [(g, k, rng.randrange(10)) for g, k in zip(groups, keys)]


def iter_sorted_groups(rows, reverse=False):
    for group in {g for g, _, _ in rows}:
        yield sorted((row for row in rows if row[0] == group), reverse=reverse)


def test_running_totals(frame, rows):
    totals_df = ordering.running_totals(
        frame(SCHEMA, rows), ["g"], [desc("k")], total=col("v")
    )
    assert set(totals_df.collect()) == {
        (*row, total)
        for group in iter_sorted_groups(rows, reverse=True)
        for row, total in zip(group, itertools.accumulate(v for _, _, v in group))
    }


def test_with_position_numbers_rows_and_spreads_hot_key_across_partitions(frame, rows):
    numbered = ordering.with_position(frame(SCHEMA, rows), ["g"], ["k"], "n")
    result = numbered.withColumn("task", spark_partition_id()).collect()
    expected = {
        (*row, n) for group in iter_sorted_groups(rows) for n, row in enumerate(group)
    }
    assert {row[:4] for row in result} == expected
    assert len({row.task for row in result if row.g == "hot"}) > 2


def test_with_previous_lags_within_each_group(frame, rows):
    lagged = ordering.with_previous(frame(SCHEMA, rows), ["g"], "k", "before")
    assert set(lagged.collect()) == {
        (*row, previous_key)
        for group in iter_sorted_groups(rows)
        for row, previous_key in zip(group, [None] + [k for _, k, _ in group])
    }


@pytest.mark.parametrize("n", [0, 1, 6, 7])
def test_split_in_half(frame, rows, n):
    halves = ordering.split_in_half(frame(SCHEMA, rows[:n]), "k")
    keys = sorted(k for _, k, _ in rows[:n])
    actual = [sorted(row.k for row in half.collect()) for half in halves]
    assert actual == [keys[: n // 2], keys[n // 2 :]]


def test_latest_per_key_and_top_per_group(frame, rows):
    latest = relational.latest_per_key(frame(SCHEMA, rows), ["g"], "k")
    assert set(latest.collect()) == {group[-1] for group in iter_sorted_groups(rows)}
    top = relational.top_per_group(frame(SCHEMA, rows), ["g"], ["k"], 2)
    expected = {
        (*row, n)
        for group in iter_sorted_groups(rows)
        for n, row in enumerate(group[:2], start=1)
    }
    assert set(top.collect()) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_latest_per_key_wide_rows_with_and_without_broadcast(
    frame, rows, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", broadcast_bytes)
    non_null_rows = [row for row in rows if row[0] is not None]
    latest = relational.latest_per_key_wide_rows(
        frame(SCHEMA, non_null_rows), ["g"], "k"
    )
    assert sorted(latest.collect()) == sorted(
        group[-1] for group in iter_sorted_groups(non_null_rows)
    )


def test_hot_key_is_resolved_once_and_joined_across_partitions(frame, rows):
    def resolve(keys):
        assert sorted(row.g for row in keys.collect()) == ["cold", "hot", "single"]
        return keys.filter(col("g") != "cold").withColumn("answer", length("g"))

    joined = relational.lookup_distinct_keys(frame(SCHEMA, rows), "g", "k", resolve)
    result = joined.withColumn("task", spark_partition_id()).collect()
    assert len(result) == len(rows)
    assert {row[:4] for row in result} == {
        (*r, {"hot": 3, "single": 6}.get(r[0])) for r in rows
    }
    assert len({row.task for row in result if row.g == "hot"}) == 8


def test_pre_aggregate_batches_deduplicates_and_aggregates_within_partition(frame):
    duplicates_df = frame(
        SCHEMA, [("a", 1, None)] * 500 + [("a", 1, 2), (None, 1, 2)]
    ).coalesce(1)
    deduplicated = relational.pre_aggregate_batches(duplicates_df).collect()
    assert len(deduplicated) == 3 and set(deduplicated) == {
        ("a", 1, None),
        ("a", 1, 2),
        (None, 1, 2),
    }
    aggregated = relational.pre_aggregate_batches(
        duplicates_df, k="sum", v="min"
    ).collect()
    assert set(aggregated) == {("a", 501, 2), (None, 1, 2)}


def test_group_aggregates_are_joined_to_every_row_of_hot_key(spark, many_partitions):
    df = spark.range(3000).withColumn(
        "key", when(col("id") > 2, 7).otherwise(col("id"))
    )
    with_counts = relational.with_group_aggregates(
        df, ["key"], "id", col("n") > 1, n=count("*")
    )
    assert with_counts.groupBy("key", "n").count().collect() == [(7, 2997, 2997)]
    assert with_counts.select(spark_partition_id()).distinct().count() == 8


@pytest.mark.parametrize("n_keys", [0, 7, 100_000])
def test_sampling_selects_keys_with_lowest_hashes(spark, n_keys):
    keys = spark.range(n_keys)
    expected = keys.orderBy(xxhash64(lit(3), "id")).limit(10)
    assert relational.draw(keys, n_keys, 10, seed=3).collect() == expected.collect()
