"""Exact deduplication using a tree merge of sorted runs of digests.

Each input partition becomes a sorted run with one entry per distinct text. Runs are numbered in
base `fan_in`. In each shuffle, runs that differ only in the current digit exchange entries: each
receives a subset of the digests from the whole group and merges it into one sorted run. After the
last digit, every text is in exactly one run. A task therefore reads from at most `fan_in` tasks and
sees each text at most `fan_in` times, regardless of how many duplicates the corpus contains.

Entries are merged only if a second, independent hash also matches, and a final check compares the
texts in each group byte for byte. The implementation uses only DataFrame operations.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    flatten,
    length,
    lit,
    lower,
    pmod,
    replace,
    row_number,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from pagemill.errors import PagemillError
from pagemill.llm.documents import (
    select_texts,
    deduplicate_by_id,
    select_texts_with_unique_ids,
    exclude_documents,
)
from pagemill.operators.relational import JOIN_ROW_BYTES, with_join_hint
from pagemill.runtime import checkpoint

WHITE_SPACE = "\t\n\x0b\x0c\r "
FAN_IN = 16

# Spark tracks every mapper-reducer pair in a shuffle, so partitions share runs above this limit.
MAX_LEAVES = 4096

_DEDUP_KEY = ["digest", "witness"]


class DigestCollisionError(PagemillError):
    """Raised when different texts have the same digests, so deduplication would lose data."""


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from `text`."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return `doc_id, keep_id, group_size, kept, text_sha256` for each document.

    Texts are duplicates if they are identical after `normalize`; `text_sha256` is the digest of the
    normalized text. Each group keeps the text with the most code points, breaking ties by smallest
    id. Null text is treated as empty. Null and duplicate ids are handled as in `deduplicate_by_id`,
    and empty input returns no rows.
    """
    return _find_exact_duplicates(select_texts_with_unique_ids(docs), normalize, fan_in)


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return the rows of `docs` that `find_exact_duplicates` keeps, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        _find_exact_duplicates(select_texts(docs), normalize, fan_in).filter(
            "NOT kept"
        ),
    )


def _find_exact_duplicates(
    texts: DataFrame, normalize: Callable[[Column], Column], fan_in: int
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("at least two runs must merge at a time")
    normalized = texts.withColumn("form", normalize(col("text")))
    entries = checkpoint(
        normalized.select(
            "doc_id",
            length("text").alias("n_chars"),
            (spark_partition_id() % MAX_LEAVES).alias("origin"),
            *_identity(col("form")),
        )
    )
    # Join each group back only to the runs that contain its text, reducing skew from large groups.
    duplicate_groups = _tree_merge(entries, fan_in).filter("group_size > 1")
    duplicate_groups = duplicate_groups.select(
        *_DEDUP_KEY, explode("origins").alias("origin"), "keep_id", "group_size"
    )
    keep_id = coalesce("keep_id", "doc_id")
    result = checkpoint(
        entries.join(duplicate_groups, [*_DEDUP_KEY, "origin"], "left").select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (keep_id == col("doc_id")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )
    )
    _check_digest_collisions(
        normalized, result.filter("group_size > 1").select("doc_id", "keep_id")
    )
    return result


def _identity(form: Column) -> tuple[Column, Column]:
    return unhex(sha2(form, 256)).alias("digest"), xxhash64(form).alias("witness")


def _tree_merge(entries: DataFrame, fan_in: int) -> DataFrame:
    """Merge entries into one row per distinct text, listing its source runs in `origins`."""
    n_leaves = (entries.agg(F.max("origin")).first()[0] or 0) + 1
    n_digits = next(digits for digits in range(64) if fan_in**digits >= n_leaves)
    base = next(base for base in range(1, fan_in + 1) if base**n_digits >= n_leaves)
    n_runs = base**n_digits
    runs = entries.select(
        col("origin").alias("run"),
        *_DEDUP_KEY,
        "n_chars",
        col("doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        array("origin").alias("origins"),
    )
    runs = _merge_runs(runs, n_runs)
    final_run = pmod(F.hash("digest"), lit(n_runs))
    for place in (base**digit for digit in range(n_digits)):
        next_run = col("run") + (
            _place_value(final_run, place, base) - _place_value(col("run"), place, base)
        )
        runs = _merge_runs(runs.withColumn("run", next_run), n_runs)
    return runs


def _place_value(number: Column, place: int, base: int) -> Column:
    """Return the value that the digit at `place` contributes to `number`."""
    return number % (place * base) - number % place


def _merge_runs(entries: DataFrame, n_runs: int) -> DataFrame:
    """Repartition by `run`, then sort each run and keep the top-ranked entry per text."""
    rank_window = Window.partitionBy("run", *_DEDUP_KEY).orderBy(
        desc("n_chars"), "keep_id"
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = entries.repartitionById(n_runs, "run").withColumns(
        {
            "rank": row_number().over(rank_window),
            "group_size": F.sum("group_size").over(group_window),
            "origins": flatten(collect_set("origins").over(group_window)),
        }
    )
    return merged.filter("rank = 1").drop("rank")


def _check_digest_collisions(normalized: DataFrame, members: DataFrame) -> None:
    """Raise if a group has different normalized texts. Texts are deduplicated before shuffling."""
    members = with_join_hint(members, members.count() * JOIN_ROW_BYTES)
    distinct_texts = (
        normalized.join(members, "doc_id").select("keep_id", "form").distinct()
    )
    collision = distinct_texts.groupBy("keep_id").count().filter("count > 1").first()
    if collision is not None:
        raise DigestCollisionError(
            f"another text has the digests of document {collision.keep_id}"
        )
