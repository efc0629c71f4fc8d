"""Weighted source mixing, interleaved so that the target weights hold throughout the output.

Each source's documents are randomly ordered, repeated as needed, and split into blocks with a fixed
word count. The mix has one slot per block. Slot i of n maps to the point i * g / n modulo 1, where
g / n approximates the golden ratio, and is assigned to the source whose cumulative weight interval
contains that point. Slots are ranked per source and joined to the blocks of the same rank. The
points form a low-discrepancy sequence that visits each multiple of 1 / n exactly once, so any
contiguous range of slots approximates the weights and the full mix matches them exactly.
"""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    xxhash64,
    zeroifnull,
)

from pagemill.llm.documents import deduplicate_by_id
from pagemill.operators.ordering import running_totals, with_position
from pagemill.operators.relational import JOIN_ROW_BYTES, with_join_hint
from pagemill.runtime import (
    checkpoint,
    collect_bounded,
    create_small_dataframe,
    ensure_parallelism,
)

Weights = Mapping[str | None, float] | Sequence[float]

BLOCK_WORDS = 1024
MAX_EPOCHS = 3

# Weights come from configuration, so few sources are expected. Exceeding this limit is an error.
MAX_SOURCES = 100_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SOURCES_DDL = (
    "source string, source_no int, source_size long, target double, quota long, "
    "first_point long, n_blocks long"
)


@dataclass(frozen=True)
class Mix:
    """A weighted mix of documents and its read schedule.

    `documents` has columns `doc_id, source, size, source_size, target`. `schedule` defines the read
    order: each row places `n_words` words of `doc_id`, starting from `first_word`, at `offset` in
    the block at `slot`. `epoch` is the index of the pass over the document's source.
    """

    documents: DataFrame
    schedule: DataFrame

    def taken(self) -> DataFrame:
        """Return `documents` with a `taken` column counting scheduled words, including repeats."""
        word_counts = self.schedule.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(word_counts, "doc_id", "left").fillna({"taken": 0})


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Build a mix of `fraction` times the word count of `docs`, weighted by `source`.

    `weights` is either a mapping by source, where missing sources default to 0, or a sequence
    cycled over the sources in code point order. Null counts as a source and sorts last. Each source
    is read at most `max_epochs` times, and any shortfall is redistributed to the others by weight.
    Each source contributes its target rounded to the nearest word, so at most one of its documents
    is truncated.

    Words are separated by ASCII whitespace. Null and empty texts have size 0 and are never sampled;
    long texts span multiple blocks. Null and duplicate ids are handled as in `deduplicate_by_id`,
    empty input returns an empty mix, and the result does not depend on how `docs` is partitioned.
    """
    return _build_mix(
        deduplicate_by_id(docs), weights, fraction, max_epochs, block_words, seed
    )


def resample_documents(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Emit each row unchanged as many times as `mix_sources` samples it, rounded to an integer."""
    docs = deduplicate_by_id(docs)
    sampled = (
        _build_mix(docs, weights, fraction, max_epochs, BLOCK_WORDS, seed)
        .taken()
        .filter("taken > 0")
    )
    n_copies = F.round(col("taken") / col("size")).cast("int")
    sampled_ids = checkpoint(
        sampled.select(explode(array_repeat("doc_id", n_copies)).alias("_used"))
    )
    sampled_ids = with_join_hint(sampled_ids, sampled_ids.count() * JOIN_ROW_BYTES)
    return docs.join(sampled_ids, docs["doc_id"] == sampled_ids["_used"]).select(
        docs["*"]
    )


def allocate_capped_targets(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess to targets still below their caps."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")
    nonzero_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(caps)
    remaining_weight = sum(nonzero_weights.values())
    for i in sorted(nonzero_weights, key=lambda i: caps[i] / nonzero_weights[i]):
        targets[i] = min(
            Fraction(caps[i]), total * nonzero_weights[i] / remaining_weight
        )
        total = total - targets[i]
        remaining_weight = remaining_weight - nonzero_weights[i]
    return targets


def golden_ratio_stride(n_slots: int) -> int:
    """Return a stride coprime to `n_slots` whose multiples form a low-discrepancy sequence.

    Among candidates near `n_slots` divided by the golden ratio, this picks the one with the
    smallest sum of continued-fraction terms.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = round(n_slots * (math.sqrt(5) - 1) / 2)
    candidates = range(max(1, ideal_stride - 500), ideal_stride + 500)
    coprime = (stride for stride in candidates if math.gcd(stride, n_slots) == 1)
    return min(
        coprime,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal_stride)),
    )


def _build_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float,
    max_epochs: int,
    block_words: int,
    seed: int,
) -> Mix:
    if fraction < 0 or max_epochs < 1 or block_words < 1 or not weights:
        raise ValueError(
            "a mix needs weights, epochs, blocks and a share that is not negative"
        )
    word_count = zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("long")
    doc_sizes = checkpoint(
        ensure_parallelism(docs.select("doc_id", "source", "text")).select(
            col("doc_id").cast("long"),
            col("source").cast("string"),
            word_count.alias("size"),
        )
    )
    sources, n_sources, n_slots = _plan_sources(
        doc_sizes, weights, fraction, max_epochs, block_words
    )
    planned_docs = doc_sizes.join(
        sources, doc_sizes["source"].eqNullSafe(sources["source"])
    )
    planned_docs = planned_docs.drop(sources["source"])
    slots = _assign_slots(docs.sparkSession, sources, n_sources, n_slots)
    schedule = slots.join(
        _split_into_blocks(planned_docs, max_epochs, block_words, seed),
        ["source_no", "block"],
    )
    return Mix(
        planned_docs.select("doc_id", "source", "size", "source_size", "target"),
        schedule.select("slot", "offset", "doc_id", "epoch", "first_word", "n_words"),
    )


def _plan_sources(
    doc_sizes: DataFrame,
    weights: Weights,
    fraction: float,
    max_epochs: int,
    block_words: int,
) -> tuple[DataFrame, int, int]:
    """Return the per-source quota table with a join hint, the source count and the slot count."""
    totals = dict(
        collect_bounded(doc_sizes.groupBy("source").sum("size"), MAX_SOURCES, "sources")
    )
    names = sorted(totals, key=lambda name: (name is None, name))
    if isinstance(weights, Mapping):
        weights = [weights.get(name, 0) for name in names]
    weights = list(itertools.islice(itertools.cycle(weights), len(names)))
    caps = [max_epochs * totals[name] for name in names]
    targets = allocate_capped_targets(
        Fraction(fraction) * sum(totals.values()), weights, caps
    )
    rows, n_slots = [], 0
    for source_no, (name, target) in enumerate(zip(names, targets)):
        n_blocks = -(-round(target) // block_words)
        rows.append(
            (
                name,
                source_no,
                totals[name],
                float(target),
                round(target),
                n_slots,
                n_blocks,
            )
        )
        n_slots += n_blocks
    size_bytes = sum(2 * JOIN_ROW_BYTES + 4 * len(name or "") for name in names)
    sources = create_small_dataframe(doc_sizes.sparkSession, rows, _SOURCES_DDL)
    return with_join_hint(sources, size_bytes), len(names), n_slots


def _assign_slots(
    spark: SparkSession, sources: DataFrame, n_sources: int, n_slots: int
) -> DataFrame:
    """Assign each `slot` to a `source_no`, with its rank within that source as `block`."""
    point = col("slot").cast("decimal(19)") * golden_ratio_stride(n_slots) % n_slots
    points = spark.range(n_slots).toDF("slot").withColumn("point", point.cast("long"))
    # Bucket the points into as many bands as there are sources to make the range join an equi-join.
    band_width = n_slots // max(1, n_sources) + 1
    first = col("first_point")
    last = col("first_point") + col("n_blocks") - 1
    band = explode(
        sequence(_floor_divide(first, band_width), _floor_divide(last, band_width))
    )
    bands = sources.filter("n_blocks > 0").withColumn("band", band)
    assignments = points.withColumn(
        "band", _floor_divide(col("point"), band_width)
    ).join(bands, "band")
    assignments = assignments.filter(col("point").between(first, last)).select(
        "source_no", "slot"
    )
    return with_position(assignments, ["source_no"], ["slot"], "block")


def _split_into_blocks(
    planned_docs: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Split documents into segments that fill each `block` of a source, up to its word quota."""
    candidates = planned_docs.filter("size > 0 AND quota > 0")
    shuffled = running_totals(
        candidates.select("source_no", "doc_id", "size", "source_size", "quota"),
        ["source_no"],
        [xxhash64("doc_id", lit(seed)), "doc_id"],
        reached=col("size"),
    )
    start = col("epoch") * col("source_size") + col("reached") - col("size")
    end = least(start + col("size"), "quota")
    doc_epochs = shuffled.withColumn("epoch", explode(lit(list(range(max_epochs)))))
    spanned_blocks = sequence(
        _floor_divide(start, block_words), _floor_divide(end - 1, block_words)
    )
    block_start = col("block") * block_words
    segment_start = greatest(start, block_start)
    return (
        doc_epochs.filter(start < end)
        .withColumn("block", explode(spanned_blocks))
        .select(
            "source_no",
            "block",
            (segment_start - block_start).alias("offset"),
            "doc_id",
            "epoch",
            (segment_start - start).alias("first_word"),
            (least(end, block_start + block_words) - segment_start).alias("n_words"),
        )
    )


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
