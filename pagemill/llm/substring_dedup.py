"""Substring deduplication across documents, using seed-and-extend matching.

Winnowing selects the shingle with the lowest hash in each window of `min_words` words as its
anchor. The choice depends only on the window, so identical windows have identical anchors. Each
occurrence of an anchor is joined to the anchor's first occurrence in the corpus, and the match is
extended word by word in both directions. The number of comparisons is therefore linear in the
number of documents that share a passage.

A window can still match a document other than the one where its anchor first occurs. To avoid
missing these, windows left unresolved by extension are compared with each other by 128-bit hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
)

from pagemill.llm.batches import (
    Words,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_to_bytes,
    parent_indices,
    concat_ranges,
    slice_texts,
)
from pagemill.llm.documents import prepare_for_arrow_udf, select_texts_with_unique_ids
from pagemill.operators.relational import (
    JOIN_ROW_BYTES,
    N_SALT_BUCKETS,
    with_join_hint,
    with_group_aggregates,
)
from pagemill.runtime import checkpoint

MIN_WORDS = 50

# Anchor length as a fraction of `min_words`. Longer ones are denser but match less often by chance.
ANCHOR_FRACTION = 0.4

# Block size in words. Only excerpts around the required blocks of an earlier document are fetched.
BLOCK_WORDS = 128

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_EXCERPT_SCHEMA = pa.schema(
    {
        "partner": pa.int64(),
        "block": pa.int32(),
        "salts": pa.list_(pa.int32()),
        "base": pa.int32(),
        "words": pa.binary(),
    }
)
_EXCERPT_DDL = "partner long, block int, salts array<int>, base int, words binary"
_EXTENDED_MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(["start", "end", "window"], pa.list_(pa.int32())),
        **dict.fromkeys(["upper", "lower"], pa.list_(pa.int64())),
    }
)
_EXTENDED_MATCHES_DDL = (
    "doc_id long, start array<int>, end array<int>, window array<int>, "
    "upper array<long>, lower array<long>"
)


def find_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return `doc_id, start, end` for maximal word spans repeated from documents with smaller ids.

    Words are split on ASCII whitespace and indexed from 0; `end` is exclusive. A word is in a span
    if some window of `min_words` words containing it also occurs in a document with a smaller id.
    Repeats within one document are ignored, and null, empty and short texts have no spans. Null and
    duplicate ids are handled as in `deduplicate_by_id`.
    """
    return _find_repeated_spans(select_texts_with_unique_ids(docs), min_words)


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove repeated spans and return `doc_id, n_words, n_removed, text` for each document.

    Each span from `find_repeated_spans` is removed along with its trailing whitespace. All other
    bytes are preserved, including line breaks, paragraphs and indentation, so a document without
    repeats is unchanged. A document keeps its row even if all its words are removed. A null text
    becomes empty, and empty input returns no rows.
    """
    texts = select_texts_with_unique_ids(docs)
    spans = checkpoint(_find_repeated_spans(texts, min_words))
    span_bounds = flatten(sort_array(collect_list(array("start", "end")))).alias(
        "edges"
    )
    doc_spans = with_join_hint(
        spans.groupBy("doc_id").agg(span_bounds), spans.count() * JOIN_ROW_BYTES
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_texts(batch["text"]):
                yield _remove_spans(batch[rows])

    with_spans = _as_bytes(prepare_for_arrow_udf(texts)).join(
        doc_spans, "doc_id", "left"
    )
    deduped = with_spans.mapInArrow(
        remove_spans, "doc_id long, n_words long, n_removed long, text binary"
    )
    return deduped.withColumn("text", col("text").cast("string"))


def _as_bytes(texts: DataFrame) -> DataFrame:
    """Cast `text` to binary, so it splits only on ASCII whitespace and needs no decoding."""
    return texts.withColumn("text", col("text").cast("binary"))


def _find_repeated_spans(texts: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    seeds = _find_seeds(_select_anchors(prepare_for_arrow_udf(texts), min_words))
    extended = checkpoint(_extend_seeds(_as_bytes(texts), seeds, min_words))
    matches = extended.select("doc_id", inline(arrays_zip("start", "end")))
    windows = with_group_aggregates(
        extended.select("doc_id", inline(arrays_zip("window", "upper", "lower"))),
        ["upper", "lower"],
        "doc_id",
        col("first_doc") < col("last_doc"),
        first_doc=F.min("doc_id"),
        last_doc=F.max("doc_id"),
    )
    repeats = windows.filter("doc_id > first_doc")
    return _merge_spans(
        matches.union(repeats.select("doc_id", "window", col("window") + min_words))
    )


def _select_anchors(texts: DataFrame, min_words: int) -> DataFrame:
    """Return `doc_id, anchor`, its word offset `at`, and the `first` and `last` window using it."""

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_texts(batch["text"]):
                yield _winnow(batch[rows], min_words)

    schema = "doc_id long, anchor array<long>, at array<int>, first array<int>, last array<int>"
    anchors = checkpoint(texts.mapInArrow(winnow, schema))
    return anchors.select("doc_id", inline(arrays_zip("anchor", "at", "first", "last")))


def _winnow(docs: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    anchor_words = max(1, int(ANCHOR_FRACTION * min_words))
    words = Words.of(docs["text"])
    hashes, n_shingles = words.shingle_hashes(anchor_words)
    # Pack the position into the low bits so that ties resolve to the leftmost shingle.
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    shingles_per_window = min_words - anchor_words + 1
    while step := min(width, shingles_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    n_windows = np.maximum(words.counts - min_words + 1, 0)
    doc_offsets = lengths_to_offsets(n_shingles)[:-1]
    windows = concat_ranges(doc_offsets, n_windows)
    anchor_pos = (minima[windows] & _POSITION_MASK).astype(np.int64)
    first_idx = np.flatnonzero(np.diff(anchor_pos, prepend=-1))
    last_idx = np.flatnonzero(np.diff(anchor_pos, append=-1))
    doc_idx = parent_indices(n_windows)[first_idx]
    counts = np.bincount(doc_idx, minlength=docs.num_rows)
    positions = {
        "at": anchor_pos[first_idx],
        "first": windows[first_idx],
        "last": windows[last_idx],
    }
    columns = {
        name: (pos - doc_offsets[doc_idx]).astype(np.int32)
        for name, pos in positions.items()
    }
    columns = {"anchor": hashes[anchor_pos[first_idx]].view(np.int64), **columns}
    list_columns = {
        name: to_list_array(values, counts) for name, values in columns.items()
    }
    return pa.record_batch({"doc_id": docs["doc_id"], **list_columns})


def _find_seeds(anchors: DataFrame) -> DataFrame:
    """Group each document's shared anchors by the `partner` and `block` where they first occur."""
    occurrence = struct("doc_id", "at")
    shared_anchors = with_group_aggregates(
        anchors,
        ["anchor"],
        "doc_id",
        col("origin.doc_id") < col("last_doc"),
        origin=F.min(occurrence),
        last_doc=F.max("doc_id"),
        has_rivals=count("*") > 2,
    ).filter(occurrence != col("origin"))
    seed = array("at", "origin.at", "first", "last", col("has_rivals").cast("int"))
    blocks = shared_anchors.groupBy(
        "doc_id",
        col("origin.doc_id").alias("partner"),
        (col("origin.at") / BLOCK_WORDS).cast("int").alias("block"),
    )
    return checkpoint(blocks.agg(sort_array(collect_list(seed)).alias("seeds")))


def _extend_seeds(texts: DataFrame, seeds: DataFrame, min_words: int) -> DataFrame:
    """Return the extended matches and hashed unresolved windows for each document with seeds.

    Each excerpt is extracted once, however often it is referenced, and replicated to the salt
    buckets of the documents that need it. Both joins with `texts` reuse the same shuffle.
    """

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_texts(batch["text"]):
                docs = batch[rows].to_pylist()
                records = [
                    excerpt
                    for doc in docs
                    for excerpt in _extract_excerpts(min_words, **doc)
                ]
                yield pa.RecordBatch.from_pylist(records, _EXCERPT_SCHEMA)

    def extend_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_texts(batch["text"]):
                records = [
                    _extend_matches(min_words, **doc) for doc in batch[rows].to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(records, _EXTENDED_MATCHES_SCHEMA)

    texts = texts.hint("merge")
    seeds = seeds.withColumn("salt", pmod(F.hash("doc_id"), lit(N_SALT_BUCKETS)))
    required_blocks = (
        seeds.groupBy("partner", "block")
        .agg(collect_set("salt").alias("salts"))
        .groupBy(col("partner").alias("doc_id"))
        .agg(collect_list(struct("block", "salts")).alias("blocks"))
    )
    excerpts = texts.join(required_blocks, "doc_id").mapInArrow(
        extract_excerpts, _EXCERPT_DDL
    )
    excerpts = excerpts.withColumn("salt", explode("salts")).hint("merge")
    excerpts_by_doc = (
        seeds.join(excerpts, ["partner", "block", "salt"])
        .groupBy("doc_id")
        .agg(
            collect_list(struct("partner", "base", "words", "seeds")).alias("excerpts")
        )
    )
    return texts.join(excerpts_by_doc, "doc_id").mapInArrow(
        extend_matches, _EXTENDED_MATCHES_DDL
    )


def _extract_excerpts(
    min_words: int, doc_id: int, text: bytes, blocks: list[dict]
) -> Iterator[dict]:
    """Yield each block with enough context to cover every window around an anchor in it."""
    words = text.split()
    for block in blocks:
        start = block["block"] * BLOCK_WORDS
        base = max(0, start - min_words + int(ANCHOR_FRACTION * min_words))
        excerpt = b" ".join(words[base : start + BLOCK_WORDS + min_words - 1])
        yield {"partner": doc_id, "base": base, "words": excerpt, **block}


def _extend_matches(
    min_words: int, doc_id: int, text: bytes, excerpts: list[dict]
) -> dict:
    words, matches = text.split(), set()
    is_unresolved = np.zeros(len(words), bool)
    for excerpt in excerpts:
        partner_words = excerpt["words"].split()
        end_by_shift = {}
        for pos, partner_pos, first, last, has_other_occurrences in excerpt["seeds"]:
            is_unresolved[first : last + 1] = has_other_occurrences
            shift = partner_pos - excerpt["base"] - pos
            if excerpt["partner"] == doc_id or pos < end_by_shift.get(shift, 0):
                continue
            start = end = pos
            min_start = max(0, -shift)
            max_end = min(len(words), len(partner_words) - shift)
            while (
                start > min_start
                and words[start - 1] == partner_words[start - 1 + shift]
            ):
                start -= 1
            while end < max_end and words[end] == partner_words[end + shift]:
                end += 1
            end_by_shift[shift] = end
            if end - start >= min_words:
                matches.add((start, end))
    for start, end in matches:
        is_unresolved[start : end - min_words + 1] = False
    windows = np.flatnonzero(is_unresolved).tolist()
    digests = (
        xxhash.xxh3_128_digest(b" ".join(words[pos : pos + min_words]))
        for pos in windows
    )
    digest_halves = np.frombuffer(b"".join(digests), np.int64)
    return {
        "doc_id": doc_id,
        "start": [start for start, _ in matches],
        "end": [end for _, end in matches],
        "window": windows,
        "upper": digest_halves[0::2],
        "lower": digest_halves[1::2],
    }


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = spans.withColumn("is_new", col("start") > prev_max_end)
    runs = runs.withColumn("run", count_if("is_new").over(doc_window))
    span_bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return runs.groupBy("doc_id", "run").agg(*span_bounds).drop("run")


def _remove_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Remove the words in each (start, end) pair of `edges`, along with trailing whitespace."""
    words, (data, offsets) = Words.of(docs["text"]), flatten_to_bytes(docs["text"])
    doc_idx = parent_indices(docs["edges"].value_lengths().fill_null(0).to_numpy() // 2)
    start, end = (
        docs["edges"].flatten().to_numpy().reshape(-1, 2).T
        + lengths_to_offsets(words.counts)[doc_idx]
    )
    word_starts = np.append(words.starts, len(data))
    n_bytes = np.minimum(word_starts[end], offsets[doc_idx + 1]) - word_starts[start]

    def sum_by_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx, values, docs.num_rows).astype(np.int64)

    remaining_bytes = np.delete(data, concat_ranges(word_starts[start], n_bytes))
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_removed": sum_by_doc(end - start),
            "text": to_binary_array(
                remaining_bytes, np.diff(offsets) - sum_by_doc(n_bytes)
            ),
        }
    )
