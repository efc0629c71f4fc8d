"""FracMinHash fingerprints, which keep every shingle hash below a fixed fraction of the hash range.

Sketch size grows with document length, and all documents sample the same shingles. This supports
estimating containment between documents of very different lengths as well as similarity between
short ones. A collection's sketch is the union of its documents' sketches (Irber et al., 2022).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_prepend,
    array_union,
    arrow_udf,
    coalesce,
    col,
    conv,
    count,
    explode,
    explode_outer,
    lit,
    size,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from pagemill.llm.batches import Words, to_list_array, parent_indices, slice_texts
from pagemill.llm.documents import (
    prepare_for_arrow_udf,
    select_texts,
    select_texts_with_unique_ids,
)
from pagemill.operators.relational import lookup_distinct_keys
from pagemill.runtime import checkpoint

SHINGLE_WORDS = 5

# Shingles are sampled at a rate of 1 / SCALE.
SCALE = 8


def sketch(
    text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Return a struct of the sampled `hashes`, distinct and ascending, and the text's `checksum`.

    Shingles are word n-grams, built after lowercasing A to Z and splitting on ASCII whitespace. A
    text with fewer than `shingle_words` words is a single shingle. Null text is treated as empty
    and produces no hashes.
    """
    if scale < 1 or shingle_words < 1:
        raise ValueError("the scale and the shingle length must be at least 1")

    @arrow_udf("array<long>")
    def sample_hashes(texts: pa.Array) -> pa.Array:
        chunks = [
            _sample_shingle_hashes(texts[rows], shingle_words, scale)
            for rows in slice_texts(texts)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.int64())).combine_chunks()

    text = coalesce(text, lit(""))
    return struct(sample_hashes(text).alias("hashes"), xxhash64(text).alias("checksum"))


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> DataFrame:
    """Return `doc_id` and a full-text `sketch` for every row, including null and duplicate ids."""
    sketch_col = sketch(col("text"), shingle_words, scale)
    return prepare_for_arrow_udf(select_texts(docs)).select(
        "doc_id", sketch_col.alias("sketch")
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of shingles in the `query` sketch that also appear in `reference`.

    If `query` has no sampled hashes, the result is 1 for identical texts and 0 otherwise.
    """
    return _overlap_ratio(
        _intersection_size(query, reference), size(query["hashes"]), query, reference
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity, using the `containment` fallback if both sketches are empty."""
    union_size = size(array_union(left["hashes"], right["hashes"]))
    return _overlap_ratio(_intersection_size(left, right), union_size, left, right)


def sketch_to_text(sketch_col: Column) -> Column:
    """Serialize a sketch as dot-separated hexadecimal numbers, starting with the checksum."""
    numbers = array_prepend(sketch_col["hashes"], sketch_col["checksum"])
    return array_join(transform(numbers, lambda number: F.hex(number)), ".")


def sketch_from_text(text: Column) -> Column:
    """Parse a sketch serialized by `sketch_to_text`."""
    numbers = transform(
        split(text, r"\."), lambda digits: conv(digits, 16, -10).cast("long")
    )
    hashes = F.slice(numbers, 2, size(numbers))
    return struct(hashes.alias("hashes"), numbers[0].alias("checksum"))


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the union of the `sketch` column for each group, with one row per `hash`.

    The result is exploded because the sketch of a large collection would not fit in a single row.
    """
    return sketches.select(
        *group_cols, explode("sketch.hashes").alias("hash")
    ).distinct()


def containment_in_collection(
    docs: DataFrame,
    collection: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    scale: int = SCALE,
) -> DataFrame:
    """Return each document's `doc_id, n_hashes` and `containment` in `collection` as a whole.

    `containment` is null for documents with no hashes. Null and duplicate ids in `docs` are handled
    as in `deduplicate_by_id`.
    """
    collection_hashes = merge_sketches(
        fingerprint_documents(collection, shingle_words, scale)
    )
    lookup = collection_hashes.withColumn("known", lit(True))
    sketches = checkpoint(
        fingerprint_documents(select_texts_with_unique_ids(docs), shingle_words, scale)
    )
    hashes = sketches.select("doc_id", explode_outer("sketch.hashes").alias("hash"))
    joined = lookup_distinct_keys(
        hashes, "hash", "doc_id", lambda keys: keys.join(lookup, "hash")
    )
    return joined.groupBy("doc_id").agg(
        count("hash").alias("n_hashes"),
        try_divide(count("known"), count("hash")).alias("containment"),
    )


def _intersection_size(left: Column, right: Column) -> Column:
    return size(array_intersect(left["hashes"], right["hashes"]))


def _overlap_ratio(
    n_common: Column, n_total: Column, left: Column, right: Column
) -> Column:
    checksums_match = left["checksum"] == right["checksum"]
    return coalesce(try_divide(n_common, n_total), checksums_match.cast("double"))


def _sample_shingle_hashes(
    texts: pa.Array, shingle_words: int, scale: int
) -> pa.ListArray:
    hashes, counts = Words.of(pc.ascii_lower(texts)).shingle_hashes(shingle_words)
    hashes = (hashes >> np.uint64(1)).view(np.int64)
    is_sampled = hashes <= np.iinfo(np.int64).max // scale
    hashes = hashes[is_sampled]
    doc_idx = parent_indices(counts)[is_sampled]
    hashes = hashes[np.lexsort((hashes, doc_idx))]
    is_new = (np.diff(hashes, prepend=-1) != 0) | (np.diff(doc_idx, prepend=-1) != 0)
    return to_list_array(
        hashes[is_new], np.bincount(doc_idx[is_new], minlength=len(counts))
    )
