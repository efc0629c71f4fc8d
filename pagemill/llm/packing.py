"""Sequence packing for tokenized documents using hierarchical best-fit bin packing.

Each leaf of the tree packs one hash partition of pieces using best-fit decreasing and emits its
nearly full bins. Underfilled bins become items for a parent node, which packs the bins from all its
children the same way. A task holds only one partition at a time, and tree depth is logarithmic.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    inline,
    lit,
    pmod,
    raise_error,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pagemill.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from pagemill.llm.documents import select_texts
from pagemill.llm.tokenizer import (
    Encoder,
    prepare_for_encoding,
    serialize_token_ids,
    read_tokenizer,
)
from pagemill.runtime import checkpoint, cache_per_worker

SEQUENCE_TOKENS = 2048
END_ID = 0

PARTITION_ITEMS = 1 << 15
FAN_IN = 8

# Bins filled to at least this fraction of capacity are not repacked.
FILL_THRESHOLD = 0.99


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns `doc_id, piece, start, length, ids`, with `ids` as little-endian 32-bit integers.

    `end_id` is appended to every document, so null or empty text yields only that token. Documents
    longer than `capacity` are split into full pieces, with any remainder in the first piece. Every
    row is a training document, so duplicate rows yield duplicate pieces and null ids are preserved.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, read_tokenizer(tokenizer_file), Encoder
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, n_tokens in get_encoder().encode(batch["text"], end_id):
                n_pieces = (n_tokens - 1) // capacity + 1
                doc_idx = parent_indices(n_pieces)
                piece_idx = concat_ranges(0, n_pieces)
                end = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
                start = np.maximum(end - capacity, 0)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": start,
                        "length": end - start,
                        "ids": serialize_token_ids(ids, end - start),
                    }
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return prepare_for_encoding(select_texts(docs)).mapInArrow(
        tokenize_and_split, schema
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    lot_items: int = PARTITION_ITEMS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `split_into_pieces`.

    Pieces in a sequence are contiguous from offset 0. All columns are shuffled with each piece, so
    drop `ids` first if only the layout is needed. Pieces of equal length are ordered by a hash of
    their identifiers, and empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("at least two tasks must merge at a time")
    is_valid_length = col("length").between(1, capacity)
    length_error = raise_error(f"a piece must have 1 to {capacity} tokens")
    # Salt the hash with the partition id to reduce skew from heavily duplicated documents.
    items = checkpoint(
        pieces.select(
            xxhash64("doc_id", "piece", spark_partition_id()).alias("name"),
            when(is_valid_length, col("length").cast("long"))
            .otherwise(length_error)
            .alias("size"),
            array(struct("*")).alias("pieces"),
        )
    )
    schema = items.withColumn("offsets", lit(None).cast("array<long>")).schema

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        return _pack_partition(key[0].as_py(), group, capacity)

    n_nodes = max(1, math.ceil(items.count() / lot_items))
    max_tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    full_bins = []
    first_node = 0
    partition_key = col("name")
    while True:
        assigned = items.withColumn(
            "node", (first_node + pmod(partition_key, lit(n_nodes))).cast("int")
        )
        grouped = assigned.repartitionById(min(n_nodes, max_tasks), "node").groupBy(
            "node"
        )
        bins = checkpoint(grouped.applyInArrow(pack_group, schema.toNullable()))
        items = bins.filter(col("size") < FILL_THRESHOLD * capacity).drop("offsets")
        n_parents = max(1, n_nodes // fan_in, math.ceil(items.count() / lot_items))
        # Stop if the partition count cannot be halved: merging would save at most one bin in each.
        if 2 * n_parents > n_nodes:
            break
        full_bins.append(bins.filter(col("size") >= FILL_THRESHOLD * capacity))
        first_node = first_node + n_nodes
        n_nodes = n_parents
        partition_key = shiftright("name", 32)
    packed = reduce(DataFrame.union, full_bins, bins).select(
        col("name").alias("sequence_id"), inline(arrays_zip("pieces", "offsets"))
    )
    passthrough_cols = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    return packed.select(
        *(col("pieces")[name].alias(name) for name in passthrough_cols),
        "sequence_id",
        col("offsets").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces' `ids`, returning `sequence_id, ids, doc_ids, offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _pack_partition(node_id: int, items: pa.Table, capacity: int) -> pa.Table:
    """Pack one partition's items into bins of pieces, identified by node id and bin index."""
    items = items.sort_by([("size", "descending"), ("name", "ascending")])
    bin_ids = np.array(_best_fit(items["size"].to_numpy().tolist(), capacity))
    counts = np.bincount(bin_ids, pc.list_value_length(items["pieces"])).astype(
        np.int64
    )
    pieces = (
        items["pieces"]
        .take(np.argsort(bin_ids, kind="stable"))
        .combine_chunks()
        .flatten()
    )
    piece_offsets = lengths_to_offsets(pieces.field("length").to_numpy())
    bin_starts = piece_offsets[lengths_to_offsets(counts)]
    return pa.table(
        {
            "name": (node_id << 32) + np.arange(len(counts)),
            "size": np.diff(bin_starts),
            "pieces": to_list_array(pieces, counts),
            "offsets": to_list_array(
                piece_offsets[:-1] - bin_starts[parent_indices(counts)], counts
            ),
        }
    )


def _best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Return each item's bin index, choosing the fullest bin that fits it or opening a new one."""
    bins_by_free_space = defaultdict(list)
    bin_ids = []
    n_bins = 0
    free_space_mask = (
        0  # Bit r is set when some bin has a remaining capacity of exactly r.
    )
    for size in sizes:
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_ids.append(bins_by_free_space[free_space].pop())
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_ids.append(n_bins)
            n_bins += 1
        bins_by_free_space[free_space - size].append(bin_ids[-1])
        free_space_mask |= 1 << (free_space - size)
    return bin_ids
