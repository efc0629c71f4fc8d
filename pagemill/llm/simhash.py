"""Near-duplicate detection with SimHash, indexed by an embedding of per-segment bit counts.

Each fingerprint is split into segments and embedded as a point whose coordinates are the segments'
bit counts. Flipping a bit changes one coordinate by 1, so the Manhattan distance between two points
is a lower bound on the Hamming distance between their fingerprints. Points within distance d agree
on at least one of any d + 1 disjoint sets of axes, so they share a cell in one of d + 1 grids.
Oversized cells are subdivided along their remaining axes by the same rule, and any that are still
oversized are processed in tiles. Candidate pairs in a cell are filtered by Manhattan distance, then
verified by Hamming distance. The search has no false negatives.
"""

import itertools
import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from pagemill.llm.batches import (
    Words,
    lengths_to_offsets,
    parent_indices,
    slice_by_size,
    slice_texts,
)
from pagemill.llm.components import connected_components, local_connected_components
from pagemill.llm.documents import (
    prepare_for_arrow_udf,
    select_texts,
    deduplicate_by_id,
    select_texts_with_unique_ids,
    exclude_documents,
)
from pagemill.operators.relational import lookup_distinct_keys, with_group_aggregates
from pagemill.runtime import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Bit counts of wider segments concentrate around their mean, which makes them less selective.
SEGMENT_BITS = 2
CELL_POINTS = 2048
MAX_GRIDS = 1024

_POINT_BATCH_SIZE = 1 << 13
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text: the bits set in over half of its XXH64 shingle hashes.

    Shingles are ASCII-lowercased word n-grams joined by spaces; every occurrence counts. A text
    shorter than `shingle_words` is one shingle. A null, empty or blank text has the fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        parts = [_simhash(texts[rows], shingle_words) for rows in slice_texts(texts)]
        return pa.array(np.concatenate([np.empty(0, np.int64), *parts]))

    return simhash(coalesce(text, lit("")))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near duplicates and return `doc_id, fingerprint, component_id` for each document.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest id in the connected component. Texts without words match each other. Null and duplicate
    ids are handled as in `deduplicate_by_id`, and empty input returns no rows.
    """
    return _find_near_duplicates(
        select_texts_with_unique_ids(docs), shingle_words, max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` cluster, with all columns."""
    docs = deduplicate_by_id(docs)
    components = _find_near_duplicates(select_texts(docs), shingle_words, max_distance)
    return exclude_documents(docs, components.filter("doc_id != component_id"))


def _find_near_duplicates(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    simhash = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = checkpoint(prepare_for_arrow_udf(texts).select("doc_id", simhash))
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Add `component_id` to materialized rows with a unique `doc_id` and non-null `fingerprint`.

    Fingerprints are deduplicated before the search. `segment_bits` and `cell_points` (the size
    above which a cell is split) affect performance but not the result.
    """
    if not 0 <= max_distance < 64 or segment_bits not in (1, 2, 4, 8, 16, 32):
        raise ValueError(
            "the distance must be below 64, and segments must divide 64 bits"
        )
    points = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    embedded = points.withColumn(
        "point", _unary_embedding(col("fingerprint"), segment_bits)
    )
    tiles = _build_tiles(
        _assign_cells(embedded, max_distance, segment_bits, cell_points), cell_points
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_sizes = pc.list_value_length(batch["members"]).to_numpy()
            for rows in slice_by_size(tile_sizes, _POINT_BATCH_SIZE):
                yield _spanning_edges(
                    batch["members"][rows].flatten(), tile_sizes[rows], max_distance
                )

    roots = connected_components(tiles.mapInArrow(find_edges, "high long, low long"))
    components = points.join(roots.toDF("node", "root"), "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    grouped = lookup_distinct_keys(
        fingerprints,
        "fingerprint",
        "doc_id",
        lambda keys: keys.join(components, "fingerprint"),
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def _unary_embedding(bits: Column, segment_bits: int) -> Column:
    """Replace each segment with the unary encoding of its bit count.

    In this encoding, the Manhattan distance between two points is the bit count of their XOR.
    """
    one = lit(1).cast("long")
    coordinates = []
    for offset in range(0, 64, segment_bits):
        count = bit_count(
            shiftrightunsigned(bits, offset).bitwiseAND((1 << segment_bits) - 1)
        )
        coordinates.append(
            shiftleft(call_function("shiftleft", one, count) - 1, offset)
        )
    return reduce(lambda point, coordinate: point.bitwiseOR(coordinate), coordinates)


def _assign_cells(
    points: DataFrame, max_distance: int, segment_bits: int, cell_points: int
) -> DataFrame:
    """Return a row per point and non-singleton cell, adding `level, grid, cell, population`."""
    fanout = max_distance + 1
    population = col("population")
    subgrid_ids = sequence(col("grid") * fanout, col("grid") * fanout + max_distance)
    grids, levels = [0], []
    oversized = points.withColumn("grid", lit(0))
    while True:
        grids = [
            subgrid
            for mask in grids
            for subgrid in _refine_grids(mask, fanout, segment_bits)
        ]
        masks = lit(np.array(grids, np.uint64).view(np.int64))
        assigned = oversized.select(*points.columns, explode(subgrid_ids).alias("grid"))
        assigned = assigned.withColumn(
            "cell", col("point").bitwiseAND(masks[col("grid")])
        )
        level = checkpoint(
            with_group_aggregates(
                assigned,
                ["grid", "cell"],
                "node",
                population > 1,
                population=F.count("*"),
            )
        ).withColumn("level", lit(len(levels)))
        oversized = level.filter(population > cell_points)
        if fanout == 1 or len(grids) * fanout > MAX_GRIDS or not oversized.count():
            return reduce(DataFrame.union, levels, level)
        levels.append(level.filter(population <= cell_points))


def _refine_grids(parent_mask: int, fanout: int, segment_bits: int) -> list[int]:
    """Extend `parent_mask` into `fanout` masks by distributing its unused segments round-robin."""
    segments = (
        ((1 << segment_bits) - 1) << offset for offset in range(0, 64, segment_bits)
    )
    unused = [segment for segment in segments if not segment & parent_mask]
    return [reduce(operator.or_, unused[i::fanout], parent_mask) for i in range(fanout)]


def _build_tiles(cells: DataFrame, cell_points: int) -> DataFrame:
    """Collect the `members` of each cell, or of each pair of blocks if the cell is oversized."""
    n_blocks = ceil(col("population") / cell_points)
    block = pmod(xxhash64("node"), n_blocks)
    paired = cells.withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
    tile_keys = [
        "level",
        "grid",
        "cell",
        least(block, "other"),
        greatest(block, "other"),
    ]
    members = collect_list(struct("node", "point", "fingerprint"))
    return paired.groupBy(*tile_keys).agg(members.alias("members")).select("members")


def _spanning_edges(
    members: pa.StructArray, tile_sizes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest (fewer edges than members) connecting each tile's near duplicates."""
    node_ids, points, bits = (column.to_numpy() for column in members.flatten())
    points = points.view(np.uint64)
    bits = bits.view(np.uint64)
    nodes, node_indices = np.unique(node_ids, return_inverse=True)
    tile_end = np.repeat(lengths_to_offsets(tile_sizes)[1:], tile_sizes)
    left = np.arange(len(node_ids))
    edges = [np.empty((2, 0), np.int64)]
    for gap in range(1, tile_sizes.max()):
        left = left[left + gap < tile_end[left]]
        matches = left[
            np.bitwise_count(points[left] ^ points[left + gap]) <= max_distance
        ]
        matches = matches[
            np.bitwise_count(bits[matches] ^ bits[matches + gap]) <= max_distance
        ]
        edges.append(np.stack((node_indices[matches], node_indices[matches + gap])))
    roots = nodes[local_connected_components(len(nodes), *np.hstack(edges))]
    return pa.record_batch({"high": nodes[roots < nodes], "low": roots[roots < nodes]})


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    words = Words.of(
        pa.array([b" ".join(text.split()) for text in lowercased], pa.large_binary())
    )
    first, last, counts = words.shingles(shingle_words)
    spans = map(slice, words.starts[first].data, words.ends[last].data)
    shingles = map(words.data.tobytes().__getitem__, spans)
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED))
    hash_bytes = np.fromiter(hashes, "<u8", len(first)).view(np.uint8).reshape(-1, 8)
    bin_offsets = parent_indices(counts) * 256
    majority = np.empty((len(counts), 8), np.uint8)
    for byte in range(8):
        histogram = np.bincount(
            bin_offsets + hash_bytes[:, byte], minlength=256 * len(counts)
        )
        votes = histogram.reshape(-1, 256) @ _BYTE_TO_BITS
        majority[:, byte] = np.packbits(2 * votes > counts[:, None])
    return majority.view("<i8").ravel()
