"""Exact token counts from the state maps of fixed-size chunks, without materializing tokens.

Texts are split into chunks of a fixed number of code points, even in the middle of a token. All
chunks in a batch run through the tokenizer's `transducer` in lockstep. This gives each chunk a map
from its possible entry states to the resulting exit state and token count. Map composition is
associative, so Spark combines each document's maps with a prefix scan. No text is shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, struct, transform

from pagemill.llm.batches import (
    lengths_to_offsets,
    flatten_to_bytes,
    parent_indices,
    concat_ranges,
    slice_texts,
)
from pagemill.llm.documents import select_texts_with_unique_ids
from pagemill.llm.tokenizer import prepare_for_encoding, read_tokenizer
from pagemill.llm.transducer import (
    END_SYMBOL,
    START_STATE,
    State,
    Transducer,
    require_compilable,
)
from pagemill.runtime import checkpoint, cache_per_worker

CHUNK_CHARS = 2048
TOKEN_LIMIT = 512

# Number of code points before a chunk used to predict its entry state.
_WARMUP_CHARS = 24
_SLICE_BYTES = 6 << 20

# Element i is the result for the chunk's i-th entry state; `exit` indexes the next chunk's map.
_STATE_MAP_TYPE = pa.list_(pa.struct([("exit", pa.int32()), ("tokens", pa.int64())]))
_CHUNKS_DDL = (
    "doc_id long, n_bytes long, n_chunks long, chunk long, "
    "map array<struct<exit: int, tokens: long>>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    limit: int = TOKEN_LIMIT,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Return `doc_id, n_bytes, n_tokens, over_limit` for each document.

    Counts match the `tokenizers` library with no special tokens added, no truncation and no
    padding; a special token in the text counts as one. A null or empty text has no tokens, and
    texts may be of any length. Null and duplicate ids are handled as in `deduplicate_by_id`, and
    empty input returns no rows.
    """
    totals = running_token_counts(docs, tokenizer_file, chunk_chars).filter(
        "chunk = n_chunks - 1"
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return totals.select("doc_id", "n_bytes", "n_tokens", over_limit)


def running_token_counts(
    docs: DataFrame, tokenizer_file: str | None = None, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return `doc_id, n_bytes, n_chunks, chunk, n_tokens` for each chunk.

    `n_tokens` is the cumulative count of tokens finalized by the end of the chunk. Use it to find
    where a long document exceeds a token budget.
    """
    tokenizer_json = read_tokenizer(tokenizer_file)
    require_compilable(tokenizer_json)
    get_transducer = cache_per_worker(docs.sparkSession, tokenizer_json, Transducer)

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_texts(batch["text"], _SLICE_BYTES):
                yield _build_chunk_maps(get_transducer(), batch[rows], chunk_chars)

    chunks = checkpoint(
        prepare_for_encoding(select_texts_with_unique_ids(docs)).mapInArrow(
            map_chunks, _CHUNKS_DDL
        )
    )
    scanned = chunks.filter("n_chunks = 1").union(
        _prefix_scan(chunks.filter("n_chunks > 1"))
    )
    return scanned.withColumn("n_tokens", col("map")[0]["tokens"]).drop("map")


def _prefix_scan(chunks: DataFrame) -> DataFrame:
    """Compose each state map with all earlier ones in its document, doubling the lag each step."""
    last_chunk = chunks.agg(F.max("chunk")).first()[0] or 0
    doc_window = Window.partitionBy("doc_id").orderBy("chunk")
    for level in range(last_chunk.bit_length()):
        paired = chunks.withColumn("before", lag("map", 1 << level).over(doc_window))
        composed = coalesce(_compose_state_maps(col("before"), col("map")), "map")
        chunks = paired.withColumn("map", composed).drop("before")
    return chunks


def _compose_state_maps(first: Column, second: Column) -> Column:
    def compose_transition(transition: Column) -> Column:
        next_transition = second[transition["exit"]]
        tokens = transition["tokens"] + next_transition["tokens"]
        return struct(next_transition["exit"].alias("exit"), tokens.alias("tokens"))

    return transform(first, compose_transition)


def _build_chunk_maps(
    transducer: Transducer, docs: pa.RecordBatch, chunk_chars: int
) -> pa.RecordBatch:
    data, byte_offsets = flatten_to_bytes(docs["text"])
    n_chars = pc.utf8_length(docs["text"]).to_numpy().astype(np.int64)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<i4")
    symbols = np.insert(code_points, np.cumsum(n_chars), END_SYMBOL)
    n_chunks = n_chars // chunk_chars + 1
    doc_idx = parent_indices(n_chunks)
    chunk_idx = concat_ranges(0, n_chunks)
    char_offsets = chunk_idx * chunk_chars
    starts = lengths_to_offsets(n_chars + 1)[doc_idx] + char_offsets
    lengths = np.minimum(n_chars[doc_idx] + 1 - char_offsets, chunk_chars)
    n_warmup = np.minimum(char_offsets, _WARMUP_CHARS)
    predictions = transducer.run(
        symbols, starts - n_warmup, n_warmup, [START_STATE] * len(starts)
    )
    group_keys = [
        (doc, state) for doc, (state, _) in zip(doc_idx.tolist(), predictions)
    ]
    state_maps = _compute_state_maps(transducer, symbols, starts, lengths, group_keys)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "n_bytes": np.diff(byte_offsets)[doc_idx],
            "n_chunks": n_chunks[doc_idx],
            "chunk": chunk_idx,
            "map": pa.array(state_maps, _STATE_MAP_TYPE),
        }
    )


def _compute_state_maps(
    transducer: Transducer,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_keys: list[tuple[int, State]],
) -> list[list[tuple[int, int]]]:
    """Run each chunk from its predicted state, then from any other exit state of its predecessor.

    Chunks are grouped by document and predicted state. Each group shares its entry states, so even
    periodic text, which never recovers from a misprediction, converges in a few passes.
    """
    chunks_by_group = defaultdict(list)
    for chunk, key in enumerate(group_keys):
        chunks_by_group[key].append(chunk)
    entry_states = {
        (doc, predicted): {predicted: 0} for doc, predicted in chunks_by_group
    }
    state_maps = [[] for _ in group_keys]
    pending = [(chunk, predicted) for chunk, (_, predicted) in enumerate(group_keys)]
    while pending:
        chunks, states = map(list, zip(*pending))
        pending = []
        results = transducer.run(symbols, starts[chunks], lengths[chunks], states)
        for chunk, (state, tokens) in zip(chunks, results):
            # A text's last chunk exits in the start state, the entry state of every first chunk.
            next_key = group_keys[(chunk + 1) % len(group_keys)]
            state_indices = entry_states[next_key]
            if state not in state_indices:
                state_indices[state] = len(state_indices)
                pending += [(member, state) for member in chunks_by_group[next_key]]
            state_maps[chunk].append((state_indices[state], tokens))
    return state_maps
