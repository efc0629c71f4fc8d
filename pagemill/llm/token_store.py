"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, while block compression prevents random access. A
dictionary trained on the corpus solves both problems. A store is a directory containing:

    dictionary.zdict   trained on id arrays; empty if the corpus was too small to train on
    shard-NNNNNN.bin   `MAGIC`, the dictionary's SHA-256, then a zstandard frame per document
    index-*/           Parquet: doc_id, start, n_tokens, shard, offset, n_bytes
    manifest.json      id type, end id, dictionary hash, totals and the index's name; written last

Documents are sorted by ascending id within and across shards. A frame holds its document's token
ids as little-endian unsigned integers: 16-bit if the vocabulary fits, otherwise 32-bit.
"""

import hashlib
import itertools
import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring
from tokenizers import Tokenizer

from pagemill.errors import MissingInputError, OutputExistsError, PagemillError
from pagemill.llm.batches import lengths_to_offsets, flatten_to_bytes, slice_by_size
from pagemill.llm.documents import (
    compute_range_boundaries,
    select_texts_with_unique_ids,
)
from pagemill.llm.tokenizer import (
    Encoder,
    prepare_for_encoding,
    serialize_token_ids,
    read_tokenizer,
)
from pagemill.operators.relational import JOIN_ROW_BYTES, draw, with_join_hint
from pagemill.runtime import checkpoint, cache_per_worker, create_small_dataframe
from pagemill.sources import storage
from pagemill.sources.file_tree import Tree

Serializer = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

MAGIC = b"PMTOKS01"

SHARD_DOCS = 250_000
DICTIONARY_BYTES = 64 << 10
COMPRESSION_LEVEL = 3

# Dictionary training sample: the number of documents, and the maximum bytes used from each.
SAMPLE_DOCS = 2_000
SAMPLE_BYTES = 4 << 10

_DICTIONARY_FILE = "dictionary.zdict"
_INDEX_DDL = (
    "doc_id long, start long, n_tokens long, shard int, offset long, n_bytes long"
)
_TOKENS_PER_READ = 1 << 21


class DictionaryMismatchError(PagemillError):
    """Raised when a store's dictionary differs from the one used to compress its frames."""


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read a token store."""

    id_type: str
    end_id: int
    dictionary_sha256: str
    tokenizer_sha256: str
    n_shards: int
    n_docs: int
    n_tokens: int
    index: str


def write_token_store(
    docs: DataFrame,
    location: str,
    end_id: int,
    tokenizer_file: str | None = None,
    shard_docs: int = SHARD_DOCS,
    sample_docs: int = SAMPLE_DOCS,
) -> Manifest:
    """Tokenize each text without truncation, append `end_id`, and write a new store at `location`.

    A null or empty text is stored as just `end_id`. Null and duplicate ids are handled as in
    `deduplicate_by_id`, and empty input produces a valid, empty store. Only compressed frames are
    shuffled. A committed store is never overwritten; an interrupted write can be retried.
    """
    spark = docs.sparkSession
    if storage.exists(spark, f"{location}/manifest.json"):
        raise OutputExistsError(f"there is a token store at {location} already")
    tree = Tree.at(spark, location)
    texts = select_texts_with_unique_ids(docs)
    tokenizer_json = read_tokenizer(tokenizer_file)
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"
    get_encoder = cache_per_worker(spark, tokenizer_json, Encoder)

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, n_tokens in get_encoder().encode(batch["text"], end_id):
                arrays = [
                    batch["doc_id"][rows],
                    n_tokens,
                    serialize_token_ids(ids, n_tokens, id_type),
                ]
                yield pa.record_batch(arrays, ["doc_id", "n_tokens", "ids"])

    n_docs = texts.count()
    dictionary = _train_dictionary(texts, serialize, n_docs, sample_docs)
    tree.write(_DICTIONARY_FILE, dictionary)
    n_ranges = max(
        math.ceil(n_docs / shard_docs), spark.sparkContext.defaultParallelism
    )
    boundaries = compute_range_boundaries(texts, n_docs, n_ranges)
    frames = _build_sharded_frames(texts, serialize, dictionary, boundaries)
    header = _build_header(dictionary)
    index_rows = checkpoint(
        frames.mapInArrow(
            lambda batches: _write_shard(batches, tree, header), _INDEX_DDL
        )
    )
    index_name = f"index-{uuid.uuid4().hex}"
    manifest = Manifest(
        id_type=id_type,
        end_id=end_id,
        dictionary_sha256=hashlib.sha256(dictionary).hexdigest(),
        tokenizer_sha256=hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        n_shards=len(boundaries) + 1,
        n_docs=n_docs,
        n_tokens=_write_index(index_rows, f"{location}/{index_name}"),
        index=index_name,
    )
    storage.commit_json(spark, f"{location}/manifest.json", asdict(manifest))
    return manifest


def read_manifest(spark: SparkSession, location: str) -> Manifest:
    """Read the manifest of a committed store."""
    if not storage.exists(spark, f"{location}/manifest.json"):
        raise MissingInputError(f"there is no finished token store at {location}")
    return Manifest(**storage.read_json(spark, f"{location}/manifest.json"))


def read_token_store(
    spark: SparkSession, location: str, wanted: Column | None = None
) -> DataFrame:
    """Return `doc_id, start, n_tokens` and `ids` (little-endian uint32) for each document.

    `start` is the total token count of all preceding documents. `wanted` is a predicate on the
    index, such as `col("doc_id") == 7`; only matching documents are read. A corrupt frame fails the
    job.
    """
    manifest = read_manifest(spark, location)
    tree = Tree.at(spark, location)
    dictionary = tree.read(_DICTIONARY_FILE) or b""
    if hashlib.sha256(dictionary).hexdigest() != manifest.dictionary_sha256:
        raise DictionaryMismatchError(f"the dictionary at {location} has changed")

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, offset, n_bytes = (
                batch[c].to_numpy() for c in ("shard", "offset", "n_bytes")
            )
            has_gap = (np.diff(shard) != 0) | (np.diff(offset) != n_bytes[:-1])
            for start, end in itertools.pairwise(
                [0, *np.flatnonzero(has_gap) + 1, len(shard)]
            ):
                yield from _read_adjacent(
                    batch[start:end], tree, dictionary, manifest.id_type
                )

    index = spark.read.schema(_INDEX_DDL).parquet(f"{location}/{manifest.index}")
    filtered = index if wanted is None else index.filter(wanted)
    by_shard = filtered.repartitionById(
        manifest.n_shards, "shard"
    ).sortWithinPartitions("offset")
    return by_shard.mapInArrow(
        read_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def _train_dictionary(
    texts: DataFrame, serialize: Serializer, n_docs: int, sample_docs: int
) -> bytes:
    sampled_ids = draw(texts.select("doc_id"), n_docs, sample_docs)
    sample = texts.join(
        with_join_hint(sampled_ids, sample_docs * JOIN_ROW_BYTES), "doc_id", "left_semi"
    )
    encoded = prepare_for_encoding(sample).mapInArrow(
        serialize, "doc_id long, n_tokens long, ids binary"
    )
    truncated = encoded.withColumn("ids", substring("ids", 1, SAMPLE_BYTES))
    arrays = truncated.toArrow().sort_by("doc_id")["ids"].to_pylist()
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, arrays, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_sharded_frames(
    texts: DataFrame, serialize: Serializer, dictionary: bytes, boundaries: np.ndarray
) -> DataFrame:
    """Return each document's compressed `frame`, sorted by id, with one partition per `shard`."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            _load_dictionary(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        for batch in serialize(batches):
            frames = [compressor.compress(ids.as_buffer()) for ids in batch["ids"]]
            shard = np.searchsorted(
                boundaries, batch["doc_id"].to_numpy(), "right"
            ).astype(np.int32)
            compressed = batch.drop_columns("ids").append_column(
                "frame", pa.array(frames)
            )
            yield compressed.append_column("shard", pa.array(shard))

    schema = "doc_id long, n_tokens long, frame binary, shard int"
    frames = prepare_for_encoding(texts).mapInArrow(compress, schema)
    return frames.repartitionById(len(boundaries) + 1, "shard").sortWithinPartitions(
        "doc_id"
    )


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _shard_name(batch: pa.RecordBatch) -> str:
    return f"shard-{batch['shard'][0].as_py():06d}.bin"


def _write_shard(
    batches: Iterator[pa.RecordBatch], tree: Tree, header: bytes
) -> Iterator[pa.RecordBatch]:
    """Write one shard's frames and yield their index rows, with `start` relative to the shard."""
    if (first_batch := next(batches, None)) is None:
        return
    with tree.create(_shard_name(first_batch), uuid.uuid4().hex) as stream:
        start, offset = 0, stream.write(header)
        for batch in itertools.chain([first_batch], batches):
            data, frame_offsets = flatten_to_bytes(batch["frame"])
            starts = start + lengths_to_offsets(batch["n_tokens"].to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": starts[:-1],
                    "n_tokens": batch["n_tokens"],
                    "shard": batch["shard"],
                    "offset": offset + frame_offsets[:-1],
                    "n_bytes": np.diff(frame_offsets),
                }
            )
            start, offset = starts[-1], offset + stream.write(data)


def _write_index(index_rows: DataFrame, location: str) -> int:
    """Write the index with `start` as a global token offset, and return the total token count."""
    totals = sorted(index_rows.groupBy("shard").sum("n_tokens").collect())
    token_offsets = list(
        itertools.accumulate((n_tokens for _, n_tokens in totals), initial=0)
    )
    rows = [(shard, offset) for (shard, _), offset in zip(totals, token_offsets)]
    shards = create_small_dataframe(
        index_rows.sparkSession, rows, "shard int, before long"
    )
    index = index_rows.join(with_join_hint(shards, len(rows) * JOIN_ROW_BYTES), "shard")
    index = index.withColumn("start", col("start") + col("before"))
    index.select(*index_rows.columns).write.parquet(location)
    return token_offsets[-1]


def _read_adjacent(
    docs: pa.RecordBatch, tree: Tree, dictionary: bytes, id_type: str
) -> Iterator[pa.RecordBatch]:
    """Decode contiguous documents from one shard, coalescing them into a few large reads."""
    header = _build_header(dictionary)
    decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
    with tree.open(_shard_name(docs)) as shard:
        if shard.read(len(header)) != header:
            raise DictionaryMismatchError(
                f"{_shard_name(docs)} belongs to another dictionary"
            )
        for rows in slice_by_size(docs["n_tokens"].to_numpy(), _TOKENS_PER_READ):
            offsets = lengths_to_offsets(docs["n_bytes"][rows].to_numpy()).tolist()
            data = shard.read_at(offsets[-1], docs["offset"][rows.start].as_py())
            arrays = [
                decompressor.decompress(data[a:b])
                for a, b in itertools.pairwise(offsets)
            ]
            ids = np.frombuffer(b"".join(arrays), id_type)
            n_tokens = np.array([len(array) // ids.itemsize for array in arrays])
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"][rows],
                    "start": docs["start"][rows],
                    "n_tokens": n_tokens,
                    "ids": serialize_token_ids(ids, n_tokens),
                }
            )
