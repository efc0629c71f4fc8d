"""Tokenizer file loading and batch text encoding with the `tokenizers` library."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pagemill.errors import SetupError
from pagemill.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_to_bytes,
    slice_texts,
)
from pagemill.llm.documents import prepare_for_arrow_udf

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"

ENCODE_BATCH_BYTES = 4 << 20

# Each worker caches token ids for the first words it sees, up to this many bytes of words.
WORD_CACHE_BYTES = 8 << 20

# Words concatenated per tokenizer call, since the call overhead exceeds the cost of one word.
_WORDS_PER_TEXT = 256

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_MAY_START_WHITE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON file, defaulting to the byte-level one in `$TOKENIZER_DIR`.

    The file is read on the driver and sent to the executors, so they need no local copy.
    """
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise SetupError(f"name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR}")
        path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    return Path(path).read_text(encoding="utf-8")


def prepare_for_encoding(texts: DataFrame) -> DataFrame:
    """Apply `prepare_for_arrow_udf` and replace invalid UTF-8 sequences with U+FFFD."""
    return prepare_for_arrow_udf(texts).withColumn("text", make_valid_utf8("text"))


def is_plain_byte_level(spec: dict) -> bool:
    """Return whether a tokenizer is a BPE over all bytes, split only by the standard regex."""
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    bpe_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(map(model.get, bpe_options))
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in spec["added_tokens"]
        )
    )


class Encoder:
    """Tokenizer wrapper that caches encoded words and returns the same ids as the library."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        self._by_word = is_plain_byte_level(spec)
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        lengths |= {
            token["id"]: len(token["content"].encode())
            for token in spec["added_tokens"]
        }
        self._token_bytes = np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(
        self, texts: pa.Array, end_id: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, flat ids, ids per text) for each batch, with `end_id` after each text."""
        for rows in slice_texts(texts, ENCODE_BATCH_BYTES):
            words, word_offsets = self._split(texts[rows])
            dict_array = words.dictionary_encode()
            encoded = self._look_up(dict_array.dictionary).take(dict_array.indices)
            offsets = encoded.offsets.to_numpy()[word_offsets]
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
            yield rows, ids, np.diff(offsets).astype(np.int64) + 1

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of `texts`, each with its leading space, and each text's word offset."""
        data, offsets = flatten_to_bytes(texts)
        is_boundary = self._starts_word(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return _split_at_offsets(data, boundaries), np.searchsorted(boundaries, offsets)

    def _starts_word(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mark the positions where text can be split or concatenated without changing its tokens.

        The byte-level regex always starts a pre-token at a space followed by non-whitespace.
        """
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._by_word:
            spaces = np.flatnonzero(data[:-1] == 0x20)
            is_word_start[spaces[~_MAY_START_WHITE_SPACE[data[spaces + 1]]]] = True
            is_word_start[offsets[1:] - 1] = False
        return is_word_start

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding only cache misses. Words must be distinct."""
        positions = pc.index_in(self._known, value_set=words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        cached_ids = self._known_ids.filter(positions.is_valid())
        new_ids = self._encode_each(new_words)
        if self._known.nbytes + new_words.nbytes <= WORD_CACHE_BYTES:
            self._known = pa.concat_arrays([self._known, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate((hits, misses)))
        )

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated batches, then split the ids per word by byte offset."""
        data, offsets = flatten_to_bytes(words)
        is_text_start = ~self._starts_word(data, offsets)[offsets]
        is_text_start[::_WORDS_PER_TEXT] = True
        encoded = [np.empty(0, np.uint32)]
        for text in _split_at_offsets(data, offsets[is_text_start]).to_pylist():
            [encoding] = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            encoded.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(encoded)
        if not self._by_word:
            return to_list_array(ids, np.array([len(part) for part in encoded[1:]]))
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            ),
        )


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def serialize_token_ids(
    ids: np.ndarray, lengths: np.ndarray, dtype: str = "<u4"
) -> pa.BinaryArray:
    """Split `ids` by `lengths` into one binary value per row, little-endian uint32 by default."""
    values = ids.astype(dtype, copy=False)
    return to_binary_array(values, lengths * values.itemsize)
