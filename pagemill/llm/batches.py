"""Array helpers for the steps that work through Arrow batches of texts inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text that is worked on at a time. Working arrays are some ten times as large.
SLICE_BYTES = 1 << 20

# 2^64 divided by the golden ratio, and the multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the n + 1 positions that separate them."""
    _, offsets, data = (wide := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Runs of rows whose sizes add up to `budget` at most. A larger row is a run of its own."""
    bounds, first = lengths_to_offsets(sizes), 0
    while first < len(sizes):
        end = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + budget, "right")) - 1
        )
        yield slice(first, end)
        first = end


def slice_texts(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about `budget` bytes."""
    return slice_by_size(np.diff(flatten_to_bytes(texts)[1]), budget)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of `range(start, start + length)` for each pair."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of `values` as one list each."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Consecutive runs of the bytes of `data` as one binary value each."""
    offsets = pa.array(lengths_to_offsets(lengths), pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, so that each bit depends on all."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def is_visible(data: np.ndarray) -> np.ndarray:
    """Which bytes are neither a space nor one of the controls from tab to carriage return."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """The words of some texts, as spans of their joint bytes. `counts` has the words per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, in_word=is_visible) -> "Words":
        """The longest runs of bytes within a text for which `in_word` holds."""
        data, bounds = flatten_to_bytes(texts)
        inside = in_word(data)
        continues = np.zeros(len(data) + 1, bool)
        continues[1:-1] = inside[:-1] & inside[1:]
        continues[bounds] = False
        starts = np.flatnonzero(inside & ~continues[:-1])
        ends = np.flatnonzero(inside & ~continues[1:]) + 1
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, bounds)))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, read eight bytes at a time."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        eight_from = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_limbs = (self.ends - self.starts + 7) // 8
        place = concat_ranges(0, n_limbs)
        at = np.repeat(self.starts, n_limbs) + 8 * place
        size = np.minimum(np.repeat(self.ends, n_limbs) - at, 8)
        shape = (8 * place + size).astype(np.uint64) * GOLDEN_RATIO_64
        limbs = mix64((eight_from[at] & _LOW_BYTE_MASKS[size]) + shape)
        return np.add.reduceat(limbs, lengths_to_offsets(n_limbs)[:-1])

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first and last word of every run of `length` words, and the runs per text.

        A text with fewer words has one shingle, all of them; one without words has none.
        """
        counts = np.where(self.counts, np.maximum(self.counts - length + 1, 1), 0)
        first = concat_ranges(lengths_to_offsets(self.counts)[:-1], counts)
        return (
            first,
            first + np.repeat(np.minimum(self.counts, length), counts) - 1,
            counts,
        )

    def shingle_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """A rolling 64-bit hash of each of the `shingles`, and their number per text."""
        first, last, counts = self.shingles(length)
        n_words = len(self.starts)
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
        sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.hashes() * np.cumprod(np.full(n_words, GOLDEN_RATIO_64)), out=sums[1:]
        )
        realign = np.cumprod(np.full(n_words, inverse))[first]
        return mix64((sums[last + 1] - sums[first]) * realign), counts
