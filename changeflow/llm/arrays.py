"""NumPy helpers for batches of texts.

A batch is stored as a flat array of the items from all texts plus an ``offsets`` array. The items
of text ``i`` are in the slice ``offsets[i]:offsets[i + 1]``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment and the two multipliers.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


class Words(NamedTuple):
    """Byte spans delimited by ASCII whitespace. Word ``i`` is ``data[begins[i]:ends[i]]``."""

    data: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        if not len(self.begins):
            return np.empty(0, np.uint64)
        lengths = self.ends - self.begins
        num_chunks = (lengths + 7) // 8
        first_chunk = lengths_to_offsets(num_chunks)[:-1]
        pos = np.repeat(self.begins - 8 * first_chunk, num_chunks) + 8 * np.arange(
            num_chunks.sum()
        )
        bytes_left = np.repeat(self.ends, num_chunks) - pos
        excess_bits = (8 * np.maximum(8 - bytes_left, 0)).astype(np.uint64)
        values = mix64(
            sliding_uint64(self.data)[pos] >> excess_bits
        ) + bytes_left.astype(np.uint64)
        return np.add.reduceat(mix64(values), first_chunk)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        if not len(self.begins):
            return pa.array([], pa.large_binary())
        words_and_gaps = binary_array(
            self.data, np.column_stack([self.begins, self.ends]).ravel()
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as integer codes, valid only within this batch."""
        return factorize(self.strings())


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Texts must be non-null."""
    data, offsets = flat_bytes(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    begins = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(data, begins, ends, np.searchsorted(begins, offsets))


def flat_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of an Arrow string or binary array."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the items between consecutive offsets."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * items.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a big-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, one code per distinct value."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each item belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per text."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values. Distinct inputs never collide."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_FIRST)
    values ^= values >> 27
    values *= np.uint64(_MIX_SECOND)
    values ^= values >> 31
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values in ``log(width)`` passes."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    hashes, span = values.astype(np.uint64), 1
    for bit in f"{width:b}"[1:]:
        hashes = hashes[:-span] * np.uint64(pow(_GOLDEN, span, 2**64)) + hashes[span:]
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN) + values[span:]
            span += 1
    return mix64(hashes)
