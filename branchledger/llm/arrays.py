"""Executor-side array utilities: Arrow/NumPy conversion, ragged ranges, tokenization and hashing.

A ragged array is a pair of flat values and offsets, with one more offset than there are rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

SPANS_TYPE = "array<struct<start:long,end:long>>"


def unpack_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row of a ragged array into one binary value holding its raw bytes."""
    values = np.ascontiguousarray(values)
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_arrow_keys(values: np.ndarray) -> pa.Array:
    """Convert fixed-width values to an array type that Arrow can hash."""
    if values.dtype.kind in "iu":
        return pa.array(values)
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(values.itemsize), len(values), [None, data])


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's code, assigned in order of appearance, and each code's first index."""
    codes = to_arrow_keys(values).dictionary_encode().indices.to_numpy()
    return codes, run_starts(np.maximum.accumulate(codes))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    return mix_hashes(first * np.uint64(0x9E3779B97F4A7C15) + second)


def hash_to_range(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map hashes uniformly to the range [0, `size`) using their upper 32 bits."""
    return ((hashes >> 32) * np.uint64(size) >> 32).view(np.int64)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of `window_size` hashes in a logarithmic number of passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, each with its byte offset and its index into `distinct`."""

    starts: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray
    distinct: list[bytes]

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two independent 64-bit hashes for each word."""
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, self.distinct)), np.uint64
        )
        return digests[0::2][self.numbers], digests[1::2][self.numbers]


def split_words(data: np.ndarray, offsets: np.ndarray) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    words = pack_binary(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    return TokenizedTexts(
        starts, words.indices.to_numpy(), np.searchsorted(starts, offsets), vocabulary
    )


class Spans(NamedTuple):
    """Sorted, disjoint ranges over the flat values of a ragged array, with their row indices."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def totals(self, row_count: int) -> np.ndarray:
        """Return the total span length in each row."""
        return np.bincount(self.rows, self.ends - self.starts, row_count).astype(
            np.int64
        )

    def cut_from(self, data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of each row with the spans removed."""
        span_bounds = np.column_stack([self.starts, self.ends]).ravel()
        segment_bounds = np.concatenate([[0], span_bounds, [len(data)]])
        keep_mask = np.repeat(
            np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds)
        )
        return pack_binary(
            data[keep_mask], offsets - lengths_to_offsets(self.totals(len(offsets) - 1))
        )

    def by_row(self, offsets: np.ndarray) -> pa.ListArray:
        """Return each row's `(start, end)` pairs, relative to the start of that row."""
        row_starts = offsets[self.rows]
        pairs = pa.StructArray.from_arrays(
            [self.starts - row_starts, self.ends - row_starts], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(self.rows, np.arange(len(offsets))), pairs
        )


def merge_windows(starts: np.ndarray, window_size: int, offsets: np.ndarray) -> Spans:
    """Merge overlapping or adjacent windows within each row. `starts` must be sorted ascending."""
    row_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > window_size) | (
        row_indices[1:] != row_indices[:-1]
    )
    return Spans(
        starts[is_boundary[:-1]],
        starts[is_boundary[1:]] + window_size,
        row_indices[is_boundary[:-1]],
    )
