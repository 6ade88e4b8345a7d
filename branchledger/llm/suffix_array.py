"""Two-stage suffix sorting (Itoh and Tanaka, 1999) and LCP arrays for the bytes of one bucket."""

from __future__ import annotations

import numpy as np

from branchledger.llm.arrays import ranges, run_starts


def pack_uint64_prefixes(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Pack the eight bytes at each position into an order-preserving uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, ">u8", padded, strides=(1,))


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of `data`, sorted by at least the first `depth` bytes.

    Only S-type suffixes (those smaller than their successor, about half) are sorted by comparison.
    They go at the tail of the bucket for their first byte. A single scan over the buckets then
    induces the order of the L-type suffixes, each of which is larger than its successor and is
    therefore visited after it.
    """
    suffix_array = np.empty(len(data), np.int64)
    if not len(data):
        return suffix_array
    is_s_type = _is_s_type(data)
    s_suffixes = _sort_by_prefix(data, np.flatnonzero(is_s_type), depth)

    bucket_sizes = np.bincount(data, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    suffix_array[ranges(bucket_ends - s_counts, s_counts)] = s_suffixes
    next_free = bucket_ends - bucket_sizes

    def append_to_buckets(suffixes: np.ndarray) -> None:
        first_bytes = data[suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[ranges(next_free, counts)] = suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += counts

    def induce(scanned: np.ndarray) -> None:
        predecessors = scanned[scanned > 0] - 1
        append_to_buckets(predecessors[~is_s_type[predecessors]])

    append_to_buckets(np.array([len(data) - 1]))
    for byte in np.flatnonzero(bucket_sizes):
        cursor = bucket_ends[byte] - bucket_sizes[byte]
        # A run of identical bytes appends to the bucket that is currently being scanned.
        while cursor < next_free[byte]:
            start, cursor = cursor, next_free[byte]
            induce(suffix_array[start:cursor])
        induce(suffix_array[cursor : bucket_ends[byte]])
    return suffix_array


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous entry, up to `depth` bytes."""
    prefixes = pack_uint64_prefixes(data, depth).astype(np.uint64)
    powers = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    lengths = np.zeros(len(suffixes), np.int64)
    matching = np.arange(1, len(suffixes))
    for offset in range(0, depth, 8):
        diff_bits = (
            prefixes[suffixes[matching] + offset]
            ^ prefixes[suffixes[matching - 1] + offset]
        )
        lengths[matching] += 8 - np.searchsorted(powers, diff_bits, side="right")
        matching = matching[diff_bits == 0]
    remaining = len(data) - np.maximum(suffixes, np.roll(suffixes, 1))
    return np.minimum(lengths, np.minimum(remaining, depth))


def _is_s_type(data: np.ndarray) -> np.ndarray:
    starts = run_starts(data)
    is_s_run = np.append(data[starts[:-1]] < data[starts[1:]], False)
    return np.repeat(is_s_run, np.diff(starts, append=len(data)))


def _sort_by_prefix(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes a few bytes per pass, re-sorting only those that are still tied."""
    prefixes = pack_uint64_prefixes(data, depth).astype(np.uint64)
    tied = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    offset = 0
    while len(tied) and offset < depth:
        step = (64 - int(group_ids[-1]).bit_length()) // 8
        tied_suffixes = suffixes[tied]
        keys = prefixes[tied_suffixes + offset] >> (64 - 8 * step) | group_ids << (
            8 * step % 64
        )
        order = np.argsort(keys)
        suffixes[tied], keys = tied_suffixes[order], keys[order]

        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        group_ids = np.cumsum(is_boundary[still_tied], dtype=np.uint64)
        offset += step
    return suffixes
