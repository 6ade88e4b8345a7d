"""Suffix-array deduplication of byte strings that already occur in an earlier document.

The suffix array of a large corpus does not fit on one machine, so it is partitioned into buckets
such that equal strings always land in the same bucket:

1. Each window of the minimum match length has an anchor (a minimizer), a substring chosen by
   content alone. Consecutive windows with the same anchor form a segment.
2. A count-min sketch of the anchors filters out segments that cannot have a match.
3. The remaining segments are partitioned by anchor. To avoid skew, the windows of a hot anchor are
   routed individually, by a hash of the whole window.
4. Each bucket sorts the suffixes of its segments. Adjacent suffixes with a long enough common
   prefix are duplicates, and the one with the minimum id counts as the first occurrence.

Hashes are used only for routing. Every match is verified on the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Generator
from functools import partial
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from branchledger.llm.arrays import (
    SPANS_TYPE,
    combine_hashes,
    merge_windows,
    factorize,
    lengths_to_offsets,
    ranges,
    hash_to_range,
)
from branchledger.llm.blocks import BLOCK_BYTES, MAX_DOC_ID, Block, BlockedCorpus
from branchledger.llm.count_min import MAX_COUNT, CountMinSketch
from branchledger.llm.lookups import MinIdBucket, Lookup
from branchledger.llm.suffix_array import (
    compute_lcp_array,
    pack_uint64_prefixes,
    sort_suffixes,
)

MIN_BYTES = 50
HOT_ANCHOR_COUNT = MAX_COUNT
# Bytes scanned or sorted at a time, chosen to keep the working arrays in the CPU cache.
TILE_BYTES = 1 << 17

_RESULT_SCHEMA = f"kept binary, n_bytes long, spans {SPANS_TYPE}"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor_count: int = HOT_ANCHOR_COUNT,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes found in a document with a smaller id.

    Texts are UTF-8. Matches never cross document boundaries and are computed on the original input,
    not on the deduplicated text. Returns `doc_id`, the `kept` bytes (which may be cut in the middle
    of a character), the input length `n_bytes`, and the maximal removed `spans` (zero-based and
    end-exclusive). `block_bytes` and `hot_anchor_count` only affect partitioning.

    Null, empty and short texts have nothing removed. Rows with the same id are not deduplicated
    against each other, so repeats within a document are preserved. Null ids sort last.
    """
    if min_bytes < 1:
        raise ValueError("a match needs at least one byte")
    shape = _WindowConfig(min_bytes, choices=min(32, min_bytes // 2 + 1))
    corpus = BlockedCorpus.of(docs, block_bytes)
    anchors_per_block = 2 * corpus.bytes_per_block // (shape.choices + 1)
    sketch = CountMinSketch(
        corpus.blocks, anchors_per_block, thresholds=(2, hot_anchor_count)
    )
    bucket_factories = [sketch.new_shard, partial(_SuffixBucket, shape)]
    return corpus.run(
        partial(_deduplicate_block, shape, sketch), bucket_factories, _RESULT_SCHEMA
    )


class _WindowConfig(NamedTuple):
    """The window size in bytes and the number of candidate anchor positions per window."""

    window: int
    choices: int

    @property
    def anchor(self) -> int:
        return self.window - self.choices + 1

    @property
    def longest_segment(self) -> int:
        return self.window + self.choices - 1

    @property
    def segment_type(self) -> np.dtype:
        """The segment dtype. `lane` holds extra routing hash bits to subpartition a bucket."""
        return np.dtype(
            [("lane", "u1"), ("windows", "u1"), ("bytes", "u1", self.longest_segment)]
        )

    def is_filled(self, window_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the non-padding bytes in each segment."""
        sizes = np.arange(self.choices + 1) + self.window - 1
        return (np.arange(self.longest_segment) < sizes[:, None])[window_counts]


def _deduplicate_block(
    shape: _WindowConfig, sketch: CountMinSketch, block: Block
) -> Generator[Lookup, np.ndarray, list]:
    prefixes = pack_uint64_prefixes(block.data)
    starts, window_counts, anchors = _find_segments(shape, prefixes, block.offsets)
    hashes = _hash_strings(prefixes, anchors, shape.anchor)

    levels = yield from sketch.levels(hashes)
    is_shared, is_hot = levels == 1, levels == 2
    hot_starts = ranges(starts[is_hot], window_counts[is_hot])
    starts = np.concatenate([starts[is_shared], hot_starts])
    window_counts = np.concatenate([window_counts[is_shared], np.ones_like(hot_starts)])
    hashes = np.concatenate(
        [hashes[is_shared], _hash_strings(prefixes, hot_starts, shape.window)]
    )

    padded = np.concatenate([block.data, np.zeros(shape.longest_segment, np.uint8)])
    content = sliding_window_view(padded, shape.longest_segment)[starts]
    segments = np.empty(len(starts), shape.segment_type)
    segments["lane"], segments["windows"] = hashes.astype(np.uint8), window_counts
    segments["bytes"] = content * shape.is_filled(window_counts)
    ids = block.ids[np.searchsorted(block.offsets, starts, side="right") - 1]
    codes, first_indices = factorize(segments)
    records = MinIdBucket.claims(segments.take(first_indices), ids[first_indices])

    duplicate_masks = yield Lookup(
        hash_to_range(hashes[first_indices], sketch.shards), records
    )
    masks = np.where(
        ids > records["id"][codes], (1 << window_counts) - 1, duplicate_masks[codes]
    )
    bits = np.flatnonzero(
        np.unpackbits(masks.astype("<u4").view(np.uint8), bitorder="little")
    )
    spans = merge_windows(
        np.sort(starts[bits >> 5] + (bits & 31)), shape.window, block.offsets
    )
    deduplicated = spans.cut_from(block.data, block.offsets)
    return [deduplicated, np.diff(block.offsets), spans.by_row(block.offsets)]


def _find_segments(
    shape: _WindowConfig, prefixes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's start offset, window count and anchor position."""
    total_windows = max(len(prefixes) - shape.window + 1, 0)
    chunks = [np.empty((2, 0), np.int64)]
    previous_anchor = -1
    for tile_start in range(0, total_windows, TILE_BYTES):
        tile_end = min(tile_start + TILE_BYTES, total_windows)
        anchors = tile_start + _choose_anchors(
            shape, prefixes[tile_start : tile_end + shape.choices - 1]
        )
        is_start = np.diff(anchors, prepend=previous_anchor) != 0
        is_start[
            offsets[(offsets >= tile_start) & (offsets < tile_end)] - tile_start
        ] = True
        starts = np.flatnonzero(is_start)
        chunks.append(np.stack([tile_start + starts, anchors[starts]]))
        previous_anchor = anchors[-1]

    starts, anchors = np.concatenate(chunks, axis=1)
    text_ends = np.repeat(offsets[1:], np.diff(np.searchsorted(starts, offsets)))
    window_counts = np.minimum(
        np.diff(starts, append=total_windows), text_ends - shape.window + 1 - starts
    )
    in_bounds = window_counts > 0
    return starts[in_bounds], window_counts[in_bounds], anchors[in_bounds]


def _choose_anchors(shape: _WindowConfig, prefixes: np.ndarray) -> np.ndarray:
    """Return each window's anchor position: the leftmost candidate with the lowest prefix hash."""
    keys = prefixes.astype(np.uint64)
    keys >>= 8 * max(8 - shape.anchor, 0)
    keys *= np.uint64(0x9E3779B97F4A7C15)
    keys &= np.uint64(0xFFFFFFFF00000000)
    keys |= np.arange(len(keys), dtype=np.uint64)
    covered = 1
    while covered < shape.choices:
        step = min(covered, shape.choices - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & np.uint64(0xFFFFFFFF)).view(np.int64)


def _hash_strings(prefixes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(0, size, 8):
        hashes = combine_hashes(
            hashes, prefixes[starts + offset] >> 8 * max(offset + 8 - size, 0)
        )
    return hashes


class _SuffixBucket(MinIdBucket):
    """A bucket that returns, per segment, a bitmask of the windows also seen with a smaller id."""

    answer_type = np.dtype("<u4")

    def __init__(self, shape: _WindowConfig) -> None:
        super().__init__(shape.segment_type)
        self.shape = shape
        self.first_ids: np.ndarray | None = None

    def answer(self, records: np.ndarray) -> np.ndarray:
        if self.first_ids is None:
            self.first_ids = self._match_all()
        is_duplicate = self.first_ids[self.places(records)] < records["id"][:, None]
        return np.packbits(is_duplicate, bitorder="little").view(self.answer_type)

    def _match_all(self) -> np.ndarray:
        """Return the minimum id with identical bytes for each window of each stored segment."""
        segments = self.held["key"].copy().view(self.shape.segment_type)
        first_ids = np.full((len(segments), 32), MAX_DOC_ID)
        tiles = segments["lane"].astype(np.int64) % math.ceil(
            segments.nbytes / TILE_BYTES
        )
        for tile in np.unique(tiles):
            indices = np.flatnonzero(tiles == tile)
            window_counts = segments["windows"][indices].astype(np.int64)
            data = segments["bytes"][indices][self.shape.is_filled(window_counts)]
            starts = ranges(
                lengths_to_offsets(window_counts + self.shape.window - 1)[:-1],
                window_counts,
            )
            ids = np.repeat(self.held["id"][indices], window_counts)
            min_ids = _min_id_per_string(data, starts, ids, self.shape.window)
            first_ids.ravel()[ranges(32 * indices, window_counts)] = min_ids
        return first_ids


def _min_id_per_string(
    data: np.ndarray, starts: np.ndarray, ids: np.ndarray, size: int
) -> np.ndarray:
    """For each `size`-byte substring at `starts`, return the minimum id among equal substrings."""
    index_by_offset = np.full(len(data), -1, np.int32)
    index_by_offset[starts] = np.arange(len(starts))
    order = index_by_offset[sort_suffixes(data, size)]
    order = order[order >= 0]
    group_starts = np.flatnonzero(compute_lcp_array(data, starts[order], size) < size)
    min_ids = np.empty_like(ids)
    group_min_ids = np.minimum.reduceat(ids[order], group_starts)
    min_ids[order] = np.repeat(group_min_ids, np.diff(group_starts, append=len(ids)))
    return min_ids
