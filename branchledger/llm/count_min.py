"""A count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus.

The sketch is partitioned into fixed-size shards, with all counters for a key in the same shard.
Each block of documents sketches its own keys, and the shuffle merges these partial sketches by
shard, so the full sketch is never collected or broadcast.

A block updates only a few counters, so its sketch is shuffled in sparse form with 32 bits per
entry: 28 to select the counters and 4 for the count, rounded up to a power of two. Rounding and
collisions can only cause overestimates.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from typing import NamedTuple

import numpy as np

from branchledger.llm.arrays import mix_hashes, hash_to_range
from branchledger.llm.lookups import Lookup

# With these settings, about 1% of keys that occur once are falsely reported as repeated.
DEPTH = 3
COUNTERS_PER_KEY = 4
COUNT_BITS = 4
MAX_COUNT = 1 << 15
# Used to size a sketch with one key per word. Shorter words only make overestimates more frequent.
BYTES_PER_WORD = 6


class CountMinSketch(NamedTuple):
    """Sketch dimensions and the ascending count thresholds to test, each at most `MAX_COUNT`."""

    shards: int
    keys_per_shard: int
    thresholds: tuple[int, ...]

    def levels(self, keys: np.ndarray) -> Generator[Lookup, np.ndarray, np.ndarray]:
        """Count a block's hashed keys and return how many thresholds each reaches corpus-wide."""
        unique_keys, inverse, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        exponents = np.frexp(np.minimum(counts, MAX_COUNT) - 1)[1].astype(np.uint32)
        entries = unique_keys.astype(np.uint32) << COUNT_BITS | exponents
        levels = yield Lookup(hash_to_range(unique_keys, self.shards), entries)
        return levels[inverse]

    def new_shard(self) -> CounterShard:
        return CounterShard(
            COUNTERS_PER_KEY * max(self.keys_per_shard, 1), self.thresholds
        )


class CounterShard:
    """One shard of the merged sketch.

    Counters are floats, which stay exact well beyond `MAX_COUNT` and never wrap around.
    """

    record_type = np.dtype(np.uint32)
    answer_type = np.dtype(np.uint8)

    def __init__(self, width: int, thresholds: tuple[int, ...]) -> None:
        self.width = width
        self.thresholds = thresholds
        self.counters = np.zeros((DEPTH, width), np.float32)

    def add(self, records: np.ndarray) -> None:
        counts = (1 << (records & (2**COUNT_BITS - 1))).astype(np.float32)
        for row, buckets in zip(self.counters, self._cells(records)):
            np.add.at(row, buckets, counts)

    def answer(self, records: np.ndarray) -> np.ndarray:
        row_counts = [
            row[buckets] for row, buckets in zip(self.counters, self._cells(records))
        ]
        estimates = np.minimum.reduce(row_counts)
        return sum(
            (estimates >= threshold).view(np.uint8) for threshold in self.thresholds
        )

    def _cells(self, records: np.ndarray) -> Iterator[np.ndarray]:
        hashes = mix_hashes((records >> COUNT_BITS).astype(np.uint64))
        step = hashes << 32
        for _ in range(DEPTH):
            yield hash_to_range(hashes, self.width)
            hashes += step
