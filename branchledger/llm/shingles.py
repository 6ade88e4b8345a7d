"""Text similarity over word shingle sets: sketching, candidate filtering and exact verification."""

from __future__ import annotations

from collections.abc import Generator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from branchledger.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    ranges,
    run_starts,
    split_words,
    unpack_binary,
    window_hashes,
)
from branchledger.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from branchledger.llm.corpus import select_id_and_text, map_batches, text_key
from branchledger.llm.count_min import BYTES_PER_WORD, MAX_COUNT, CountMinSketch
from branchledger.llm.lookups import Lookup
from branchledger.llm.set_sketch import (
    REGISTER_DTYPE,
    NUM_REGISTERS,
    JointEstimate,
    sketch_sets,
)

# Maximum probability that a pair at the threshold shares no LSH band. The widest band width that
# meets this limit is used.
MAX_MISS_RATE = 1e-5
PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and minimum Jaccard similarity for two texts to count as near-duplicates.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle yields a single shingle of all its words, and a text with no words yields none.
    """

    min_percent: int = 75
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 10 <= self.min_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "give a similarity from 10 to 100 percent, and at least one word"
            )

    @property
    def band_width(self) -> int:
        def miss_rate(width: int) -> float:
            return (1 - (self.min_percent / 100) ** width) ** (NUM_REGISTERS // width)

        return max(
            width for width in (1, 2, 4, 8, 16) if miss_rate(width) <= MAX_MISS_RATE
        )


def sketch_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Sketch each document, returning `doc_id`, `text_key`, `n_shingles` and `registers`."""

    def sketch_batch(batch: pa.RecordBatch) -> list:
        hashes, offsets = _hash_shingle_sets(
            *unpack_binary(batch["text"]), config.shingle_words
        )
        sketches = sketch_sets(hashes, offsets)
        registers = pack_binary(
            sketches.ravel(), np.arange(len(offsets)) * NUM_REGISTERS
        )
        return [batch["doc_id"], batch["text_key"], np.diff(offsets), registers]

    schema = "doc_id long, text_key binary, n_shingles long, registers binary"
    return map_batches(
        select_id_and_text(docs).select("*", text_key()), sketch_batch, schema
    )


def find_prefix_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find the shingles in `texts(node, text)` that could be the rarest one a matching pair shares.

    Returns rows of `node`, `n_shingles`, `shingle` and `n_shared`, the maximum size of an
    intersection containing no rarer shingle. This is the positional prefix filter of Xiao et al.
    (2008). Frequencies are count-min estimates, which are consistent across texts, so no match is
    missed.
    """
    corpus = BlockedCorpus.of(texts.withColumnRenamed("node", "doc_id"), BLOCK_BYTES)
    thresholds = tuple(1 << bit for bit in range(1, MAX_COUNT.bit_length()))
    sketch = CountMinSketch(
        corpus.blocks, corpus.bytes_per_block // BYTES_PER_WORD, thresholds
    )

    def select_prefixes(block: Block) -> Generator[Lookup, np.ndarray, list]:
        hashes, offsets = _hash_shingle_sets(
            block.data, block.offsets, config.shingle_words
        )
        levels = yield from sketch.levels(hashes)
        sizes = np.diff(offsets)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        rarest_first = np.lexsort((hashes, levels, rows))
        n_shared = offsets[rows + 1] - np.arange(len(rows))
        in_prefix = 100 * n_shared >= config.min_percent * sizes[rows]
        selected = np.flatnonzero(in_prefix & (levels[rarest_first] > 0))
        fields = [hashes[rarest_first[selected]].view(np.int64), n_shared[selected]]
        prefix_shingles = pa.StructArray.from_arrays(fields, ["shingle", "n_shared"])
        return [
            sizes,
            pa.ListArray.from_arrays(
                np.searchsorted(selected, offsets), prefix_shingles
            ),
        ]

    schema = "n_shingles long, rarest array<struct<shingle:long,n_shared:long>>"
    prefixes_df = corpus.run(select_prefixes, [sketch.new_shard], schema)
    return prefixes_df.selectExpr("doc_id AS node", "n_shingles", "inline(rarest)")


def find_candidate_pairs(
    tiles: DataFrame, config: SimilarityConfig, best_only: bool = False
) -> DataFrame:
    """Return each tile's pairs `a`, `b` whose sketches may match, with a similarity `estimate`.

    A tile holds two short lists, `left` and `right`, of
    `(node, label, n_shingles, n_shared, registers)`, where `n_shared` is an upper bound on the
    intersection size. Pairs with the same label are skipped. Pairs that share a band earlier than
    the tile's `band` are also skipped, because they are compared in that band.
    """

    def compare_batch(batch: pa.RecordBatch) -> list:
        left = _TileMembers(batch["left"])
        right = _TileMembers(batch["right"])
        bands = np.repeat(batch["band"].to_numpy(), left.counts)
        pair_counts = np.repeat(right.counts, left.counts)
        right_starts = np.repeat(lengths_to_offsets(right.counts)[:-1], left.counts)
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        chunk_starts = run_starts(np.cumsum(pair_counts) // PAIR_BATCH_SIZE)
        for start, end in pairwise([*chunk_starts, len(pair_counts)]):
            a = np.repeat(np.arange(start, end), pair_counts[start:end])
            b = ranges(right_starts[start:end], pair_counts[start:end])
            a, b, estimates = _filter_candidate_pairs(config, left, right, bands, a, b)
            selected = (
                np.lexsort((-estimates, a))[run_starts(a)] if best_only else slice(None)
            )
            results.append(
                (left.nodes[a[selected]], right.nodes[b[selected]], estimates[selected])
            )
        return [np.concatenate(column) for column in zip(*results)]

    members_df = tiles.select("band", "left", "right")
    return map_batches(members_df, compare_batch, "a long, b long, estimate double")


def confirm_pairs(pairs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Filter `pairs(a, b, text_a, text_b)` by exact Jaccard similarity, returning `a` and `b`."""

    def build_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(config.shingle_words, len(words)))))
        )

    def meets_threshold(text_a: bytes, text_b: bytes) -> bool:
        a = build_shingles(text_a)
        b = build_shingles(text_b)
        overlap = len(a & b)
        return 100 * overlap >= config.min_percent * (len(a) + len(b) - overlap)

    def verify_batch(batch: pa.RecordBatch) -> list:
        texts = (
            batch[name].cast(pa.binary()).to_pylist() for name in ("text_a", "text_b")
        )
        return [batch["a"], batch["b"], [*map(meets_threshold, *texts)]]

    checked_df = map_batches(pairs, verify_batch, "a long, b long, is_linked boolean")
    return checked_df.where("is_linked").drop("is_linked")


def _hash_shingle_sets(
    data: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    word_hashes, _ = words.hashes()
    shingle_hashes = window_hashes(word_hashes, shingle_size)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < shingle_size:
            shingle_sets.append(
                window_hashes(word_hashes[start:end], end - start) + (end - start)
            )
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            shingle_sets.append(sorted_hashes[run_starts(sorted_hashes)])
    return np.concatenate(shingle_sets), lengths_to_offsets([*map(len, shingle_sets)])


def _filter_candidate_pairs(
    config: SimilarityConfig,
    left: _TileMembers,
    right: _TileMembers,
    bands: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    max_overlap = np.minimum(left.shared[a], right.shared[b])
    may_match = 100 * max_overlap >= config.min_percent * (
        left.sizes[a] + right.sizes[b] - max_overlap
    )
    mask = may_match & (left.labels[a] != right.labels[b])
    a, b = a[mask], b[mask]

    is_equal = left.registers[a] == right.registers[b]
    by_band = is_equal.reshape(
        -1, NUM_REGISTERS // config.band_width, config.band_width
    )
    mask = by_band.all(axis=2).argmax(axis=1) >= bands[a]
    a, b = a[mask], b[mask]

    estimate = JointEstimate(
        left.registers[a], right.registers[b], left.sizes[a], right.sizes[b]
    )
    mask = estimate.may_reach(config.min_percent / 100)
    return a[mask], b[mask], estimate.similarity[mask]


class _TileMembers:
    """The left or right side of a batch of tiles, flattened into arrays."""

    def __init__(self, member_lists: pa.ListArray) -> None:
        self.counts = member_lists.value_lengths().to_numpy()
        *numeric_fields, registers = member_lists.flatten().flatten()
        self.nodes, self.labels, self.sizes, self.shared = (
            field.to_numpy() for field in numeric_fields
        )
        self.registers = (
            unpack_binary(registers)[0].view(REGISTER_DTYPE).reshape(-1, NUM_REGISTERS)
        )
