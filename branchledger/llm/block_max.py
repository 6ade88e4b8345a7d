"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, 2011).

Vectors are grouped into blocks, and the index stores each term's maximum weight per block. This
gives an upper bound on every score in a block, so blocks are scanned in descending order of that
bound until none of the remaining ones can improve the top k.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from branchledger.llm.arrays import lengths_to_offsets, ranges

BLOCK_SIZE = 32


class SparseVector(NamedTuple):
    """Distinct terms and their positive weights."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Inverted index with one run of postings per term and block, sorted by term, then block."""

    def __init__(self, vectors: Sequence[SparseVector], term_count: int) -> None:
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(vector.terms) for vector in vectors]
        )
        terms, weights = (np.concatenate(arrays) for arrays in zip(*vectors))
        order = np.argsort(terms, kind="stable")
        block_ids, self.slots = np.divmod(vector_ids[order], BLOCK_SIZE)
        self.weights = weights[order]
        self.block_count = len(vectors) // BLOCK_SIZE + 1

        run_keys = terms[order] * self.block_count + block_ids
        unique_keys, self.run_sizes = np.unique(run_keys, return_counts=True)
        run_terms, self.run_blocks = np.divmod(unique_keys, self.block_count)
        self.run_starts = lengths_to_offsets(self.run_sizes)[:-1]
        self.run_maxima = np.maximum.reduceat(self.weights, self.run_starts)
        self.term_runs = np.searchsorted(run_terms, np.arange(term_count + 1))

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` vectors by positive dot product.

        Ties are broken by lowest index.
        """
        first_runs = self.term_runs[query.terms]
        run_counts = self.term_runs[query.terms + 1] - first_runs
        runs = ranges(first_runs, run_counts)
        query_weights = np.repeat(query.weights, run_counts)
        block_ids = self.run_blocks[runs]
        upper_bounds = np.bincount(
            block_ids, query_weights * self.run_maxima[runs], self.block_count
        )
        block_order = np.argsort(-upper_bounds, kind="stable")
        block_ranks = np.argsort(block_order)[block_ids]

        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        num_scanned = 0
        while (
            num_scanned < self.block_count
            and (upper_bound := upper_bounds[block_order[num_scanned]]) > 0
        ):
            if len(top_ids) == k and upper_bound < scores[-1]:
                break
            batch = block_order[num_scanned : 2 * num_scanned + k]
            in_batch = np.flatnonzero(
                (block_ranks >= num_scanned) & (block_ranks < num_scanned + len(batch))
            )
            sizes = self.run_sizes[runs[in_batch]]
            postings = ranges(self.run_starts[runs[in_batch]], sizes)
            batch_slots = (
                np.repeat(block_ranks[in_batch] - num_scanned, sizes) * BLOCK_SIZE
                + self.slots[postings]
            )
            batch_scores = np.bincount(
                batch_slots,
                np.repeat(query_weights[in_batch], sizes) * self.weights[postings],
            )

            hits = np.flatnonzero(
                batch_scores >= scores[-1] if len(top_ids) == k else batch_scores
            )
            top_ids = np.append(
                top_ids, batch[hits // BLOCK_SIZE] * BLOCK_SIZE + hits % BLOCK_SIZE
            )
            scores = np.append(scores, batch_scores[hits])
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            num_scanned = num_scanned + len(batch)
        return top_ids, scores
