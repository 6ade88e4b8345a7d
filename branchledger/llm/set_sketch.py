"""SetSketch (Ertl, 2021): mergeable 16-bit registers for estimating set similarity.

Each element generates an exponentially distributed value for every register. A register stores only
the logarithm of its minimum value, using a base just above 1. The probability that two sets match
in a register approximates their Jaccard similarity, and the sketch of their union is the
element-wise maximum of their sketches.
"""

from __future__ import annotations

import math

import numpy as np

from branchledger.llm.arrays import combine_hashes

NUM_REGISTERS = 128
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")
# Reject a pair if its registers are e^15 times more likely below the threshold than at it. The
# false negative rate for pairs exactly at the threshold is less than one in ten million.
MAX_LOG_LIKELIHOOD_RATIO = 15.0


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per row of a ragged hash array. Empty sets yield all zeros.

    Each element generates values in ascending order, assigns each to a random register, and stops
    early once it cannot lower any minimum. A large set therefore costs little more than one random
    draw per element.
    """
    minima = np.full((len(offsets) - 1, NUM_REGISTERS), np.inf)
    rows = np.repeat(np.arange(len(minima)), np.diff(offsets))
    last_values, n_draws = np.zeros(len(elements)), 0
    while len(elements):
        draw_indices = np.arange(n_draws, n_draws + 1 + n_draws // 2, dtype=np.uint64)
        draws = combine_hashes(elements, draw_indices[:, None])
        increments = -np.log(((draws >> 11).view(np.int64) + 0.5) / 2**53) / (
            RATE * NUM_REGISTERS
        )
        values = last_values + np.cumsum(increments, axis=0)
        register_indices = rows * NUM_REGISTERS + (draws & (NUM_REGISTERS - 1)).view(
            np.int64
        )
        np.minimum.at(minima.ravel(), register_indices.ravel(), values.ravel())
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[rows])
        elements = elements[active]
        rows = rows[active]
        last_values = values[-1][active]
        n_draws += len(draw_indices)
    return np.clip(
        np.floor(1 - np.log(minima) / math.log(BASE)), 0, 2**16 - 1
    ).astype(REGISTER_DTYPE)


class JointEstimate:
    """Maximum likelihood estimate of Jaccard similarity for sketch pairs with known set sizes."""

    def __init__(
        self, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ) -> None:
        self.above = (a > b).sum(axis=1)
        self.below = (a < b).sum(axis=1)
        self.share_a = size_a / (size_a + size_b)
        self.highest = np.minimum(size_a, size_b) / np.maximum(size_a, size_b)
        self.similarity = self._most_likely()

    def may_reach(self, threshold: float) -> np.ndarray:
        threshold_log_likelihood = self._log_likelihood(
            np.minimum(threshold, self.highest)
        )
        is_close = (
            self._log_likelihood(self.similarity) - threshold_log_likelihood
            < MAX_LOG_LIKELIHOOD_RATIO
        )
        return (self.highest >= threshold - 1e-9) & (
            (self.similarity >= threshold) | is_close
        )

    def _most_likely(self) -> np.ndarray:
        """Maximise the log-likelihood by bisecting on its slope, which relies on concavity."""
        midpoint = self.highest / 2
        step = self.highest / 4
        for _ in range(10):
            is_increasing = self._log_likelihood(
                midpoint + step / 64
            ) > self._log_likelihood(midpoint)
            midpoint = midpoint + np.where(is_increasing, step, -step)
            step = step / 2
        return midpoint

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def prob_greater(size_fraction: np.ndarray) -> np.ndarray:
            return -np.log1p(
                (size_fraction - (1 - size_fraction) * similarity) * (1 / BASE - 1)
            ) / math.log(BASE)

        p_above = prob_greater(self.share_a)
        p_below = prob_greater(1 - self.share_a)
        counts = (self.above, self.below, NUM_REGISTERS - self.above - self.below)
        probabilities = (p_above, p_below, 1 - p_above - p_below)
        return sum(
            n * np.log(np.maximum(p, 1e-12)) for n, p in zip(counts, probabilities)
        )
