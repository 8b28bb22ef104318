"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each element draws an exponentially distributed value per register, and each register stores the truncated logarithm of
the minimum over the set. The sketch of a union is the register-wise maximum. Each register of two sets collides
independently, with probability at least their Jaccard similarity.
"""

import math

import numpy as np

from reeltrace.llm.batches import bounds_to_parent_indices, splitmix64
from reeltrace.llm.shingles import Sets

REGISTERS = 256

# With this base and rate, 16-bit registers cover sets of 1 to 10^18 elements.
BASE = 1.001
RATE = 20
REGISTER_TYPE = np.dtype("<u2")

# False negative rate of LSH banding for a pair exactly at the threshold. It drops steeply at higher similarities.
MISS_PROBABILITY = 1e-5

# Reject a pair when its registers are e^20 times more likely under the estimate than under the threshold.
_REJECTION_LOG_RATIO = 20.0
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)


def build_sketches(sets: Sets) -> np.ndarray:
    """Build one row of registers for each set of 64-bit hashes. An empty set produces all zeros.

    Each element generates its values in ascending order using exponential spacings, and assigns each to a random
    register. It stops once it cannot lower any register's minimum, so a large set costs about one draw per element.
    """
    elements = sets.elements
    set_ids = bounds_to_parent_indices(sets.bounds)
    minima = np.full((len(sets.bounds) - 1, REGISTERS), np.inf)
    last_values = np.zeros(len(elements))
    n_draws = 0
    while len(elements):
        draws = np.arange(n_draws + 1, n_draws + 2 + n_draws // 2, dtype=np.uint64)
        bits = splitmix64(elements + (draws * _SPLITMIX_INCREMENT)[:, None])
        uniform = ((bits >> np.uint64(11)).view(np.int64) + 0.5) / 2.0**53
        values = last_values - np.cumsum(np.log(uniform), axis=0)
        registers = set_ids * REGISTERS + (bits.view(np.int64) & (REGISTERS - 1))
        np.minimum.at(minima.reshape(-1), registers.ravel(), values.ravel())
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_values = values[-1, active]
        n_draws += len(draws)
    levels = np.floor(1 - np.log(minima / (REGISTERS * RATE)) / math.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def band_width(similarity: float) -> int:
    """Return the largest LSH band width whose miss rate at ``similarity`` is within ``MISS_PROBABILITY``, or 1."""
    widths = range(1, REGISTERS // 8 + 1)
    return max(
        (
            w
            for w in widths
            if (1 - similarity**w) ** (REGISTERS // w) <= MISS_PROBABILITY
        ),
        default=1,
    )


class JointEstimate:
    """Jaccard similarity estimates between one set and several others, based on their registers and cardinalities."""

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._above = np.count_nonzero(registers > other_registers, axis=1)
        self._below = np.count_nonzero(registers < other_registers, axis=1)
        self._own = size / (size + other_sizes)
        self._other = 1 - self._own

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood similarities, using the closed form for a base close to 1."""
        own_term = self._own**2 * (REGISTERS - self._above)
        other_term = self._other**2 * (REGISTERS - self._below)
        cross_term = self._own * self._other
        root = np.sqrt(
            (own_term - other_term) ** 2 + 4 * self._above * self._below * cross_term**2
        )
        return (own_term + other_term - root) / (2 * REGISTERS * cross_term)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the higher, lower and equal register counts at ``similarity``."""
        p_higher = _exceedance_probability(self._own - self._other * similarity)
        p_lower = _exceedance_probability(self._other - self._own * similarity)
        probs = np.maximum([p_higher, p_lower, 1 - p_higher - p_lower], 1e-300)
        return (
            [self._above, self._below, REGISTERS - self._above - self._below]
            * np.log(probs)
        ).sum(axis=0)

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return True where a likelihood-ratio test cannot rule out a similarity of at least ``threshold``."""
        mle = self.similarity()
        return (mle >= threshold) | (
            self.log_likelihood(mle) - self.log_likelihood(threshold)
            < _REJECTION_LOG_RATIO
        )


def _exceedance_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    return -np.log1p(-np.maximum(exclusive_fraction, 0) * (BASE - 1) / BASE) / math.log(
        BASE
    )
