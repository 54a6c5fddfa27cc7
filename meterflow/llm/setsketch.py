"""SetSketch (Ertl, 2021): a sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element draws one exponentially distributed value per register. Each register stores the minimum,
quantized on a logarithmic scale with base ``BASE``: ``floor(1 - log(minimum, BASE))``.
"""

import math

import numpy as np
from xxhash import xxh32_intdigest

NUM_REGISTERS = 192
REGISTER_DTYPE = np.dtype("<u2")
# With these values, 16-bit registers do not saturate, and registers of disjoint sets collide with probability 1/4,000.
BASE = 1.001
RATE = 20.0
# Accepted probability of missing a pair exactly at the threshold, for banding and the likelihood test separately.
FALSE_NEGATIVE_RATE = 1e-6

_MULTIPLIERS = np.array(
    [xxh32_intdigest(b"", register) | 1 for register in range(NUM_REGISTERS)], np.uint32
)
_CACHE_BLOCK_ELEMENTS = 512


def compute_sketch(hashes: np.ndarray) -> np.ndarray:
    """Compute the registers for a set of well-mixed 64-bit hashes. The empty set produces all zeros."""
    if not len(hashes):
        return np.zeros(NUM_REGISTERS, REGISTER_DTYPE)
    seeds = (hashes >> 32).astype(np.uint32)[:, None] | 1
    blocks = (
        seeds[start : start + _CACHE_BLOCK_ELEMENTS]
        for start in range(0, len(seeds), _CACHE_BLOCK_ELEMENTS)
    )
    # The uniform-to-exponential transform is monotonically increasing, so only the minima need converting.
    uniform = (
        np.minimum.reduce([(block * _MULTIPLIERS).min(axis=0) for block in blocks])
        / 2**32
    )
    minima = -np.log1p(-uniform) / RATE
    return np.maximum(1 - np.log(minima) / math.log(BASE), 0).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def band_layout(threshold: float) -> tuple[int, int]:
    """Return the count and width of the widest LSH bands that meet ``FALSE_NEGATIVE_RATE`` at the given similarity."""
    for width in range(NUM_REGISTERS, 0, -1):
        for n_bands in range(1, NUM_REGISTERS // width + 1):
            if (1 - threshold**width) ** n_bands <= FALSE_NEGATIVE_RATE:
                return n_bands, width
    raise ValueError(
        f"{NUM_REGISTERS} registers cannot find sets whose similarity is as low as {threshold}"
    )


class JointLikelihood:
    """Likelihood function of the Jaccard similarity for sketch pairs (one per row) with known set cardinalities.

    It accounts for which of two unequal registers is larger, so it is more accurate than counting equal registers.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._larger = (left > right).sum(axis=-1)
        self._smaller = (left < right).sum(axis=-1)
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._highest = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        left = self._left_share
        right = 1 - self._left_share
        p_gt = _larger_register_probability(left - right * similarity)
        p_lt = _larger_register_probability(right - left * similarity)
        n_equal = NUM_REGISTERS - self._larger - self._smaller
        return (
            self._larger * np.log(p_gt)
            + self._smaller * np.log(p_lt)
            + n_equal * np.log1p(-p_gt - p_lt)
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity. With ``BASE`` close to 1, this reduces to solving a quadratic."""
        left = self._left_share
        right = 1 - self._left_share
        left_term = left**2 * (NUM_REGISTERS - self._larger)
        right_term = right**2 * (NUM_REGISTERS - self._smaller)
        sqrt_term = np.sqrt(
            (left_term - right_term) ** 2
            + 4 * self._larger * self._smaller * (left * right) ** 2
        )
        return np.clip(
            (left_term + right_term - sqrt_term) / (2 * NUM_REGISTERS * left * right),
            0,
            self._highest,
        )

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return False where the set sizes or a likelihood-ratio test rule out a similarity of at least ``threshold``."""
        estimate = self.estimate()
        is_plausible = self.log_at(np.maximum(estimate, threshold)) - self.log_at(
            estimate
        ) >= math.log(FALSE_NEGATIVE_RATE)
        return (self._highest >= threshold) & is_plausible


def _larger_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is larger, given the fraction of the union exclusive to that set."""
    return -np.log1p(
        -np.maximum(exclusive_fraction, 1e-12) * (1 - 1 / BASE)
    ) / math.log(BASE)
