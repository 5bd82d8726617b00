"""SetSketch registers and their joint likelihood (Ertl, "SetSketch", VLDB 2021), in NumPy.

Each set element generates exponentially spaced points, each assigned to a random register. A
register stores its smallest point ``x`` as ``floor(1 - log_BASE(x))``, clipped to one byte. The
sketch of a union is therefore the element-wise maximum of the sketches, and two sets agree in a
register with a probability of at least their Jaccard similarity.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np

from sparkmart.llm.arrays import GOLDEN_GAMMA, mix64

# With these parameters, register values 1 to 254 cover cardinalities from one to about ten million.
BASE = 1.1
RATE = 20.0

_HALF_BITS = np.uint64(32)
_SEARCH_STEPS = 30


def sketch(elements: np.ndarray, num_registers: int) -> np.ndarray:
    """Sketch a set of 64-bit hashes, dropping each element once it cannot update any register."""
    minima = np.full(num_registers, np.inf)
    last_points = np.zeros((1, len(elements)))
    num_generated = 0
    batch_size = num_registers * (log(num_registers) + 1)
    while len(elements):
        points_per_element = ceil(batch_size / len(elements))
        seed_offsets = (
            np.arange(
                num_generated + 1,
                num_generated + points_per_element + 1,
                dtype=np.uint64,
            )
            * GOLDEN_GAMMA
        )
        bits = mix64(seed_offsets[:, None] + elements)
        spacings = -np.log((bits.astype(np.uint32) + 0.5) / 2**32)
        points = np.cumsum(np.concatenate([last_points, spacings]), axis=0)[1:]
        register_indices = (
            (bits >> _HALF_BITS) * np.uint64(num_registers)
        ) >> _HALF_BITS
        np.minimum.at(minima, register_indices.view(np.int64).ravel(), points.ravel())
        active_mask = points[-1] < minima.max()
        elements = elements[active_mask]
        last_points = points[-1:, active_mask]
        num_generated = num_generated + points_per_element
        batch_size = 2 * num_registers
    register_values = np.floor(1 - np.log(minima / (RATE * num_registers)) / log(BASE))
    return register_values.clip(0, 255).astype(np.uint8)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(first, second)


class JointLikelihood:
    """Joint likelihood of the sketches of pairs of non-empty sets, given a Jaccard similarity.

    Computed from the counts of higher, lower and equal registers and the known set sizes.
    """

    def __init__(
        self, first: np.ndarray, second: np.ndarray, first_sizes, second_sizes
    ):
        self._counts = [mask.sum(axis=1) for mask in (first > second, first < second)]
        self._counts.append(first.shape[1] - sum(self._counts))
        self._share = first_sizes / (first_sizes + second_sizes)
        self.largest = np.minimum(first_sizes, second_sizes) / np.maximum(
            first_sizes, second_sizes
        )

    def log_at(self, similarity: np.ndarray) -> np.ndarray:
        def get_prob_higher(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = size_fraction - (1 - size_fraction) * similarity
            return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / log(BASE)

        probs = [get_prob_higher(self._share), get_prob_higher(1 - self._share)]
        probs.append(1 - sum(probs))
        tiny = np.finfo(float).tiny
        return sum(
            n * np.log(np.maximum(prob, tiny)) for n, prob in zip(self._counts, probs)
        )

    def estimate(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by ternary search on the concave log-likelihood."""
        low = np.zeros_like(self.largest)
        high = self.largest
        for _ in range(_SEARCH_STEPS):
            third = (high - low) / 3
            is_increasing = self.log_at(low + third) < self.log_at(high - third)
            low = np.where(is_increasing, low + third, low)
            high = np.where(is_increasing, high, high - third)
        return (low + high) / 2
