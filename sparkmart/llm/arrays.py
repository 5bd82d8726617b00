"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
# The SplitMix64 increment: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices, each under ``limit`` in size excluding its last item."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts into contiguous slices, each under ``limit`` bytes excluding its last text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets that delimit each list in ``lists.flatten()``."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def _polynomial_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute each sliding window's base-``GOLDEN_GAMMA`` polynomial hash by recursive doubling."""
    if width <= 1:
        return values.astype(np.uint64)
    step = 1 if width % 2 else width // 2
    prefix_hashes = _polynomial_hashes(values, width - step)
    hashes = prefix_hashes[:-step] * np.uint64(pow(int(GOLDEN_GAMMA), step, 1 << 64))
    hashes += values[width - 1 :] if width % 2 else prefix_hashes[step:]
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes. Shorter input forms a single window."""
    return mix64(_polynomial_hashes(hashes, min(width, len(hashes))))


def _factorize(values: pa.Array) -> tuple[np.ndarray, int]:
    """Dictionary-encode the values and return their integer codes and the cardinality."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.uint64), len(encoded.dictionary)


def _factorize_windows(symbols: pa.Array, width: int) -> tuple[np.ndarray, int]:
    """Encode each sliding window of ``width`` symbols as in ``_factorize``, without hash collisions.

    Each window is encoded as the pair of codes of two shorter windows that cover it. Codes are
    factorized again whenever a pair would overflow 64 bits.
    """
    (codes, cardinality), current_width = _factorize(symbols), 1
    while current_width < width:
        if cardinality > 1 << 32:
            codes, cardinality = _factorize(pa.array(codes))
        step = min(current_width, width - current_width)
        codes = codes[:-step] * np.uint64(cardinality) + codes[step:]
        cardinality = cardinality * cardinality
        current_width = current_width + step
    return _factorize(pa.array(codes))


def build_window_sets(
    symbols: pa.Array, lengths: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return the distinct window codes of each sequence, using one encoding for all sequences.

    Every sequence must have at least ``width`` symbols.
    """
    codes, cardinality = _factorize_windows(symbols, width)
    n_windows = lengths - width + 1
    key_bounds = np.arange(len(lengths) + 1) * cardinality
    bases = np.repeat(key_bounds[:-1], n_windows)
    keys = (
        codes.view(np.int64)[expand_ranges(lengths_to_offsets(lengths)[:-1], n_windows)]
        + bases
    )
    keys = np.sort(keys.astype(np.int32) if key_bounds[-1] < 1 << 31 else keys)
    first_idx = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    distinct = (keys - bases)[first_idx]
    offsets = np.searchsorted(first_idx, lengths_to_offsets(n_windows))
    return [distinct[start:stop] for start, stop in pairwise(offsets.tolist())]


def release_memory() -> None:
    """Release unused Arrow pool memory, which is often several times what one batch needs."""
    pa.default_memory_pool().release_unused()
