"""Tests for the vectorised helpers against naive reference implementations."""

from __future__ import annotations

from itertools import chain, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sparkmart.llm.arrays import GOLDEN_GAMMA, mix64, hash_windows, build_window_sets


def sliding_windows(sequence: list[int], width: int) -> list[tuple]:
    return [tuple(sequence[i : i + width]) for i in range(len(sequence) - width + 1)]


def sets_of(sequences: list[list[int]], width: int) -> list[np.ndarray]:
    symbols = pa.array(chain.from_iterable(sequences))
    return build_window_sets(symbols, np.array(list(map(len, sequences))), width)


@pytest.mark.parametrize("alphabet", [1, 2, 256, 257, 70_000])
@pytest.mark.parametrize("width", [1, 3, 5, 8, 21])
def test_window_ids_preserve_set_and_intersection_sizes(alphabet, width):
    rng = Random(alphabet + width)
    symbols = rng.choices(range(alphabet), k=200)
    sequences = [
        symbols[start : start + width + start % 70] for start in range(0, 100, 7)
    ]
    sequences += [symbols * 2, symbols[::-1], [*range(alphabet), *symbols]]
    actual = sets_of(sequences, width)
    expected = [set(sliding_windows(seq, width)) for seq in sequences]
    assert list(map(len, actual)) == list(map(len, expected))
    overlaps = [
        len(a & b) for a, b in product([set(ids.tolist()) for ids in actual], repeat=2)
    ]
    assert overlaps == [len(a & b) for a, b in product(expected, repeat=2)]


@pytest.mark.parametrize("length", [0, 1, 4, 30])
@pytest.mark.parametrize("width", [1, 2, 5, 8, 13])
def test_window_hash_matches_mixed_polynomial_hash(length, width):
    values = [Random(seed).getrandbits(64) for seed in range(length)]
    windows = sliding_windows(values, min(width, length)) if values else []
    sums = [
        sum(x * int(GOLDEN_GAMMA) ** n for n, x in enumerate(window[::-1])) % 2**64
        for window in windows
    ]
    actual = hash_windows(np.array(values, np.uint64), width)
    assert actual.tolist() == mix64(np.array(sums, np.uint64)).tolist()


def test_window_sets_stay_separate_with_many_sequences_and_symbols():
    actual = sets_of([[symbol, symbol] for symbol in range(50_000)], 1)
    assert [ids.tolist() for ids in actual] == [[symbol] for symbol in range(50_000)]
