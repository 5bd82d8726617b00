"""Tests for near-duplicate search against brute force and the SetSketch properties it relies on."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from sparkmart.llm import setsketch
from sparkmart.llm.arrays import mix64
from sparkmart.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.samples import documents, sort_rows, generate_text, collect_sorted
from tests.llm.test_linking import brute_force_components


def elements(start: int, stop: int) -> np.ndarray:
    return mix64(np.arange(start, stop, dtype=np.uint64))


def shingles(text: str) -> set:
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


@pytest.mark.parametrize("middle", [0, 1, 40, 5000])
def test_merged_sketches_equal_sketch_of_union(middle):
    parts = elements(0, middle), elements(middle // 2, 2 * middle + 1)
    merged = setsketch.merge(*(setsketch.sketch(part, 256) for part in parts))
    assert (
        merged.tolist() == setsketch.sketch(elements(0, 2 * middle + 1), 256).tolist()
    )


@pytest.mark.parametrize(
    "first, second, shared",
    [(1, 1, 1), (4, 3, 3), (900, 900, 0), (500, 800, 400), (9000, 9000, 8000)],
)
def test_maximum_likelihood_estimate_approximates_true_jaccard(first, second, shared):
    union_size = first + second - shared
    samples = elements(0, 20 * union_size).reshape(20, union_size)
    sides = samples[:, :first], samples[:, -second:]
    registers = [
        np.array([setsketch.sketch(sample, 4096) for sample in side]) for side in sides
    ]
    likelihood = setsketch.JointLikelihood(
        *registers, np.full(20, first), np.full(20, second)
    )
    assert likelihood.estimate().mean() == pytest.approx(shared / union_size, abs=0.005)
    assert likelihood.estimate().std() < 0.01
    assert np.mean(registers[0] == registers[1]) == pytest.approx(
        shared / union_size + 0.01, abs=0.02
    )


def test_near_threshold_and_transitive_duplicates_match_brute_force(spark):
    rng = Random(0)
    texts = []
    base_words = generate_text(0, 700).split()
    for seed in range(1, 60):
        words = generate_text(seed, rng.choice([3, 9, 60, 300])).split()
        for _ in range(5):
            texts.append(rng.choice([" ", "\t\n"]).join(words))
            for _ in range(1 + len(words) // 40):
                words[rng.randrange(len(words))] = rng.choice(["new", "NEW", "né"])
    texts += [" ".join(base_words[start : start + 100]) for start in range(0, 600, 12)]
    texts += [
        generate_text(99, 34),
        generate_text(99, 44),
        generate_text(98, 34),
        generate_text(98, 45),
    ]
    rng.shuffle(texts)
    sets = list(map(shingles, texts))
    components = brute_force_components(
        range(len(sets)),
        lambda a, b: 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]),
    )
    expected = sort_rows(
        (n, len(sets[n]), min_id, n == min_id) for n, min_id in components.items()
    )
    assert (
        collect_sorted(find_near_duplicates(documents(spark, enumerate(texts))))
        == expected
    )


def test_returns_one_result_per_edge_case_row(odd_docs):
    assert collect_sorted(find_near_duplicates(odd_docs)) == sort_rows(
        [
            (1, 36, 1, True),
            *((blank_id, 0, blank_id, True) for blank_id in (2, 3, 4)),
            (5, 29_996, 5, True),
            (6, 36, 1, False),
            *[(7, 56, 7, True), (8, 26, 8, True)] * 2,
            (None, 46, None, True),
            (-(2**63), 1, -(2**63), True),
            (2**63 - 1, 3, 2**63 - 1, True),
        ]
    )


def test_keeps_one_unchanged_row_per_duplicate_group(odd_docs):
    expected_df = odd_docs.filter("NOT doc_id <=> 6").distinct()
    assert collect_sorted(drop_near_duplicates(odd_docs)) == collect_sorted(expected_df)


def test_empty_input_produces_empty_output(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
