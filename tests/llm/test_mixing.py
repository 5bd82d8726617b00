"""Tests that source mixing meets word targets, fills blocks and never repeats within an epoch."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from statistics import pvariance

import pytest

from sparkmart.llm.mixing import allocate_capped_targets, mix_sources, permute_index
from sparkmart.llm.queries import repeating_weights
from sparkmart.session import SHUFFLE_PARTITIONS, session_settings
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    runs_python,
    collect_sorted,
)

ROWS = [
    (n, generate_text(n, 1 + n * 7 % 90), None, "aaabbc"[n % 6]) for n in range(300)
]
WEIGHTS = {"a": 1, "b": 2, "c": 5}
SETTINGS = {"total_share": 1.1, "block_words": 16, "shard_blocks": 20}


def size(text: str | None) -> int:
    return len((text or "").encode().split())


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(documents(spark, ROWS), WEIGHTS, **SETTINGS)


def test_redistributes_excess_until_no_source_exceeds_epoch_cap():
    sizes = {"a": 10, "b": 40, "c": 950, "d": 0, "e": 5}
    weights = {"a": 3, "b": 1, "c": 2, "d": 1}
    targets = allocate_capped_targets(sizes, weights, Fraction(300), max_epochs=2)
    assert targets == {"a": 20, "b": 80, "c": 200, "d": 0, "e": 0}


@pytest.mark.parametrize("count", [1, 2, 97, 1000])
def test_permutation_is_bijective_and_depends_on_key(spark, count):
    permuted_df = spark.range(count).selectExpr(
        *(permute_index("id", str(count), key) for key in "12")
    )
    first, second = zip(*permuted_df.collect())
    assert sorted(first) == sorted(second) == list(range(count))
    assert count < 3 or sum(a == b for a, b in zip(first, second)) < 8


def test_sources_meet_targets_and_finish_each_epoch_before_repeating(mix):
    usage = mix.usage().collect()
    sampled_words = Counter()
    for row in usage:
        sampled_words[row.source] += row.taken
        epochs = int(row.target // row.source_size)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 2) * row.size
    assert sampled_words == {row.source: round(row.target) for row in usage}
    assert sampled_words.total() == pytest.approx(
        1.1 * sum(size(row[1]) for row in ROWS), abs=2
    )
    assert sampled_words["b"] == pytest.approx(2 * sampled_words["a"], abs=2)


def test_blocks_are_full_contiguous_and_match_usage_counts(mix):
    blocks = mix.blocks().collect()
    texts = {row[0]: row[1] for row in ROWS}
    word_counts = Counter()
    assert sorted(20 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(block.n_words != 16 for block in blocks) <= 2 * len(WEIGHTS)
    for block in blocks:
        assert sum(size(part.text) for part in block.parts) == block.n_words
        for part in block.parts:
            assert part.text in texts[part.doc_id]
            word_counts[part.doc_id] += size(part.text)
    assert word_counts == {
        row.doc_id: row.taken for row in mix.usage().collect() if row.taken
    }


def test_source_counts_per_shard_have_multinomial_variance(mix):
    slots = mix.spans.select("shard", "slot", "source").distinct().collect()
    counts = Counter(row.shard for row in slots if row.source == "b")
    share = counts.total() / len(slots)
    variance = pvariance(counts[shard] for shard in range(len(slots) // 20))
    assert variance == pytest.approx(20 * share * (1 - share), rel=0.5)


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    with session_settings(spark, {SHUFFLE_PARTITIONS: "3"}):
        reordered_mix = mix_sources(documents(spark, ROWS[::-1]), WEIGHTS, **SETTINGS)
        assert collect_sorted(reordered_mix.spans) == collect_sorted(mix.spans)
    reseeded_mix = mix_sources(documents(spark, ROWS), WEIGHTS, seed=1, **SETTINGS)
    assert collect_sorted(reseeded_mix.usage()) != collect_sorted(mix.usage())
    assert not any(map(runs_python, (mix.usage(), mix.blocks(), mix.documents())))


def test_two_epochs_emit_each_nonblank_edge_case_row_twice(odd_docs):
    mix = mix_sources(odd_docs, repeating_weights, total_share=2, block_words=50)
    expected = sorted((size(row[1]), 2 * size(row[1])) for row in make_edge_case_rows())
    assert sorted(collect_sorted(mix.usage().select("size", "taken"))) == expected
    nonblank_df = odd_docs.filter(r"text RLIKE '\\S'")
    assert collect_sorted(mix.documents()) == collect_sorted(
        nonblank_df.union(nonblank_df)
    )


def test_document_word_counts_match_usage(mix):
    word_counts = Counter()
    for row in mix.documents().collect():
        word_counts[row.doc_id] += size(row.text)
    assert word_counts == {
        row.doc_id: row.taken for row in mix.usage().collect() if row.taken
    }


def test_sources_are_sorted_by_code_point_with_nulls_last(odd_docs):
    seen_sources = []
    mix = mix_sources(odd_docs, lambda sources: seen_sources.extend(sources) or {})
    assert seen_sources == ["", "books", "web", "Écrits", None]
    assert mix.documents().isEmpty()


def test_empty_input_produces_empty_mix(no_docs):
    mix = mix_sources(no_docs, WEIGHTS)
    assert (
        mix.usage().isEmpty() and mix.blocks().isEmpty() and mix.documents().isEmpty()
    )
