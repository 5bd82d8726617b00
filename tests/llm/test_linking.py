"""Tests that pivot and tile linking finds the same components as comparing all pairs per bucket."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from fractions import Fraction
from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from sparkmart.llm import line_dedup, linking, near_dedup
from sparkmart.llm.frames import working_tables
from sparkmart.session import session_settings
from sparkmart.sources.tables import create_small_dataframe


def brute_force_components(nodes: Iterable, has_edge: Callable) -> dict:
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    groups = {node: {node} for node in nodes}
    for a, b in combinations(list(groups), 2):
        if groups[a] is not groups[b] and has_edge(a, b):
            groups |= dict.fromkeys(union := groups[a] | groups[b], union)
    return {node: min(group) for node, group in groups.items()}


def run_linking(spark, members, texts: dict[int, str]) -> tuple[dict, int]:
    """Link by word Jaccard >= 0.5; return each node's component minimum and the pair count."""
    pair_counts, groups = [], defaultdict(list)

    def count_pairs(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df

    def build_word_sets(batch: list[str]) -> list[np.ndarray]:
        word_ids = {
            word: word_id for word_id, word in enumerate(set(" ".join(batch).split()))
        }
        return [
            np.array([word_ids[word] for word in set(text.split())]) for text in batch
        ]

    similarity = linking.Similarity(build_word_sets, Fraction(1, 2))
    contents_df = create_small_dataframe(
        spark, texts.items(), "node bigint, content string"
    )
    with working_tables(spark) as stage:
        members_df = create_small_dataframe(
            spark, members, "bucket bigint, node bigint"
        )
        collisions_df = linking.find_bucket_collisions(members_df, stage)
        labels_df = linking.find_similarity_components(
            collisions_df, contents_df, similarity, stage, count_pairs
        )
        for row in labels_df.collect():
            groups[row.component].append(row.node)
    return {node: min(group) for group in groups.values() for node in group}, sum(
        pair_counts
    )


@pytest.mark.parametrize("broadcast_limit, many_strays", [("10m", 20), ("-1", 2000)])
def test_finds_sparse_edges_in_large_buckets(
    spark, monkeypatch, broadcast_limit, many_strays
):
    monkeypatch.setattr(linking, "_TILE_BYTES", 60)
    monkeypatch.setattr(linking, "_MANY_STRAYS", many_strays)
    buckets = [
        set(Random(seed % 23).sample(range(300), 2 + seed**2 % 46))
        for seed in range(30)
    ]
    words = {node: set(Random(-node).sample(range(22), 3)) for node in range(300)}
    members = [
        (bucket_id, node)
        for bucket_id, bucket in enumerate(buckets * 2)
        for node in bucket
    ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        actual, _ = run_linking(
            spark, members, {n: " ".join(map(str, ids)) for n, ids in words.items()}
        )

    def has_edge(a: int, b: int) -> bool:
        return len(words[a] & words[b]) >= 2 and any(
            {a, b} <= bucket for bucket in buckets
        )

    assert actual == brute_force_components(words, has_edge)
    assert len(set(actual.values())) == 88


@pytest.mark.parametrize("strangers", [0, 3])
def test_large_cluster_generates_few_candidate_pairs_even_with_outliers(
    spark, strangers
):
    texts = {
        node: f"{node}" if node < strangers else f"a b c {node}" for node in range(5000)
    }
    actual, pair_count = run_linking(spark, [(0, node) for node in texts], texts)
    assert actual == {node: min(node, strangers) for node in texts}
    assert pair_count < (2 if strangers else 1) * len(texts)


@pytest.mark.parametrize(
    "sets, spell",
    [
        (partial(line_dedup._build_shingle_sets, chars=5), str),
        (
            partial(near_dedup._shingles, width=5),
            lambda symbols: " ".join(symbols).encode(),
        ),
    ],
    ids=["characters", "words"],
)
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(st.text("abé😀", min_size=1, max_size=12), min_size=2, max_size=6)
)
@example(texts=["abcdefg", "hijklmn"])
@example(texts=["abcdefg", "abcdefh", "bcdefhi"])
def test_short_text_verification_matches_exact_jaccard(sets, spell, texts):
    windows = [
        {text[i : i + 5] for i in range(max(len(text) - 4, 1))} for text in texts
    ]
    nodes = range(len(texts))
    contents = list(map(spell, texts))
    similarity = linking.Similarity(sets, Fraction(1, 2))

    def has_edge(a: int, b: int) -> bool:
        return 2 * len(windows[a] & windows[b]) >= len(windows[a] | windows[b])

    pairs = list(combinations(nodes, 2))
    sides = (pa.array([contents[node] for node in side]) for side in zip(*pairs))
    assert list(similarity.judge(*sides)) == [has_edge(*pair) for pair in pairs]

    tile = [
        {"content": contents[node], "component": node, "asks": True} for node in nodes
    ]
    edges = set(map(frozenset, similarity.links_in(tile)))
    assert brute_force_components(
        nodes, lambda a, b: {a, b} in edges
    ) == brute_force_components(nodes, has_edge)
