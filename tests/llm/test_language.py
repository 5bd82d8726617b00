"""Tests for the forward algorithm over segmentations and language identification of unseen text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from sparkmart.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from sparkmart.llm.lattice import MAX_PART_BYTES, Lattice, build_trie
from tests.llm.samples import documents, generate_text, collect_sorted

TRIE = build_trie([b" a", b"ab", b"ba", b"aba", b"abab", "éa".encode(), b"a b"])
WORDS = ["a", "ababa", "éab", "bbb", "x"]
LANGUAGES = ("de", "en", "ru")


def segmentations(text: bytes) -> Iterator[list[int]]:
    if not text:
        yield []
    state = 0
    for length, byte in enumerate(text, 1):
        state = TRIE.step[min(state, len(TRIE.step) - 1), byte]
        if not state:
            return
        if TRIE.piece[state] >= 0:
            yield from (
                [TRIE.piece[state], *rest] for rest in segmentations(text[length:])
            )


@pytest.fixture(scope="module")
def log_probs():
    return np.log(np.random.default_rng(0).uniform(0.01, 0.5, (TRIE.size, 2)))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(100 + n, 50, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(30)
    ]
    rows += [
        (30, generate_text(30, 50), None),
        (31, "1 2 3", "digits"),
        (32, None, "nothing"),
    ]
    return fit_language_model(documents(spark, rows), texts_per_language=5)


def test_forward_algorithm_sums_over_all_segmentations(log_probs):
    word_paths = [list(segmentations(f" {word}".encode())) for word in WORDS]
    expected = [
        sum(np.exp(log_probs[pieces].sum(axis=0)) for pieces in paths)
        for paths in word_paths
    ]
    assert [len(paths) for paths in word_paths] == [2, 19, 3, 1, 1]
    actual = Lattice(pa.array(WORDS), TRIE).log_likelihoods(log_probs)
    assert actual == pytest.approx(np.log(expected))


def test_expected_counts_weight_segmentations_by_probability(log_probs):
    lang_log_probs = log_probs[:, 0]
    word_counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(TRIE.size)
    for word, count in zip(WORDS, word_counts):
        paths = list(segmentations(f" {word}".encode()))
        probs = np.exp([lang_log_probs[pieces].sum() for pieces in paths])
        for pieces, prob in zip(paths, probs):
            np.add.at(expected, pieces, count * prob / probs.sum())
    assert Lattice(pa.array(WORDS), TRIE).expected_counts(
        lang_log_probs, word_counts
    ) == pytest.approx(expected)


def test_long_word_is_scored_without_truncation(log_probs):
    words = pa.array(["x", "x" * (3 * MAX_PART_BYTES + 1), "xx"])
    score_x, score_long, score_xx = Lattice(words, TRIE).log_likelihoods(log_probs)
    assert score_long == pytest.approx(
        score_x + 3 * MAX_PART_BYTES * (score_xx - score_x)
    )


def test_vocabulary_probabilities_sum_to_one_per_language(model):
    assert model.languages == LANGUAGES
    assert np.exp(model.log_probs.astype(float)).sum(axis=0) == pytest.approx(
        1, abs=1e-4
    )


def test_classifies_unseen_texts_using_all_words(spark, model):
    rows = [
        (n, generate_text(n, 4, LANGUAGES[n % 3]).upper(), LANGUAGES[n % 3])
        for n in range(90)
    ]
    rows.append(
        (90, f"{generate_text(1, 20_000)} {generate_text(2, 40_000, 'de')}", "de")
    )
    predictions_df = identify_language(documents(spark, rows), model)
    assert predictions_df.filter(
        "language.name = lang AND language.score > 0.9"
    ).count() == len(rows)


def test_unknown_language_scores_low(spark, model):
    unknown_df = documents(
        spark, [(1, "καλημέρα κόσμε " * 9), (2, "qxzj vvkq 0xFF3A bdfj " * 9)]
    )
    assert (
        identify_language(unknown_df, model).filter("language.score > 0.01").isEmpty()
    )
    assert filter_by_language(unknown_df, model).isEmpty()


def test_texts_without_letters_are_undetermined_and_dropped(odd_docs, no_docs, model):
    predictions_df = identify_language(odd_docs, model).select("doc_id", "language.*")
    assert collect_sorted(predictions_df.filter("name = 'und'")) == [
        (n, "und", 0) for n in (2, 3, 4)
    ]
    with_letters_df = odd_docs.filter("doc_id IS NULL OR doc_id NOT IN (2, 3, 4)")
    assert collect_sorted(
        filter_by_language(odd_docs, model, min_score=0)
    ) == collect_sorted(with_letters_df)
    russian_df = filter_by_language(
        odd_docs.filter("doc_id BETWEEN 1 AND 8"), model, languages=("ru",)
    )
    assert collect_sorted(russian_df.select("doc_id")) == [(7,), (7,)]
    assert identify_language(no_docs, model).isEmpty()


def test_identical_languages_tie_and_empty_model_predicts_undetermined(
    spark, odd_docs, no_docs
):
    same_text_df = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    prediction = (
        identify_language(same_text_df, fit_language_model(same_text_df))
        .first()
        .language
    )
    assert (prediction.name, prediction.score) == ("a", pytest.approx(0.5))
    undetermined_df = identify_language(odd_docs, fit_language_model(no_docs))
    assert collect_sorted(undetermined_df.select("language.*").distinct()) == [
        ("und", 0)
    ]
