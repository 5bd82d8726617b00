"""Tests that the corpus pipeline applies every stage and resumes interrupted runs."""

from __future__ import annotations

import pytest

import corpus_pipeline
from sparkmart.sources.tables import create_small_dataframe
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.llm.test_sharding import assert_contiguous_slots


def write_corpus(spark, folder, rows) -> str:
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    with_conflicting_columns(docs_df).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_small_dataframe(
        spark, [(1, generate_text(40, 20))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_resumed_run_shards_only_clean_documents(spark, tmp_path, target, monkeypatch):
    injected_rows = [
        (20, generate_text(20, 200), "en"),
        (21, generate_text(20, 205), "en"),
        (22, generate_text(40, 60), "en"),
    ]
    rows = [
        row[:3] for row in make_edge_case_rows() if row[0] != 2**63 - 1
    ] + injected_rows
    folder = write_corpus(spark, tmp_path, rows)

    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("mixing", interrupt)])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, folder, target)
    resumed_stages = [(name, interrupt) for name, _ in stages[:3]] + stages[3:]
    monkeypatch.setattr(corpus_pipeline, "STAGES", resumed_stages)
    result = corpus_pipeline.run(spark, folder, target)

    assert {row.doc_id for row in result.collect()} == {1, 5, 7, 8, 20, None, -(2**63)}
    clean_words = 40 + 30_000 + 60 + 30 + 30 + 200 + 50 + 1
    sampled_words = sum(len(row.text.split()) for row in result.collect())
    assert sampled_words == pytest.approx(1.5 * clean_words, abs=1)
    assert_contiguous_slots(result)
    assert collect_sorted(result.select("key", "row", "language").distinct()) == [
        ("extra",) * 3
    ]
    assert result.filter("n_chars != length(text)").isEmpty()


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


def test_checkpoints_are_not_reused_for_different_input(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    for doc_id in (1, 2):
        unlabelled_dir = write_corpus(
            spark, tmp_path / str(doc_id), [(doc_id, "some words")]
        )
        assert (
            corpus_pipeline.run(spark, unlabelled_dir, target).first().doc_id == doc_id
        )
