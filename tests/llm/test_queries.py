"""Tests for the built-in queries on sample data, against equivalent SQL or reference libraries."""

from __future__ import annotations

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait

import numpy as np
import pyarrow.parquet as pq
import pytest

from sparkmart.llm import queries
from sparkmart.llm.encoding import DEFAULT_TOKENIZER, load_tokenizer
from sparkmart.plain_sql import get_equivalent_sql
from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.samples import sort_rows, collect_sorted
from tests.llm.test_sharding import assert_contiguous_slots

SQL_EQUIVALENT_QUERIES = [
    queries.nearest_embeddings,
    queries.archived_pages,
    queries.benchmark_contamination,
    queries.near_duplicate_components,
]


@pytest.fixture(scope="module")
def docs(medium) -> list[dict]:
    return pq.read_table(f"{medium}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="module")
def token_ids(docs) -> list[list[int]]:
    tokenizer = load_tokenizer(DEFAULT_TOKENIZER)
    return [tokenizer.encode(doc["text"], add_special_tokens=False).ids for doc in docs]


def run_with_shuffle_loss(spark, query, folder: str):
    """Return a query's result, dropping all shuffle output mid-run to simulate executor loss."""
    spark_env = spark.sparkContext._jsc.sc().env()
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(lambda: query(spark, folder).toArrow())
        # Three failures stay within Spark's limit of four attempts per stage.
        for _ in range(3):
            wait([future], timeout=0.7)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return spark.createDataFrame(future.result())


@pytest.mark.parametrize(
    "query", SQL_EQUIVALENT_QUERIES, ids=lambda query: query.__name__
)
def test_query_matches_equivalent_sql(spark, medium, query):
    actual_df = run_with_shuffle_loss(spark, query, medium)
    assert_same_rows(actual_df, connect_duckdb(medium).sql(get_equivalent_sql(query)))


def test_adding_shard_moves_rows_only_to_new_shard(spark, medium, docs):
    sharded_df = queries.document_shards(spark, medium)
    assert_contiguous_slots(sharded_df)
    assert sharded_df.filter(
        "grown_shard NOT IN (shard, 8) OR shard NOT BETWEEN 0 AND 7"
    ).isEmpty()
    encoded = ((doc["doc_id"], doc["text"].encode()) for doc in docs)
    expected = sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert collect_sorted(sharded_df.select("doc_id", "size", "text_crc32")) == expected


def test_packed_tokens_match_reference_tokenizer(spark, medium, docs, token_ids):
    ids_with_eos = [np.array([*ids, queries.EOS_TOKEN_ID], "<u4") for ids in token_ids]
    offsets = np.cumsum([0, *map(len, ids_with_eos)]).tolist()
    expected = zip(
        (doc["doc_id"] for doc in docs),
        offsets,
        map(len, ids_with_eos),
        map(zlib.crc32, ids_with_eos),
    )
    actual_df = run_with_shuffle_loss(spark, queries.packed_token_digests, medium)
    assert collect_sorted(actual_df) == sort_rows(expected)


def test_token_counts_match_reference_tokenizer(spark, medium, docs, token_ids):
    assert collect_sorted(queries.document_token_counts(spark, medium)) == sort_rows(
        (doc["doc_id"], len(doc["text"].encode()), len(ids), len(ids) > 2048)
        for doc, ids in zip(docs, token_ids)
    )


def test_mix_meets_all_source_targets(spark, medium, docs):
    usage = queries.mixed_source_usage(spark, medium).collect()
    sampled_words = Counter()
    for row in usage:
        sampled_words[row.source] += row.taken
    assert len(usage) == len(docs) and all(row.taken <= 2 * row.size for row in usage)
    assert sampled_words == {row.source: round(row.target) for row in usage}
    assert sampled_words.total() == pytest.approx(
        1.5 * sum(row.size for row in usage), abs=len(sampled_words)
    )


def test_line_dedup_removes_duplicates_and_keeps_most_distinct_lines(
    spark, medium, docs
):
    def count_lines(texts) -> Counter:
        return Counter(
            line.strip(" ") for line in "\n".join(texts).split("\n") if line.strip()
        )

    deduped = queries.documents_without_repeated_lines(spark, medium).collect()
    before = count_lines(doc["text"] for doc in docs)
    after = count_lines(row.text for row in deduped)
    assert set(after.values()) == {1} and 0.9 * len(before) < len(after) < len(before)
    assert before.total() - after.total() == sum(row.n_lines_removed for row in deduped)


def test_predicts_language_of_held_out_documents(spark, medium, docs):
    labels = {doc["doc_id"]: doc["lang"] for doc in docs}
    held_out = queries.predicted_languages(spark, medium).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        i for i in labels if zlib.crc32(b"%d" % i) % 3 == 1
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97
