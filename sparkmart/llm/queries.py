"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm import (
    decontamination,
    language,
    line_dedup,
    mixing,
    near_dedup,
    search,
    sharding,
    token_counts,
    token_files,
    warc,
)
from sparkmart.operators.sizing import ensure_parallelism
from sparkmart.sources.scratch import new_scratch_folder

SHARDS = 8
EOS_TOKEN_ID = 1
CONTEXT_TOKENS = 2048
MIX_SHARE = 1.5
MIX_EPOCHS = 2

_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 = 1"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return ensure_parallelism(spark.read.parquet(f"{folder}/{name}.parquet"))


def repeating_weights(sources: Sequence[str | None]) -> dict[str | None, int]:
    """Assign weights to the sources by cycling through 3, 1, 2."""
    return dict(zip(sources, cycle((3, 1, 2))))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard with nine.

    Eight shards fill two regions, so the ninth starts a new region and rows move only to the new
    shard.
    """
    doc_sizes = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        "bigint(octet_length(nvl(text, ''))) + 1 AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'key' AS law",
    )
    new_shard = sharding.shard_for_key(
        F.col("doc_id"), sharding.build_uniform_tree(SHARDS + 1)
    )
    sharded = sharding.assign_shards(doc_sizes, sharding.build_uniform_tree(SHARDS))
    return sharded.select(
        *doc_sizes.columns, "shard", "slot", new_shard.alias("grown_shard")
    )


def packed_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write packed token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_folder(spark, "tokens")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    token_files.write_token_files(docs, output_dir, end_id=EOS_TOKEN_ID)
    tokens = token_files.read_token_files(spark, output_dir, as_bytes=True)
    return tokens.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 inner-product neighbours of every 20th embedding, quantised to 1/64."""
    vector = search.quantise(F.col("embedding"), 64).alias("vector")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector)
    return search.top_k(
        search.build_index(vectors), vectors.filter("vec_id % 20 = 0"), 20
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, then return the metadata of each reassembled capture."""
    output_dir = new_scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), output_dir)
    return warc.assemble_captures(
        warc.read_records(spark, output_dir, payloads=False)
    ).selectExpr(
        "bigint(metadata[0].fields['page-id']) AS page_id",
        "nvl(original.response.payload_bytes, response.payload_bytes) AS payload_bytes",
        "nvl(original.response.payload_digest, response.payload_digest) AS payload_digest",
        "response.record_type",
        "bigint(original.metadata[0].fields['page-id']) AS refers_to",
    )


def mixed_source_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document in a mix of 150% of the corpus, capped at two epochs."""
    docs = read_table(spark, folder, "documents")
    mix = mixing.mix_sources(
        docs, repeating_weights, total_share=MIX_SHARE, max_epochs=MIX_EPOCHS
    )
    return mix.usage()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    index = decontamination.index_benchmark(read_table(spark, folder, "benchmark"))
    results = decontamination.find_contamination(
        read_table(spark, folder, "documents"), index
    )
    return results.select("doc_id", "contamination.*").selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with exact and near-duplicates of earlier lines removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_duplicate_lines(docs)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"))
    over_limit = f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    return counts.selectExpr("doc_id", "n_bytes", "n_tokens", over_limit)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component of exact and near-duplicates, and whether it is kept."""
    return near_dedup.find_near_duplicates(read_table(spark, folder, "documents"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with one third of the documents held out from training."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_language_model(docs.filter(f"NOT ({_HOLDOUT_CONDITION})"))
    return language.identify_language(docs, model).selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "language.name AS lang_pred",
        "language.score",
    )
