"""Build sharded training data from raw documents in five sequential stages."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm import decontamination, language, mixing, near_dedup, sharding
from sparkmart.llm.queries import (
    MIX_EPOCHS,
    MIX_SHARE,
    SHARDS,
    read_table,
    repeating_weights,
)
from sparkmart.operators.fingerprint import fingerprint
from sparkmart.session import build_session
from sparkmart.sources import files
from sparkmart.sources.scratch import new_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop documents it cannot confidently classify.

    Texts that are null, empty or contain no letters are dropped. Unlabelled documents are
    classified like any other. If no document has a label, the input is returned unchanged.
    """
    model = language.fit_language_model(docs)
    return language.filter_by_language(docs, model) if model.languages else docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster.

    Texts are compared in full. Texts that are null or contain no words never match and are kept.
    """
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark passages.

    Texts are scanned in full, and duplicate rows get the same result. Null and empty texts are kept.
    """
    index = decontamination.index_benchmark(read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, index)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target, with one row per full or partial document per epoch.

    Ids can therefore repeat. Null counts as its own source, and texts without words are never
    sampled.
    """
    mix = mixing.mix_sources(
        docs, repeating_weights, total_share=MIX_SHARE, max_epochs=MIX_EPOCHS
    )
    return mix.documents().withColumn("n_chars", F.length("text").cast("bigint"))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Rows with the same id, including null, share a shard."""
    return sharding.assign_shards(docs, sharding.build_uniform_tree(SHARDS))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def _compute_input_digest(spark: SparkSession, sf_dir: str) -> str:
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    tables = docs, read_table(spark, sf_dir, "benchmark")
    return "-".join(fingerprint(table).first().fingerprint[:16] for table in tables)


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` in ``sf_dir``, checkpointing each stage to Parquet.

    Each stage writes to its own folder under ``target``, which defaults to shared scratch space.
    A rerun with the same target and input resumes after the last completed stage. Extra columns
    are passed through, and empty input produces empty output.
    """
    run_dir = (
        f"{target}/{_compute_input_digest(spark, sf_dir)}"
        if target
        else new_scratch_folder(spark, "run")
    )
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        marker_path = f"{run_dir}/{stage_name}/_FINISHED"
        if not files.exists(spark, marker_path):
            attempt_dir = files.ManagedFolder(
                spark, f"{run_dir}/{stage_name}", "attempt-"
            ).path
            stage_fn(spark, docs, sf_dir).write.parquet(attempt_dir)
            files.create_text(spark, marker_path, attempt_dir)
        docs = spark.read.parquet(files.read_text(spark, marker_path))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "target", help="the folder for each stage's result and for the shards"
    )
    args = parser.parse_args()
    sharded_df = run(build_session(), args.tables, args.target)
    sharding.write_shards(sharded_df, f"{args.target}/shards")


if __name__ == "__main__":
    main()
