"""Streaming file sources and a sink that publishes every micro-batch exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparkmart.errors import PublishConflictError
from sparkmart.functions.expressions import with_columns
from sparkmart.schema import Table
from sparkmart.session import SHUFFLE_PARTITIONS, session_settings
from sparkmart.sources import files
from sparkmart.sources.publishing import Publication, Snapshot
from sparkmart.sources.scratch import new_scratch_folder

BACKFILL_BATCHES = 3

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(str(folder))


def use_rocksdb_state_store(
    spark: SparkSession, num_partitions: int | None
) -> AbstractContextManager:
    """Temporarily enable RocksDB to start a query whose unbounded state would outgrow the heap.

    ``num_partitions`` is fixed when the query first starts. It defaults to the session's shuffle
    partition count.
    """
    partition_settings = (
        {SHUFFLE_PARTITIONS: str(num_partitions)} if num_partitions else {}
    )
    return session_settings(spark, _STATE_SETTINGS | partition_settings)


def _read_stream_id(spark: SparkSession, checkpoint: str) -> str | None:
    """Return the query ID from the checkpoint metadata, or None if there is no checkpoint."""
    path = f"{checkpoint}/metadata"
    return (
        json.loads(files.read_text(spark, path))["id"]
        if files.exists(spark, path)
        else None
    )


def publish_batches(
    stream_df: DataFrame,
    target: str,
    apply_batch: Callable[[Publication, DataFrame], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the target's tables.

    The query triggers every ``interval``; without one, it processes the available data and stops.

    The batch ID is committed in the same manifest as the tables. A batch replayed after a restart
    is therefore detected and only written to the no-op sink, so that stateful operators can commit.
    Batch IDs are scoped to one checkpoint, so a target whose checkpoint is missing or has been
    replaced raises ``PublishConflictError``.
    """
    spark = stream_df.sparkSession
    checkpoint = f"{target}/_stream"
    notes = Snapshot(spark, target).notes
    stream_id = _read_stream_id(spark, checkpoint)
    if "batch" in notes and (
        stream_id is None or stream_id != notes.get("stream", stream_id)
    ):
        raise PublishConflictError(
            f"{checkpoint} is not the checkpoint that this target was built with"
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        publication = Publication(batch_df.sparkSession, target)
        if batch_id <= publication.notes.get("batch", -1):
            batch_df.write.format("noop").mode("append").save()
            return
        with publication:
            apply_batch(publication, batch_df)
            publication.notes |= {
                "batch": batch_id,
                "stream": _read_stream_id(spark, checkpoint),
            }

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{target}/_stream")
        .foreachBatch(publish_batch)
        .trigger(**trigger)
        .start()
    )


def backfill(
    df: DataFrame,
    table: Table,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    num_batches: int = BACKFILL_BATCHES,
) -> Snapshot:
    """Replay stored rows unchanged through a streaming job, in micro-batches, into a new target."""
    spark = df.sparkSession
    input_folder = new_scratch_folder(spark, "arrivals")
    target = new_scratch_folder(spark, "stream")
    # Assign rows round-robin in small chunks, which keeps most orders together without a shuffle.
    partition_expr = f"monotonically_increasing_id() div 16 % {num_batches}"
    with_columns(df.select(*table.columns), part=partition_expr).write.parquet(
        input_folder, partitionBy="part"
    )
    file_count = spark.read.format("binaryFile").load(input_folder).count()
    if not file_count:
        # An empty file triggers one empty batch, so the job still publishes its empty tables.
        df.write.parquet(f"{input_folder}/empty")
    stream_df = read_file_stream(
        spark, input_folder, table, max(ceil(file_count / num_batches), 1)
    )
    start_query(stream_df, target).awaitTermination()
    return Snapshot(spark, target)
