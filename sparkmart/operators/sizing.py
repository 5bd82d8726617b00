"""Estimate input sizes and use them to choose join strategies and parallelism."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkmart.session import SHUFFLE_PARTITIONS
from sparkmart.sources.scratch import stage

# Typical Parquet row group size, and the minimum on-disk size that justifies a parsing task.
_ROW_GROUP_BYTES = 128 << 20
_PARSING_TASK_BYTES = 256 << 10
_TASK_WAVES = 4
# Expansion factor from Parquet files to a hash table, and the hash table size limit per task.
_DECODED_SIZE_FACTOR = 8
_HASH_JOIN_TASK_BYTES = 64 << 20
_SMALL_TABLE_BYTES = 256 << 10


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate (the file size for a plain scan) without running a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def count_scanned_rows(filtered_scan: DataFrame) -> int | None:
    """Run a filtered scan and count the rows read after data skipping. Return None after a join."""
    execution = filtered_scan.select("*")._jdf.queryExecution()
    leaves = execution.executedPlan().collectLeaves()
    metrics = [
        leaves.apply(i).metrics().get("numOutputRows") for i in range(leaves.size())
    ]
    if not all(metric.isDefined() for metric in metrics):
        return None
    execution.toRdd().count()
    return sum(metric.get().value() for metric in metrics)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_broadcast_decoded(rows: DataFrame) -> bool:
    """Return whether the rows fit the broadcast threshold once decoded into a hash table."""
    size = estimate_size_bytes(rows)
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return size * _DECODED_SIZE_FACTOR <= threshold or size <= min(
        threshold, _SMALL_TABLE_BYTES
    )


def hint_shuffle_join(members: DataFrame) -> DataFrame:
    """Hint a shuffle join for a table with unique keys, so column pruning cannot cause a broadcast.

    Use a shuffle hash join when partitions are small, which avoids sorting the other side.
    """
    num_partitions = int(members.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    bytes_per_task = (
        estimate_size_bytes(members) * _DECODED_SIZE_FACTOR // num_partitions
    )
    return members.hint(
        "shuffle_hash" if bytes_per_task <= _HASH_JOIN_TASK_BYTES else "merge"
    )


def with_known_size(rows: DataFrame) -> DataFrame:
    """Stage a join input that is usually small but derived from a large table.

    The planner would otherwise overestimate it and start shuffling the other, wide side. Staging
    gives it accurate size statistics, so it is broadcast if small and shuffled if not.
    """
    return rows if fits_broadcast(rows) else stage(rows)


def ensure_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan that has too few tasks, ahead of expensive per-row work.

    This happens when a table has fewer row groups than there are cores, which a zero-column scan
    detects. A table large enough to rule this out is repartitioned only if it consists of a few
    non-splittable files, such as multiline CSV.
    """
    size = estimate_size_bytes(scan)
    cores = scan.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(cores, size // _PARSING_TASK_BYTES)
    if target_partitions < 2:
        return scan
    if size > cores * _ROW_GROUP_BYTES:
        is_unsplittable = (
            0 < len(scan._jdf.inputFiles()) < cores
            and scan.rdd.getNumPartitions() < cores
        )
        return scan.repartition(_TASK_WAVES * cores) if is_unsplittable else scan
    nonempty_partitions = len(
        scan.selectExpr("spark_partition_id()").distinct().collect()
    )
    return (
        scan.repartition(target_partitions)
        if target_partitions >= 2 * nonempty_partitions
        else scan
    )
