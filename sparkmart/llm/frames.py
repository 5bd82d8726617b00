"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.errors import InputValidationError
from sparkmart.session import SHUFFLE_PARTITIONS, session_settings
from sparkmart.sources.scratch import staging

_RANGES_PER_PARTITION = 4


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def text_of(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id by their content."""
    hashes = F.xxhash64(column(id_column)), F.xxhash64(*map(column, content_columns))
    return F.struct(hashes[0].alias("id_hash"), hashes[1].alias("content_hash"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``staging``, but clean up each table's shuffle files as soon as it is written."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with staging(spark) as stage, session_settings(spark, cleanup_conf):
        yield stage


def collect_at_most(df: DataFrame, limit: int, description: str) -> list:
    """Collect all rows to the driver, raising instead of truncating if they exceed ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise InputValidationError(f"there are more than {limit} {description}")
    return rows


def with_offsets(
    df: DataFrame,
    name: str,
    *,
    group: str,
    amount: Column,
    order_hash: Column,
    ties: Column,
) -> DataFrame:
    """Add a column with the exclusive prefix sum of ``amount`` within each group.

    Rows are ordered by the 64-bit ``order_hash``, then by ``ties``. ``group`` must not be null.
    Each group is split into equal ranges by the leading hash bits, so even a large group is
    distributed across all tasks. The result does not depend on the number of partitions.
    """
    range_bits = (_RANGES_PER_PARTITION * get_shuffle_partitions(df)).bit_length()
    range_col = unique_column_name(df, "hash_range")
    offset_col = unique_column_name(df, "earlier_ranges")
    ranged_df = df.withColumn(range_col, F.shiftright(order_hash, 64 - range_bits))

    def sum_preceding(
        value: Column, partition_by: list[str], *order_by: Column | str
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    totals_df = ranged_df.groupBy(group, range_col).agg(F.sum(amount).alias(offset_col))
    offsets_df = totals_df.withColumn(
        offset_col, sum_preceding(F.col(offset_col), [group], range_col)
    )
    local_sums_df = ranged_df.withColumn(
        name, sum_preceding(amount, [group, range_col], order_hash, ties)
    )
    result_df = local_sums_df.join(offsets_df, [group, range_col]).withColumn(
        name, F.col(name) + F.col(offset_col)
    )
    return result_df.select(
        *(column(c) for c in local_sums_df.columns if c != range_col)
    )
