"""Daily data quality metrics for the line update stream: deliveries, duplicates and rejects."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparkmart.functions.expressions import named_columns
from sparkmart.functions.money import money_sum
from sparkmart.operators.cleaning import validate_rows
from sparkmart.schema import UPDATES
from sparkmart.sources.publishing import Publication
from sparkmart.sources.tables import TableSource, open_table
from sparkmart.streaming.batches import (
    backfill,
    publish_batches,
    use_rocksdb_state_store,
)

_MICROSECONDS_PER_DAY = 86_400_000_000
_UTC_DAY = f"""date_from_unix_date(int(
    (unix_micros(changed_at) - pmod(unix_micros(changed_at), {_MICROSECONDS_PER_DAY}))
    div {_MICROSECONDS_PER_DAY}))"""


def daily_quality(updates: DataFrame) -> DataFrame:
    """Aggregate data quality metrics by the UTC date of ``changed_at``.

    The delivery count includes duplicates. Update counts, reject counts and accepted sales are
    computed after deduplicating by ``update_id``.
    """
    deliveries_df = updates.selectExpr(f"{_UTC_DAY} AS change_day")
    deduplicated_df = (
        validate_rows(updates)
        .selectExpr(f"{_UTC_DAY} AS change_day", "update_id", "faults", "sales")
        .dropDuplicates(["update_id"])
    )
    combined_df = deliveries_df.unionByName(deduplicated_df, allowMissingColumns=True)
    return combined_df.groupBy("change_day").agg(
        *named_columns(
            deliveries="count_if(faults IS NULL)",
            updates="count(faults)",
            rejected_updates="count_if(faults != 0)",
            accepted_sales=money_sum("if(faults = 0, sales, NULL)"),
        )
    )


def _publish_daily_quality(publication: Publication, days: DataFrame) -> None:
    publication.write("update_quality", days.hint("rebalance"))


def start_update_quality(
    updates: DataFrame,
    target: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the query that refreshes ``update_quality`` after every micro-batch."""
    with use_rocksdb_state_store(updates.sparkSession, state_partitions):
        return publish_batches(
            daily_quality(updates), target, _publish_daily_quality, interval, "complete"
        )


def stream_update_quality(spark: SparkSession, source: TableSource) -> DataFrame:
    """Backfill from all stored updates and return the daily data quality metrics."""
    start_query = partial(
        start_update_quality, state_partitions=spark.sparkContext.defaultParallelism
    )
    return backfill(open_table(spark, source, UPDATES), UPDATES, start_query).read(
        "update_quality"
    )
