"""The latest version of every order line, upserted from the stream of new and corrected lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparkmart.operators import cleaning
from sparkmart.operators.merging import VERSION_ORDER
from sparkmart.schema import UPDATES
from sparkmart.session import run_concurrently
from sparkmart.sources.publishing import Publication
from sparkmart.sources.scratch import staging
from sparkmart.sources.tables import TableSource, open_table
from sparkmart.streaming.batches import backfill, publish_batches
from sparkmart.streaming.upsert import UpsertTable

CURRENT_LINES = UpsertTable("current_lines", "row_id", VERSION_ORDER)
REJECTED_UPDATES = UpsertTable("rejected_updates", "update_id", ("changed_at",))


def _apply_updates(publication: Publication, updates: DataFrame) -> None:
    with staging(publication.spark) as stage:
        validated_df = stage(cleaning.validate_rows(updates))
        valid_df = cleaning.select_valid_lines(validated_df, "update_id", "changed_at")
        rejected_df = cleaning.rejected_rows(validated_df, "update_id", "changed_at")
        upserts = {CURRENT_LINES: valid_df, REJECTED_UPDATES: rejected_df}
        steps = {
            table: partial(table.upsert, publication, df)
            for table, df in upserts.items()
        }
        run_concurrently(publication.spark, steps)


def start_load_updates(
    updates: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Start the query that maintains ``CURRENT_LINES`` and the ``REJECTED_UPDATES`` quarantine.

    Updates are always compared with the stored version, so late-arriving older versions and
    duplicate deliveries have no effect.
    """
    return publish_batches(updates, target, _apply_updates, interval)


def stream_load_updates(spark: SparkSession, source: TableSource) -> DataFrame:
    """Backfill from all stored updates and return the current order lines."""
    snapshot = backfill(open_table(spark, source, UPDATES), UPDATES, start_load_updates)
    return CURRENT_LINES.read(snapshot)
