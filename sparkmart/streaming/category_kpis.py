"""Sales and profit by region, state and category, updated incrementally from line corrections.

The ``line_shares`` table stores each source line's contribution to each group. A micro-batch looks
up the corrected lines, subtracts their old contributions from the group totals and adds the new
ones. Both tables are published atomically, so a line that changes group is never double-counted
or missing.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.operators import cleaning
from sparkmart.operators.merging import VERSION_ORDER, get_latest_versions
from sparkmart.operators.totals import ADDITIVE_MEASURES, roll_up, total
from sparkmart.reports.views import format_category_region
from sparkmart.schema import CORRECTIONS
from sparkmart.session import run_concurrently
from sparkmart.sources.publishing import Publication
from sparkmart.sources.scratch import staging
from sparkmart.sources.tables import TableSource, open_table
from sparkmart.streaming.batches import backfill, publish_batches
from sparkmart.streaming.current_lines import REJECTED_UPDATES
from sparkmart.streaming.upsert import UpsertTable
from sparkmart.warehouse import Warehouse, WarehouseSource, open_warehouse

LINE_CONTRIBUTIONS = UpsertTable("line_shares", "row_id", VERSION_ORDER)

_GROUP_COLUMNS = ("region", "state", "category")


def _shares(lines_df: DataFrame) -> DataFrame:
    """Collect group contributions into one row per line version.

    A line that is stored more than once can contribute to several groups.
    """
    version_columns = ("row_id", *VERSION_ORDER)
    contributions_expr = (
        f"collect_list(struct({', '.join((*_GROUP_COLUMNS, *ADDITIVE_MEASURES))}))"
    )
    return (
        total(lines_df, *version_columns, *_GROUP_COLUMNS)
        .groupBy(*version_columns)
        .agg(*named_columns(shares=contributions_expr))
    )


def _initialize_from_warehouse(warehouse: Warehouse, publication: Publication) -> None:
    """Seed the line contributions and group totals from the warehouse.

    Warehouse lines have no change timestamp, so any correction supersedes them.
    """
    null_version = {"changed_at": "timestamp(NULL)", "update_id": "bigint(NULL)"}
    lines_df = with_columns(warehouse.lines(), row_id="source_row_id", **null_version)
    LINE_CONTRIBUTIONS.upsert(publication, _shares(lines_df))
    contributions_df = LINE_CONTRIBUTIONS.read(publication).selectExpr("inline(shares)")
    publication.write("group_totals", roll_up(contributions_df, *_GROUP_COLUMNS))


def _apply_kpi_deltas(
    publication: Publication, before: DataFrame, after: DataFrame
) -> None:
    old_df, new_df = (df.selectExpr("inline(shares)") for df in (before, after))
    retractions_df = with_columns(
        old_df, **{measure: f"-{measure}" for measure in ADDITIVE_MEASURES}
    )
    updated_df = roll_up(
        publication.read("group_totals").union(retractions_df).union(new_df),
        *_GROUP_COLUMNS,
    )
    totals_df = publication.write("group_totals", updated_df.filter("order_lines > 0"))
    publication.write("category_kpis", format_category_region(totals_df))


def _apply_corrections(
    warehouse: Warehouse, publication: Publication, batch: DataFrame
) -> None:
    if "group_totals" not in publication.tables:
        _initialize_from_warehouse(warehouse, publication)
    with staging(publication.spark) as stage:
        validated_df = stage(cleaning.validate_rows(batch))
        incoming_df = stage(_shares(get_latest_versions(validated_df)))
        existing_df = stage(LINE_CONTRIBUTIONS.look_up(publication, incoming_df))
        rejected_df = cleaning.rejected_rows(validated_df, "update_id", "changed_at")
        steps = [
            partial(
                _apply_kpi_deltas,
                publication,
                existing_df,
                LINE_CONTRIBUTIONS.latest(existing_df.unionByName(incoming_df)),
            ),
            partial(LINE_CONTRIBUTIONS.upsert, publication, incoming_df),
            partial(REJECTED_UPDATES.upsert, publication, rejected_df),
        ]
        run_concurrently(publication.spark, dict(enumerate(steps)))


def start_category_kpis(
    corrections: DataFrame,
    target: str,
    warehouse: WarehouseSource,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the query that maintains ``category_kpis``. Only the first batch reads the warehouse.

    A line's latest valid correction replaces all its stored rows and is grouped by the region,
    state and category on the correction itself. Invalid corrections are quarantined.
    """
    apply_batch = partial(
        _apply_corrections, open_warehouse(corrections.sparkSession, warehouse)
    )
    return publish_batches(corrections, target, apply_batch, interval)


def stream_category_kpis(
    spark: SparkSession, source: WarehouseSource, corrections: TableSource | None = None
) -> DataFrame:
    """Backfill from all stored corrections and return the category KPIs."""
    corrections_df = open_table(
        spark, source if corrections is None else corrections, CORRECTIONS
    )
    start_query = partial(start_category_kpis, warehouse=source)
    return backfill(corrections_df, CORRECTIONS, start_query).read("category_kpis")
