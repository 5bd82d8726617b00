"""Warehouse maintenance between full loads: validated inserts, upserts and partitioning.

Each job publishes the updated warehouse to ``target``. Pass the source path to update it in place.
An empty target becomes a shallow clone that shares unchanged files with the source, which is not
modified; later inserts and merges into that target build on the clone.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparkmart.errors import DataQualityError
from sparkmart.operators import cleaning, merging
from sparkmart.operators.fingerprint import fingerprint
from sparkmart.operators.inserts import (
    INSERTED,
    with_insert_status,
    with_next_sales_keys,
)
from sparkmart.operators.keys import filter_by_keys
from sparkmart.operators.layout import (
    BLOOM_FILTER_OPTIONS,
    UNKNOWN_YEAR,
    YEAR,
    prepare_year_partitions,
)
from sparkmart.operators.sizing import ensure_parallelism
from sparkmart.operators.totals import SALES_AND_PROFIT, total
from sparkmart.plans.sharing import WarehousePublication
from sparkmart.schema import (
    CALENDAR,
    DATE_ROLES,
    DIMENSIONS,
    FACT,
    INSERTS,
    MEASURES,
    UPDATES,
    Table,
)
from sparkmart.session import run_concurrently
from sparkmart.sources import scratch
from sparkmart.sources.publishing import Publication, Snapshot
from sparkmart.sources.scratch import staging
from sparkmart.sources.tables import TableSource, open_table
from sparkmart.warehouse import Warehouse, locate_star_tables


def _locate_warehouse_state(spark: SparkSession, source: str) -> dict:
    """Locate the warehouse tables and, if present, the table tracking merged line versions."""
    published = Snapshot(spark, source).tables
    versions = {
        name: table for name, table in published.items() if name == merging.VERSIONS
    }
    return locate_star_tables(spark, source) | versions


def begin_next_version(
    spark: SparkSession, source: str, target: str | None
) -> WarehousePublication:
    """Start the target's next version, seeded with the source's tables if it has no warehouse."""
    publication = WarehousePublication(spark, target)
    if FACT.name not in publication.tables:
        publication.tables |= _locate_warehouse_state(spark, source)
    return publication


def _append_to_fact(publication: Publication, df: DataFrame) -> DataFrame:
    """Append rows to the fact table, preserving its existing partitioning."""
    if publication.tables[FACT.name].partition_by != YEAR:
        return publication.append(FACT.name, df)
    partitioned = prepare_year_partitions(df, publication.read(CALENDAR.name))
    return publication.append(FACT.name, partitioned, **BLOOM_FILTER_OPTIONS)


def checked_fact_insert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    offered: TableSource | None = None,
) -> DataFrame:
    """Insert the ``offered`` rows that meet all constraints; return each row's ``status`` and key.

    Rejected rows are appended to ``refused_inserts`` with all their columns. Replaying a batch is
    idempotent: its fingerprint prevents duplicate rejections, and its row ids already exist in the
    fact table.
    """
    incoming = open_table(spark, source if offered is None else offered, INSERTS)
    with begin_next_version(spark, source, target) as publication, staging(
        spark
    ) as stage:
        warehouse = publication.warehouse()
        validated = stage(with_insert_status(incoming, warehouse))
        rejected = scratch.stage(validated.filter(f"status != '{INSERTED}'"))
        new_fingerprint = publication.not_yet_in(
            "insert_offers", fingerprint(incoming), "fingerprint"
        )
        if not publication.append("insert_offers", new_fingerprint).isEmpty():
            publication.append("refused_inserts", rejected)
        keyed = with_next_sales_keys(
            validated.filter(f"status = '{INSERTED}'"), warehouse.fact
        )
        inserted = _append_to_fact(publication, keyed)
    id_columns = ("source_row_id", "order_id", "product_key")
    return inserted.selectExpr(
        *id_columns, f"'{INSERTED}' AS status", FACT.key
    ).unionByName(rejected.select(*id_columns, "status"), allowMissingColumns=True)


def _extend_dimension(
    publication: Publication, lines: DataFrame, dimension: Table
) -> DataFrame:
    new_rows = merging.build_missing_dimension_rows(
        lines, publication.read(dimension.name), dimension
    )
    return publication.append(dimension.name, new_rows)


def _require_all_merged(
    lines: DataFrame, written: Warehouse, expected_count: int
) -> None:
    join_keys = ["source_row_id", *DATE_ROLES, *MEASURES]
    source_lines = lines.withColumnRenamed("row_id", "source_row_id")
    missing_count = source_lines.join(
        written.lines(*DATE_ROLES), join_keys, "left_anti"
    ).count()
    written_count = written.fact.count()
    if missing_count or written_count != expected_count:
        raise DataQualityError(
            f"nothing was published: {missing_count} lines are not in the fact with their own dates and "
            f"amounts, and {written_count} rows were written for {expected_count}"
        )


def merge_lines(
    publication: WarehousePublication, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert cleaned lines with unique ids and return the changes and the fact rows written.

    Only files that contain an updated line are rewritten. The output is read back, and the job
    fails if any line is missing.
    """
    steps = {
        dimension: partial(_extend_dimension, publication, lines, dimension)
        for dimension in DIMENSIONS
    }
    new_dates = run_concurrently(publication.spark, steps)[CALENDAR]
    warehouse = publication.warehouse()
    changes = scratch.stage(merging.build_fact_changes(lines, warehouse))

    def select_affected_rows(fact: DataFrame) -> DataFrame:
        updated = filter_by_keys(
            fact, "source_row_id", changes.filter("action = 'updated'")
        )
        if YEAR not in fact.columns:
            return updated
        # Lines whose order date was just added to the calendar move to that year's partition.
        unknown_year_rows = fact.filter(f"{YEAR} = {UNKNOWN_YEAR}")
        new_date_keys = new_dates.selectExpr("date_key AS order_date_key")
        return updated.unionByName(
            filter_by_keys(unknown_year_rows, "order_date_key", new_date_keys)
        )

    inserted = with_next_sales_keys(
        changes.filter(f"action = '{INSERTED}'"), warehouse.fact
    )
    rows_to_rewrite = publication.take_files(FACT.name, select_affected_rows)
    merged = merging.apply_fact_updates(rows_to_rewrite, changes).unionByName(inserted)
    written = _append_to_fact(publication, merged)
    _require_all_merged(
        lines,
        warehouse.replacing(FACT, written),
        rows_to_rewrite.count() + inserted.count(),
    )
    return changes, written


def merge_feed_updates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    updates: TableSource | None = None,
) -> DataFrame:
    """Upsert each line's latest valid version and return the fact table with an ``action`` column.

    Missing dimension rows are inserted; existing ones are never modified. Versions older than one
    already merged are ignored. Invalid updates are appended to ``rejected_updates``, which is
    published with the five warehouse tables.
    """
    raw_updates = open_table(spark, source if updates is None else updates, UPDATES)
    with begin_next_version(spark, source, target) as publication, staging(
        spark
    ) as stage:
        validated = stage(cleaning.validate_rows(ensure_parallelism(raw_updates)))
        rejected = cleaning.rejected_rows(
            validated, "update_id", "changed_at"
        ).distinct()
        lines = new_versions = stage(merging.get_latest_versions(validated))
        if merging.VERSIONS in publication.tables:
            lines = stage(
                merging.filter_stale_versions(lines, publication.read(merging.VERSIONS))
            )
            new_versions = lines.filter("is_newer")
        rows_by_table = {
            merging.VERSIONS: new_versions.select(
                "row_id", *merging.VERSION_ORDER
            ).orderBy("row_id"),
            "rejected_updates": publication.not_yet_in(
                "rejected_updates", rejected, "update_id"
            ),
        }
        steps = {
            name: partial(publication.append, name, df)
            for name, df in rows_by_table.items()
        }
        steps[FACT.name] = partial(merge_lines, publication, lines)
        changes, _ = run_concurrently(spark, steps)[FACT.name]
    return merging.with_merge_action(publication.read(FACT.name), changes)


def write_fact_by_year(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the source warehouse with its fact table partitioned by order year.

    Return yearly totals computed from the written rows. Nothing is published unless their
    fingerprint matches that of the source fact table.
    """
    tables = _locate_warehouse_state(spark, source)
    warehouse = Warehouse.stored(spark, tables)
    fact = warehouse.fact.select(*FACT.columns)
    with WarehousePublication(spark, target) as publication:
        publication.tables.pop(merging.VERSIONS, None)
        publication.tables |= tables
        partitioned = prepare_year_partitions(fact, warehouse.table(CALENDAR))
        written = publication.write(
            FACT.name, partitioned, YEAR, **BLOOM_FILTER_OPTIONS
        )
        key_shares = tables[FACT.name].key_shares
        publication.tables[FACT.name] = replace(
            publication.tables[FACT.name], key_shares=key_shares
        )
        source_fingerprint, written_fingerprint = (
            fingerprint(fact).union(fingerprint(written.drop(YEAR))).collect()
        )
        if source_fingerprint != written_fingerprint:
            raise DataQualityError("the rows read back differ from the fact table")
    yearly_totals = total(
        written, YEAR, first_sales_key="min(sales_key)", last_sales_key="max(sales_key)"
    )
    return yearly_totals.select(
        YEAR, "order_lines", "first_sales_key", "last_sales_key", *SALES_AND_PROFIT
    )
