"""Individual star schema tables, built directly from a raw feed to preview a load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparkmart.operators import dimensions
from sparkmart.operators.facts import fact_rows
from sparkmart.operators.ranking import IdNumbering
from sparkmart.plans.feed import clean_feed
from sparkmart.schema import CUSTOMER, FACT, LOCATION, MEMBER_DIMENSIONS, PRODUCT, Table
from sparkmart.session import run_concurrently
from sparkmart.sources.scratch import stage, staging
from sparkmart.sources.tables import TableSource


def _build_dimension(
    spark: SparkSession, source: TableSource, dimension: Table
) -> DataFrame:
    members = dimensions.deduplicate_members(clean_feed(spark, source), dimension)
    return dimensions.assign_surrogate_keys(members, dimension)


def build_customer_dimension(spark: SparkSession, source: TableSource) -> DataFrame:
    """Build one row per customer id, with a surrogate key.

    ``has_conflict`` flags customers with multiple names or segments.
    """
    return _build_dimension(spark, source, CUSTOMER)


def build_product_dimension(spark: SparkSession, source: TableSource) -> DataFrame:
    """Build one row per product id and name, with a surrogate key.

    ``has_conflict`` flags products with inconsistent categories.
    """
    return _build_dimension(spark, source, PRODUCT)


def build_location_dimension(spark: SparkSession, source: TableSource) -> DataFrame:
    """Build one row per country, state, city and postal code, with a surrogate key."""
    return dimensions.build_dimension(clean_feed(spark, source), LOCATION)


def build_calendar(spark: SparkSession, source: TableSource) -> DataFrame:
    """Build a gap-free date dimension covering all order and ship dates of the valid lines."""
    return dimensions.build_date_dimension(clean_feed(spark, source))


def build_fact(spark: SparkSession, source: TableSource) -> DataFrame:
    """Build one fact row per valid line, with foreign keys matching the dimensions built above."""
    attributes = (
        column for dimension in MEMBER_DIMENSIONS for column in dimension.attributes
    )
    with staging(spark) as stage_temp:
        lines = stage_temp(clean_feed(spark, source).drop(*attributes))

        def build_key_lookup(dimension: Table) -> DataFrame:
            members = lines.select(*dimension.natural_key).distinct()
            return stage_temp(dimensions.assign_surrogate_keys(members, dimension))

        steps = {
            dimension: partial(build_key_lookup, dimension)
            for dimension in MEMBER_DIMENSIONS
        }
        key_lookups = run_concurrently(
            spark, steps | {FACT: partial(IdNumbering, lines, "row_id")}
        )
        return stage(fact_rows(lines, key_lookups, sales_keys=key_lookups.pop(FACT)))
