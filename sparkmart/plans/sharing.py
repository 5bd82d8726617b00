"""Registration of the six views and two KPI routines for all sessions that share a catalog.

Only ``view_sales_detail`` references files; everything else is built on it. Replacing that view
after a publication therefore switches all eight objects at once, without copying any fact data.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions import days
from sparkmart.functions.money import money, percent
from sparkmart.operators.totals import AVERAGE_ORDER_VALUE, MARGIN
from sparkmart.reports.customers import spend_tier_sql
from sparkmart.reports.kpis import register_routines
from sparkmart.reports.views import DETAIL_COLUMNS
from sparkmart.schema import FACT, ROLES
from sparkmart.sources.publishing import Publication, StoredTable
from sparkmart.warehouse import (
    JOIN_ORDER,
    Warehouse,
    locate_star_tables,
    get_role_columns,
)

DEFAULT_SCHEMA = "sparkmart"

_SALES_AND_PROFIT = "sum(sales) AS total_sales, sum(profit) AS total_profit"
_LINE_COUNTS = (
    "count(*) AS number_of_lines, count_if(profit < 0) AS negative_profit_lines"
)
_ORDER_AGGREGATES = f"""{money("sum(total_sales)")} AS total_sales,
    {money("sum(total_profit)")} AS total_profit, count(*) AS number_of_orders"""
_PRODUCT_COLUMNS = (
    "product_key, product_id, product_name, product_category, product_subcategory"
)


def _build_view_definitions(schema: str) -> dict[str, str]:
    """Return SQL equivalents of the ``reports.views`` functions, as a catalog only stores SQL."""
    detail_view = f"{schema}.view_sales_detail"
    customer_columns = (
        "customer_key",
        "customer_id",
        "customer_name",
        "customer_segment",
    )
    min_aggregates = ", ".join(
        f"min({c}) AS {c}" for c in (*customer_columns, "ship_mode", "region", "state")
    )
    return {
        "view_order_summary": f"""
            SELECT order_id, min(order_date) AS order_date, min(ship_date) AS ship_date,
                datediff(min(ship_date), min(order_date)) AS shipping_delay_days, {min_aggregates},
                {_SALES_AND_PROFIT}, sum(quantity) AS total_quantity, count(*) AS number_of_lines
            FROM {detail_view} GROUP BY order_id""",
        "view_monthly_kpis": f"""
            SELECT order_year, order_month, {days.month_name("order_month")} AS month_name,
                total_sales, total_profit, {MARGIN}, total_quantity, number_of_orders,
                {AVERAGE_ORDER_VALUE}
            FROM (
                SELECT year(order_date) AS order_year, month(order_date) AS order_month,
                    {_ORDER_AGGREGATES}, sum(total_quantity) AS total_quantity
                FROM {schema}.view_order_summary GROUP BY ALL)""",
        "view_customer_kpis": f"""
            SELECT customer_key, {", ".join(f"customer.{c}" for c in customer_columns[1:])},
                total_sales, total_profit, number_of_orders, {AVERAGE_ORDER_VALUE},
                first_order_date, last_order_date,
                {spend_tier_sql("total_sales")} AS customer_value_tier
            FROM (
                SELECT customer_key, min(customer) AS customer, {_ORDER_AGGREGATES},
                    min(order_date) AS first_order_date, max(order_date) AS last_order_date
                FROM (
                    SELECT min(customer_key) AS customer_key,
                        min(struct({", ".join(customer_columns)})) AS customer,
                        min(order_date) AS order_date, {_SALES_AND_PROFIT}
                    FROM {detail_view} GROUP BY order_id)
                GROUP BY customer_key)""",
        "view_product_performance": f"""
            SELECT {_PRODUCT_COLUMNS}, total_sales, total_profit, {MARGIN}, total_quantity,
                number_of_lines, negative_profit_lines, total_profit < 0 AS is_loss_making
            FROM (
                SELECT {_PRODUCT_COLUMNS}, {_SALES_AND_PROFIT}, sum(quantity) AS total_quantity,
                    {_LINE_COUNTS}
                FROM {detail_view} GROUP BY ALL)""",
        "view_category_region": f"""
            SELECT region, state, product_category, total_sales, total_profit, {MARGIN},
                number_of_lines, negative_profit_lines,
                {percent("negative_profit_lines", "number_of_lines")}
                    AS negative_profit_line_share_percent
            FROM (
                SELECT region, state, product_category, {_SALES_AND_PROFIT}, {_LINE_COUNTS}
                FROM {detail_view} GROUP BY ALL)""",
    }


def _build_scan_sql(table: StoredTable, columns: tuple[str, ...]) -> str:
    """Build a subquery that scans exactly the table's files, with one glob per parent folder."""
    folders_by_parent = defaultdict(list)
    for folder in table.folders:
        parent, _, name = folder.replace("`", "``").rpartition("/")
        folders_by_parent[parent].append(name)
    patterns = (
        f"{parent}/{{{','.join(names)}}}" for parent, names in folders_by_parent.items()
    )
    scans = [
        f"SELECT {', '.join(columns)} FROM parquet.`{pattern}`" for pattern in patterns
    ]
    empty_scan = f"SELECT inline(from_json('[]', 'array<struct<{table.ddl}>>'))"
    return f"({' UNION ALL '.join(scans) or empty_scan})"


def _refresh_detail_view(publication: Publication, schema: str) -> None:
    from_clause = _build_scan_sql(publication.tables[FACT.name], FACT.columns)
    for role in JOIN_ORDER:
        dimension_scan = _build_scan_sql(
            publication.tables[ROLES[role].name], ROLES[role].columns
        )
        from_clause += f" JOIN (SELECT {', '.join(get_role_columns(role))} FROM {dimension_scan}) USING ({role}_key)"
    query = f"SELECT {', '.join(DETAIL_COLUMNS)} FROM {from_clause}"
    publication.spark.sql(
        f"CREATE OR REPLACE VIEW {schema}.view_sales_detail AS {query}"
    )


class WarehousePublication(Publication):
    """A pending warehouse version that refreshes its shared views once it is published."""

    def warehouse(self) -> Warehouse:
        """Return the warehouse, including the writes made so far in this publication."""
        return Warehouse.stored(self.spark, dict(self.tables))

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        super().__exit__(exc_type, exc_value, traceback)
        for schema in self.notes.get("shared_as", []) if exc_type is None else []:
            if self.spark.catalog.databaseExists(schema):
                _refresh_detail_view(self, schema)


def share_warehouse(
    spark: SparkSession, target: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Create or replace the views and routines in a catalog schema and return the list of views.

    The schema is recorded in the target's metadata, so any later job that publishes to the target
    through the same catalog refreshes the views. They persist for the lifetime of the catalog.
    Spark does not support schema-qualified table function calls, so callers of the routines must
    ``USE`` the schema first.
    """
    if not re.fullmatch(r"\w+", schema, re.ASCII):
        raise ValueError(
            f"a schema name has only letters, digits and underscores: {schema!r}"
        )
    with WarehousePublication(spark, target) as publication:
        publication.tables |= locate_star_tables(spark, target)
        publication.notes["shared_as"] = sorted(
            {*publication.notes.get("shared_as", []), schema}
        )
        location = f"{publication.target}/_catalog".replace("'", r"\'")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")
    for name, query in _build_view_definitions(schema).items():
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {query}")
    register_routines(spark, schema)
    return (
        spark.sql(f"SHOW VIEWS IN {schema}")
        .filter("NOT isTemporary")
        .drop("isTemporary")
    )
