"""Market basket analysis of products that are repeatedly ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.operators.salting import SkewAwareJoiner
from sparkmart.sources import scratch
from sparkmart.warehouse import WarehouseSource, open_warehouse

_TILE = 1000


def _count_product_pairs(items_df: DataFrame) -> DataFrame:
    """Count ``orders_together`` for pairs ``a < b`` that could appear in two or more orders.

    Any such pair must also occur outside the largest order containing ``a``, so that order is
    skipped during pair generation and looked up afterwards. A single huge order generates no pairs.
    """
    max_salt_sql = f"size div {_TILE}"
    left_df = items_df.filter("order_id != largest_order").selectExpr(
        "order_id",
        "product_key AS a",
        "orders AS orders_a",
        "largest_order",
        f"explode(sequence(0, {max_salt_sql})) AS tile",
    )
    right_df = items_df.selectExpr(
        "order_id",
        "product_key AS b",
        "orders AS orders_b",
        f"pmod(xxhash64(product_key), {max_salt_sql} + 1) AS tile",
    )
    pairs_df = left_df.join(right_df, ["order_id", "tile"]).filter("a < b")
    partial_counts_df = pairs_df.groupBy(
        "a", "b", "orders_a", "orders_b", "largest_order"
    ).count()
    order_lookup_df = items_df.selectExpr(
        "order_id AS largest_order", "product_key AS b", "1 AS also"
    )
    joined_df = partial_counts_df.join(order_lookup_df, ["largest_order", "b"], "left")
    return with_columns(joined_df, orders_together="count + coalesce(also, 0)")


def basket_pairs(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return product pairs found in two or more orders, with lift and confidence in each direction."""
    lines_df = open_warehouse(spark, source).lines("product")
    with scratch.staging(spark) as stage:
        items_df = stage(lines_df.select("order_id", "product_key").distinct())
        joiner = SkewAwareJoiner(items_df, "order_id, product_key")
        orders_df = stage(
            items_df.groupBy("order_id").agg(*named_columns(size="count(*)"))
        )
        with_size_df = stage(joiner.join(items_df, orders_df, ["order_id"]))
        aggregates = named_columns(
            orders="count(*)", largest_order="max(struct(size, order_id)).order_id"
        )
        products_df = stage(
            with_size_df.groupBy("product_key").agg(*aggregates).filter("orders > 1")
        )
        pairs_df = _count_product_pairs(
            stage(
                joiner.join(
                    with_size_df.filter("size > 1"), products_df, ["product_key"]
                )
            )
        )
        return scratch.stage(
            pairs_df.filter("orders_together > 1").selectExpr(
                *("a AS product_key_a", "b AS product_key_b"),
                *("orders_together", "orders_a", "orders_b"),
                "orders_together / orders_a AS confidence_a",
                "orders_together / orders_b AS confidence_b",
                f"orders_together * {orders_df.count()}D / (double(orders_a) * orders_b) AS lift",
            )
        )
