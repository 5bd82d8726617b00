"""Linear regression of profit margin on discount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.warehouse import WarehouseSource, open_warehouse

_GROUP_COLUMNS = ("category", "sub_category")
# Slopes above the threshold are treated as flat, and results within epsilon of 0 are set to 0.
_NEGATIVE_SLOPE_THRESHOLD = -1e-6
_EPSILON = 1e-9


def _group_mean(level_sum: str) -> str:
    window = f"OVER (PARTITION BY {', '.join(_GROUP_COLUMNS)})"
    return f"sum({level_sum}) {window} / sum(lines) {window}"


def discount_margin_fit(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Fit margin on discount by least squares per sub-category and find the break-even discount.

    Order lines are first aggregated by discount level, of which there are at most 10,001 per group.
    Mean-centring keeps the fit numerically stable when discounts are nearly identical.
    """
    warehouse = open_warehouse(spark, source)
    discount_levels = (
        warehouse.fact.filter("sales > 0 AND discount >= 0 AND discount <= 1")
        .groupBy("product_key", "discount")
        .agg(
            *named_columns(
                lines="count(*)", margins="sum(double(profit) / double(sales))"
            )
        )
        .join(warehouse.dimension("product"), "product_key")
        .groupBy(*_GROUP_COLUMNS, *named_columns(rate="double(discount)"))
        .agg(*named_columns(lines="sum(lines)", margins="sum(margins)"))
    )
    centred = with_columns(
        discount_levels,
        mean_rate=_group_mean("lines * rate"),
        mean_margin=_group_mean("margins"),
    )
    sum_of_products = "sum((rate - mean_rate) * (margins - lines * mean_margin))"
    sum_of_squares = "sum(lines * pow(rate - mean_rate, 2))"
    slopes = centred.groupBy(*_GROUP_COLUMNS, "mean_rate", "mean_margin").agg(
        *named_columns(
            order_lines="sum(lines)",
            slope=f"if(count(*) > 1, {sum_of_products} / {sum_of_squares}, NULL)",
        )
    )
    intercept = "(mean_margin - slope * mean_rate)"
    results = {
        "intercept": intercept,
        "slope": "slope",
        "break_even_discount": f"if(slope < {_NEGATIVE_SLOPE_THRESHOLD}, -{intercept} / slope, NULL)",
    }
    return slopes.selectExpr(
        *_GROUP_COLUMNS,
        "order_lines",
        *(
            f"if(abs({sql}) <= {_EPSILON}, 0, {sql}) AS {name}"
            for name, sql in results.items()
        ),
    )
