"""Data quality checks that a feed must pass to be considered clean."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkmart.operators.cleaning import (
    REJECT_REASONS,
    has_reject_reason,
    select_valid_lines,
)
from sparkmart.operators.dimensions import deduplicate_members
from sparkmart.operators.keys import find_duplicate_keys
from sparkmart.quality.figures import measure
from sparkmart.schema import CUSTOMER, FEED, PRODUCT, exceeds_length_sql

QUALITY_CHECKS = (
    *REJECT_REASONS,
    "customer_conflict",
    "product_conflict",
    "duplicate_order_product",
    "too_long",
)


def count_check_violations(validated_df: DataFrame) -> dict[str, int]:
    """Count violations per check, covering both reject reasons and issues in accepted lines."""
    valid_df = select_valid_lines(validated_df)
    duplicates_df = find_duplicate_keys(valid_df, "order_id", *PRODUCT.natural_key)
    count_dfs = [
        validated_df.selectExpr(
            *(
                f"count_if({has_reject_reason(reason)}) AS {reason}"
                for reason in REJECT_REASONS
            )
        ),
        deduplicate_members(valid_df, CUSTOMER).selectExpr(
            "count_if(has_conflict) AS customer_conflict"
        ),
        deduplicate_members(valid_df, PRODUCT).selectExpr(
            "count_if(has_conflict) AS product_conflict"
        ),
        duplicates_df.selectExpr("count(*) AS duplicate_order_product"),
        valid_df.selectExpr(f"count_if({exceeds_length_sql(FEED)}) AS too_long"),
    ]
    return measure(count_dfs, QUALITY_CHECKS)
