"""Cluster customers by recency, order frequency and spend (RFM)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.models.kmeans import fit_centres, nearest_centre
from sparkmart.reports.views import customer_kpis
from sparkmart.sources.scratch import stage
from sparkmart.warehouse import WarehouseSource

_FEATURES = {
    "recency": "double(-last_day)",
    "frequency": "ln(number_of_orders)",
    "spend": "log1p(greatest(total_sales, 0))",
}


def _build_features(customers: DataFrame) -> DataFrame:
    """Add ``recency_days`` and the features, scaled to a standard deviation of 1.

    Distances are translation-invariant, so features are shifted by their exact minimum. Standard
    deviations are rounded to 9 significant digits. Neither then depends on summation order.
    """
    latest_day, *feature_stats = customers.selectExpr(
        "max(last_day)",
        *(f"struct(min({f}), max({f}), stddev_pop({f}))" for f in _FEATURES.values()),
    ).first()
    scaled_features = {
        name: (
            "0D"
            if minimum == maximum
            else f"({feature} - {minimum!r}D) / {stddev:.8e}D"
        )
        for (name, feature), (minimum, maximum, stddev) in zip(
            _FEATURES.items(), feature_stats
        )
    }
    return with_columns(
        customers, recency_days=f"{latest_day or 0} - last_day", **scaled_features
    )


def customer_behavior_clusters(
    spark: SparkSession, source: WarehouseSource, clusters: int = 4
) -> DataFrame:
    """Assign each customer a ``cluster_id``, numbered from 1 by descending cluster mean sales."""
    customers = customer_kpis(spark, source).selectExpr(
        "customer_key",
        "unix_date(last_order_date) AS last_day",
        "number_of_orders",
        "total_sales",
    )
    points = _build_features(stage(customers))
    centres = fit_centres(points, list(_FEATURES), clusters)
    nearest_centre_sql = (
        nearest_centre(list(_FEATURES), centres) if len(centres) else "0"
    )
    assignments = with_columns(points, centre=nearest_centre_sql)

    cluster_stats = assignments.groupBy("centre").agg(
        *named_columns(
            sales="sum(total_sales)", size="count(*)", first_key="min(customer_key)"
        )
    )
    ranked = sorted(
        cluster_stats.collect(),
        key=lambda c: (-Fraction(c.sales) / c.size, c.first_key),
    )
    ranking_sql = ", ".join(str(cluster.centre) for cluster in ranked) or "0"
    return assignments.selectExpr(
        "customer_key",
        "recency_days",
        "number_of_orders",
        "total_sales",
        f"int(array_position(array({ranking_sql}), centre)) AS cluster_id",
    )
