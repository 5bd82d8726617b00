"""Forecast a year of monthly sales per category.

A single category's monthly sales are too noisy to estimate seasonality. Trend and seasonality are
therefore fitted once on total sales, and the forecast is allocated by each category's recent share.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions import days
from sparkmart.functions.expressions import named_columns
from sparkmart.functions.money import money
from sparkmart.sources.scratch import checkpoint
from sparkmart.sources.tables import create_small_dataframe
from sparkmart.warehouse import WarehouseSource, open_warehouse

FORECAST_YEAR = 2016

# The trend is extrapolated this far past the last month with sales, then held constant.
_TREND_WINDOW_MONTHS = 24
_SHARE_HALF_LIFE_MONTHS = 18
# Ridge penalties that prevent overfitting trend and seasonality to a short history.
_TREND_PENALTY = 0.5
_SEASON_PENALTY = 0.2
# A month within about 10 percent of the fitted curve is never treated as an outlier.
_TYPICAL_RESIDUAL = 0.1


def _build_design_matrix(months: np.ndarray, last_observed_month: int) -> np.ndarray:
    years = np.minimum(months - last_observed_month, _TREND_WINDOW_MONTHS) / 12
    return np.column_stack([np.ones(len(months)), years, np.eye(12)[months % 12]])


def fit_curve(sales: dict[int, float], months: np.ndarray) -> np.ndarray:
    """Fit multiplicative trend and seasonality to positive monthly sales and predict ``months``.

    Month 0 is a January. Residuals above twice the median absolute residual are down-weighted to
    make the fit robust to outliers.
    """
    if not sales:
        return np.ones(len(months))
    observed = sorted(sales)
    design = _build_design_matrix(np.array(observed), observed[-1])
    log_sales = np.log([sales[m] for m in observed])
    penalty = np.diag([0, _TREND_PENALTY, *[_SEASON_PENALTY] * 12])
    weights = np.ones(len(observed))
    for _ in range(20):
        weighted = design.T * weights
        coefficients = np.linalg.solve(
            weighted @ design + penalty, weighted @ log_sales
        )
        residuals = np.abs(log_sales - design @ coefficients) + 1e-9
        weights = np.minimum(
            1, max(2 * np.median(residuals), _TYPICAL_RESIDUAL) / residuals
        )
    return np.exp(_build_design_matrix(months, observed[-1]) @ coefficients)


def _compute_share_weights(monthly_totals: dict[int, float]) -> list[tuple[int, float]]:
    """Return monthly factors such that ``sum(sales * factor)`` is a category's weighted mean share.

    Months are weighted by recency and by fitted rather than actual sales, so an outlier month gets
    no extra weight.
    """
    if not monthly_totals:
        return []
    months = np.array(sorted(monthly_totals))
    weights = fit_curve(monthly_totals, months) * 2 ** (
        (months - months[-1]) / _SHARE_HALF_LIFE_MONTHS
    )
    factors = weights / weights.sum() / [monthly_totals[month] for month in months]
    return list(zip(months.tolist(), factors.tolist()))


def monthly_sales_forecast(
    spark: SparkSession, source: WarehouseSource, year: int = FORECAST_YEAR
) -> DataFrame:
    """Return forecast and actual sales per category for each month of ``year``.

    The forecast uses all earlier months, however old. Months with no sales in any category are
    treated as missing data, not zeros. Only one total per month is collected to the driver, so the
    collected size is bounded by the date range.
    """
    monthly_sales = checkpoint(
        open_warehouse(spark, source)
        .lines("order_date", "product")
        .groupBy(
            "category",
            *named_columns(month=f"{days.month_number('order_date')} - {12 * year}"),
        )
        .agg(*named_columns(sales="sum(sales)"))
    )
    history = monthly_sales.filter("month < 0")
    totals = history.groupBy("month").sum("sales").collect()
    monthly_totals = {month: float(sales) for month, sales in totals if sales > 0}

    curve = ", ".join(
        f"{value!r}D" for value in fit_curve(monthly_totals, np.arange(12)).tolist()
    )
    factors = create_small_dataframe(
        spark, _compute_share_weights(monthly_totals), "month int, factor double"
    )
    share = "double(greatest(sum(CAST(double(sales) * factor AS decimal(28,12))), 0))"
    shares = (
        history.join(factors, "month", "left")
        .groupBy("category")
        .agg(*named_columns(share=share))
    )
    forecast_months = shares.selectExpr("*", "explode(sequence(0, 11)) AS month")
    return forecast_months.join(
        monthly_sales, ["category", "month"], "left"
    ).selectExpr(
        "category",
        f"make_date({year}, month + 1, 1) AS month_start",
        f"{money('coalesce(sales, 0)')} AS actual_sales",
        f"share * array({curve})[month] AS forecast_sales",
    )
