"""Tests for model accuracy on holdout data and the error bounds of approximate aggregates."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from sparkmart.errors import DataQualityError
from sparkmart.models.customer_clusters import customer_behavior_clusters
from sparkmart.models.forecast import fit_curve, monthly_sales_forecast
from sparkmart.models.kmeans import fit_centres, run_lloyd
from sparkmart.models.loss_lines import loss_line_model
from sparkmart.plain_sql import expand_statement
from sparkmart.reports.estimates import period_reach, spend_deciles
from sparkmart.schema import FACT
from sparkmart.warehouse import open_warehouse
from tests.comparing import assert_same_rows, connect_duckdb, parallel_map
from tests.rows import fact_row, make_star_tables, values, write_tables


@pytest.fixture
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def parametrize_folders(*folders: str):
    return pytest.mark.parametrize("folder", folders, indirect=True)


def with_altered_future_data(spark, folder: str, column: str):
    """Return the warehouse with its fact table repartitioned and `column` negated from 2016 on."""
    warehouse = open_warehouse(spark, folder)
    negate_expr = f"if(order_date_key >= 20160101, -{column}, {column}) AS {column}"
    fact_df = warehouse.fact.selectExpr(
        *(negate_expr if c == column else c for c in FACT.columns)
    )
    return warehouse.replacing(FACT, fact_df.repartition(5))


@parametrize_folders("small", "medium")
def test_loss_model_beats_base_rate_on_holdout(spark, folder):
    [(base_rate, holdout_count)] = (
        connect_duckdb(folder)
        .sql(f"""SELECT avg((profit < 0)::INT) FILTER (order_date < '2016-01-01'),
                        count(*) FILTER (order_date >= '2016-01-01')
                 FROM ({expand_statement("sales_detail")})""")
        .fetchall()
    )
    labels, probs = np.array(
        values(loss_line_model(spark, folder).drop("sales_key")), float
    ).T
    assert len(probs) == holdout_count and ((0 <= probs) & (probs <= 1)).all()
    assert np.mean((probs - labels) ** 2) <= 0.25 * np.mean((base_rate - labels) ** 2)


def test_holdout_profits_do_not_leak_into_loss_scores(spark, small):
    baseline, altered = parallel_map(
        lambda warehouse: sorted(
            values(loss_line_model(spark, warehouse).drop("is_loss"))
        ),
        [small, with_altered_future_data(spark, small, "profit")],
    )
    assert baseline == altered


@pytest.mark.parametrize(
    ("profits", "expected"), [([], 0.5), ([1, 0], 0.0), ([-1, -2], 1.0)]
)
def test_loss_model_handles_empty_or_single_class_training_set(
    spark, tmp_path, profits, expected
):
    fact = [fact_row(key, profit=profit) for key, profit in enumerate(profits)]
    fact.append(
        fact_row(9, order_date_key=20160101, product_key=2, sales=0, discount=1)
    )
    scores_df = loss_line_model(spark, write_tables(tmp_path, make_star_tables(fact)))
    assert values(scores_df) == [(9, False, expected)]


def test_models_handle_edge_case_and_empty_tables(spark, odd, empty):
    probs = values(loss_line_model(spark, odd), "loss_probability")
    assert all(0 <= prob <= 1 for prob in probs)
    forecast = values(monthly_sales_forecast(spark, odd), "forecast_sales")
    assert len(forecast) == 3 * 12 and all(0 <= sales < np.inf for sales in forecast)
    assert set(values(customer_behavior_clusters(spark, odd), "cluster_id")) == {
        1,
        2,
        3,
        4,
    }
    models = (loss_line_model, monthly_sales_forecast, customer_behavior_clusters)
    queries = (*models, period_reach, spend_deciles)
    assert all(parallel_map(lambda query: query(spark, empty).isEmpty(), queries))


@pytest.mark.parametrize(
    "folder, allowed", [("medium", 1.0), ("large", 0.8)], indirect=["folder"]
)
def test_forecast_beats_seasonal_naive_baseline(spark, folder, allowed):
    totals = connect_duckdb(folder).sql(
        f"""
        SELECT category, month_start, sum(sales)
        FROM ({expand_statement("dated_lines")}) JOIN dim_product USING (product_key) GROUP BY ALL"""
    )
    sales = {(category, month): total for category, month, total in totals.fetchall()}
    error = naive_error = 0.0
    for category, month, actual, forecast in monthly_sales_forecast(
        spark, folder
    ).collect():
        assert actual == sales.get((category, month), 0)
        error += abs(forecast - float(actual))
        naive_error += float(
            abs(sales.get((category, month.replace(year=2015)), 0) - actual)
        )
    assert error <= allowed * naive_error


def test_holdout_sales_do_not_leak_into_forecast(spark, small):
    baseline, altered = parallel_map(
        lambda source: sorted(
            values(monthly_sales_forecast(spark, source).drop("actual_sales"))
        ),
        [small, with_altered_future_data(spark, small, "sales")],
    )
    assert baseline == altered


def test_forecast_fits_category_with_only_old_sales(spark, tmp_path):
    fact = [
        fact_row(m, order_date_key=20100001 + 100 * m, sales=1000) for m in range(1, 13)
    ]
    forecast_df = monthly_sales_forecast(
        spark, write_tables(tmp_path, make_star_tables(fact))
    )
    assert values(forecast_df, "forecast_sales") == pytest.approx([1000] * 12)


def test_fit_curve_is_robust_to_outlier_month():
    months = np.arange(-36, 12)
    true_sales = 100 * 1.2 ** (months / 12) * (1 + 0.5 * (months % 12 == 11))
    history = dict(zip(months[:36], true_sales[:36])) | {-8: 5000.0}
    assert fit_curve(history, months[36:]) == pytest.approx(true_sales[36:], rel=0.1)


@parametrize_folders("small", "medium", "large")
def test_clusters_are_compact_converged_and_ordered_by_spend(spark, folder):
    result = customer_behavior_clusters(spark, folder).toArrow()
    expected = connect_duckdb(folder).sql(f"""
        SELECT customer_key, max(last_order_date) OVER () - last_order_date AS recency_days,
               number_of_orders, total_sales
        FROM ({expand_statement("customer_kpis")})""")
    assert_same_rows(result.drop_columns("cluster_id"), expected)

    _, recency, orders, sales, cluster = (
        c.cast(pa.float64()).to_numpy() for c in result.columns
    )
    points = np.column_stack([recency, np.log(orders), np.log1p(np.maximum(sales, 0))])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centres = np.array([points[cluster == c].mean(axis=0) for c in (1, 2, 3, 4)])
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster.astype(int) - 1]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    assert assigned_distances.sum() <= 0.45 * (points**2).sum()
    assert np.all(np.diff([sales[cluster == c].mean() for c in (1, 2, 3, 4)]) < 0)


def test_clusters_do_not_depend_on_partitioning(spark, small):
    warehouse = open_warehouse(spark, small)
    repartitioned = warehouse.replacing(FACT, warehouse.fact.repartition(7))
    assert_same_rows(
        *parallel_map(
            partial(customer_behavior_clusters, spark), [repartitioned, small]
        )
    )


def test_identical_customers_share_cluster_when_fewer_points_than_k(spark, tmp_path):
    fact = [
        fact_row(key, customer_key=key, sales=sales)
        for key, sales in enumerate([5, 9, 5])
    ]
    clusters_df = customer_behavior_clusters(
        spark, write_tables(tmp_path, make_star_tables(fact))
    )
    assert values(clusters_df.orderBy("customer_key"), "cluster_id") == [2, 1, 2]


def test_kmeans_finds_small_outlier_cluster(spark):
    points_df = spark.range(50_000).selectExpr(
        "if(id < 3, 1e4 + id, id % 2 * 5 + id / 1e5) AS x"
    )
    centres = sorted(fit_centres(points_df, ["x"], 3).ravel())
    assert centres == pytest.approx([0.25, 5.25, 10_001], abs=0.01)


def test_lloyd_reseeds_empty_cluster_and_raises_on_non_convergence(spark):
    points_df = spark.range(4).selectExpr(
        "double(id * id) AS x", "array(x) AS point", "1 AS weight"
    )
    init_centres = {0: [[1.0], [99.0]]}
    assert run_lloyd(points_df, ["x"], init_centres, max_passes=9) == [
        [pytest.approx(5 / 3)],
        [9],
    ]
    with pytest.raises(DataQualityError, match="did not settle"):
        run_lloyd(points_df, ["x"], init_centres, max_passes=2)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


@parametrize_folders("odd", "large")
def test_period_reach_approximates_exact_distinct_counts(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT period, coalesce(start, min(full_date)), count(*),
               count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM (
            SELECT *, date_trunc(nullif(period, 'all'), full_date)::DATE AS start
            FROM ({expand_statement("dated_lines")}) JOIN dim_customer USING (customer_key),
                 unnest(['month', 'quarter', 'year', 'all']) periods(period))
        GROUP BY period, start ORDER BY 1, 2""")
    assert sorted(values(period_reach(spark, folder))) == [
        (period, start, lines, approx_count(customers), approx_count(orders))
        for period, start, lines, customers, orders in exact.fetchall()
    ]


@parametrize_folders("odd", "large")
def test_decile_boundaries_are_observed_values_within_rank_error(spark, folder):
    totals = connect_duckdb(folder).sql(
        f"SELECT sales FROM ({expand_statement('customer_totals')})"
    )
    spends = [sales for (sales,) in totals.fetchall()]
    deciles = values(spend_deciles(spark, folder))
    assert [decile for decile, _, _ in deciles] == list(range(1, 10))
    for decile, boundary, customers in deciles:
        assert boundary in spends and customers == len(spends)
        assert (
            sum(spend > boundary for spend in spends)
            <= (decile / 10 + 0.001) * customers + 1
        )
        assert (
            sum(spend >= boundary for spend in spends)
            >= (decile / 10 - 0.001) * customers - 1
        )


def test_decile_boundaries_are_exact_beyond_double_precision(spark, tmp_path):
    fact = [fact_row(key, sales="9999999999.9999") for key in range(201)]
    deciles_df = spend_deciles(spark, write_tables(tmp_path, make_star_tables(fact)))
    assert values(deciles_df, "spend_limit") == [Decimal("2009999999999.9799")] * 9
