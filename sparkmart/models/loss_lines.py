"""Predict which order lines lose money.

A line loses money when its cost, as a share of the list price, exceeds the net price share after
discount. The model estimates each product's cost share, shrunk toward the sub-category mean when
there are few observations, and scores a line by how many standard deviations that cost lies above
the net price. A logistic regression on past outcomes calibrates the score to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.operators.salting import SkewAwareJoiner
from sparkmart.sources.scratch import stage
from sparkmart.warehouse import WarehouseSource, open_warehouse

SCORE_FROM = date(2016, 1, 1)

# Shares are whole basis points, so their sums do not depend on row order.
_NET_PRICE_BPS = "double(10000 - 10000 * discount)"
_COST_SHARE_BPS = f"""if(sales > 0 AND discount < 1,
    rint(greatest(0, least(30000, (1 - double(profit) / double(sales)) * {_NET_PRICE_BPS}))),
    NULL)"""
_MIN_VARIANCE = 1.0
_MAX_SCORE = 8


@dataclass(frozen=True)
class CostModel:
    """Observed cost shares per product, and their variance within and between products."""

    products: DataFrame
    within: float
    between: float

    def scored(
        self, lines: DataFrame, joiner: SkewAwareJoiner, own_cost: str = "NULL"
    ) -> DataFrame:
        """Add ``score``, rounded to 0.1. Pass ``own_cost`` to score training rows leave-one-out."""
        prior_weight = f"{self.within / self.between!r}D"
        effective_count = f"(observed - int({own_cost} IS NOT NULL) + {prior_weight})"
        expected_cost = f"(cost_sum - coalesce({own_cost}, 0) + {prior_weight} * group_cost) / {effective_count}"
        stddev = f"sqrt({self.within!r}D * (1 + 1 / {effective_count}))"
        z_score = f"({expected_cost} - {_NET_PRICE_BPS}) / {stddev}"
        score = (
            f"rint(10 * greatest(-{_MAX_SCORE}, least({_MAX_SCORE}, {z_score}))) / 10"
        )
        return with_columns(
            joiner.join(lines, self.products, ["product_key"]), score=score
        )


def _fit_cost_model(training_data: DataFrame, product_dim: DataFrame) -> CostModel:
    group_columns = ["category", "sub_category"]
    sum_terms = {
        "observed": "lines",
        "cost_sum": "lines * cost",
        "square_sum": "lines * cost * cost",
    }
    product_stats = (
        training_data.filter("cost IS NOT NULL")
        .groupBy("product_key")
        .agg(
            *named_columns(**{name: f"sum({term})" for name, term in sum_terms.items()})
        )
    )
    products = with_columns(
        product_dim.join(product_stats, "product_key", "left"),
        cost="rint(cost_sum / observed)",
    )
    group_stats = stage(
        products.groupBy(group_columns).agg(
            *named_columns(
                products="count(cost)",
                costs="coalesce(sum(cost), 0)",
                between="sum(cost * cost) - sum(cost) * avg(cost)",
                within="sum(rint(square_sum - cost_sum * cost_sum / observed))",
                repeats="sum(observed - 1)",
            )
        )
    )
    global_mean, within_var, between_var = group_stats.selectExpr(
        "try_divide(sum(costs), sum(products))",
        "try_divide(sum(within), sum(repeats))",
        "try_divide(sum(rint(between)), sum(greatest(products - 1, 0)))",
    ).first()
    group_cost = f"(costs + {global_mean or 0.0!r}D) / (products + 1)"
    priors = group_stats.selectExpr(*group_columns, f"{group_cost} AS group_cost")
    product_costs = products.join(priors, group_columns).selectExpr(
        "product_key",
        "group_cost",
        *(f"coalesce({c}, 0) AS {c}" for c in ("observed", "cost_sum")),
    )
    return CostModel(
        stage(product_costs),
        *(max(v or 0.0, _MIN_VARIANCE) for v in (within_var, between_var)),
    )


def fit_logistic(
    scores: np.ndarray, line_counts: np.ndarray, loss_counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression to binned outcomes and return its intercept and slope.

    A small ridge penalty keeps the coefficients finite under perfect separation.
    """
    design = np.column_stack([np.ones_like(scores), scores])
    ridge = 0.5 * np.eye(2)
    coefficients = np.zeros(2)
    for _ in range(100):
        probability = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = (
            design.T @ (loss_counts - line_counts * probability) - ridge @ coefficients
        )
        hessian = (
            design.T * (line_counts * probability * (1 - probability))
        ) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def loss_line_model(
    spark: SparkSession, source: WarehouseSource, score_from: date = SCORE_FROM
) -> DataFrame:
    """Train on lines ordered before ``score_from`` and predict ``loss_probability`` for the rest."""
    warehouse = open_warehouse(spark, source)
    lines = with_columns(warehouse.lines(), is_loss="profit < 0")
    training_data = stage(
        lines.filter(f"order_date < '{score_from}'")
        .groupBy("product_key", "discount", *named_columns(cost=_COST_SHARE_BPS))
        .agg(*named_columns(lines="count(*)", losses="count_if(is_loss)"))
    )
    model = _fit_cost_model(training_data, warehouse.dimension("product"))
    training_scores = model.scored(
        training_data, SkewAwareJoiner(training_data, "discount, cost"), own_cost="cost"
    )
    # Scores are clipped and rounded, so at most 161 bins are collected.
    bins = training_scores.groupBy("score").sum("lines", "losses").collect()
    scores, line_counts, loss_counts = (
        np.array(sorted(bins), dtype=float).reshape(-1, 3).T
    )

    if not bins:
        probability = "0.5D"
    elif loss_counts.sum() in (0, line_counts.sum()):
        probability = f"{float(loss_counts.any())}D"
    else:
        intercept, slope = fit_logistic(scores, line_counts, loss_counts)
        probability = f"1 / (1 + exp(-({intercept!r}D + {slope!r}D * score)))"
    scored_lines = model.scored(
        lines.filter(f"order_date >= '{score_from}'"), warehouse.joins
    )
    return scored_lines.selectExpr(
        "sales_key", "is_loss", f"{probability} AS loss_probability"
    )
