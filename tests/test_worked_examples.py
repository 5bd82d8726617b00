"""Tests against a small warehouse and feed with hand-calculated expected results.

====  =====  ==========  ====  ========  =======  ========  =====  ======  ========
line  order  order date  days  customer  product  location  sales  profit  discount
====  =====  ==========  ====  ========  =======  ========  =====  ======  ========
1     a      2015-01-10  2     1         1        1         100    20      0
2     a      2015-01-11  4     2         2        2         50     -10     0.2
3     b      2015-02-01  1     3         1        1         200    -20     0.3
4     c      2016-01-05  0     2         1        2         150    0       0.1
5     d      2016-01-05  1     2         3        none      30     6       0
====  =====  ==========  ====  ========  =======  ========  =====  ======  ========

Customer key 3 is a second surrogate key for customer 1. The location key on line 5
has no match in the location dimension.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from sparkmart.models.margins import discount_margin_fit
from sparkmart.reports import (
    baskets,
    cohorts,
)
from sparkmart.schema import CUSTOMER, FEED, LOCATION, PRODUCT
from tests import rows

_FACT_COLUMNS = (
    """order_id order_date_key ship_date_key customer_key product_key location_key
    sales profit discount ship_mode""".split()
)
_LINES = [
    ("a", 20150110, 20150112, 1, 1, 1, 100, 20, 0, "Tracked"),
    ("a", 20150111, 20150115, 2, 2, 2, 50, -10, 0.2, "Tracked"),
    ("b", 20150201, 20150202, 3, 1, 1, 200, -20, 0.3, "Tracked"),
    ("c", 20160105, 20160105, 2, 1, 2, 150, 0, 0.1, "Post"),
    ("d", 20160105, 20160106, 2, 3, 9, 30, 6, 0, "Tracked"),
]
# Synthetic feed: two valid rows, a duplicated invalid row, and an empty row.
_INVALID_ROW = rows.feed_row(
    3, order_id="a", order_date="soon", sales="NaN", quantity="1.5", city=" "
)
_FEED = [
    rows.feed_row(1, order_id="a", sales="300.00005", profit="0"),
    rows.feed_row(
        2, sales="2e2", profit="-9", segment="Home ", region="Hills", discount="0.0"
    ),
    *[_INVALID_ROW] * 2,
    {},
]

C1 = ("C-1", "Customer 1", "Trade")
C2 = ("C-2", "Customer 2", "Home")
P1, P2 = ((key, f"P-{key}", f"Product {key}", "Garden", "Hoses") for key in (1, 2))
PRODUCT_3 = (3, "P-3", "Product 3", "Bedding", "Quilts")
EAST = ("Coast", "Eastmark")
WEST = ("Plains", "Westmark")
JAN = "2015-01-01"
FEB = "2015-02-01"
NEXT_JAN = "2016-01-01"


def normalize_rows(df) -> list[tuple]:
    """Collect rows as tuples, with dates as strings and decimals/floats as six-place floats."""

    def normalize_value(value):
        if isinstance(value, Decimal | float):
            return round(float(value), 6)
        return str(value) if isinstance(value, date) else value

    return [tuple(map(normalize_value, row)) for row in df.collect()]


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    fact_rows = [
        rows.fact_row(n, **dict(zip(_FACT_COLUMNS, line)))
        for n, line in enumerate(_LINES, 1)
    ]
    tables = rows.make_star_tables(fact_rows) | {FEED: _FEED}
    tables[CUSTOMER][1]["segment"] = "Home"
    tables[CUSTOMER][2] = rows.customer_row(1, customer_key=3)
    tables[PRODUCT][2] |= {"category": "Bedding", "sub_category": "Quilts"}
    tables[LOCATION][1:] = [rows.location_row(2, region="Plains", state="Westmark")]
    return rows.write_tables(tmp_path_factory.mktemp("example"), tables)


def test_cohort_retention_for_single_cohort_over_thirteen_months(spark, example):
    assert sorted(normalize_rows(cohorts.cohort_retention(spark, example))) == [
        (JAN, 0, 2, 2, 100, 150, 10, 5),
        (JAN, 1, 2, 1, 50, 200, -20, -5),
        *((JAN, month, 2, 0, 0, 0, 0, -5) for month in range(2, 12)),
        (JAN, 12, 2, 1, 50, 180, 6, -2),
    ]


def test_basket_pairs_includes_large_orders_and_deduplicates_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(baskets, "_TILE", 2)
    orders = {
        "giant": range(1, 500),
        "a": [1, 2, 2],
        "b": [1, 2, 3],
        "c": [1],
        "d": [4],
    }
    lines = [
        (order_id, key)
        for order_id, product_keys in orders.items()
        for key in product_keys
    ]
    fact_rows = [
        rows.fact_row(n, order_id=order_id, product_key=key)
        for n, (order_id, key) in enumerate(lines)
    ]
    pairs_df = baskets.basket_pairs(
        spark, rows.write_tables(tmp_path, rows.make_star_tables(fact_rows))
    )
    assert sorted(normalize_rows(pairs_df)) == [
        (1, 2, 3, 4, 3, 0.75, 1, 1.25),
        (1, 3, 2, 4, 2, 0.5, 1, 1.25),
        (2, 3, 2, 3, 2, 0.666667, 1, 1.666667),
    ]
