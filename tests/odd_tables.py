"""Small versions of all input tables, covering edge cases that are rare in real data.

All data is synthetic and much of it is deliberately invalid: ties, zero and negative totals,
orphaned foreign keys, a hot key, duplicate natural keys, inconsistent date keys, and unusual text.
"""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from sparkmart import schema
from sparkmart.reports import lookups
from tests import rows

# The last two sort differently by code point and by UTF-16 code unit.
NAMES = ("a", "A", "a b", "caf\xe9", "cafe\u0301", 'q"\\,\n', "\uff5e", "\U0001f600")
PADDING = (" ", "\t", "\r\n", "\xa0", "\u2003", "\u3000", "\x85")
DAYS = [
    date(2014, 1, 31),
    *(
        date(2015, month, day)
        for month in (1, 2, 4, 6, 7, 9, 10, 11)
        for day in (1, 28)
    ),
    *(date(2015, 5, 31), date(2015, 6, 30), date(2015, 12, 31), date(2016, 1, 1)),
    *(
        date(2016, 2, 29),
        date(2016, 4, 2),
        date(2016, 10, 1),
        date(2016, 12, 31),
        date(2017, 1, 1),
    ),
]
INVALID_VALUES = {
    "order_date": (
        "2015-02-30",
        "0000-01-01",
        "2015-1-1",
        "2015-01-01 24:00:00",
        "2030-01-01",
    ),
    "ship_date": ("soon", "2001-01-01", "2015-01-01T10:00"),
    "sales": ("NaN", "1,204.50", "-0.00006", "1e10", "9999999999.99995", "1f"),
    "quantity": ("0", "0.9", "-2", "two", "2147483648"),
    "discount": ("1.00006", "20", "-0.1", "15%"),
    "profit": ("-Infinity", "(4.20)", "\u0661"),
}
LARGE_INT = 2**40


def _make_dimensions() -> dict:
    calendar = [rows.calendar_row(day) for day in DAYS]
    calendar[3]["date_key"], calendar[-2]["date_key"] = 20161231, 7
    calendar[5] |= {
        "calendar_year": 1999,
        "month_name": "An overlong month",
        "is_weekend": True,
    }
    calendar.append(rows.calendar_row(DAYS[7], date_key=5))
    customers = [
        rows.customer_row(
            LARGE_INT + n, customer_id=f"C-{n % 37}", segment=NAMES[n % 3]
        )
        | {"customer_name": NAMES[n % 37 % 8]}
        for n in range(45)
    ]
    customers[0]["customer_id"] = lookups.CUSTOMER_ID
    customers[1] = customers[0] | {"customer_key": -1}
    customers[2]["segment"] = "\U0001f600" * 31
    categories = (lookups.STATE_CATEGORY, lookups.KPI_CATEGORY, "bedding")
    products = [
        rows.product_row(
            3 * n, product_id=f"P-{n // 2}", product_name=f"Product {(n + 1) // 2}"
        )
        | {"category": categories[n % 3], "sub_category": NAMES[n % 7]}
        for n in range(40)
        if n % 13
    ]
    products[0]["product_id"] = products[1]["product_id"] = lookups.PRODUCT_ID
    products.append(products[4] | {"product_key": 1})
    locations = [
        rows.location_row(
            n, state=(lookups.STATE, *NAMES[-3:])[n % 4], city=NAMES[n % 8]
        )
        | {"region": ("Coast", "Plains", "coast")[n % 3]}
        for n in range(1, 26)
    ]
    locations.append(locations[0] | {"location_key": 0})
    return {
        schema.CALENDAR: calendar,
        schema.CUSTOMER: customers,
        schema.PRODUCT: products,
        schema.LOCATION: locations,
    }


def _random_fact_row(rng: Random, dimensions: dict, sales_key: int) -> dict:
    def sample_foreign_key(table: schema.Table) -> int:
        keys = [row[table.key] for row in dimensions[table]]
        return rng.choices([keys[0], rng.choice(keys), 999], [30, 67, 3])[0]

    return rows.fact_row(
        sales_key,
        source_row_id=rng.randrange(900),
        order_id=rng.choices([lookups.ORDER_ID, f"O-{rng.randrange(150)}"], [1, 9])[0],
        **{
            f"{role}_key": sample_foreign_key(table)
            for role, table in schema.ROLES.items()
        },
        ship_mode=rng.choices(
            ["Tracked", "tracked", "Tracked ", "x" * 31], [9, 3, 3, 1]
        )[0],
        sales=rng.choices([0, 100, 2500, "0.0050", -100], [2, 9, 1, 1, 1])[0],
        quantity=rng.choices([1, 2**31 - 1, 0], [12, 1, 1])[0],
        discount=rng.choice(
            [0, 0, 0, "0.2", "0.2001", "0.4", "0.4001", 1, "1.2", "-0.05"]
        ),
        profit=rng.choice([-10, -10, 0, 10, 10]),
    )


def _random_feed_values(rng: Random) -> dict:
    order_date = rng.choice(DAYS)
    product_number = rng.randrange(25)
    row = rows.feed_row(
        0,
        order_id=f"O-{rng.randrange(120)}",
        order_date=f"{order_date}{rng.choice(['', '', ' 23:59:59', 'T00:00:00'])}",
        ship_date=str(order_date + timedelta(rng.choice([0, 0, 3]))),
        customer_id=rng.choice(["C-3", f"C-{rng.randrange(50)}", rng.choice(NAMES)]),
        customer_name=rng.choices(["a", rng.choice(NAMES)], [9, 1])[0],
        segment=rng.choices(["a", "s" * 31], [30, 1])[0],
        city=rng.choice(NAMES),
        state=rng.choice(NAMES[-3:]),
        postal_code=rng.choice(["01234", "01234.0", "1234", "K1A.0", "12.00"]),
        region=rng.choice(["Coast", "Plains"]),
        product_id=f"P-{product_number}",
        product_name=f"Product {product_number + rng.randrange(2)}",
        category=rng.choices([lookups.KPI_CATEGORY, "Garden"], [9, 1])[0],
        sales=rng.choice(
            ["100", "100.0001", "2.00005", "2.00015", "1.5E+2", "-0.00004", ".5"]
        ),
        quantity=rng.choice(["1", "1", "3.0", "2.9", "+1e1"]),
        discount=rng.choice(["0", "0.2", "0.20", "1.00005"]),
        profit=rng.choice(["-10", "10.", "2.7599999999999993", "-0.00005", "10.00011"]),
    )
    del row["row_id"]
    for column, text in row.items():
        pad = rng.choice(PADDING)
        invalid_value = rng.choice(INVALID_VALUES.get(column, [text]))
        variants = [
            text,
            pad + text,
            text + pad,
            invalid_value,
            rng.choice([None, "", pad]),
        ]
        row[column] = rng.choices(variants, [180, 3, 3, 6, 1])[0]
    return row


def _make_kpi_requests() -> list[dict]:
    year_range = (date(2015, 1, 1), date(2015, 12, 31))
    request_args = [
        (None, None, "year", None, None),
        (None, None, "year", None, None),
        (*year_range, " Quarter ", lookups.KPI_CATEGORY, None),
        (date(2015, 2, 2), None, "MONTH", None, "Coast"),
        (None, date(2015, 6, 29), "month", "bedding", "coast"),
        (date(2016, 2, 29), date(2016, 2, 29), "month", None, None),
        (date(1, 1, 1), date(9999, 12, 31), "quarter", None, None),
        (date(2030, 1, 1), None, "month", None, None),
        (*reversed(year_range), "month", None, None),
        (*year_range, "\tmonth", None, None),
        (*year_range, None, None, None),
        (*year_range, "month", "", None),
    ]
    return [
        dict(zip(schema.KPI_REQUESTS.columns, (n, *args)))
        for n, args in enumerate(request_args)
    ]


def build_tables(seed: int = 7) -> dict[schema.Table, list[dict]]:
    rng = Random(seed)
    dimensions = _make_dimensions()
    fact = [_random_fact_row(rng, dimensions, LARGE_INT + 2 * n) for n in range(300)]

    feed = [rows.feed_row(3 * n - 30, **_random_feed_values(rng)) for n in range(320)]
    feed += [
        feed[5],
        feed[5],
        feed[6] | {"sales": "1"},
        *[feed[7] | {"row_id": None}] * 2,
    ]
    feed += [
        {},
        {},
        dict.fromkeys(schema.FEED_VALUE_COLUMNS, " "),
        {"row_id": 1},
        rows.feed_row(2**63 - 1),
    ]

    updates = [
        rows.update_row(
            n, rng.randrange(0, 96, 8), rng.randrange(70), **_random_feed_values(rng)
        )
        for n in range(150)
    ]
    updates += [*rng.sample(updates, 20), rows.update_row(999, -420_000.5, None)]
    rng.shuffle(updates)

    inserts = [_random_fact_row(rng, dimensions, 0) for _ in range(120)]
    inserts += [
        inserts[0],
        *(inserts[n] | {c: None} for n, c in enumerate(schema.INSERTS.columns)),
    ]
    correction_row_ids = [row["source_row_id"] for row in fact[:80]] + [-5, -6]
    corrections = [
        rows.update_row(
            n, rng.randrange(0, 96, 8), rng.choice(correction_row_ids), **overrides
        )
        for n, overrides in enumerate(_random_feed_values(rng) for _ in range(200))
    ]
    return {
        **dimensions,
        schema.CORRECTIONS: corrections + rng.sample(corrections, 20),
        schema.FACT: fact,
        schema.FEED: feed,
        schema.UPDATES: updates,
        schema.INSERTS: inserts,
        schema.KPI_REQUESTS: _make_kpi_requests(),
        schema.EXTRACTS: [],
    }
