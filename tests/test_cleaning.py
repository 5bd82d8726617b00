"""Tests for row validation and value parsing, using Python decimals and dates as the reference.

The malformed values in this file are synthetic test data.
"""

from __future__ import annotations

import re
import sys
from datetime import date
from decimal import ROUND_HALF_EVEN, Context, Decimal
from random import Random

import pytest

from sparkmart.errors import InputValidationError
from sparkmart.functions import cells
from sparkmart.plans.feed import (
    clean_feed,
    build_cleaning_log,
    quarantine_rejected_rows,
)
from sparkmart.schema import FEED
from sparkmart.sources.publishing import Snapshot
from sparkmart.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.rows import feed_row, make_dataframe, values


def evaluate(spark, texts, *expressions) -> dict:
    rows = (
        create_small_dataframe(spark, zip(texts), "cell string")
        .selectExpr("cell", *expressions)
        .collect()
    )
    return {row[0]: row[1] if len(expressions) == 1 else row[1:] for row in rows}


def test_whitespace_matches_unicode_white_space_property():
    separators = range(0x1C, 0x20)
    expected = [
        c for c in range(sys.maxunicode) if chr(c).isspace() and c not in separators
    ]
    assert list(cells.WHITE_SPACE) == expected


def test_strips_only_leading_and_trailing_whitespace(spark):
    whitespace = "".join(map(chr, cells.WHITE_SPACE))
    boundary_chars = [
        "",
        *whitespace,
        "a",
        "~",
        "\xe0",
        "\u200b",
        "\ufeff",
        "\x1f",
        "\x00",
        "\U0001f600",
    ]
    texts = {
        left + middle + right
        for left in boundary_chars
        for middle in ("", "x y")
        for right in boundary_chars
    }
    expr_builders = (cells.stripped, cells.is_present, cells.is_padded)
    assert evaluate(
        spark, [*texts, None], *(build_expr("cell") for build_expr in expr_builders)
    ) == {
        None: (None, False, False),
        **{
            t: (
                t.strip(whitespace),
                bool(t.strip(whitespace)),
                t != t.strip(whitespace),
            )
            for t in texts
        },
    }


def _random_numbers(count: int) -> set[str]:
    rng = Random(1)

    def sample_digits(*lengths: int) -> str:
        return "".join(rng.choices("0000599914", k=rng.choice(lengths)))

    rounding_suffixes = ["", "5", "5" + "0" * 30 + "1", "4" + "9" * 30, "9" * 45]
    return {
        rng.choice(["", "", "-", "+", " "])
        + sample_digits(0, 1, 2, 10, 11, 18, 50)
        + rng.choice(
            ["", "." + sample_digits(0, 2, 4, 4, 19) + rng.choice(rounding_suffixes)]
        )
        + rng.choice(["", "", f"e{rng.randint(-60, 20)}", f"E+0{rng.randint(0, 9)}"])
        for _ in range(count)
    }


def _parse_number_reference(text: str) -> tuple:
    if not re.fullmatch(r" ?[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return (None,) * 5
    number = Decimal(text)
    amount = number.quantize(Decimal("0.0001"), ROUND_HALF_EVEN, Context(prec=200))
    return (
        amount if abs(amount) < 10**10 else None,
        int(number) if -(2**31) <= int(number) < 2**31 else None,
        number > 0,
        number > 1,
        number == int(number),
    )


def test_numbers_of_any_length_convert_and_compare_exactly(spark):
    texts = _random_numbers(4000) | {
        "1d",
        "0x10",
        "1e",
        "1 2",
        "--1",
        "1.2.3",
        "\u0661",
        "1\x00",
    }
    texts |= {"2147483647.9", "-2147483648.9", "2147483648", "9999999999.99995", "NaN"}
    decimal_expr = cells.as_decimal("cell")
    actual = evaluate(
        spark,
        texts,
        cells.to_amount(decimal_expr),
        cells.to_whole(decimal_expr),
        f"{decimal_expr} > 0",
        f"{decimal_expr} > 1",
        cells.is_whole(decimal_expr),
    )
    assert actual == {text: _parse_number_reference(text) for text in texts}


def test_fast_path_amounts_match_reference(spark):
    texts = [
        *_random_numbers(2000),
        "0.00005",
        "0.000050",
        "0.00015",
        "-0.00025",
        "0.000051",
    ]
    feed_df = make_dataframe(
        spark, FEED, [feed_row(n, profit=text) for n, text in enumerate(texts)]
    )
    expected_amounts = {
        n: _parse_number_reference(text)[0] for n, text in enumerate(texts)
    }
    actual = dict(values(clean_feed(spark, feed_df), "row_id", "profit"))
    assert actual == {
        n: amount for n, amount in expected_amounts.items() if amount is not None
    }


def test_embedded_separator_does_not_bypass_cleaning(spark):
    rows = [feed_row(1, city="a\x00b "), feed_row(2, city="a\x00b", state=None)]
    assert values(
        clean_feed(spark, make_dataframe(spark, FEED, rows)), "row_id", "city"
    ) == [(1, "a\x00b")]


def test_extreme_exponents_neither_fail_nor_hang(spark):
    expected = {
        "1e-999999999": 0,
        "0e99999999999": 0,
        "1e999999999": None,
        "1e-" + "9" * 400: 0,
    }
    assert (
        evaluate(spark, expected, cells.to_amount(cells.as_decimal("cell"))) == expected
    )


def test_date_parsing_accepts_only_valid_dates_in_supported_formats(spark):
    valid_dates = {
        "2016-02-29": "2016-02-29",
        "\xa02011-12-30 23:59:59\r\n": "2011-12-30",
        "0001-01-01T00:00:00": "0001-01-01",
        "1582-10-10": "1582-10-10",
        "9999-12-31": "9999-12-31",
    }
    invalid_dates = [
        *(
            "2015-02-29",
            "0000-01-01",
            "2015-13-01",
            "2015-1-1",
            "2015-06",
            "12015-01-01",
            "",
        ),
        *(
            "2015-01-01 24:00:00",
            "2015-01-01 10:00:60",
            "2015-01-01 10:00",
            "2015-01-01T",
        ),
        *("2015-01-01 10:00:00.5", "2015-01-01t10:00:00", "2015-01-01T10:00:00Z"),
    ]
    expected = valid_dates | dict.fromkeys(invalid_dates)
    assert evaluate(spark, expected, f"string({cells.as_date('cell')})") == expected

    rows = [
        feed_row(n, order_date=text, ship_date="9999-12-31")
        for n, text in enumerate(expected)
    ]
    cleaned_df = clean_feed(spark, make_dataframe(spark, FEED, rows)).orderBy("row_id")
    assert values(cleaned_df.selectExpr("string(order_date) AS day"), "day") == list(
        valid_dates.values()
    )


def test_conversions_are_applied_and_counted(spark):
    feed_df = make_dataframe(
        spark,
        FEED,
        [
            feed_row(1, sales="2.00005", quantity="3.0", city="a ", state="\ta"),
            feed_row(
                2, sales="2.00015", postal_code="60540.0", quantity="2.9", city="\xa0a"
            ),
            feed_row(3, sales="1.5", postal_code="K1A.0", quantity=" 1", city="a b"),
        ],
    )
    cleaned_df = clean_feed(spark, feed_df).orderBy("row_id")
    assert values(cleaned_df, "sales", "postal_code", "quantity", "city") == [
        (Decimal("2.0000"), "01234", 3, "a"),
        (Decimal("2.0002"), "60540", 2, "a"),
        (Decimal("1.5000"), "K1A.0", 1, "a b"),
    ]
    log = {
        action: tuple(counts)
        for action, *counts in build_cleaning_log(spark, feed_df).collect()
    }
    assert log["trim_text"] == (2, 3, 3)
    assert log["sales"] == (3, 3, 2)
    assert log["postal_code"] == (3, 3, 1)
    assert log["whole_numbers"] == (3, 6, 1)


def test_rejected_rows_are_quarantined_unmodified_with_all_reasons(spark, target):
    invalid_cases = [
        (feed_row(1, customer_name=None), "missing_value"),
        (feed_row(None), "missing_value"),
        (feed_row(None), "missing_value"),
        (feed_row(2, order_date="2015-02-30", order_id=" padded "), "bad_date"),
        (feed_row(3, sales="NaN"), "bad_number"),
        (feed_row(4), "duplicate_row_id"),
        (feed_row(4, quantity="0.5"), "duplicate_row_id,quantity_not_positive"),
        (feed_row(5, sales="-1", profit=" "), "missing_value,sales_negative"),
        (feed_row(6, discount="20"), "discount_out_of_range"),
        (feed_row(7, discount="1e10"), "bad_number"),
        (feed_row(8, ship_date="2015-02-26"), "ship_before_order"),
    ]
    valid_row = feed_row(9, sales="-0.00004", discount="1.00005", profit="-5")
    feed_df = make_dataframe(
        spark, FEED, [valid_row, *(row for row, _ in invalid_cases)]
    )
    assert values(clean_feed(spark, feed_df), "row_id") == [9]
    quarantine_rejected_rows(spark, feed_df, target)
    expected = [(*row.values(), reasons) for row, reasons in invalid_cases]
    assert_same_rows(
        Snapshot(spark, target).read("rejected_rows"),
        create_small_dataframe(spark, expected, f"{FEED.ddl}, reasons string"),
    )


@pytest.mark.parametrize("columns", [FEED.columns[:-1], FEED.columns[::-1]])
def test_feed_with_schema_mismatch_is_rejected(spark, target, columns):
    make_dataframe(spark, FEED, [feed_row(1)]).select(*columns).write.parquet(target)
    with pytest.raises(InputValidationError, match="must have the columns"):
        clean_feed(spark, target)


def test_csv_feed_matches_dataframe_feed(spark, tmp_path):
    row = feed_row(1, product_name='Hose 9", green\nA\\B')
    csv_row = ",".join(
        '"' + str(value).replace('"', '""') + '"' for value in row.values()
    )
    path = tmp_path / "feed.csv"
    path.write_text(f"{','.join(FEED.columns)}\n{csv_row}\n")
    assert_same_rows(
        clean_feed(spark, str(path)),
        clean_feed(spark, make_dataframe(spark, FEED, [row])),
    )
    assert values(clean_feed(spark, str(path)), "order_date") == [date(2015, 2, 27)]


def test_all_plain_text_requires_non_empty_trimmed_values(spark):
    boundary_chars = ["", *map(chr, (*range(1, 0x100), *cells.WHITE_SPACE, 0x1F600))]
    texts = [
        None,
        "",
        *(f"{char}a b" for char in boundary_chars),
        *(f"a b{char}" for char in boundary_chars),
    ]
    feed_df = make_dataframe(spark, FEED, [feed_row(1, city=text) for text in texts])
    result_df = feed_df.selectExpr(
        "city", f"{cells.all_plain_text(['state', 'city'])} AS plain"
    )
    whitespace = "".join(map(chr, cells.WHITE_SPACE))
    assert values(result_df) == [
        (text, bool(text) and text == text.strip(whitespace)) for text in texts
    ]
