from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import lit

from tests.samples import make_bronze_df, collect_sorted_rows
from tillroll.functions.lines import customer_key, is_sale, classify_line
from tillroll.functions.measures import rounded_currency_mean
from tillroll.functions.times import (
    parse_invoice_time,
    timestamp_literal,
    elapsed_days,
    elapsed_minutes,
)


def evaluate(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def test_parses_only_valid_timestamps_in_export_format(spark):
    expected = {
        "12/1/2010 8:26": datetime(2010, 12, 1, 8, 26),
        "02/29/2024 00:00": datetime(2024, 2, 29),
        "3/12/2023 2:30": datetime(2023, 3, 12, 2, 30),
        "2/29/2023 9:00": None,
        "31/10/2023 9:40": None,
        "1/2/2023 24:00": None,
        "1/2/2023 9:60": None,
        "1/2/2023 9:5": None,
        "1/2/2023 9:00 ": None,
        "2023-01-02 09:00": None,
    }
    assert evaluate(
        spark, *(parse_invoice_time(lit(text)) for text in expected)
    ) == list(expected.values())


def test_elapsed_time_ignores_dst_in_session_timezone(spark):
    start = timestamp_literal(datetime(2023, 3, 11, 2, 31))
    almost_one_day_later = timestamp_literal(datetime(2023, 3, 12, 2, 30))
    two_days_later = timestamp_literal(datetime(2023, 3, 13, 2, 31))
    assert evaluate(
        spark,
        elapsed_days(start, almost_one_day_later),
        elapsed_minutes(start, almost_one_day_later),
    ) == [0, 1439]
    assert evaluate(
        spark,
        elapsed_days(start, two_days_later),
        elapsed_minutes(start, two_days_later),
    ) == [2, 2880]


def test_currency_mean_avoids_double_rounding(spark):
    cases = {
        ("4999.9999", 1_000_000): 0.0,
        ("5000", 1_000_000): 0.01,
        ("-2.01", 2): -1.01,
        ("1", 0): None,
    }
    means = (
        rounded_currency_mean(lit(Decimal(amount)).cast("decimal(38,4)"), lit(n))
        for amount, n in cases
    )
    assert evaluate(spark, *means) == list(cases.values())


def test_line_classification_and_customer_keys(spark):
    cases = [
        ({"invoiceno": None, "stockcode": None, "customerid": None}, "Sale", "Unknown"),
        (
            {"invoiceno": "c1", "stockcode": "post", "customerid": 12345678901},
            "Sale",
            "12345678901.0",
        ),
        ({"stockcode": "POST", "quantity": -1, "customerid": None}, "Fee", "nan"),
        ({"invoiceno": "C1", "stockcode": "AMAZONFEE"}, "Cancellation", "7.0"),
        (
            {"invoiceno": "A1", "stockcode": None, "customerid": None},
            "Cancellation",
            "nan",
        ),
        ({"invoiceno": "C1", "stockcode": "DOT"}, "Cancelled charge", "7.0"),
        ({"unitprice": None}, "Not positive", "7.0"),
    ]
    lines_df = make_bronze_df(spark, [overrides for overrides, _, _ in cases])
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            lines_df.select(
                "line_id", classify_line(), customer_key(classify_line()), is_sale()
            )
        )
    ]
    assert actual == [(expected, key, expected == "Sale") for _, expected, key in cases]
