import random
from decimal import Decimal
from fractions import Fraction
from math import floor

from pyspark.sql.functions import struct

from cardscope.functions.dates import (
    month_key,
    month_of,
    parse_utc_timestamp_ntz,
    time_slot,
)
from cardscope.functions.labels import (
    format_compact_number,
    add_product_names,
    format_percent,
)
from cardscope.functions.numbers import (
    array_median,
    number_or_zero,
    round_to_integer,
    rounded_ratio,
)
from tests.support import at, create_df, parse_date, collect_rows


def evaluate_expression(spark, data_type, expression, values) -> list:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_formats_compact_numbers_and_percentages(spark):
    cases = {
        "0": ("0", "—"),
        "66.67": ("67", "66.7%"),
        "0.05": ("0", "0.1%"),
        "999.5": ("1,000", "999.5%"),
        "1000": ("1.0K", "1000.0%"),
        "1050": ("1.1K", "1050.0%"),
        "999999": ("1000.0K", "999999.0%"),
        "2500000": ("2.5M", "2500000.0%"),
        "12000000": ("12.0M", "12000000.0%"),
        "1049999999.99": ("1.0B", "1050000000.0%"),
        "1500000000": ("1.5B", "1500000000.0%"),
        "-0.5": ("0", "-0.5%"),
        "-12345": ("-12,345", "-12345.0%"),
    }
    labels = struct(format_compact_number("value"), format_percent("value"))
    assert evaluate_expression(
        spark, "decimal(20,2)", labels, map(Decimal, cases)
    ) == list(cases.values())


def test_formats_money_with_one_leading_dollar_sign(spark):
    labels = evaluate_expression(
        spark,
        "long",
        format_compact_number("value", money=True),
        [-1234, 12_000_000, 0],
    )
    assert labels == ["$-1,234", "$12.0M", "$0"]


def test_formats_null_percentage_as_dash(spark):
    assert evaluate_expression(spark, "double", format_percent("value"), [None]) == [
        "—"
    ]


def test_unknown_products_are_labelled_with_their_id(spark):
    df = create_df(
        spark, "product_id long, issued long", [(2, 1), (10, 1), (-1, 1), (None, 1)]
    )
    expected = [(2, "Full México", 1), (10, "10", 1), (-1, "-1", 1), (None, None, 1)]
    assert collect_rows(add_product_names(df)) == expected
    assert collect_rows(add_product_names(add_product_names(df, {}))) == expected
    assert add_product_names(df.drop("product_id")).columns == ["issued"]


def test_round_to_integer_rounds_ties_toward_positive_infinity(spark):
    values = map(Decimal, ["2.5", "-2.5", "-2.51", "0.49"])
    assert evaluate_expression(
        spark, "decimal(9,2)", round_to_integer("value"), values
    ) == [3, -2, -3, 0]


def test_ratio_avoids_double_rounding_with_large_denominator(spark):
    rng = random.Random(0)
    cases = [
        (Decimal("4999999.9999"), 10**9),
        (Decimal("-0.015"), 1),
        (Decimal("9" * 22), 7),
    ]
    cases += [
        (Decimal(rng.randint(-(10**6), 10**6)) / 1000, rng.randint(1, 9))
        for _ in range(500)
    ]

    def compute_expected_ratio(numerator: Decimal, denominator: int) -> Decimal:
        cents = floor(abs(Fraction(numerator)) / denominator * 100 + Fraction(1, 2))
        return (Decimal(cents) / 100).copy_sign(numerator)

    df = create_df(spark, "n decimal(38,4), d long", [*cases, (Decimal(1), 0)])
    results = [row[0] for row in df.select(rounded_ratio("n", "d")).collect()]
    assert results == [*(compute_expected_ratio(*case) for case in cases), None]


def test_non_numeric_values_default_to_zero(spark):
    values = ["12.5", " 7 ", "1e3", "-3", "abc", "", "NaN", "1,5", None]
    assert evaluate_expression(spark, "string", number_or_zero("value"), values) == [
        12.5,
        7,
        1000,
        -3,
        0,
        0,
        0,
        0,
        0,
    ]
    assert evaluate_expression(
        spark, "double", number_or_zero("value"), [float("nan"), 1.25]
    ) == [0, 1.25]


def test_array_median(spark):
    assert evaluate_expression(
        spark, "array<long>", array_median("value"), [[5], [9, 1, 2], [4, 1, 9, 3]]
    ) == [5, 2, 3.5]


def test_date_functions_ignore_session_time_zone_dst(spark):
    # DST starts at this midnight in the session time zone, so the following hour does not exist.
    dst_gap_time = at("2023-09-03 00:30:00")
    date_parts = struct(month_key("value"), month_of("value"), time_slot("value", 10))
    expected_slot = (dst_gap_time - at("1970-01-01")).total_seconds() // 600
    assert evaluate_expression(spark, "timestamp_ntz", date_parts, [dst_gap_time]) == [
        ("2023-09", parse_date("2023-09-01"), expected_slot)
    ]


def test_parses_timestamp_strings_as_utc(spark):
    timestamps = [
        "2023-09-03 00:30:00.000001",
        "2023-09-03T00:30:00.000001Z",
        "2023-09-02 21:30:00.000001-03:00",
        "2023-09-03 00:30:00.000001 UTC",
    ]
    parsed = evaluate_expression(
        spark, "string", parse_utc_timestamp_ntz("value"), [*timestamps, "2023-09-03"]
    )
    assert parsed == [at(timestamps[0])] * len(timestamps) + [at("2023-09-03")]
