"""Edge case tests for the shared column expressions."""

from datetime import date
from decimal import Decimal

import pytest

from starmart.functions import dates, numbers, segments, text
from tests.support import assert_same_rows, create_df


def check(spark, schema: str, expression, cases: list[tuple]) -> None:
    """Assert the expression's result for each case, given as ``(*inputs, expected)``."""
    df = create_df(spark, schema, [case[:-1] for case in cases])
    assert_same_rows(df.select("*", expression), cases)


def test_months_apart_counts_month_boundaries(spark):
    cases = [
        (date(2024, 1, 31), date(2024, 2, 1), 1),
        (date(2024, 1, 1), date(2024, 12, 31), 11),
        (date(2023, 12, 31), date(2024, 12, 1), 12),
        (None, date(2024, 1, 1), None),
    ]
    check(spark, "a date, b date", dates.months_apart("a", "b"), cases)


def test_leap_day_birthday_falls_on_feb_28_in_non_leap_years(spark):
    birthdate = date(2000, 2, 29)
    cases = [
        (birthdate, date(2013, 2, 27), 12),
        (birthdate, date(2013, 2, 28), 13),
        (birthdate, date(2024, 2, 28), 23),
        (birthdate, date(2024, 2, 29), 24),
        (birthdate, date(2000, 1, 1), -1),
        (None, date(2024, 1, 1), None),
    ]
    check(spark, "born date, day date", dates.completed_years("born", "day"), cases)


def test_division_rounds_half_away_from_zero(spark):
    cases = [
        (201, 200, Decimal("1.01")),
        (-201, 200, Decimal("-1.01")),
        (2, 3, Decimal("0.67")),
        (10**15 + 1, 8, Decimal("125000000000000.13")),
        (5, 0, None),
    ]
    check(spark, "a bigint, b bigint", numbers.divide_and_round("a", "b"), cases)


def test_mean_truncates_toward_zero_and_distinct_count_includes_null(spark):
    rows = [(1, 1), (1, 2), (2, -3), (2, -4), (2, None), (3, None), (3, None)]
    grouped = create_df(spark, "g int, v int", rows).groupBy("g")
    result_df = grouped.agg(
        numbers.truncated_mean("v"), numbers.count_distinct_with_null("v")
    )
    assert_same_rows(result_df, [(1, 1, 2), (2, -3, 3), (3, None, 1)])


def test_growth_rate_treats_null_sales_as_zero_and_requires_nonzero_baseline(spark):
    cases = [
        (15, 10, 0.5),
        (None, 10, -1.0),
        (5, 0, None),
        (5, None, None),
        (None, None, None),
    ]
    check(
        spark, "now bigint, before bigint", numbers.growth_rate("now", "before"), cases
    )


def test_full_name_keeps_separator_when_part_is_null(spark):
    cases = [("A", None, "A "), (None, "B", " B"), (None, None, " ")]
    check(spark, "first_name string, last_name string", text.full_name(), cases)


def test_customer_segments(spark):
    cases = [
        (12, 5001, "VIP"),
        (12, 5000, "Regular"),
        (12, -1, "Regular"),
        (11, 9999, "New"),
        (12, None, "New"),
        (None, 9999, "New"),
    ]
    check(
        spark,
        "months int, sales bigint",
        segments.customer_segment("months", "sales"),
        cases,
    )


@pytest.mark.parametrize(
    ("bands", "labels"),
    [
        (
            segments.AGE_GROUPS,
            {None: "n/a", 19: "Under 20", 20: "20-29", 50: "50 and above"},
        ),
        (segments.COST_RANGES, {99: "Below 100", 500: "100-500", 1001: "Above 1000"}),
        (segments.COST_RANGES, {100: "100-500", 501: "500-1000", 1000: "500-1000"}),
        (segments.PRODUCT_SEGMENTS, {None: "Low-Performer", 9999: "Low-Performer"}),
        (segments.PRODUCT_SEGMENTS, {10000: "Mid-Range", 50000: "Mid-Range"}),
        (segments.PRODUCT_SEGMENTS, {50001: "High-Performer"}),
    ],
)
def test_band_boundaries(spark, bands, labels):
    check(spark, "value bigint", bands.label("value"), list(labels.items()))
