"""Tests for the cleaning rules against hand-written expected results."""

from datetime import date, datetime

import pytest

from starmart import schemas
from starmart.functions.dates import date_from_yyyymmdd
from starmart.model import cleaning
from tests.made_up import INT_MAX, customer, make_order_line, product
from tests.support import assert_same_rows, create_df, collect_sorted

# (raw amount, raw quantity, raw price, expected amount, expected price)
REPAIR_CASES = [
    (20, 2, 10, 20, 10),
    (None, 2, 10, 20, 10),
    (-20, 2, 10, 20, 10),
    (25, 2, 10, 20, 10),
    (25, 2, None, 25, 12),
    (25, 2, -10, 20, 12),
    (20, 2, 0, 0, 10),
    (-21, 2, -10, 20, -10),
    (20, 0, None, 20, None),
    (20, -2, 10, -20, 10),
    (0, None, 10, None, 10),
    (None, 2, None, None, None),
    (1, INT_MAX, INT_MAX, INT_MAX**2, INT_MAX),
    (-INT_MAX - 1, -1, -INT_MAX - 1, -INT_MAX - 1, INT_MAX + 1),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amount_and_price_are_repaired_from_raw_values(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    raw_rows = [
        make_order_line(
            case_id, 1, 20240101, amount, sls_quantity=quantity, sls_price=price
        )
        for case_id, (amount, quantity, price, _, _) in enumerate(REPAIR_CASES)
    ]
    clean_df = cleaning.clean_sales(create_df(spark, schemas.SALES, raw_rows))
    expected = [(case_id, *case[3:]) for case_id, case in enumerate(REPAIR_CASES)]
    assert_same_rows(clean_df.select("sls_cust_id", "sls_sales", "sls_price"), expected)


def test_date_from_yyyymmdd_parses_only_valid_dates(spark):
    years = (999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 10000)
    date_keys = [
        year * 10000 + month_day for year in years for month_day in range(1400)
    ]
    date_keys += [0, -1, -20240101, -2024010, 20249999, INT_MAX, -INT_MAX - 1]

    def parse_date(date_key: int) -> date | None:
        if date_key < 10_000_000:
            return None
        try:
            return date(date_key // 10000, date_key // 100 % 100, date_key % 100)
        except ValueError:
            return None

    df = create_df(spark, "n int", [(date_key,) for date_key in [*date_keys, None]])
    expected = [(date_key, parse_date(date_key)) for date_key in date_keys] + [
        (None, None)
    ]
    assert_same_rows(df.select("n", date_from_yyyymmdd("n")), expected)


def test_customer_deduplication_keeps_entire_latest_record(spark):
    records = [
        customer(
            1, cst_create_date=date(2021, 1, 1), cst_firstname=None, cst_gndr=" m "
        ),
        customer(1, cst_firstname="Older"),
        customer(1, cst_create_date=None, cst_key="ZZ"),
        customer(2, cst_firstname=" Zoe", cst_marital_status="Married"),
        customer(2, cst_firstname="Al\t ", cst_lastname="  ", cst_marital_status=None),
        customer(None),
    ]
    assert collect_sorted(
        cleaning.clean_customers(create_df(spark, schemas.CUSTOMERS, records))
    ) == [
        (1, "K1", None, "Bo", "Single", "Male", date(2021, 1, 1)),
        (2, "K2", "Al\t", "", "n/a", "Female", date(2020, 1, 1)),
    ]


def test_product_version_ends_day_before_next_version_with_same_full_key(spark):
    versions = [
        product(1, prd_key="CY-RD-A", prd_cost=None, prd_end_dt=datetime(1999, 1, 1)),
        product(
            2, prd_key="cy-rd-a ", prd_start_dt=datetime(2021, 3, 1, 8), prd_line=" s "
        ),
        product(
            3, prd_key="CY-RD-A", prd_start_dt=datetime(2021, 3, 1, 7), prd_cost=-4
        ),
        product(4, prd_key="SP-BK-A", prd_line=None),
        product(5, prd_key="CY", prd_start_dt=None),
    ]
    clean_df = cleaning.clean_products(
        create_df(spark, schemas.PRODUCTS, versions)
    ).drop("prd_nm")
    assert collect_sorted(clean_df) == [
        (1, "CY_RD", "A", 0, "Road", date(2020, 1, 1), date(2021, 2, 28)),
        (2, "cy_rd", "a ", 10, "Other Sales", date(2021, 3, 1), None),
        (3, "CY_RD", "A", -4, "Road", date(2021, 3, 1), date(2021, 2, 28)),
        (4, "SP_BK", "A", 10, "n/a", date(2020, 1, 1), None),
        (5, "CY", "", 10, "Road", None, None),
    ]


def test_clean_demographics_strips_one_prefix_and_nulls_future_birthdates(spark):
    today = date(2026, 1, 31)
    raw_rows = [
        ("nasK1 ", today, " female"),
        ("NASNASK2", date(2026, 2, 1), "M"),
        (" NASK3", date(1800, 1, 1), "\tM"),
        (None, None, None),
    ]
    assert_same_rows(
        cleaning.clean_demographics(
            create_df(spark, schemas.DEMOGRAPHICS, raw_rows), today
        ),
        [
            ("K1 ", today, "Female"),
            ("NASK2", None, "Male"),
            (" NASK3", date(1800, 1, 1), "n/a"),
            (None, None, "n/a"),
        ],
    )


def test_clean_locations_expands_country_codes_and_keeps_other_names(spark):
    raw_rows = [
        ("k-1-", " de"),
        ("2", "Usa"),
        ("3", " NORWAY "),
        ("4", "  "),
        (None, None),
    ]
    assert_same_rows(
        cleaning.clean_locations(create_df(spark, schemas.LOCATIONS, raw_rows)),
        [
            ("k1", "Germany"),
            ("2", "United States"),
            ("3", "NORWAY"),
            ("4", "n/a"),
            (None, "n/a"),
        ],
    )
