"""Test query rows and column types against hand-computed results for five order lines."""

from datetime import date

import pytest

from starmart import schemas
from starmart.cli import named_queries
from tests.made_up import customer, make_order_line, product
from tests.support import assert_same_rows, write_extracts

# Synthetic test data, including a deliberately mis-encoded name.
SAMPLE_TABLES = {
    schemas.CUSTOMERS: [
        customer(1),
        customer(1, cst_marital_status="M", cst_create_date=None),
        customer(2, cst_lastname="Mu├▒iz", cst_gndr=None),
        customer(3),
    ],
    schemas.LOCATIONS: [("K1", "DE"), ("K3", "US"), ("k-3", "Norway")],
    schemas.PRODUCTS: [product(1), product(2, prd_line=None)],
    schemas.CATEGORIES: [("CY_RD", "Cycles", "Racers", "Yes")],
    schemas.SALES: [
        make_order_line(1, 1, 20220101, 3000),
        make_order_line(1, 1, 20230110, 2501),
        make_order_line(1, 2, 20230110, 10, sls_quantity=2),
        make_order_line(2, 1, 20240301, 100, sls_ship_dt=20240201),
        make_order_line(9, 7, 0, 5, sls_quantity=-1, sls_due_dt=20520101),
    ],
}
TOTAL_SALES = 3000 + 2501 + 20 + 100 - 5

EXPECTED = {
    "key_metrics": (
        "string bigint",
        ("Total Sales", TOTAL_SALES),
        ("Total Quantity", 4),
        ("Average Price", 1123),
        ("Order Lines", 5),
        ("Total Orders", 4),
        ("Ordering Customers", 2),
        ("Total Products", 2),
        ("Named Products", 2),
        ("Total Customers", 4),
    ),
    "cumulative_sales": (
        "date bigint bigint bigint",
        (date(2022, 1, 1), 3000, 3000, 3000),
        (date(2023, 1, 1), 2521, 5521, 2127),
        (date(2024, 1, 1), 100, 5621, 1451),
    ),
    "product_yearly_performance": (
        "int string bigint bigint bigint string bigint bigint string",
        (2022, "Product 1", 3000, 1867, 1133, "Above Avg", None, None, "No Change"),
        (2023, "Product 1", 2501, 1867, 634, "Above Avg", 3000, -499, "Decrease"),
        (2024, "Product 1", 100, 1867, -1767, "Below Avg", 2501, -2401, "Decrease"),
        (2023, "Product 2", 20, 20, 0, "Avg", None, None, "No Change"),
    ),
    "sales_growth_drivers": (
        "int string bigint bigint bigint bigint double double double",
        (2023, "Cycles", 3000, 2521, 20, 0, 1.0, 1.0, 2501 / 3000),
    ),
    "segment_migration": (
        "int string string bigint",
        (2022, None, "New", 1),
        (2023, "New", "VIP", 1),
        (2024, "VIP", "VIP", 1),
        (2024, None, "New", 1),
    ),
    "repeat_customers": (
        "boolean int bigint bigint double",
        (False, 2022, 1, 0, 0.0),
        (False, 2023, 1, 0, 0.0),
        (False, 2024, 1, 0, 0.0),
        (True, None, 2, 1, 0.5),
    ),
    "sales_by_attribute": (
        "string string string bigint double",
        ("category", "Cycles", None, 5621, 5621 / TOTAL_SALES),
        ("category", None, None, -5, -5 / TOTAL_SALES),
        ("product_line", "Road", None, 5601, 5601 / TOTAL_SALES),
        ("product_line", "Unknown", None, 20, 20 / TOTAL_SALES),
        ("product_line", None, None, -5, -5 / TOTAL_SALES),
        ("country", "Germany", None, 5521, 5521 / TOTAL_SALES),
        ("country", None, None, 95, 95 / TOTAL_SALES),
        ("age_group", "Unknown", None, 5621, 5621 / TOTAL_SALES),
        ("age_group", None, None, -5, -5 / TOTAL_SALES),
        ("gender_marital_status", "Female", "Single", 5521, 5521 / TOTAL_SALES),
        ("gender_marital_status", "Unknown", "Single", 100, 100 / TOTAL_SALES),
        ("gender_marital_status", None, None, -5, -5 / TOTAL_SALES),
    ),
    "product_rollup": (
        "int string string string bigint bigint double",
        (0, None, None, None, TOTAL_SALES, 4, 1.0),
        (1, "Cycles", None, None, 5621, 5, 5621 / TOTAL_SALES),
        (2, "Cycles", "Racers", None, 5621, 5, 5621 / TOTAL_SALES),
        (3, "Cycles", "Racers", "Product 1", 5601, 3, 5601 / TOTAL_SALES),
        (3, "Cycles", "Racers", "Product 2", 20, 2, 20 / TOTAL_SALES),
        (1, None, None, None, -5, -1, -5 / TOTAL_SALES),
        (2, None, None, None, -5, -1, -5 / TOTAL_SALES),
        (3, None, None, None, -5, -1, -5 / TOTAL_SALES),
    ),
    "check_source_keys": (
        "string string bigint",
        ("crm_cust_info", "1", 2),
        ("erp_loc_a101", "K3", 2),
    ),
    "check_value_domains": (
        "string string bigint",
        ("cst_marital_status", "Single", 3),
        ("prd_line", "Road", 1),
        ("prd_line", "n/a", 1),
        ("cntry", "Germany", 1),
        ("cntry", "Norway", 1),
        ("cntry", "United States", 1),
        ("maintenance", "Yes", 1),
    ),
    "check_sales_dates": (
        "string string int int int boolean boolean boolean",
        ("O2-20240301", "P1", 20240301, 20240201, 20240301, False, True, False),
        ("O9-0", "P7", 0, 0, 20520101, True, False, False),
    ),
    "check_sales_arithmetic": ("bigint int bigint bigint", (-5, -1, 5, 1)),
    "check_business_keys": (
        "string string bigint bigint",
        ("dim_customers.customer_id", "3", 2, 0),
    ),
    "check_orphans": (
        "string string bigint bigint",
        ("customer", "9", 1, -5),
        ("product", "P7", 1, -5),
    ),
    "check_encoding": (
        "bigint bigint string string boolean boolean",
        (2, 2, "Ana", "Mu├▒iz", True, False),
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("shop"), SAMPLE_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows_and_types(spark, shop, name):
    actual_df, (expected_types, *expected_rows) = (
        named_queries()[name](spark, shop),
        EXPECTED[name],
    )
    assert [dtype for _, dtype in actual_df.dtypes] == expected_types.split()
    assert_same_rows(actual_df, expected_rows)
