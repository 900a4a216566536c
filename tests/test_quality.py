"""Test that data quality checks detect injected faults; passing on valid data is not enough."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from starmart import schemas
from starmart.model.star import StoredStar
from starmart.plans.layers import publish_candidate
from starmart.plans.run import Run
from starmart.quality import queries
from starmart.quality.constraints import ConstraintError, require_valid_keys
from starmart.quality.gold import star_summary
from starmart.quality.silver import SilverChecks
from starmart.sources.extracts import BUSINESS_DATE, Extracts
from tests.made_up import customer, make_order_line, product
from tests.support import clean_reader, build_test_star, run_reference_sql

SAMPLE_TABLES = {
    schemas.CUSTOMERS: [customer(1), customer(2, cst_lastname="L" * 51), customer(3)],
    schemas.PRODUCTS: [product(1), product(2)],
    schemas.SALES: [
        make_order_line(1, 1, 20240105, 10),
        make_order_line(1, 2, 20240106, 20),
        make_order_line(2, 1, 20240107, 30),
    ],
}


@pytest.fixture(scope="module")
def sound(spark) -> dict:
    star = build_test_star(spark, SAMPLE_TABLES)
    return {name: star.table(name) for name in schemas.STAR_SCHEMAS}


@pytest.fixture(scope="module")
def broken(sound) -> dict:
    """Tables with a null customer key, a missing date, and duplicate product, sales and date rows."""
    customers_df, products_df, sales_df, dates_df = sound.values()
    nulled_key = expr("nullif(customer_key, 1)")
    duplicate_date_df = dates_df.filter("date_key = 20240101")
    return {
        schemas.DIM_CUSTOMERS: customers_df.withColumn("customer_key", nulled_key),
        schemas.DIM_PRODUCTS: products_df.union(products_df.filter("product_key = 1")),
        schemas.FACT_SALES: sales_df.union(sales_df.filter("sales_amount = 30")),
        schemas.DIM_DATE: dates_df.filter("date_key != 20240105").union(
            duplicate_date_df
        ),
    }


def test_all_key_constraint_violations_are_reported(broken):
    with pytest.raises(ConstraintError) as exc_info:
        require_valid_keys(broken.get)
    assert exc_info.value.violations == {
        ("dim_customers", "customer_key", "not_null"): 1,
        ("dim_products", "product_key", "unique"): 2,
        ("dim_date", "date_key", "unique"): 2,
        ("dim_date", "full_date", "unique"): 2,
        ("fact_sales", "customer_key", "foreign_key"): 2,
    }


def test_publish_allows_length_violations_but_rejects_key_violations(
    spark, warehouse, sound, broken
):
    assert publish_candidate(Run(warehouse), sound.get).published
    rejected_result = publish_candidate(Run(warehouse), broken.get)
    assert not rejected_result.published
    assert rejected_result.violations.filter("violations > 0").count() == 6
    assert (
        "Broken key rules"
        in warehouse.audit().filter("error IS NOT NULL").first().error
    )

    constraints = queries.check_constraints(spark, warehouse.folder.path).collect()
    assert len(constraints) == 24
    assert [
        tuple(constraint) for constraint in constraints if constraint.violations
    ] == [("dim_customers", "last_name", "max_length", 1)]


def test_star_schema_checks_fail_only_on_injected_faults(spark, sound, broken):
    def get_failed_checks(tables: dict) -> dict:
        summary_df = star_summary(
            StoredStar(tables), clean_reader(spark, SAMPLE_TABLES)(schemas.SALES)
        )
        return {
            row.check_name: row.observed
            for row in summary_df.collect()
            if row.passed is False
        }

    assert get_failed_checks(sound) == {}
    assert get_failed_checks(broken) == {
        "duplicate_product_keys": 1,
        "duplicate_product_numbers": 1,
        "lines_without_customer": 2,
        "lines_without_calendar_row": 1,
        "row_diff": 1,
        "sales_diff": 30,
    }


def test_silver_violations_returns_one_row_per_violation(spark, messy):
    violations = queries.silver_violations(spark, messy).collect()
    expected = {
        name: count
        for name, _, count, _ in run_reference_sql(messy, "silver_quality_suite")
        if count
    }
    assert len(expected) == 10
    assert Counter(row.check_name for row in violations) == expected
    costs = [
        json.loads(row_json)["prd_cost"]
        for check_name, row_json in violations
        if check_name == "product_cost"
    ]
    assert set(costs) == {-7}


def test_duplicate_customer_ids_are_detected(spark, messy, messy_tables):
    extracts = Extracts(spark, messy)

    def read_with_raw_customers(name: str):
        return extracts.raw(name) if name == schemas.CUSTOMERS else extracts.clean(name)

    checks = SilverChecks(extracts.raw, read_with_raw_customers, BUSINESS_DATE)
    id_counts = Counter(row[0] for row in messy_tables[schemas.CUSTOMERS])
    expected = sum(
        count for key, count in id_counts.items() if key is None or count > 1
    )
    assert checks.offending_rows("customer_id").count() == expected
    assert (
        checks.summary().filter("check_name = 'customer_id'").first().violations
        == expected
    )
    with pytest.raises(ValueError, match="no check named"):
        checks.offending_rows("spelling")
