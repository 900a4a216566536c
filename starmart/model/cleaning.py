"""Cleaning rules that transform raw tables into silver tables."""

from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, replace, trim, when

from starmart import schemas
from starmart.functions.dates import date_from_yyyymmdd
from starmart.functions.text import UNKNOWN, decode, normalize_key, strip_prefix
from starmart.operators.versions import latest_per_key, with_next_start
from starmart.schemas import TableReader

# Mappings from uppercase source system codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
    "": UNKNOWN,
}
ERP_ID_PREFIX = "NAS"

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def get_latest_customer_records(raw: DataFrame) -> DataFrame:
    """Return the latest raw record per customer, breaking date ties by the greatest raw values."""
    return latest_per_key(
        raw.filter("cst_id IS NOT NULL"), ["cst_id"], ["cst_create_date"]
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per customer id, trim names and map codes to labels."""
    return get_latest_customer_records(raw).withColumns(
        {
            "cst_firstname": trim("cst_firstname"),
            "cst_lastname": trim("cst_lastname"),
            "cst_marital_status": decode("cst_marital_status", MARITAL_STATUSES),
            "cst_gndr": decode("cst_gndr", CRM_GENDERS),
        }
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Split each product version's key, fill missing values and recompute its validity period.

    Source end dates are unreliable, so a version ends the day before the next version with the
    same full product key starts. Columns outside the raw schema are passed through.
    """
    schema_columns = schemas.RAW_SCHEMAS[schemas.PRODUCTS].names
    extra_columns = [name for name in raw.columns if name not in schema_columns]
    versions = with_next_start(
        raw,
        key=normalize_key("prd_key"),
        start="prd_start_dt",
        tie_breakers=["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line"],
        output="next_start",
    )
    return versions.withColumn(
        "prd_line", decode("prd_line", PRODUCT_LINES)
    ).selectExpr(
        "prd_id",
        "translate(left(prd_key, 5), '-', '_') AS cat_id",
        "substr(prd_key, 7) AS prd_key",
        "prd_nm",
        "coalesce(prd_cost, 0) AS prd_cost",
        "prd_line",
        "date(prd_start_dt) AS prd_start_dt",
        "date_sub(next_start, 1) AS prd_end_dt",
        *extra_columns,
    )


def sales_repair_columns() -> dict[str, Column]:
    """Return the cleaning expression for each order line column that may need correcting.

    Quantity times price takes precedence over the recorded amount, and a missing or non-positive
    price is derived from the amount. All expressions read only raw values and use 64-bit
    arithmetic.
    """
    derived_amount = expr("sls_quantity * abs(bigint(sls_price))")
    derived_price = expr("bigint(sls_sales) DIV nullif(sls_quantity, 0)")
    return {
        **{column: date_from_yyyymmdd(column) for column in SALES_DATES},
        "sls_sales": coalesce(derived_amount, _positive_or_null("sls_sales")),
        "sls_price": coalesce(_positive_or_null("sls_price"), derived_price),
    }


def _positive_or_null(column: str) -> Column:
    return expr(f"if({column} > 0, {column}, NULL)")


def clean_sales(raw: DataFrame) -> DataFrame:
    """Parse the dates and correct the amount and price of each order line, without a shuffle."""
    return raw.withColumns(sales_repair_columns())


def clean_demographics(raw: DataFrame, today: date) -> DataFrame:
    """Convert ERP ids to CRM format, null out future birthdates and standardize gender."""
    return raw.withColumns(
        {
            "cid": strip_prefix("cid", ERP_ID_PREFIX),
            "bdate": when(col("bdate") <= today, col("bdate")),
            "gen": decode("gen", ERP_GENDERS),
        }
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Convert ERP ids to CRM format and map country codes to names."""
    return raw.withColumns(
        {
            "cid": replace("cid", lit("-")),
            "cntry": decode("cntry", COUNTRIES, otherwise=trim("cntry")),
        }
    )


def clean_tables(raw: TableReader, today: date) -> TableReader:
    """Return a reader for the six cleaned tables by raw table name. Categories pass through."""
    cleaners = {
        schemas.CUSTOMERS: clean_customers,
        schemas.PRODUCTS: clean_products,
        schemas.SALES: clean_sales,
        schemas.DEMOGRAPHICS: partial(clean_demographics, today=today),
        schemas.LOCATIONS: clean_locations,
        schemas.CATEGORIES: lambda df: df,
    }
    return cache(lambda name: cleaners[name](raw(name)))
