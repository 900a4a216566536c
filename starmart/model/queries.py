"""Named queries for the silver tables, star schema tables and reports.

``location`` is a loaded warehouse or a directory of typed extracts.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.model import reports
from starmart.plans.refresh import open_or_build_warehouse
from starmart.warehouse import open_location, open_star


def silver_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest CRM record per customer, with trimmed names and codes mapped to labels."""
    return open_location(spark, location).clean(schemas.CUSTOMERS)


def silver_products(spark: SparkSession, location: str) -> DataFrame:
    """Return all product versions, with split keys and end dates derived from the next version."""
    return open_location(spark, location).clean(schemas.PRODUCTS)


def silver_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return all order lines, with parsed dates and corrected amounts and prices."""
    return open_location(spark, location).clean(schemas.SALES)


def silver_demographics(spark: SparkSession, location: str) -> DataFrame:
    """Return ERP birthdates and genders, with CRM-format ids and future birthdates set to null."""
    return open_location(spark, location).clean(schemas.DEMOGRAPHICS)


def silver_locations(spark: SparkSession, location: str) -> DataFrame:
    """Return ERP locations, with CRM-format ids and country codes mapped to names."""
    return open_location(spark, location).clean(schemas.LOCATIONS)


def dim_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return CRM customers with ERP birthdate, gender and country, and surrogate keys 1 to N."""
    return open_star(spark, location).customers()


def dim_products(spark: SparkSession, location: str) -> DataFrame:
    """Return current product versions with their ERP category and surrogate keys 1 to N."""
    return open_star(spark, location).products()


def fact_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return cleaned order lines with surrogate keys replacing customer ids and product numbers."""
    return open_star(spark, location).lines()


def dim_date(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per day of every year spanned by the order, shipping and due dates."""
    return open_star(spark, location).calendar()


def report_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return the customer report view: age group, segment, recency and spending per buyer."""
    return open_or_build_warehouse(spark, location).report_view("customers")


def report_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the product report view: segment, recency, customers and revenue per sold product."""
    return open_or_build_warehouse(spark, location).report_view("products")


def report_leaders(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten customers and top ten products by total sales from the two reports."""
    return reports.get_top_report_rows(open_star(spark, location))
