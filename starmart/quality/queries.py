"""Data quality checks exposed as named queries.

``location`` is a loaded warehouse or a folder of typed extracts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.refresh import open_or_build_warehouse
from starmart.quality import constraints, gold, silver
from starmart.schemas import SALES
from starmart.sources.extracts import BUSINESS_DATE
from starmart.warehouse import open_location, open_star


def silver_quality_suite(
    spark: SparkSession, location: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Return every pass/fail check on the silver layer with its violation count."""
    source = open_location(spark, location, today)
    return silver.SilverChecks(source.raw, source.clean, today).summary()


def silver_violations(
    spark: SparkSession, location: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Return every row that fails a silver check, for the source system owners to fix."""
    source = open_location(spark, location, today)
    return silver.SilverChecks(source.raw, source.clean, today).violations()


def gold_quality_suite(spark: SparkSession, location: str) -> DataFrame:
    """Return the gold uniqueness, orphan, reconciliation, calendar and encoding checks and totals."""
    star = open_or_build_warehouse(spark, location).star()
    return gold.star_summary(star, open_location(spark, location).clean(SALES))


def check_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Count the star schema rows that violate each key, not-null and length constraint."""
    return constraints.count_violations(open_star(spark, location).table)


def check_source_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return null and duplicate keys in the five master data sources."""
    source = open_location(spark, location)
    return silver.find_source_key_violations(source.raw, source.clean)


def check_value_domains(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct values of each standardised column in the silver layer."""
    return silver.value_domains(open_location(spark, location).clean)


def check_sales_dates(spark: SparkSession, location: str) -> DataFrame:
    """Return order lines with an implausible due date or ordered after their ship or due date."""
    return silver.find_sales_date_violations(open_location(spark, location).raw(SALES))


def check_sales_arithmetic(spark: SparkSession, location: str) -> DataFrame:
    """Return amount, quantity and price combinations that remain inconsistent after repair."""
    return silver.find_inconsistent_amounts(open_location(spark, location).clean(SALES))


def check_business_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return duplicate dimension business keys and the number of order lines each fans out."""
    source = open_location(spark, location)
    return gold.find_duplicate_business_keys(source.star(), source.clean(SALES))


def check_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Return customer ids and product numbers on order lines with no matching dimension row."""
    return gold.find_orphan_keys(open_location(spark, location).clean)


def check_encoding(
    spark: SparkSession, location: str, customer_id: int = 11120
) -> DataFrame:
    """Return customer names garbled by a wrong encoding, plus a known customer as a spot check."""
    return gold.find_encoding_issues(open_star(spark, location), customer_id)


def sales_repair_impact(spark: SparkSession, location: str) -> DataFrame:
    """Compare raw and cleaned sales by month, showing repaired line counts and revenue impact."""
    return silver.repair_impact(open_location(spark, location).raw(SALES))
