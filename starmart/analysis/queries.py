"""Named query entry points for the analysis package.

``location`` is a loaded warehouse or a folder of typed extracts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.analysis import behaviour, exploration, revenue, trends
from starmart.plans.refresh import open_or_build_warehouse
from starmart.sources.extracts import BUSINESS_DATE
from starmart.warehouse import open_location, open_star


def table_inventory(spark: SparkSession, location: str) -> DataFrame:
    """List every table and view in the loaded warehouse, with its row count."""
    return exploration.build_table_inventory(
        open_or_build_warehouse(spark, location, all_layers=True)
    )


def column_profile(
    spark: SparkSession, location: str, table: str = schemas.DIM_CUSTOMERS
) -> DataFrame:
    """Profile each column of a star or raw table: schema definition, null count and max length."""
    source = open_location(spark, location)
    if table in schemas.RAW_SCHEMAS:
        return exploration.profile_columns(
            source.raw(table), schemas.RAW_SCHEMAS[table]
        )
    return exploration.profile_columns(
        source.star().table(table), schemas.STAR_SCHEMAS[table]
    )


def product_hierarchy(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct (category, subcategory, product name) rows in the current catalogue."""
    return exploration.get_product_hierarchy(open_star(spark, location))


def date_ranges(
    spark: SparkSession, location: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Return the order date range and the customer age range."""
    return exploration.get_date_ranges(
        open_location(spark, location, today).star(), today
    )


def key_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Return the key business metrics as name/value rows."""
    return exploration.key_metrics(open_star(spark, location))


def customer_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count customers by country and by gender."""
    return exploration.customer_counts(open_star(spark, location))


def category_products(spark: SparkSession, location: str) -> DataFrame:
    """Return each category's current product count and average cost."""
    return exploration.category_products(open_star(spark, location))


def cost_bands(spark: SparkSession, location: str) -> DataFrame:
    """Count the current products in each cost range."""
    return exploration.cost_bands(open_star(spark, location))


def revenue_by_customer(spark: SparkSession, location: str) -> DataFrame:
    """Return total revenue per purchasing customer."""
    return revenue.revenue_by_customer(open_star(spark, location))


def items_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Return total units sold per country."""
    return revenue.items_by_country(open_star(spark, location))


def category_share(spark: SparkSession, location: str) -> DataFrame:
    """Return each category's revenue and its percentage of total sales."""
    return revenue.category_share(open_star(spark, location))


def top_and_bottom_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the top five and bottom five products by revenue."""
    return revenue.get_top_and_bottom_products(open_star(spark, location))


def ranked_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the products in the top five ranks by revenue, including ties."""
    return revenue.rank_products_by_revenue(open_star(spark, location))


def top_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return revenue.top_customers(open_star(spark, location))


def fewest_order_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return the three purchasing customers with the fewest orders."""
    return revenue.get_customers_with_fewest_orders(open_star(spark, location))


def monthly_sales(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate sales, distinct customers and units by month."""
    return trends.monthly_sales(open_star(spark, location))


def cumulative_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return yearly sales with their running total and the running mean of yearly average prices."""
    return trends.cumulative_sales(open_star(spark, location))


def product_yearly_performance(spark: SparkSession, location: str) -> DataFrame:
    """Compare each product's yearly sales with its own average and its previous year with sales."""
    return trends.product_yearly_performance(open_star(spark, location))


def sales_growth_drivers(spark: SparkSession, location: str) -> DataFrame:
    """Decompose each category's yearly growth into volume, mix, price and products gained or lost."""
    return trends.compute_growth_drivers(open_star(spark, location))


def historical_margin(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly margin from the cost as of each order date and from the latest cost."""
    return trends.historical_margin(open_location(spark, location).clean)


def customer_segment_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count VIP, regular and new customers."""
    return behaviour.customer_segment_counts(open_star(spark, location))


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly retention and sales for cohorts defined by first order month."""
    return behaviour.cohort_retention(open_star(spark, location))


def segment_migration(spark: SparkSession, location: str) -> DataFrame:
    """Count customers per segment transition between consecutive year ends."""
    return behaviour.segment_migration(open_star(spark, location))


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group CRM accounts that belong to the same customer, based on shared customer numbers."""
    return behaviour.build_identity_groups(
        open_location(spark, location).raw(schemas.CUSTOMERS)
    )


def frequent_baskets(spark: SparkSession, location: str) -> DataFrame:
    """Find sets of two to four subcategories frequently bought in one order, with their lift."""
    return behaviour.find_frequent_itemsets(open_star(spark, location))
