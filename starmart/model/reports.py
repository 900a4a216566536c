"""The customer and product reports.

Both exclude order lines with a null order date and aggregate by key before joining the dimension.
They are written in SQL so they can be registered as catalog views. The ``{fact}``, ``{members}``
and ``{span}`` placeholders refer to the fact table, the dimension table and the order date range.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from starmart.functions.dates import completed_years_sql, months_apart_sql
from starmart.functions.numbers import divide_and_round_sql
from starmart.functions.segments import (
    AGE_GROUPS,
    PRODUCT_SEGMENTS,
    customer_segment_sql,
)
from starmart.functions.text import full_name_sql
from starmart.model.star import Star
from starmart.operators.ranking import top_k
from starmart.operators.reshape import union_all
from starmart.schemas import DIM_CUSTOMERS, DIM_PRODUCTS

# Fact table columns that the reports read in addition to the foreign keys.
REPORTED_COLUMNS = ("order_number", "order_date", "sales_amount", "quantity")


def _activity_metrics_sql(key: str, distinct_count_sql: str, *extra_aggs: str) -> str:
    """Build the SQL for the shared metrics per ``key``, plus any report-specific aggregates.

    ``distinct_count_sql`` counts the other dimension's distinct keys. Each distinct count runs
    separately: a single aggregation would shuffle three copies of every row, each with columns for
    all the metrics.
    """
    per_key = f"FROM {{fact}} WHERE order_date IS NOT NULL GROUP BY {key}"
    lifespan = f"{months_apart_sql('min(order_date)', 'max(order_date)')} AS lifespan"
    order_count = "count(DISTINCT order_number) AS total_orders"
    return f"""
        SELECT *, {months_apart_sql("last_date", "as_of")} AS recency_in_months,
            {divide_and_round_sql("total_sales", "total_orders")} AS sales_per_order,
            {divide_and_round_sql("total_sales", "greatest(lifespan, 1)")} AS sales_per_month
        FROM (
            SELECT *, (SELECT span[1] FROM {{span}}) AS as_of
            FROM (
                SELECT {key}, sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity,
                    max(order_date) AS last_date, {", ".join([lifespan, *extra_aggs])}
                {per_key}
            )
            LEFT JOIN (SELECT {key}, {order_count} {per_key}) USING ({key})
            LEFT JOIN (SELECT {key}, {distinct_count_sql} {per_key}) USING ({key})
        )"""


_AGE_SQL = completed_years_sql("birthdate", "as_of")
_CUSTOMER_REPORT_SQL = f"""
    SELECT customer_key, customer_number, {full_name_sql()} AS customer_name,
        {_AGE_SQL} AS age, {AGE_GROUPS.label_sql(_AGE_SQL)} AS age_group,
        {customer_segment_sql("lifespan", "total_sales")} AS customer_segment,
        last_date AS last_order_date, recency_in_months, total_orders, total_sales, total_quantity,
        total_products, lifespan, sales_per_order AS avg_order_value,
        sales_per_month AS avg_monthly_spend
    FROM ({_activity_metrics_sql("customer_key", "count(DISTINCT product_key) AS total_products")})
    JOIN {{members}} USING (customer_key)"""

# Round to nine decimals first to remove floating-point error that depends on summation order,
# which could otherwise change the result when the mean is exactly on a rounding boundary.
_AVG_PRICE_SQL = (
    "round(round(avg(try_divide(sales_amount, quantity)), 9), 1) AS avg_selling_price"
)
_PRODUCT_REPORT_SQL = f"""
    SELECT product_key, product_name, category, subcategory, cost, last_date AS last_sale_date,
        recency_in_months, {PRODUCT_SEGMENTS.label_sql("total_sales")} AS product_segment,
        lifespan, total_orders, total_sales, total_quantity, total_customers, avg_selling_price,
        sales_per_order AS avg_order_revenue, sales_per_month AS avg_monthly_revenue
    FROM ({_activity_metrics_sql("product_key", "count(DISTINCT customer_key) AS total_customers", _AVG_PRICE_SQL)})
    JOIN {{members}} USING (product_key)"""

# Maps each report name to its SQL statement and dimension table.
REPORT_STATEMENTS = {
    "customers": (_CUSTOMER_REPORT_SQL, DIM_CUSTOMERS),
    "products": (_PRODUCT_REPORT_SQL, DIM_PRODUCTS),
}


def _build_report(star: Star, name: str) -> DataFrame:
    (statement, dimension), star = REPORT_STATEMENTS[name], star.stored(
        *REPORTED_COLUMNS
    )
    fact = star.lines("customer_key", "product_key", *REPORTED_COLUMNS)
    members = star.table(dimension)
    date_range = star.order_span()
    return fact.sparkSession.sql(statement, fact=fact, members=members, span=date_range)


def customer_report(star: Star) -> DataFrame:
    """Return the age group, segment, recency and spending of each customer with orders."""
    return _build_report(star, "customers")


def product_report(star: Star) -> DataFrame:
    """Return the performance segment, recency, customer count and revenue of each sold product.

    ``avg_selling_price`` is a simple average over order lines, not weighted by quantity.
    """
    return _build_report(star, "products")


REPORTS = {"customers": customer_report, "products": product_report}


def get_top_report_rows(star: Star, count: int = 10) -> DataFrame:
    """Return each report's top ``count`` rows by total sales, as a preview of a new load."""
    top_dfs, star = [], star.stored(*REPORTED_COLUMNS)
    for name, build_report in REPORTS.items():
        entity = name.removesuffix("s")
        top_df = top_k(
            build_report(star), count, [desc("total_sales"), f"{entity}_key"]
        )
        top_dfs.append(
            top_df.selectExpr(
                f"'{name}' AS report",
                "position",
                f"{entity}_key AS entity_key",
                f"{entity}_name AS entity_name",
                f"{entity}_segment AS segment",
                "total_orders",
                "total_sales",
                "recency_in_months",
            )
        )
    return union_all(top_dfs)
