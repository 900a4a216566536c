"""Revenue breakdowns and product and customer rankings.

All order lines are included, even undated ones. Lines without a customer or product form a
separate null group, so the groups always sum to the total.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count_distinct, desc

from starmart.functions.numbers import divide_and_round
from starmart.model.star import Star
from starmart.operators.ranking import top_k, top_ranks
from starmart.operators.reshape import union_all
from starmart.operators.totals import with_total
from starmart.storage import scratch

_CUSTOMER_COLUMNS = ("customer_key", "first_name", "last_name")


def revenue_by_customer(star: Star) -> DataFrame:
    """Return total revenue for each customer with order lines."""
    return star.sales_by(*_CUSTOMER_COLUMNS, name="total_revenue")


def items_by_country(star: Star) -> DataFrame:
    """Return total units sold per country."""
    total_units = F.sum("quantity").alias("total_sold_items")
    return star.subtotals("country").groupBy("country").agg(total_units)


def category_share(star: Star) -> DataFrame:
    """Return each category's sales and its percentage of total sales, rounded to two decimals."""
    totals = with_total(star.sales_by("category"), "total_sales", "overall_sales")
    numerator = "CAST(total_sales AS decimal(19, 0)) * 100"
    percentage = divide_and_round(numerator, "overall_sales")
    return totals.withColumn("percentage_of_total", percentage.cast("double"))


def _sum_revenue_by_product_name(star: Star) -> DataFrame:
    return scratch.checkpoint(star.sales_by("product_name", name="total_revenue"))


def get_top_and_bottom_products(star: Star, limit: int = 5) -> DataFrame:
    """Return the top and bottom product names by revenue, breaking ties by name ascending."""
    revenue = _sum_revenue_by_product_name(star)
    return union_all(
        top_k(revenue, limit, [direction("total_revenue"), "product_name"]).selectExpr(
            f"'{ranking}' AS ranking", "position", "product_name", "total_revenue"
        )
        for ranking, direction in (("top", desc), ("bottom", asc))
    )


def rank_products_by_revenue(star: Star, max_rank: int = 5) -> DataFrame:
    """Return product names ranked by revenue up to ``max_rank``, including ties."""
    return top_ranks(
        _sum_revenue_by_product_name(star), "total_revenue", max_rank, "rank_products"
    )


def top_customers(star: Star, limit: int = 10) -> DataFrame:
    """Return the top customers by revenue, breaking ties by key ascending."""
    return (
        revenue_by_customer(star)
        .orderBy(desc("total_revenue"), "customer_key")
        .limit(limit)
    )


def get_customers_with_fewest_orders(star: Star, limit: int = 3) -> DataFrame:
    """Return the purchasing customers with the fewest orders, breaking ties by key ascending."""
    return (
        star.combinations("customer_key", "order_number")
        .groupBy("customer_key")
        .agg(count_distinct("order_number").alias("total_orders"))
        .join(star.customers(*_CUSTOMER_COLUMNS), "customer_key", "left")
        .select(*_CUSTOMER_COLUMNS, "total_orders")
        .orderBy("total_orders", "customer_key")
        .limit(limit)
    )
