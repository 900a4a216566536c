"""Drillthrough page: order lines and monthly sales for a single customer or product."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from starmart.dashboard.measures import aggregate, apply_selection, show_unknown
from starmart.functions.text import full_name
from starmart.model.dimensions import CUSTOMER, PRODUCT, Dimension
from starmart.model.facts import FACT_COLUMNS
from starmart.model.star import Star
from starmart.operators.reshape import union_all
from starmart.operators.sizing import tasks_for
from starmart.session import run_concurrently


def order_detail(
    star: Star, customer_key: int | None = None, product_key: int | None = None
) -> DataFrame:
    """Return order lines with customer and product attributes, optionally filtered by key."""
    product_columns = "product_name", "category", "subcategory"
    columns = *FACT_COLUMNS, "first_name", "last_name", "country", *product_columns
    keys = {"customer_key": customer_key, "product_key": product_key}
    selection = {column: [key] for column, key in keys.items() if key is not None}
    lines = star.lines(*columns) if selection else star.described_lines(*columns)
    return show_unknown(apply_selection(lines, selection)).select(
        "order_number",
        "order_date",
        "customer_key",
        when(isnotnull("customer_key"), full_name()).alias("customer_name"),
        "country",
        "product_key",
        *product_columns,
        "quantity",
        "price",
        "sales_amount",
    )


def compute_monthly_sales_per_entity(star: Star) -> DataFrame:
    """Return monthly sales, order counts and line counts for each customer and each product."""
    entities = {"customer": CUSTOMER, "product": PRODUCT}
    lines = star.combinations("order_number")
    # Assign both dimensions' surrogate keys first, so each chart reads the other dimension
    # instead of recomputing it.
    dimension_jobs = {dim: partial(star.table, dim.table) for dim in entities.values()}
    run_concurrently(lines.sparkSession, dimension_jobs)
    num_partitions = tasks_for(lines.sparkSession, lines.count())
    return union_all(
        _aggregate_monthly_sales(star, dimension, num_partitions).select(
            lit(name).alias("entity"), "*"
        )
        for name, dimension in entities.items()
    )


def _aggregate_monthly_sales(
    star: Star, dimension: Dimension, num_partitions: int
) -> DataFrame:
    """Aggregate sales, order counts and line counts by dimension member and month.

    Lines are repartitioned first because the distinct order count holds state for nearly every
    line in memory.
    """
    metrics = {
        "total_sales": expr("sum(sales_amount * weight)"),
        "total_orders": aggregate("total_orders"),
        "line_count": F.sum("weight"),
    }
    monthly = (
        star.weighted_lines(
            dimension.link, "month_start", "order_number", "sales_amount"
        )
        .repartition(num_partitions, dimension.link, "month_start", "order_number")
        .groupBy(dimension.link, "month_start")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    joined = star.join(monthly, dimension, dimension.key)
    return joined.select(
        col(dimension.key).alias("entity_key"), "month_start", *metrics
    )
