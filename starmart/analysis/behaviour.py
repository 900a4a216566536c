"""Customer behaviour: segmentation, retention, identity resolution and market basket analysis."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    expr,
    lag,
    lead,
    sequence,
    year,
)

from starmart.functions.dates import month_index, months_apart
from starmart.functions.segments import customer_segment
from starmart.functions.text import normalize_key
from starmart.model.dimensions import CUSTOMER
from starmart.model.star import CUSTOMER_IDENTITY, Star
from starmart.operators.components import connected_components
from starmart.operators.itemsets import frequent_itemsets
from starmart.operators.joins import join_lookup


def customer_segment_counts(star: Star) -> DataFrame:
    """Count purchasing customers per segment, based on all order lines, including undated ones."""
    return (
        star.lines(CUSTOMER_IDENTITY, "order_date", "sales_amount")
        .groupBy(CUSTOMER_IDENTITY)
        .agg(
            months_apart("min(order_date)", "max(order_date)").alias("lifespan"),
            F.sum("sales_amount").alias("sales"),
        )
        .groupBy(customer_segment("lifespan", "sales").alias("customer_segment"))
        .agg(count(CUSTOMER_IDENTITY).alias("total_customers"))
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention and sales for cohorts defined by first order month.

    Lines are pre-aggregated by customer and month, so each customer's window partition has at
    most one row per month.
    """
    customer_months = (
        star.lines_before_join(CUSTOMER, "month_start", "sales_amount")
        .filter("month_start IS NOT NULL")
        .groupBy(CUSTOMER.link, "month_start")
        .agg(F.sum("sales_amount").alias("total_sales"))
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy(CUSTOMER.link))
        )
    )
    # Every customer is active in the cohort's first month, so the max count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        star.join(customer_months, CUSTOMER)
        .groupBy(
            "cohort_month",
            months_apart("cohort_month", "month_start").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            F.sum("total_sales").alias("total_sales"),
        )
        .withColumn("cohort_size", cohort_size)
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "total_sales",
        )
    )


def segment_migration(star: Star) -> DataFrame:
    """Count customers per segment transition between consecutive year ends.

    A segment can change only in a year with orders. Customers are counted per transition first,
    and only the counts are forward-filled across the inactive years that follow.
    """
    customer_years = (
        star.lines_before_join(CUSTOMER, "order_year", "order_date", "sales_amount")
        .filter("order_date IS NOT NULL")
        .groupBy(CUSTOMER.link, "order_year")
        .agg(
            F.min("order_date").alias("first"),
            F.max("order_date").alias("last"),
            F.sum("sales_amount").alias("sales"),
        )
    )
    cumulative_window = Window.partitionBy(CUSTOMER.link).orderBy("order_year")
    history_columns = {
        "lifespan": month_index("last")
        - month_index(F.min("first").over(cumulative_window)),
        "spending": F.sum("sales").over(cumulative_window),
        "until": lead("order_year").over(cumulative_window) - 1,
    }
    yearly_segments = (
        customer_years.withColumns(history_columns)
        .withColumn("segment", customer_segment("lifespan", "spending"))
        .withColumn("before", lag("segment").over(cumulative_window))
    )
    return (
        star.join(yearly_segments, CUSTOMER)
        .groupBy("order_year", "until", "before", "segment")
        .count()
        .withColumn("until", coalesce("until", year(star.last_order_date())))
        .withColumn("calendar_year", explode(sequence("order_year", "until")))
        .withColumn(
            "previous_segment", expr("if(calendar_year = order_year, before, segment)")
        )
        .groupBy("calendar_year", "previous_segment", "segment")
        .agg(F.sum("count").alias("total_customers"))
    )


def build_identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Group accounts whose records share a customer number, directly or transitively.

    Each id is linked only to the lowest id with the same number, so a number shared by many
    accounts adds one edge per account rather than one per pair.
    """
    records = raw_customers.filter("cst_id IS NOT NULL")
    customer_numbers = records.select(
        "cst_id", normalize_key("cst_key").alias("number")
    ).filter("number != ''")
    min_ids = customer_numbers.groupBy("number").agg(F.min("cst_id").alias("owner"))
    components = connected_components(
        join_lookup(customer_numbers, min_ids, "number"), "cst_id", "owner"
    )

    group_sizes = components.groupBy("root").agg((count("*") + 1).alias("size"))
    members = join_lookup(components, group_sizes, "root").unionByName(
        group_sizes.selectExpr("*", "root AS node")
    )
    return (
        records.select("cst_id")
        .distinct()
        .join(members.withColumnRenamed("node", "cst_id"), "cst_id", "left")
        .selectExpr(
            "cst_id", "nvl(root, cst_id) AS group_id", "nvl(size, 1) AS group_size"
        )
    )


def find_frequent_itemsets(
    star: Star,
    max_size: int = 4,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find sets of subcategories frequently bought in the same order, with their lift."""
    order_items = star.combinations("order_number", "subcategory")
    return frequent_itemsets(
        order_items, "order_number", "subcategory", max_size, min_orders, min_support
    )
