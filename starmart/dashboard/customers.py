"""Customer page: demographics, acquisition cohorts and repeat purchase metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    try_divide,
    year,
    zeroifnull,
)

from starmart.dashboard.measures import show_unknown
from starmart.functions.dates import completed_years, months_apart
from starmart.functions.segments import (
    AGE_GROUPS,
    CUSTOMER_SEGMENTS,
    ORDER_BUCKETS,
    customer_segment,
)
from starmart.functions.text import full_name
from starmart.model.dimensions import CUSTOMER
from starmart.model.reports import REPORTED_COLUMNS, customer_report, product_report
from starmart.model.star import Star
from starmart.operators.cubes import cube
from starmart.operators.reshape import union_all
from starmart.operators.totals import with_total

LIFETIME_COLUMNS = (
    "customer_key",
    "full_name",
    "country",
    "gender",
    "marital_status",
    "first_order_date",
    "last_order_date",
    "first_order_year",
    "lifespan_months",
    "lifetime_sales",
    "lifetime_orders",
    "customer_segment",
    "age",
    "age_group",
    "orders_bucket",
)


def with_age(df: DataFrame, star: Star) -> DataFrame:
    """Add ``age`` and ``age_group`` from ``birthdate``, as of the star's last order date."""
    return (
        df.withColumn("_as_of", star.last_order_date())
        .select(*df.columns, completed_years("birthdate", "_as_of").alias("age"))
        .withColumn("age_group", AGE_GROUPS.label("age"))
    )


def _sort_order(column: str, labels: Sequence[str]) -> Column:
    return array_position(lit(list(labels)), col(column))


def extended_customers(star: Star, with_key: bool = True) -> DataFrame:
    """Return the customer dimension with lifetime metrics, labels and label sort orders.

    Unlike the customer report, this includes every customer and counts undated order lines.
    """
    activity = (
        star.lines_before_join(CUSTOMER, "order_number", "order_date", "sales_amount")
        .groupBy(CUSTOMER.link)
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            year(F.min("order_date")).alias("first_order_year"),
            months_apart("min(order_date)", "max(order_date)").alias("lifespan_months"),
            F.sum("sales_amount").alias("lifetime_sales"),
            count_distinct("order_number").alias("lifetime_orders"),
        )
    )
    labels = {
        "full_name": full_name(),
        "lifetime_orders": zeroifnull("lifetime_orders"),
        "customer_segment": customer_segment("lifespan_months", "lifetime_sales"),
        "orders_bucket": ORDER_BUCKETS.label("lifetime_orders"),
    }
    sort_orders = {
        "customer_segment_order": _sort_order("customer_segment", CUSTOMER_SEGMENTS),
        "age_group_order": _sort_order("age_group", AGE_GROUPS.labels),
        "orders_bucket_order": _sort_order("orders_bucket", ORDER_BUCKETS.labels),
    }
    columns = (name for name in CUSTOMER.columns if with_key or name != CUSTOMER.key)
    customers = star.join(activity, CUSTOMER, *columns, how="right").drop(CUSTOMER.link)
    return show_unknown(
        with_age(customers, star).withColumns(labels).withColumns(sort_orders)
    )


def compute_customer_lifetime(star: Star) -> DataFrame:
    """Return each customer's order span, lifetime value, segment, age group and order bucket."""
    return extended_customers(star).select(*LIFETIME_COLUMNS)


def compute_customer_distribution(
    star: Star,
    attributes: Sequence[str] = (
        "customer_segment",
        "age_group",
        "country",
        "lifetime_orders",
    ),
) -> DataFrame:
    """Return the count and share of all customers for each value of each attribute."""
    counts = (
        extended_customers(star, with_key=False)
        .selectExpr(*(f"string({name}) AS {name}" for name in attributes))
        .unpivot([], None, "attribute", "attribute_value")
        .groupBy("attribute", "attribute_value")
        .agg(count("*").alias("total_customers"))
    )
    totals = with_total(
        counts, "total_customers", "everyone", f"attribute = '{attributes[0]}'"
    )
    share = try_divide("total_customers", "everyone").alias("share_of_customers")
    return totals.select(*counts.columns, share)


def build_acquisition_cohorts(star: Star) -> DataFrame:
    """Return new customer counts and lifetime sales by first order year."""
    buyers = (
        star.lines_before_join(CUSTOMER, "order_year", "sales_amount")
        .groupBy(CUSTOMER.link)
        .agg(
            F.min("order_year").alias("first_order_year"),
            F.sum("sales_amount").alias("sales"),
        )
        .filter("first_order_year IS NOT NULL")
    )
    return (
        star.join(buyers, CUSTOMER)
        .groupBy("first_order_year")
        .agg(count("*").alias("new_customers"), F.sum("sales").alias("lifetime_sales"))
    )


def repeat_customers(star: Star) -> DataFrame:
    """Return the count and share of customers with multiple orders, per year and overall.

    A customer has multiple orders if and only if their min and max order numbers differ, so two
    values per customer and year replace a distinct count.
    """
    yearly = (
        star.combinations(CUSTOMER.link, "order_year", "order_number")
        .groupBy(CUSTOMER.link, "order_year")
        .agg(
            F.min("order_number").alias("least"),
            F.max("order_number").alias("greatest"),
        )
    )
    is_repeat = expr("min(least) != max(greatest) AS repeats")
    periods = cube(
        yearly, {"order_year": "all_years"}, is_repeat, within=[CUSTOMER.link]
    )
    return (
        star.join(periods, CUSTOMER)
        .groupBy("all_years", "order_year")
        .agg(
            count("*").alias("total_customers"),
            count_if("repeats").alias("repeat_customers"),
        )
        .withColumn("repeat_rate", try_divide("repeat_customers", "total_customers"))
    )


def summarize_report_segments(star: Star) -> DataFrame:
    """Return each report's member count, sales and mean monthly value, per segment and overall."""
    star = star.stored(*REPORTED_COLUMNS)
    reports = {
        "customers": (customer_report, "customer_segment", "avg_monthly_spend"),
        "products": (product_report, "product_segment", "avg_monthly_revenue"),
    }
    members = union_all(
        build_report(star).selectExpr(
            f"'{name}' AS report",
            f"{segment_col} AS segment",
            "total_sales",
            f"{monthly_col} AS monthly",
        )
        for name, (build_report, segment_col, monthly_col) in reports.items()
    )
    return (
        members.groupingSets([["report", "segment"], ["report"]], "report", "segment")
        .agg(
            count("*").alias("members"),
            F.sum("total_sales").alias("total_sales"),
            expr(
                "try_divide(double(sum(monthly)), count(monthly)) AS avg_monthly_value"
            ),
        )
        .fillna({"segment": "All"})
    )
