"""Sales trends. Undated lines are excluded, and window functions run over period-level rows."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    first,
    lag,
    month,
    monthname,
    size,
    trunc,
    try_divide,
)

from starmart import schemas
from starmart.functions.numbers import sign_label, truncated_mean
from starmart.functions.text import normalize_key
from starmart.model.star import CUSTOMER_IDENTITY, Star
from starmart.operators.versions import join_as_of, latest_per_key
from starmart.schemas import TableReader
from starmart.storage import scratch


def monthly_sales(star: Star) -> DataFrame:
    """Aggregate sales, distinct customers and units for each month that has orders."""
    year = F.year("month_start")
    return (
        star.lines("month_start", CUSTOMER_IDENTITY, "sales_amount", "quantity")
        .filter("month_start IS NOT NULL")
        .groupBy("month_start")
        .agg(
            year.alias("order_year"),
            month("month_start").alias("order_month"),
            concat_ws("-", year, monthname("month_start")).alias("month_label"),
            F.sum("sales_amount").alias("total_sales"),
            count_distinct(CUSTOMER_IDENTITY).alias("total_customers"),
            F.sum("quantity").alias("total_quantity"),
        )
    )


def cumulative_sales(
    star: Star, grain: Literal["year", "quarter", "month"] = "year"
) -> DataFrame:
    """Return sales per period, their running total and the running mean of period average prices."""
    period_sales = (
        star.lines("order_date", "sales_amount", "price")
        .filter("order_date IS NOT NULL")
        .groupBy(trunc("order_date", grain).alias("order_date"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            truncated_mean("price").alias("price"),
        )
    )
    cumulative_window = Window.orderBy("order_date")
    return period_sales.select(
        "order_date",
        "total_sales",
        F.sum("total_sales").over(cumulative_window).alias("running_total_sales"),
        truncated_mean("price", cumulative_window).alias("moving_average_price"),
    )


def product_yearly_performance(star: Star) -> DataFrame:
    """Compare each product name's yearly sales with its mean and its previous year with sales."""
    yearly_sales = star.sales_by("order_year", "product_name", name="current_sales")
    product_window = Window.partitionBy("product_name")
    baseline_columns = {
        "avg_sales": truncated_mean("current_sales", product_window),
        "py_sales": lag("current_sales").over(product_window.orderBy("order_year")),
    }
    diff_exprs = (
        "current_sales - avg_sales AS diff_avg",
        "current_sales - py_sales AS diff_py",
    )
    return (
        yearly_sales.filter("order_year IS NOT NULL")
        .withColumns(baseline_columns)
        .selectExpr("*", *diff_exprs)
        .select(
            *yearly_sales.columns,
            "avg_sales",
            "diff_avg",
            sign_label("diff_avg", "Above Avg", "Below Avg", "Avg").alias("avg_change"),
            "py_sales",
            "diff_py",
            sign_label("diff_py", "Increase", "Decrease", "No Change").alias(
                "py_change"
            ),
        )
    )


def historical_margin(read_silver: TableReader) -> DataFrame:
    """Compute monthly margin from the cost as of each order date and from the latest cost.

    Lines are pre-aggregated by product and day before the as-of join to the cost history. This
    avoids fan-out and limits skew, since even a best seller has at most one row per day.
    """
    daily_sales = (
        read_silver(schemas.SALES)
        .filter("sls_order_dt IS NOT NULL")
        .groupBy(
            normalize_key("sls_prd_key").alias("product"),
            col("sls_order_dt").alias("day"),
        )
        .agg(
            count("*").alias("lines"),
            F.sum("sls_sales").alias("sales"),
            F.sum("sls_quantity").alias("units"),
        )
    )
    product_versions = (
        read_silver(schemas.PRODUCTS)
        .withColumn("product", normalize_key("prd_key"))
        .selectExpr("product", "prd_start_dt AS day", "prd_id", "prd_cost")
    )
    latest_first_window = Window.partitionBy("product").orderBy(desc("day"))
    cost_history = latest_per_key(
        product_versions, ["product", "day"], ["prd_id", "prd_cost"]
    ).select(
        "product",
        "day",
        "prd_cost",
        first("prd_cost").over(latest_first_window).alias("last_cost"),
    )
    return (
        join_as_of(daily_sales, cost_history, "product", "day")
        .groupBy(trunc("day", "month").alias("month_start"))
        .agg(
            expr("sum(lines) AS line_count"),
            expr("sum(if(prd_cost IS NULL, lines, 0)) AS uncosted_lines"),
            expr("sum(sales) FILTER (WHERE prd_cost IS NOT NULL) AS costed_sales"),
            expr("sum(units * prd_cost) AS historical_cost"),
            expr("sum(units * last_cost) AS latest_cost"),
        )
        .selectExpr(
            "*",
            "try_divide(costed_sales - historical_cost, costed_sales) AS historical_margin",
            "try_divide(costed_sales - latest_cost, costed_sales) AS latest_margin",
        )
    )


def compute_growth_drivers(star: Star) -> DataFrame:
    """Decompose each category's year-over-year sales growth, using complete years only.

    Products with positive units in both years are continuing; the rest are gained or lost. For
    continuing products, the volume, mix and price indexes multiply to the ratio of current-year
    to prior-year sales.
    """
    yearly_sales = scratch.checkpoint(
        star.subtotals("order_year", "product_key", "category")
        .groupBy("order_year", "product_key", "category")
        .agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("units"))
        .filter(star.spans_year("order_year"))
    )
    complete_years = yearly_sales.agg(collect_set("order_year")).scalar()
    period_aggs = (
        expr(
            f"nvl(sum({measure}) FILTER (WHERE ahead = {year_offset}), 0) AS {period}_{measure}"
        )
        for measure in ("sales", "units")
        for year_offset, period in enumerate(("later", "earlier"))
    )
    product_yoy = (
        yearly_sales.filter("product_key IS NOT NULL")
        .selectExpr("*", "explode(array(0, 1)) AS ahead")
        .groupBy(expr("order_year + ahead AS order_year"), "category", "product_key")
        .agg(*period_aggs)
        .withColumn("continues", expr("earlier_units > 0 AND later_units > 0"))
    )

    def sum_continuing(measure: str) -> Column:
        return F.sum(expr(f"if(continues, {measure}, 0)"))

    sales_at_prior_prices = sum_continuing(
        "later_units * try_divide(earlier_sales, earlier_units)"
    )
    volume_index = try_divide(
        sum_continuing("later_units"), sum_continuing("earlier_units")
    )
    mix_index = try_divide(
        try_divide(sales_at_prior_prices, sum_continuing("earlier_sales")), volume_index
    )
    compared_years = array("order_year", col("order_year") - 1)
    return (
        product_yoy.filter(size(array_intersect(compared_years, complete_years)) == 2)
        .groupBy("order_year", "category")
        .agg(
            expr("sum(earlier_sales) AS previous_sales"),
            expr("sum(later_sales) AS total_sales"),
            expr("sum(if(continues, 0, later_sales)) AS gained_sales"),
            expr("sum(if(continues, 0, earlier_sales)) AS lost_sales"),
            volume_index.alias("volume_index"),
            mix_index.alias("mix_index"),
            try_divide(sum_continuing("later_sales"), sales_at_prior_prices).alias(
                "price_index"
            ),
        )
    )
