"""Data quality checks on the star schema, including reconciliation with the silver layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    equal_null,
    expr,
    grouping,
    lit,
    when,
)

from starmart import schemas
from starmart.functions.text import has_mojibake, normalize_key
from starmart.model.dimensions import CUSTOMER, PRODUCT
from starmart.model.facts import order_lines
from starmart.model.star import Star
from starmart.operators.reshape import figures, union_all
from starmart.schemas import TableReader
from starmart.storage import scratch

# Informational metrics to compare with known totals; they have no pass/fail status.
CONTROL_METRICS = (
    "silver_rows",
    "dim_customers_rows",
    "dim_products_rows",
    "fact_sales_rows",
    "dim_date_rows",
    "silver_total_sales",
    "gold_total_sales",
)


def _sum_where(column: str, condition: str = "true") -> Column:
    return expr(f"nvl(sum({column}) FILTER (WHERE {condition}), 0)")


def _find_duplicate_keys(df: DataFrame, key: Column | str) -> DataFrame:
    return df.groupBy(key).count().filter("count > 1")


def _aggregate_by_foreign_key(star: Star, *foreign_keys: str) -> DataFrame:
    """Aggregate fact row counts and sales by each foreign key; ``by_<key>`` flags its rows."""
    return scratch.checkpoint(
        star.lines(*foreign_keys, "sales_amount")
        .groupingSets([[key] for key in foreign_keys], *foreign_keys)
        .agg(
            *((grouping(key) == 0).alias(f"by_{key}") for key in foreign_keys),
            count("*").alias("lines"),
            F.sum("sales_amount").alias("sales"),
        )
    )


def star_summary(star: Star, clean_sales: DataFrame) -> DataFrame:
    """Return uniqueness, orphan, reconciliation, calendar and encoding checks with control totals.

    A check passes if its ``observed`` value is 0. The fact table is scanned once and aggregated by
    customer, by product and by day, and all fact checks use those aggregates.
    """
    fact_totals = _aggregate_by_foreign_key(
        star, "customer_key", "product_key", "order_date"
    )
    customers = star.customers()
    products = star.products()
    dates = star.calendar().selectExpr("full_date AS order_date")
    layer_sales = fact_totals.filter("by_order_date").selectExpr(
        "true AS gold", "lines", "sales"
    )
    layer_sales = layer_sales.union(clean_sales.selectExpr("false", "1L", "sls_sales"))

    def find_orphans(key: str, dimension: DataFrame) -> DataFrame:
        return fact_totals.filter(f"by_{key}").join(
            dimension.select(key), key, "left_anti"
        )

    row_count = count("*")
    line_count = _sum_where("lines")
    dated_line_count = _sum_where("lines", "order_date IS NOT NULL")
    mojibake_count = count_if(has_mojibake("first_name", "last_name"))
    reconciliation = {
        "row_diff": _sum_where("lines", "gold") - _sum_where("lines", "NOT gold"),
        "sales_diff": _sum_where("sales", "gold") - _sum_where("sales", "NOT gold"),
        "silver_rows": _sum_where("lines", "NOT gold"),
        "fact_sales_rows": _sum_where("lines", "gold"),
        "silver_total_sales": _sum_where("sales", "NOT gold"),
        "gold_total_sales": _sum_where("sales", "gold"),
    }
    checks = [
        (
            _find_duplicate_keys(customers, CUSTOMER.key),
            {"duplicate_customer_keys": row_count},
        ),
        (
            _find_duplicate_keys(products, PRODUCT.key),
            {"duplicate_product_keys": row_count},
        ),
        (
            _find_duplicate_keys(customers, CUSTOMER.business_key()),
            {"duplicate_customer_ids": row_count},
        ),
        (
            _find_duplicate_keys(products, PRODUCT.business_key()),
            {"duplicate_product_numbers": row_count},
        ),
        (
            find_orphans("customer_key", customers),
            {"lines_without_customer": line_count},
        ),
        (find_orphans("product_key", products), {"lines_without_product": line_count}),
        (
            find_orphans("order_date", dates),
            {"lines_without_calendar_row": dated_line_count},
        ),
        (customers, {"garbled_names": mojibake_count, "dim_customers_rows": row_count}),
        (products, {"dim_products_rows": row_count}),
        (dates, {"dim_date_rows": row_count}),
        (layer_sales, reconciliation),
    ]
    results = union_all(
        figures(df, metrics, "check_name", "observed") for df, metrics in checks
    )
    is_check = ~col("check_name").isin(*CONTROL_METRICS)
    return results.withColumn("passed", when(is_check, col("observed") == 0))


def find_duplicate_business_keys(star: Star, clean_sales: DataFrame) -> DataFrame:
    """Return duplicate dimension business keys and the number of order lines each fans out."""
    lines = order_lines(clean_sales)
    dimensions = (
        (CUSTOMER, "customer_id", star.customers),
        (PRODUCT, "product_number", star.products),
    )
    return union_all(
        _find_duplicate_keys(
            read_dimension(column), dimension.business_key().alias(dimension.link)
        )
        .withColumnRenamed("count", "duplicate_count")
        .join(lines.groupBy(dimension.link).count(), dimension.link, "left")
        .selectExpr(
            f"'{dimension.table}.{column}' AS check_name",
            f"string({dimension.link}) AS key_value",
            "duplicate_count",
            "nvl(count, 0) AS affected_lines",
        )
        for dimension, column, read_dimension in dimensions
    )


def find_orphan_keys(read_clean: TableReader) -> DataFrame:
    """Return unmatched customer ids and product numbers on order lines, with their sales.

    Dimension keys and order lines are unioned and aggregated instead of joined, so no task needs
    a hash table of all keys or a sort.
    """
    lines = order_lines(read_clean(schemas.SALES))
    current_products = read_clean(schemas.PRODUCTS).filter("prd_end_dt IS NULL")
    dimension_keys = {
        "customer": (CUSTOMER.link, read_clean(schemas.CUSTOMERS).select("cst_id")),
        "product": (PRODUCT.link, current_products.select(normalize_key("prd_key"))),
    }
    return union_all(
        lines.selectExpr(join_key, "sales_amount", "false AS known")
        .union(keys.dropna().selectExpr("*", "NULL", "true"))
        .groupBy(join_key)
        .agg(
            count("*").alias("line_count"),
            F.sum("sales_amount").alias("total_sales"),
            bool_or("known").alias("known"),
        )
        .filter("NOT known")
        .selectExpr(
            f"'{name}' AS dimension",
            f"string({join_key}) AS key_value",
            "line_count",
            "total_sales",
        )
        for name, (join_key, keys) in dimension_keys.items()
    )


def find_encoding_issues(star: Star, spot_check_id: int) -> DataFrame:
    """Return customers whose names contain mojibake, plus one customer for a manual spot check."""
    flags = {
        "garbled": has_mojibake("first_name", "last_name"),
        "spot_check": equal_null("customer_id", lit(spot_check_id)),
    }
    customers = star.customers("customer_key", "customer_id", "first_name", "last_name")
    return customers.withColumns(flags).filter("garbled OR spot_check")
