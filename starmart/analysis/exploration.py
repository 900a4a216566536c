"""Exploratory analysis of the warehouse: table inventory, column profiles and key metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, inline, year
from pyspark.sql.types import StringType, StructType

from starmart.functions.dates import months_apart
from starmart.functions.numbers import truncated_mean
from starmart.functions.segments import COST_RANGES, Buckets
from starmart.model.star import MEASURE_COLUMNS, CUSTOMER_IDENTITY, Star
from starmart.operators.reshape import figures, union_all
from starmart.schemas import TEXT_WIDTH
from starmart.warehouse import REPORT_LAYER, Warehouse


def build_table_inventory(warehouse: Warehouse) -> DataFrame:
    """List every table and view with its exact row count, and register each as a SQL view."""
    return union_all(
        df.selectExpr(
            f"'{layer}' AS table_schema",
            f"'{name}' AS table_name",
            f"'{'VIEW' if layer == REPORT_LAYER else 'BASE TABLE'}' AS table_type",
            "count(*) AS row_count",
        )
        for (layer, name), df in warehouse.register_views().items()
    )


def profile_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Return each column's schema definition, null count and max string length in a single scan."""
    profile_exprs = []
    for position, field in enumerate(schema, start=1):
        is_string = isinstance(field.dataType, StringType)
        profile_exprs.append(f"""struct(
                '{field.name}' AS column_name,
                {position} AS ordinal_position,
                '{field.dataType.simpleString()}' AS data_type,
                {field.nullable} AS is_nullable,
                int({TEXT_WIDTH if is_string else "NULL"}) AS declared_length,
                count_if(`{field.name}` IS NULL) AS null_values,
                int({f"max(length(`{field.name}`))" if is_string else "NULL"}) AS longest_value
            )""")
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles").select(
        inline("profiles")
    )


def get_product_hierarchy(star: Star) -> DataFrame:
    """Return the distinct (category, subcategory, product name) rows in the current catalogue."""
    return star.products("category", "subcategory", "product_name").distinct()


def get_date_ranges(star: Star, today: date) -> DataFrame:
    """Return the order date range and the min and max birthdates, with ages reached this year."""
    date_bounds = union_all(
        [star.combinations("order_date"), star.customers("birthdate")]
    ).agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.min("birthdate").alias("oldest_birthdate"),
        F.max("birthdate").alias("youngest_birthdate"),
    )
    return date_bounds.select(
        "first_order_date",
        "last_order_date",
        months_apart("first_order_date", "last_order_date").alias("order_range_months"),
        "oldest_birthdate",
        (today.year - year("oldest_birthdate")).alias("oldest_age"),
        "youngest_birthdate",
        (today.year - year("youngest_birthdate")).alias("youngest_age"),
    )


def key_metrics(star: Star) -> DataFrame:
    """Return the key business metrics as name/value rows, scanning each table once."""
    sales_metrics = {
        "Total Sales": F.sum("sales_amount"),
        "Total Quantity": F.sum("quantity"),
        "Average Price": truncated_mean("price"),
        "Order Lines": count("order_number"),
        "Total Orders": count_distinct("order_number"),
        "Ordering Customers": count_distinct(CUSTOMER_IDENTITY),
    }
    product_metrics = {
        "Total Products": count_distinct("product_name"),
        "Named Products": count("product_name"),
    }
    metric_specs = [
        (
            star.lines("order_number", CUSTOMER_IDENTITY, *MEASURE_COLUMNS, "price"),
            sales_metrics,
        ),
        (star.products("product_name"), product_metrics),
        (star.customers("customer_id"), {"Total Customers": count("*")}),
    ]
    return union_all(
        figures(*spec, "measure_name", "measure_value") for spec in metric_specs
    )


def customer_counts(
    star: Star, attributes: Sequence[str] = ("country", "gender")
) -> DataFrame:
    """Count all customers by each value of the given string attributes."""
    unpivoted = star.customers(*attributes).unpivot(
        [], None, "attribute", "attribute_value"
    )
    return unpivoted.groupBy("attribute", "attribute_value").agg(
        count("*").alias("total_customers")
    )


def category_products(star: Star) -> DataFrame:
    """Return each category's current product count and mean cost, truncated to an integer."""
    return (
        star.products("category", "cost")
        .groupBy("category")
        .agg(
            count("*").alias("total_products"), truncated_mean("cost").alias("avg_cost")
        )
    )


def cost_bands(star: Star, buckets: Buckets = COST_RANGES) -> DataFrame:
    """Count the current products in each cost range."""
    return (
        star.products("cost")
        .groupBy(buckets.label("cost").alias("cost_range"))
        .agg(count("*").alias("total_products"))
    )
