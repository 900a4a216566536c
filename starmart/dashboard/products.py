"""Product page: sales and margin by product, and unsold products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count_if, grouping_id, try_divide

from starmart.dashboard.measures import Selection, evaluate_measures
from starmart.model.star import Star
from starmart.operators.cubes import cube
from starmart.operators.totals import with_total

HIERARCHY = ("category", "subcategory", "product_name")


def product_rollup(star: Star, selection: Selection | None = None) -> DataFrame:
    """Return sales, units and share for every hierarchy node; ``depth`` 0 is the grand total."""
    measures = ("total_sales", "total_quantity")
    depth = len(HIERARCHY) - bit_count(grouping_id())
    nodes = (
        evaluate_measures(star, measures, HIERARCHY, selection)
        .rollup(*HIERARCHY)
        .agg(depth.alias("depth"), *(F.sum(name).alias(name) for name in measures))
    )
    share = try_divide("total_sales", "overall").alias("share_of_total")
    totals = with_total(nodes, "total_sales", "overall", where="depth = 0")
    return totals.select("depth", *HIERARCHY, *measures, share)


def compute_product_economics(
    star: Star, selection: Selection | None = None
) -> DataFrame:
    """Return each sold product's volume, weighted mean price, profit and margin at current cost."""
    measures = (
        "total_sales",
        "total_quantity",
        "total_cost",
        "gross_profit",
        "avg_selling_price",
        "profit_margin",
    )
    products = evaluate_measures(
        star, measures, ("product_key", "product_name", "category"), selection
    )
    return products.filter("product_key IS NOT NULL")


def compute_product_coverage(star: Star) -> DataFrame:
    """Count products with and without sales, per category and overall."""
    counts = {
        "total_products": F.count("*"),
        "products_sold": count_if("sold"),
        "products_without_sales": count_if(~col("sold")),
    }
    count_aggs = (count.alias(name) for name, count in counts.items())
    categories = cube(
        star.catalogue("category"), {"category": "all_categories"}, *count_aggs
    )
    return categories.select("all_categories", "category", *counts)


def find_unsold_products(star: Star) -> DataFrame:
    """Return the current products that have no order lines."""
    attributes = (
        "product_number",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "start_date",
    )
    return star.catalogue("product_key", *attributes).filter("NOT sold").drop("sold")
