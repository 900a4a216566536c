"""Diff two snapshots of the star schema, ignoring changes to surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, zeroifnull

from starmart.model.dimensions import CUSTOMER, PRODUCT
from starmart.model.facts import FACT_COLUMNS
from starmart.model.star import Star
from starmart.operators.joins import select_keys, filter_by_keys
from starmart.operators.reshape import union_all
from starmart.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from starmart.storage import scratch

# Above this fraction of orders, filtering to their lines costs more than comparing all lines.
_MOST_ORDERS_TO_PICK_OUT = 0.5

_BUSINESS_KEYS = {
    DIM_CUSTOMERS: "customer_id",
    DIM_PRODUCTS: "product_number",
    FACT_SALES: "order_number",
}


def _without_surrogate_keys(star: Star, table: str) -> DataFrame:
    if table == DIM_CUSTOMERS:
        return star.customers(*CUSTOMER.columns[1:])
    if table == DIM_PRODUCTS:
        return star.products(*PRODUCT.columns[1:])
    key_mapping = {CUSTOMER.key: "customer_id", PRODUCT.key: "product_number"}
    return star.lines(*(key_mapping.get(name, name) for name in FACT_COLUMNS))


def _diff_table(before: Star, after: Star, table: str) -> DataFrame:
    old, new = (_without_surrogate_keys(star, table) for star in (before, after))
    key = _BUSINESS_KEYS[table]
    if table != FACT_SALES:
        return _diff_rows(old, new, key)

    # Orders present in only one snapshot need a row count, but no row-level comparison.
    counts = _count_rows_per_order(before, after)
    in_both = expr("rows_before > 0 AND rows_after > 0")
    shared_count, total_count = counts.agg(count_if(in_both), count("*")).first()
    if shared_count > total_count * _MOST_ORDERS_TO_PICK_OUT:
        return _diff_rows(old, new, key)
    orders = select_keys(counts.filter(in_both), "business_key")
    diff_df = _diff_rows(
        filter_by_keys(old, key, orders), filter_by_keys(new, key, orders), key
    )
    unmatched_exprs = "rows_before AS rows_removed", "rows_after AS rows_added"
    return diff_df.unionByName(
        counts.filter(~in_both).selectExpr("*", *unmatched_exprs)
    )


def _count_rows_per_order(before: Star, after: Star) -> DataFrame:
    """Count the fact rows per order in each snapshot."""
    snapshots = {"rows_before": before, "rows_after": after}
    lines = union_all(
        star.weighted_lines("order_number").toDF("business_key", column)
        for column, star in snapshots.items()
    )
    counts = (zeroifnull(F.sum(column)).alias(column) for column in snapshots)
    return scratch.stage(lines.groupBy("business_key").agg(*counts))


def _diff_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Count added and removed rows per key by comparing each distinct row's count on both sides."""
    return (
        old.selectExpr("*", "true AS is_old")
        .union(new.selectExpr("*", "false"))
        .groupBy(old.columns)
        .agg(expr("count_if(is_old) AS old"), expr("count_if(NOT is_old) AS new"))
        .groupBy(col(key).cast("string").alias("business_key"))
        .agg(
            expr("sum(old) AS rows_before"),
            expr("sum(new) AS rows_after"),
            expr("sum(greatest(old - new, 0)) AS rows_removed"),
            expr("sum(greatest(new - old, 0)) AS rows_added"),
        )
    )


def diff_stars(before: Star, after: Star) -> DataFrame:
    """Return each added, removed or changed customer, product and order, with its row counts."""
    before, after = (star.with_stored_members() for star in (before, after))
    change = "if(rows_before = 0, 'added', if(rows_after = 0, 'removed', 'changed'))"
    counts = "rows_before", "rows_after", "rows_removed", "rows_added"
    return union_all(
        _diff_table(before, after, table)
        .filter("rows_removed + rows_added > 0")
        .selectExpr(
            f"'{table}' AS table_name", "business_key", f"{change} AS change", *counts
        )
        for table in _BUSINESS_KEYS
    )
