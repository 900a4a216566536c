"""Frequent itemset mining with a maximum itemset size.

Spark's FP-growth has no size limit, so a few large baskets that share thirty items would produce
a billion itemsets. Extending itemsets one item at a time allows stopping at the requested size.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
    try_divide,
)

from starmart.operators.reshape import union_all
from starmart.storage import scratch


def frequent_itemsets(
    df: DataFrame,
    basket: str,
    item: str,
    max_size: int,
    min_count: int,
    min_support: Fraction,
) -> DataFrame:
    """Find itemsets of two to ``max_size`` items that meet both ``min_count`` and ``min_support``.

    Returns ``item_1`` onward in ascending order, ``basket_count``, ``support`` and ``lift``.
    Items must have low cardinality (e.g. subcategories), which bounds a basket's size however many
    rows it has. Identical baskets are merged first, and only frequent itemsets are extended.
    """
    baskets = scratch.stage(
        df.dropna(subset=[basket, item])
        .groupBy(basket)
        .agg(sort_array(collect_set(item)).alias("rest"))
        .groupBy("rest")
        .agg(count("*").alias("baskets"))
    )
    total_baskets = baskets.agg(F.sum("baskets")).first()[0] or 0
    threshold = max(min_count, math.ceil(min_support * total_baskets))

    item_columns = [f"item_{position}" for position in range(1, max_size + 1)]
    candidates, levels = baskets, []
    for size, item_column in enumerate(item_columns, start=1):
        prefix = item_columns[:size]
        extended = candidates.selectExpr(
            "*", f"posexplode(rest) AS (at, {item_column})"
        )
        candidates = extended.selectExpr(
            *prefix, "baskets", "slice(rest, at + 2, size(rest)) rest"
        )
        counts = candidates.groupBy(prefix).agg(F.sum("baskets").alias("basket_count"))
        levels.append(scratch.stage(counts.filter(col("basket_count") >= threshold)))
        candidates = candidates.join(levels[-1], prefix, "left_semi")

    items, *larger_itemsets = levels
    support = try_divide("basket_count", lit(total_baskets))
    result = union_all(larger_itemsets).withColumns(
        {"support": support, "lift": support}
    )
    for item_column in item_columns:
        support_df = items.select(
            col("item_1").alias(item_column), support.alias("own_support")
        )
        result = result.join(support_df, item_column, "left")
        result = result.withColumn("lift", expr("lift / nvl(own_support, 1)")).drop(
            "own_support"
        )
    return result.select(*item_columns, "basket_count", "support", "lift")
