"""Overview page: KPIs, breakdowns and leaderboards, for one or all slicer combinations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starmart.dashboard.customers import with_age
from starmart.dashboard.measures import (
    DATE_SLICERS,
    Selection,
    aggregate,
    apply_selection,
    evaluate_measures,
    is_date_selected,
    get_selected_years,
    show_unknown,
    with_formulas,
    without,
)
from starmart.functions.numbers import growth_rate
from starmart.functions.text import full_name
from starmart.model.star import CUSTOMER_IDENTITY, Star
from starmart.operators.cubes import cube, distinct_count_cube, grouping_columns
from starmart.operators.ranking import top_k_per_group
from starmart.operators.reshape import union_all
from starmart.operators.totals import with_total
from starmart.storage import scratch

SLICERS = {
    "order_year": "all_years",
    "category": "all_categories",
    "country": "all_countries",
}

# The function that rolls each measure up across cube cells.
_ROLLUP_FUNCTIONS = {
    "total_sales": F.sum,
    "total_quantity": F.sum,
    "total_cost": F.sum,
    "first_order_date": F.min,
    "last_order_date": F.max,
}
# Distinct counts can't be rolled up, because an order or customer can appear in multiple cells.
_DISTINCT_COUNT_COLUMNS = {
    "total_orders": "order_number",
    "total_customers": CUSTOMER_IDENTITY,
}
_SLICER_MEASURES = (
    "total_sales",
    "total_quantity",
    "total_cost",
    "total_orders",
    "total_customers",
    "gross_profit",
    "avg_order_value",
    "avg_selling_price",
    "avg_sales_per_customer",
    "profit_margin",
    "first_order_date",
    "last_order_date",
)


def slicer_measures(star: Star) -> DataFrame:
    """Return sales and profit measures for every year, category and country slicer combination."""
    input_columns = (
        *_DISTINCT_COUNT_COLUMNS.values(),
        "order_date",
        "sales_amount",
        "quantity",
        "cost",
    )
    # All three cubes need both dimensions, so join once and materialise the result.
    lines = scratch.stage(show_unknown(star.lines(*SLICERS, *input_columns)))
    cells = lines.groupBy(*SLICERS).agg(*map(aggregate, _ROLLUP_FUNCTIONS))
    cubes = [
        cube(
            cells,
            SLICERS,
            *(
                rollup_fn(name).alias(name)
                for name, rollup_fn in _ROLLUP_FUNCTIONS.items()
            ),
        ),
        *(
            distinct_count_cube(lines, SLICERS, column, name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    ]
    group_by = grouping_columns(SLICERS)
    merge_aggs = (
        F.max(name).alias(name) for name in _ROLLUP_FUNCTIONS | _DISTINCT_COUNT_COLUMNS
    )
    merged = union_all(cubes).groupBy(group_by).agg(*merge_aggs)
    return with_formulas(merged, _SLICER_MEASURES).select(*group_by, *_SLICER_MEASURES)


def estimate_slicer_counts(star: Star, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct order and customer counts for every slicer combination.

    Each cube cell gets a HyperLogLog sketch and rollups merge their cells' sketches, so only
    sketches are shuffled. At 14 bits of precision a sketch takes 16 kB, with about 0.8% error.
    """
    customer_hash = when(isnotnull(CUSTOMER_IDENTITY), xxhash64(CUSTOMER_IDENTITY))
    sketch_inputs = {"approx_orders": "order_number", "approx_customers": customer_hash}
    cells = (
        show_unknown(star.lines(*SLICERS, "order_number", CUSTOMER_IDENTITY))
        .groupBy(*SLICERS)
        .agg(
            F.count("*").alias("line_count"),
            *(
                hll_sketch_agg(column, precision_bits).alias(name)
                for name, column in sketch_inputs.items()
            ),
        )
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_inputs
    )
    cube_df = cube(cells, SLICERS, F.sum("line_count").alias("line_count"), *estimates)
    return cube_df.select(*grouping_columns(SLICERS), "line_count", *sketch_inputs)


def compute_executive_kpis(star: Star, selection: Selection) -> DataFrame:
    """Compute the KPIs for a selection, including year-over-year sales growth, in one pass.

    Without a date slicer there is no prior year, so ``sales_last_year`` and ``sales_yoy`` are null.
    """
    star = star.pruned_to(
        {year - offset for year in get_selected_years(selection) for offset in (0, 1)}
    )
    non_date_selection = without(selection, DATE_SLICERS)
    columns = [
        *non_date_selection,
        "order_date",
        "month_start",
        "sales_amount",
        *_DISTINCT_COUNT_COLUMNS.values(),
    ]
    lines = apply_selection(
        show_unknown(star.lines(*dict.fromkeys(columns))), non_date_selection
    ).withColumns(
        {
            "next_day": add_months("order_date", 12),
            "next_month": add_months("month_start", 12),
        }
    )
    is_current = is_date_selected(selection, "order_date", "month_start")
    is_prior_year = is_date_selected(selection, "next_day", "next_month")
    # Wrap in a struct so that a null order number or customer counts as a distinct value.
    distinct_keys = {
        name: when(is_current, struct(column))
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    kpis = lines.filter(is_current | is_prior_year).agg(
        F.sum(when(is_current, col("sales_amount"))).alias("total_sales"),
        *(count_distinct(key).alias(name) for name, key in distinct_keys.items()),
        F.sum(when(is_prior_year, col("sales_amount"))).alias("sales_last_year"),
    )
    if non_date_selection == selection:
        kpis = kpis.withColumn("sales_last_year", lit(None).cast("long"))
    return with_formulas(kpis, ["avg_order_value"]).select(
        *("total_sales", *distinct_keys, "avg_order_value", "sales_last_year"),
        growth_rate("total_sales", "sales_last_year").alias("sales_yoy"),
    )


def share_of_selection(
    star: Star,
    selection: Selection,
    group_by: Sequence[str] = ("category", "subcategory"),
) -> DataFrame:
    """Return each group's sales as a fraction of the selection's total sales."""
    group_sales = evaluate_measures(star, ["total_sales"], group_by, selection)
    return with_total(group_sales, "total_sales", "selection_sales").withColumn(
        "share_of_selection", try_divide("total_sales", "selection_sales")
    )


def sales_by_attribute(star: Star) -> DataFrame:
    """Sum sales by category, product line, country, age group, and gender with marital status."""
    products = star.subtotals("category", "product_line")
    customers = star.subtotals(
        "customer_id", "country", "gender", "marital_status", "birthdate"
    )
    # The age group is unknown if the birthdate is missing, but null if the line has no customer.
    customers = with_age(customers, star).withColumn(
        "age_group", when(isnotnull("customer_id"), col("age_group"))
    )
    parts = [
        _explode_by_attribute(products, ["category"], ["product_line"]),
        _explode_by_attribute(
            customers, ["country"], ["age_group"], ["gender", "marital_status"]
        ),
    ]
    totals = (
        union_all(parts)
        .groupBy("attribute", "attribute_value", "second_value")
        .agg(aggregate("total_sales"))
    )
    return with_total(
        totals, "total_sales", "overall", where="attribute = 'category'"
    ).select(
        *totals.columns, try_divide("total_sales", "overall").alias("share_of_total")
    )


def _explode_by_attribute(subtotals: DataFrame, *attributes: list[str]) -> DataFrame:
    """Unpivot each row into one row per attribute, where an attribute is one or two columns."""
    stack_args = ", ".join(
        f"'{'_'.join(columns)}', {columns[0]}, {columns[1] if columns[1:] else 'string(NULL)'}"
        for columns in attributes
    )
    stack_expr = f"stack({len(attributes)}, {stack_args}) AS (attribute, attribute_value, second_value)"
    return show_unknown(subtotals).selectExpr(stack_expr, "sales_amount")


def leaderboards(
    star: Star, count: int = 10, per: Sequence[str] = ("order_year", "country")
) -> DataFrame:
    """Return the top products and customers by sales in each group, excluding undated lines."""
    columns = dict.fromkeys(
        [*per, "order_date", "product_key", "customer_key", "sales_amount"]
    )
    stack_expr = "stack(2, 'products', product_key, 'customers', customer_key) AS (board, entity_key)"
    totals = (
        show_unknown(star.lines(*columns))
        .filter("order_date IS NOT NULL")
        .selectExpr(*per, stack_expr, "sales_amount")
        .filter("entity_key IS NOT NULL")
        .groupBy(*per, "board", "entity_key")
        .agg(aggregate("total_sales"))
    )
    ranked = top_k_per_group(
        totals, [*per, "board"], count, [desc("total_sales"), "entity_key"]
    )
    products = star.products().select(lit("products"), "product_key", "product_name")
    customers = star.customers().select(lit("customers"), "customer_key", full_name())
    entity_names = products.union(customers).toDF("board", "entity_key", "entity_name")
    return ranked.join(entity_names, ["board", "entity_key"]).select(
        *per, "board", "position", "entity_key", "entity_name", "total_sales"
    )
