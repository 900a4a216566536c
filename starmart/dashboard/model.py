"""The stored model that the dashboard reads, and its reconciliation with the warehouse."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, zeroifnull

from starmart import schemas
from starmart.dashboard.customers import extended_customers
from starmart.dashboard.measures import evaluate_measures, show_unknown
from starmart.dashboard.periods import with_yearly_growth
from starmart.model.facts import CONTROL_TOTALS, FACT_COLUMNS
from starmart.model.reports import customer_report, product_report
from starmart.model.star import Star
from starmart.operators.reshape import figures, union_all
from starmart.plans.run import Run
from starmart.storage import scratch
from starmart.warehouse import read_stored_star

MODEL_METRICS_TABLE = "model_figures"

_KPI_LABELS = {
    "total_sales": "Total Sales",
    "total_orders": "Total Orders",
    "total_customers": "Total Customers",
    "avg_order_value": "Avg Order Value",
}


class ReconciliationError(ValueError):
    """Raised when model and warehouse metrics differ; ``differences`` lists every mismatch."""

    def __init__(self, differences: DataFrame) -> None:
        self.differences = differences
        measure, label, model, warehouse = differences.first()
        super().__init__(
            f"{differences.count()} figures differ, such as {measure} ({label}): "
            f"{model} in the model, {warehouse} in the warehouse"
        )


def _aggregate_by_product_year(star: Star) -> DataFrame:
    """Aggregate the fact table to sales and control totals per product and year, in one pass."""
    totals = (expr(sql).alias(name) for name, sql in CONTROL_TOTALS.items())
    grouped = star.lines(*FACT_COLUMNS, "order_year").groupBy(
        "product_key", "order_year"
    )
    return scratch.checkpoint(
        grouped.agg(F.sum("sales_amount").alias("total_sales"), *totals)
    )


def _compute_product_metrics(cells: DataFrame, products: DataFrame) -> DataFrame:
    sales = cells.groupBy("product_key").agg(
        F.sum("total_sales").alias("sales"), count("*")
    )
    joined = sales.toDF("sold_key", "sales", "years").join(
        products, expr("sold_key = product_key"), "full"
    )
    coverage = {
        "Products Sold": expr("count_if(sold_key = product_key)"),
        "Products Without Sales": expr("count_if(years IS NULL)"),
    }
    categories = joined.filter("years > 0").groupBy("category").sum("sales")
    return union_all(
        [
            _aggregate_metrics(joined, coverage),
            _with_measure_name(categories, "Sales by Category"),
        ]
    )


def control_figures(model: Star, cells: DataFrame, customers: DataFrame) -> DataFrame:
    """Return a model's unfiltered control metrics, one row per ``measure`` and ``label``.

    ``customers`` is the model's customer dimension, including the lifetime columns.
    """
    kpis = evaluate_measures(model, list(_KPI_LABELS)).toDF(*_KPI_LABELS.values())
    yearly_sales = cells.groupBy("order_year").agg(
        F.sum("total_sales").alias("total_sales")
    )
    yearly_metrics = with_yearly_growth(yearly_sales, model).selectExpr(
        "string(order_year) AS label",
        "total_sales AS `Sales by Year`",
        "sales_yoy AS `Sales YoY`",
    )
    parts = [
        kpis.unpivot([], None, "measure", "figure"),
        _compute_product_metrics(cells, model.products()),
        _aggregate_metrics(
            customers, {"Repeat Customers": count_if(col("lifetime_orders") > 1)}
        ),
        yearly_metrics.unpivot("label", None, "measure", "figure").filter(
            "figure IS NOT NULL OR measure = 'Sales by Year'"
        ),
        _with_measure_name(
            customers.groupBy("customer_segment").count(), "Customers by Segment"
        ),
    ]
    return union_all(parts).selectExpr("measure", "label", "double(figure) AS figure")


def _aggregate_metrics(rows: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    return figures(rows, aggregates, "measure", "figure")


def _with_measure_name(df: DataFrame, measure: str) -> DataFrame:
    return df.toDF("label", "figure").withColumn("measure", lit(measure))


def differences(model: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the control metrics that are missing from one side or whose values differ."""
    sources = {"model": model, "warehouse": warehouse}
    return (
        union_all(
            df.withColumnRenamed("figure", source) for source, df in sources.items()
        )
        .groupBy("measure", "label")
        .agg(
            *(F.max(source).alias(source) for source in sources),
            count("*").alias("sides"),
        )
        .filter("sides != 2 OR model IS DISTINCT FROM warehouse")
        .drop("sides")
    )


def refresh_model(run: Run) -> DataFrame:
    """Rebuild the dashboard model from the current gold snapshot and return its control metrics.

    The model contains the fact table, the three dimensions and both reports. Stored tables are
    immutable, so it shares the fact and date dimension files with gold instead of copying them.

    The model is published only if it reconciles. Its fact table and customer lifetime sales must
    match the control totals and checksum recorded when gold was written, and its dimensions must
    produce the same metrics as gold's.
    """
    layer = run.warehouse.dashboard
    base = layer.current()
    gold = run.warehouse.gold.current()
    star = read_stored_star(run.warehouse.gold, gold.tables)
    table_builders = {
        schemas.DIM_CUSTOMERS: partial(extended_customers, star),
        schemas.DIM_PRODUCTS: lambda: show_unknown(star.products()),
        "report_customers": lambda: show_unknown(customer_report(star)),
        "report_products": partial(product_report, star),
    }
    tables = gold.tables | run.store(layer, table_builders)

    model = read_stored_star(layer, tables)
    product_year_totals = _aggregate_by_product_year(model)
    customers = layer.read(tables[schemas.DIM_CUSTOMERS])
    tables |= run.store(
        layer,
        {
            MODEL_METRICS_TABLE: partial(
                control_figures, model, product_year_totals, customers
            )
        },
    )

    customer_count = {"Customers": count("*")}
    recorded_totals = gold.tables[schemas.FACT_SALES].totals
    customer_aggs = customer_count | {
        "Customer Amounts": zeroifnull(F.sum("lifetime_sales"))
    }
    fact_aggs = {
        name: zeroifnull(F.sum(name))
        for name in CONTROL_TOTALS
        if name not in customer_aggs
    }
    actual = [
        _aggregate_metrics(product_year_totals, fact_aggs),
        _aggregate_metrics(customers, customer_aggs),
        _compute_product_metrics(product_year_totals, model.products()),
    ]
    expected = [
        _aggregate_metrics(
            star.customers(),
            customer_count
            | {name: lit(total) for name, total in recorded_totals.items()},
        ),
        _compute_product_metrics(product_year_totals, star.products()),
    ]
    with run.step(layer, "reconciliation"):
        mismatches = differences(union_all(actual), union_all(expected))
        if not mismatches.isEmpty():
            raise ReconciliationError(mismatches)

    layer.publish(base, tables.values(), gold_snapshot=gold.number)
    return layer.read(tables[MODEL_METRICS_TABLE])
