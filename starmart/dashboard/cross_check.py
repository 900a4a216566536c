"""Reconcile the two reports with the dashboard. Only the dashboard includes undated order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.dashboard.customers import compute_customer_lifetime
from starmart.dashboard.products import compute_product_economics
from starmart.model.reports import REPORTED_COLUMNS, customer_report, product_report
from starmart.model.star import Star

_COMPARED_METRICS = ("sales", "orders", "segment")


def _select_metrics_struct(
    df: DataFrame, alias: str, join_key: str, *metric_exprs: str
) -> DataFrame:
    fields = ", ".join(
        f"{expr} AS {name}" for expr, name in zip(metric_exprs, _COMPARED_METRICS)
    )
    return df.selectExpr(join_key, f"struct({fields}) AS {alias}")


def _find_mismatches(
    star: Star, report_name: str, join_key: str, report: DataFrame, model: DataFrame
) -> DataFrame:
    undated_totals = (
        star.lines(join_key, "order_date", "sales_amount")
        .groupBy(join_key)
        .agg(
            F.expr("count_if(order_date IS NULL) AS undated_lines"),
            F.expr(
                "nvl(sum(sales_amount) FILTER (WHERE order_date IS NULL), 0) AS undated_sales"
            ),
        )
    )
    metric_exprs = (
        f"{side}.{metric} AS {side}_{metric}"
        for metric in _COMPARED_METRICS
        for side in ("report", "model")
    )
    return (
        undated_totals.join(model, join_key)
        .join(report, join_key, "left")
        .filter("report IS DISTINCT FROM model")
        .selectExpr(
            f"'{report_name}' AS report",
            f"{join_key} AS entity_key",
            "report IS NOT NULL AS in_report",
            *metric_exprs,
            "undated_lines",
            "undated_sales",
        )
    )


def cross_check_reports(star: Star) -> DataFrame:
    """Return customers and products that are missing from a report or differ from the dashboard.

    Each row includes the count and total sales of the entity's undated order lines.
    """
    star = star.stored(*REPORTED_COLUMNS)
    report_columns = "customer_key", "total_sales", "total_orders", "customer_segment"
    model_columns = (
        "customer_key",
        "lifetime_sales",
        "lifetime_orders",
        "customer_segment",
    )
    report = _select_metrics_struct(customer_report(star), "report", *report_columns)
    model = _select_metrics_struct(
        compute_customer_lifetime(star), "model", *model_columns
    )
    customer_mismatches = _find_mismatches(
        star, "customers", "customer_key", report, model
    )

    product_columns = "product_key", "total_sales", "bigint(NULL)", "string(NULL)"
    report = _select_metrics_struct(product_report(star), "report", *product_columns)
    model = _select_metrics_struct(
        compute_product_economics(star), "model", *product_columns
    )
    return customer_mismatches.union(
        _find_mismatches(star, "products", "product_key", report, model)
    )
