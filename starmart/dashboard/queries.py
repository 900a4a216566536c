"""Named query entry points for the dashboard tables.

``location`` is a loaded warehouse or a folder of typed extracts; ``selection`` sets slicer filters.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.dashboard import (
    cross_check,
    customers,
    drillthrough,
    model,
    overview,
    periods,
    products,
)
from starmart.dashboard.measures import Selection, slice_star
from starmart.dashboard.pages import Dashboard
from starmart.plans.refresh import open_or_build_warehouse
from starmart.plans.run import Run
from starmart.warehouse import open_star

# Default slicer selections for the overview page, the whole dashboard and the product page.
OPENING_YEAR = 2024
OVERVIEW_SELECTION: Selection = {
    "order_year": [OPENING_YEAR],
    "country": ["United States"],
}
SYNCHRONISED_SELECTION: Selection = {
    "calendar_year": [OPENING_YEAR],
    "country": ["Germany", "United States"],
    "category": ["Cycles", "Spares"],
}
PRODUCT_PAGE_SELECTION: Selection = {
    "order_year": [OPENING_YEAR],
    "country": ["Germany", "United States"],
    "product_line": ["Road", "Mountain"],
    "maintenance": ["Yes"],
}


def refresh_bi_model(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the BI model and return metrics that reconcile it with the gold layer."""
    return model.refresh_model(Run(open_or_build_warehouse(spark, location)))


def sliced_dashboard(
    spark: SparkSession, location: str, selection: Selection = SYNCHRONISED_SELECTION
) -> DataFrame:
    """Return the KPI cards, monthly trend and breakdowns of all pages for one selection."""
    return Dashboard(open_star(spark, location), selection).figures()


def report_cross_check(spark: SparkSession, location: str) -> DataFrame:
    """Return report/dashboard mismatches by customer and product, with their undated portion."""
    return cross_check.cross_check_reports(open_star(spark, location))


def slicer_measures(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Compute sales and profit measures for every year, category and country slicer combination."""
    return overview.slicer_measures(slice_star(open_star(spark, location), selection))


def approx_slicer_counts(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Estimate distinct order and customer counts for every slicer combination."""
    return overview.estimate_slicer_counts(
        slice_star(open_star(spark, location), selection)
    )


def executive_kpis(
    spark: SparkSession, location: str, selection: Selection = OVERVIEW_SELECTION
) -> DataFrame:
    """Compute the overview page KPIs for one selection, with year-over-year growth."""
    return overview.compute_executive_kpis(open_star(spark, location), selection)


def sales_share_of_selection(
    spark: SparkSession, location: str, selection: Selection = PRODUCT_PAGE_SELECTION
) -> DataFrame:
    """Compute each subcategory's share of the sales matching the selection."""
    return overview.share_of_selection(open_star(spark, location), selection)


def sales_by_attribute(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Sum sales by category, product line, country, age group, and gender with marital status."""
    return overview.sales_by_attribute(
        slice_star(open_star(spark, location), selection)
    )


def leaderboards(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Return the top ten products and top ten customers for every year and country."""
    return overview.leaderboards(slice_star(open_star(spark, location), selection))


def monthly_time_intelligence(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Compute monthly sales by category, with running totals, prior periods and growth rates."""
    return periods.compute_monthly_time_intelligence(
        open_star(spark, location), selection=selection
    )


def daily_time_intelligence(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Compute daily and year-to-date sales by country, with prior-year values for both."""
    return periods.compute_daily_time_intelligence(
        open_star(spark, location), selection=selection
    )


def monthly_sales_trend(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Compute monthly sales, orders and order value, with year-to-date and cumulative sales."""
    return periods.compute_monthly_trend(
        open_star(spark, location), selection=selection
    )


def yearly_sales_trend(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Compute yearly sales, orders, order value, lines per order and growth between full years."""
    return periods.compute_yearly_trend(open_star(spark, location), selection=selection)


def month_year_matrix(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Pivot sales by year and month for the seasonality heatmap."""
    return periods.pivot_sales_by_month(
        slice_star(open_star(spark, location), selection)
    )


def sales_by_date_role(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Compute monthly sales by order date, by shipping date and by due date."""
    return periods.compute_sales_by_date_role(
        slice_star(open_star(spark, location), selection)
    )


def product_rollup(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Roll up sales, units and share over the category, subcategory and product hierarchy."""
    return products.product_rollup(open_star(spark, location), selection=selection)


def product_economics(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Compute each product's price, volume, profit and margin at its current cost."""
    return products.compute_product_economics(
        open_star(spark, location), selection=selection
    )


def product_coverage(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Count the sold and never-sold products in each category."""
    return products.compute_product_coverage(
        slice_star(open_star(spark, location), selection)
    )


def unsold_products(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Return the current products that have never been sold."""
    return products.find_unsold_products(
        slice_star(open_star(spark, location), selection)
    )


def customer_lifetime(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Return each customer's first/last order, lifetime value, segment, age and order buckets."""
    return customers.compute_customer_lifetime(
        slice_star(open_star(spark, location), selection)
    )


def customer_distribution(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Compute the distribution of all customers by segment, age group, country and order count."""
    return customers.compute_customer_distribution(
        slice_star(open_star(spark, location), selection)
    )


def acquisition_cohorts(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Group customers into cohorts by first order year, with each cohort's spend to date."""
    return customers.build_acquisition_cohorts(
        slice_star(open_star(spark, location), selection)
    )


def repeat_customers(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Compute the count and share of customers with multiple orders, per year and overall."""
    return customers.repeat_customers(slice_star(open_star(spark, location), selection))


def report_segment_summary(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Summarize both reports by segment for the VIP, high-performer and monthly spend cards."""
    return customers.summarize_report_segments(
        slice_star(open_star(spark, location), selection)
    )


def order_detail(
    spark: SparkSession,
    location: str,
    customer_key: int | None = None,
    product_key: int | None = None,
    selection: Selection | None = None,
) -> DataFrame:
    """Return order lines with customer and product attributes, optionally filtered by key."""
    dashboard = Dashboard(open_star(spark, location), selection or {})
    return dashboard.order_lines(customer_key, product_key)


def drillthrough_monthly_sales(
    spark: SparkSession, location: str, selection: Selection | None = None
) -> DataFrame:
    """Compute monthly sales per customer and per product for the drillthrough charts."""
    return drillthrough.compute_monthly_sales_per_entity(
        slice_star(open_star(spark, location), selection)
    )
