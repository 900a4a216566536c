"""Trends page: sales by period, with prior-period comparisons and running totals."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monthname, trunc, when, year

from starmart.dashboard.measures import (
    DATE_SLICERS,
    MONTH_SLICERS,
    SINGLE_PERIOD_SLICERS,
    YEAR_SLICERS,
    Selection,
    evaluate_measures,
    is_date_selected,
    only,
    without,
)
from starmart.functions.dates import MONTH_NAMES
from starmart.functions.numbers import growth_rate
from starmart.model.star import Star
from starmart.operators import series

DATE_ROLES = {
    "ordered_sales": "order_date",
    "shipped_sales": "shipping_date",
    "due_sales": "due_date",
}


def _split_selection(
    selection: Selection | None, period_slicers: Collection[str]
) -> tuple[Selection, Selection]:
    """Split a selection into slicers that filter order lines and slicers that filter periods.

    Prior-period values and running totals need the unselected periods, so period slicers are
    applied last. A slicer on a value that recurs within periods filters the lines of every period.
    """
    line_selection = without(selection, period_slicers)
    if finer_slicers := sorted(SINGLE_PERIOD_SLICERS.intersection(line_selection)):
        raise ValueError(
            f"The slicer {finer_slicers[0]} is finer than the periods of this series"
        )
    return line_selection, only(selection, period_slicers)


def _with_running_sales(
    df: DataFrame, group_by: Sequence[str], period_col: str
) -> DataFrame:
    return df.withColumns(
        {
            "sales_ytd": series.year_to_date("total_sales", group_by, period_col),
            "cumulative_sales": series.running_total(
                "total_sales", group_by, period_col
            ),
        }
    )


def _build_monthly_series(
    star: Star,
    measures: Sequence[str],
    group_by: Sequence[str],
    line_selection: Selection,
) -> DataFrame:
    """Return the measures and running sales for every month from the first order to the last."""
    dated = evaluate_measures(
        star, measures, [*group_by, "month_start"], line_selection
    ).dropna(subset="month_start")
    bounds = (
        trunc(day, "month") for day in (star.first_order_date(), star.last_order_date())
    )
    monthly = series.fill_periods(dated, group_by, "month_start", "month", *bounds)
    return _with_running_sales(monthly, group_by, "month_start")


def compute_monthly_time_intelligence(
    star: Star,
    group_by: Sequence[str] = ("category",),
    selection: Selection | None = None,
    measures: Sequence[str] = (),
) -> DataFrame:
    """Return monthly sales and measures per group, with running totals, lagged sales and growth."""
    lag_columns = {
        "sales_prev_month": series.lag_periods(
            "total_sales", group_by, "month_start", 1
        ),
        "sales_last_year": series.lag_periods(
            "total_sales", group_by, "month_start", 12
        ),
    }
    growth_columns = {
        "sales_mom": growth_rate("total_sales", "sales_prev_month"),
        "sales_yoy": growth_rate("total_sales", "sales_last_year"),
    }
    line_selection, month_selection = _split_selection(selection, MONTH_SLICERS)
    monthly = _build_monthly_series(
        star, ["total_sales", *measures], group_by, line_selection
    ).withColumns(lag_columns)
    return monthly.withColumns(growth_columns).filter(
        is_date_selected(month_selection, "month_start", "month_start")
    )


def compute_monthly_trend(star: Star, selection: Selection | None = None) -> DataFrame:
    """Return monthly sales, orders and order value, with year-to-date and cumulative sales."""
    line_selection, month_selection = _split_selection(selection, MONTH_SLICERS)
    monthly = _build_monthly_series(
        star, ["total_sales", "total_orders", "avg_order_value"], (), line_selection
    )
    filtered = monthly.filter(
        is_date_selected(month_selection, "month_start", "month_start")
    )
    return filtered.fillna({"total_orders": 0})


def compute_daily_time_intelligence(
    star: Star,
    group_by: Sequence[str] = ("country",),
    selection: Selection | None = None,
) -> DataFrame:
    """Return daily and year-to-date sales per group, with their prior-year values."""
    line_selection, day_selection = _split_selection(selection, DATE_SLICERS)
    totals = evaluate_measures(
        star, ["total_sales"], [*group_by, "order_date"], line_selection
    )
    dated = totals.filter("order_date IS NOT NULL").withColumnRenamed(
        "order_date", "full_date"
    )
    start_date = star.first_order_date()
    end_date = star.last_order_date()
    daily = series.fill_periods(
        dated, group_by, "full_date", "day", start_date, end_date
    )
    prior_year_columns = {
        "sales_last_year": series.same_day_last_year(
            "total_sales", group_by, "full_date"
        ),
        "sales_ytd_last_year": series.same_day_last_year(
            "sales_ytd", group_by, "full_date"
        ),
    }
    daily = _with_running_sales(daily, group_by, "full_date").withColumns(
        prior_year_columns
    )
    daily_with_month = daily.withColumn("month_start", trunc("full_date", "month"))
    return daily_with_month.filter(
        is_date_selected(day_selection, "full_date", "month_start")
    ).select(daily.columns)


def with_yearly_growth(yearly: DataFrame, star: Star) -> DataFrame:
    """Add ``is_complete`` and ``sales_yoy`` to rows of ``order_year`` and ``total_sales``.

    A year is complete if the order date range covers it from its first day to its last. Growth
    from or to a partial year is null, as it would reflect data coverage rather than performance.
    """
    prior_year_window = Window.orderBy("order_year").rangeBetween(-1, -1)
    is_complete = col("is_complete")
    return (
        yearly.withColumn("is_complete", star.spans_year("order_year"))
        .withColumn(
            "earlier",
            F.max(when(is_complete, col("total_sales"))).over(prior_year_window),
        )
        .withColumn(
            "sales_yoy", when(is_complete, growth_rate("total_sales", "earlier"))
        )
        .drop("earlier")
    )


def compute_yearly_trend(star: Star, selection: Selection | None = None) -> DataFrame:
    """Return yearly sales and order metrics, with sales growth between complete years."""
    line_selection, year_selection = _split_selection(selection, YEAR_SLICERS)
    measures = "total_sales", "total_orders", "avg_order_value", "lines_per_order"
    yearly = with_yearly_growth(
        evaluate_measures(star, measures, ["order_year"], line_selection), star
    )
    for values in year_selection.values():
        yearly = yearly.filter(col("order_year").isin(list(values)))
    return yearly


def pivot_sales_by_month(star: Star) -> DataFrame:
    """Pivot sales to one row per year and one column per month, excluding undated lines."""
    months = [name[:3] for name in MONTH_NAMES]
    return (
        star.subtotals("month_start")
        .filter("month_start IS NOT NULL")
        .withColumn("month", monthname("month_start"))
        .groupBy(year("month_start"))
        .pivot("month", months)
        .sum("sales_amount")
        .toDF("order_year", *(f"sales_{month.lower()}" for month in months))
    )


def compute_sales_by_date_role(star: Star) -> DataFrame:
    """Compute monthly sales by order, shipping and due date in one pass over the order lines."""
    months = (trunc(column, "month").alias(role) for role, column in DATE_ROLES.items())
    sums = (
        expr(f"sum(sales) FILTER (WHERE role = '{role}') AS {role}")
        for role in DATE_ROLES
    )
    return (
        star.lines(*DATE_ROLES.values(), "sales_amount")
        .groupBy(*months)
        .agg(F.sum("sales_amount").alias("sales"))
        .unpivot("sales", None, "role", "month_start")
        .groupBy("month_start")
        .agg(*sums)
    )
