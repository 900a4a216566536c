"""Time series operators. Groups have one row per period, so the date range bounds window sizes."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    lag,
    lead,
    nvl2,
    sequence,
    when,
    year,
)


def fill_periods(
    totals: DataFrame,
    group_by: Sequence[str],
    period: str,
    grain: Literal["day", "month"],
    start: Column,
    end: Column,
) -> DataFrame:
    """Fill in each group's missing periods from ``start`` through ``end`` with null values.

    Each row is exploded to cover the missing periods before the next row, so no join is needed.
    """
    step = expr(f"INTERVAL 1 {grain}")
    window = Window.partitionBy(*group_by).orderBy(period)
    value_columns = [name for name in totals.columns if name not in (*group_by, period)]
    ranges = totals.withColumns({"_first": start, "_last": end}).withColumns(
        {
            "_from": nvl2(lag(period).over(window), period, "_first"),
            "_to": coalesce(lead(period).over(window) - step, "_last"),
        }
    )
    is_original = col("_period") == col(period)
    return ranges.withColumn("_period", explode(sequence("_from", "_to", step))).select(
        *group_by,
        col("_period").alias(period),
        *(when(is_original, col(name)).alias(name) for name in value_columns),
    )


def running_total(column: str, group_by: Sequence[Column | str], period: str) -> Column:
    """Return the group's cumulative sum through this period; null until there is a value."""
    window = Window.partitionBy(*group_by).orderBy(period)
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def year_to_date(column: str, group_by: Sequence[str], period: str) -> Column:
    """Return the group's sum from the start of the year through this period."""
    return running_total(column, [*group_by, year(period)], period)


def lag_periods(
    column: str, group_by: Sequence[str], period: str, offset: int
) -> Column:
    """Return the value ``offset`` periods earlier. The series must have no gaps."""
    return lag(column, offset).over(Window.partitionBy(*group_by).orderBy(period))


def same_day_last_year(column: str, group_by: Sequence[str], date_col: str) -> Column:
    """Return the value a year earlier in a gap-free daily series; 29 February maps to the 28th."""
    spans_leap_day = datediff(date_col, add_months(date_col, -12)) == 366
    return when(spans_leap_day, lag_periods(column, group_by, date_col, 366)).otherwise(
        lag_periods(column, group_by, date_col, 365)
    )
