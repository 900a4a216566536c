"""The date dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    greatest,
    least,
    month,
    monthname,
    quarter,
    substring,
    year,
)

from starmart.functions.dates import date_to_yyyymmdd, month_name, weekday_name
from starmart.model.cleaning import SALES_DATES
from starmart.schemas import DIM_DATE, STAR_SCHEMAS

CALENDAR_COLUMNS = STAR_SCHEMAS[DIM_DATE].fieldNames()

_SATURDAY = 6


def calendar_columns(date_column: str) -> dict[str, Column]:
    """Derive the date dimension's attributes directly from a date column, avoiding a join."""
    weekday = F.weekday(date_column) + 1
    return {
        "date_key": date_to_yyyymmdd(date_column),
        "full_date": col(date_column),
        "calendar_year": year(date_column),
        "calendar_quarter": quarter(date_column),
        "month_number": month(date_column),
        "month_name": month_name(date_column),
        "month_short": monthname(date_column),
        "year_month": substring(col(date_column).cast("string"), 1, len("yyyy-MM")),
        "day_of_month": dayofmonth(date_column),
        "weekday_number": weekday,
        "weekday_name": weekday_name(date_column),
        "is_weekend": weekday >= _SATURDAY,
    }


def build_calendar(clean_sales: DataFrame) -> DataFrame:
    """Build one row per day, covering full years from the earliest to the latest sales date."""
    year_range = clean_sales.agg(
        year(F.min(least(*SALES_DATES))).alias("first_year"),
        year(F.max(greatest(*SALES_DATES))).alias("last_year"),
    )
    # A single mistyped date can add thousands of years, so generate the days one year at a time.
    return (
        year_range.selectExpr("explode(sequence(first_year, last_year)) AS year")
        .selectExpr(
            "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS day"
        )
        .withColumns(calendar_columns("day"))
        .select(CALENDAR_COLUMNS)
    )
