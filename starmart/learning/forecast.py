"""Monthly sales forecasting with a linear trend and month-of-year seasonality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    date_add,
    date_sub,
    expr,
    last_day,
    month,
    trunc,
)

from starmart.functions.dates import month_index, months_apart
from starmart.model.star import Star
from starmart.operators.filters import filter_without_pushdown
from starmart.operators.series import fill_periods

# Each calendar month needs at least two observations to contribute to the trend estimate.
MIN_TRAINING_MONTHS = 24


def forecast_sales(
    star: Star, by: Sequence[str] = ("category",), horizon: int = 12
) -> DataFrame:
    """Forecast each group's sales for the ``horizon`` months after the last complete month.

    Partial months at either end of the data are excluded. The fit is closed-form least squares:
    the slope comes from regressing sales on time after mean-centering both per calendar month, and
    each month's line passes through its own means. Window functions fit all groups at once.
    """
    training_bounds = {
        "first": date_add(last_day(date_sub(star.first_order_date(), 1)), 1),
        "last": add_months(trunc(date_add(star.last_order_date(), 1), "month"), -1),
    }
    is_complete = col("month_start").between(col("first"), col("last"))
    has_enough_history = months_apart("first", "last") + 1 >= MIN_TRAINING_MONTHS
    sales = star.sales_by(*by, "month_start").withColumns(training_bounds)
    history = filter_without_pushdown(sales, is_complete & has_enough_history)
    forecast_end = add_months("last", horizon)
    months = fill_periods(
        history, by, "month_start", "month", col("first"), forecast_end
    )

    group_window = Window.partitionBy(*by)
    season_window = Window.partitionBy(*by, month("month_start"))
    is_past = col("month_start") <= F.max("last").over(group_window)
    seasonal_columns = {
        "elapsed": col("index")
        - expr("avg(if(is_past, index, NULL))").over(season_window),
        "level": avg("sales").over(season_window),
    }
    trend_columns = {
        "slope": expr("regr_slope(sales - level, elapsed)").over(group_window),
        "training_months": count("sales").over(group_window).cast("int"),
    }
    return (
        months.withColumns({"index": month_index("month_start"), "is_past": is_past})
        .withColumn("sales", expr("if(is_past, double(nvl(total_sales, 0)), NULL)"))
        .withColumns(seasonal_columns)
        .withColumns(trend_columns)
        .filter("NOT is_past")
        .withColumn("forecast_sales", expr("level + slope * elapsed"))
        .select(*by, "month_start", "training_months", "forecast_sales")
    )
