"""Order value quantiles, describing the distribution beyond the average order value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)


def estimate_order_value_quantiles(
    clean_sales: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate order value percentiles per year, assigning each order to its earliest year.

    Each estimate is an actual order value with a relative rank error of at most 1 / ``accuracy``.
    Partitions produce mergeable sketches, which avoids sorting a whole year in a single task.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    yearly_stats = (
        clean_sales.dropna(subset=["sls_ord_num", "sls_order_dt", "sls_sales"])
        .groupBy("sls_ord_num")
        .agg(
            year(F.min("sls_order_dt")).alias("order_year"),
            F.sum("sls_sales").alias("value"),
        )
        .groupBy("order_year")
        .agg(
            count("*").alias("order_count"),
            percentile_approx("value", fractions, accuracy).alias("estimates"),
        )
    )
    estimates = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    return yearly_stats.select(
        "*", estimates.alias("percentile", "order_value")
    ).select("order_year", "percentile", "order_count", "order_value")
