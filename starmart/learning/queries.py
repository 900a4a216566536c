"""Named query entry points for the estimates and models.

``location`` is a loaded warehouse or a folder of typed extracts.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.learning.clusters import cluster_customers
from starmart.learning.forecast import forecast_sales
from starmart.learning.order_values import estimate_order_value_quantiles
from starmart.learning.repeat_purchase import predict_repeat_purchases
from starmart.model.reports import customer_report
from starmart.schemas import SALES
from starmart.warehouse import open_location, open_star


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate order value percentiles for each year."""
    return estimate_order_value_quantiles(open_location(spark, location).clean(SALES))


def customer_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster customers into four segments by recency, order count and spending."""
    return cluster_customers(customer_report(open_star(spark, location)))


def repeat_purchase_model(spark: SparkSession, location: str) -> DataFrame:
    """Predict each customer's one-year repurchase probability from the last year's outcomes."""
    return predict_repeat_purchases(open_location(spark, location).clean(SALES))


def sales_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Forecast each category's sales for the next twelve months from its trend and seasonality."""
    return forecast_sales(open_star(spark, location))
