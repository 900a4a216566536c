"""Repeat purchase propensity model."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, expr, lit, log1p, unix_date

from starmart.storage import scratch

FEATURE_COLUMNS = ("recency_days", "order_days", "spending")

_MAX_ITERATIONS = 300


def _build_features_as_of(daily_sales: DataFrame, cutoff: int) -> DataFrame:
    """Build customer features as of the ``cutoff`` day, labelled by whether they ordered later."""
    cutoff_filter = f"FILTER (WHERE day <= {cutoff})"
    return (
        daily_sales.groupBy("sls_cust_id")
        .agg(
            expr(f"{cutoff} - max(day) {cutoff_filter} AS recency_days"),
            expr(f"count(*) {cutoff_filter} AS order_days"),
            expr(f"greatest(sum(sales) {cutoff_filter}, 0) AS spending"),
            expr(f"double(max(day) > {cutoff}) AS label"),
        )
        .filter("order_days > 0")
    )


def predict_repeat_purchases(
    clean_sales: DataFrame, horizon_days: int = 365, l2_penalty: float = 0.001
) -> DataFrame:
    """Return each buyer's recency, order days, spending and repurchase probability in the horizon.

    A logistic regression is trained on features as of ``horizon_days`` before the last order date,
    then scores the current features. It minimizes the mean log loss plus ``l2_penalty`` times the
    sum of squared weights. The probability is null unless the training data has both classes.
    """
    daily_sales = scratch.checkpoint(
        clean_sales.filter("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
        .groupBy("sls_cust_id", unix_date("sls_order_dt").alias("day"))
        .agg(F.sum("sls_sales").alias("sales"))
    )
    last_day = daily_sales.agg(F.max("day")).first()[0] or 0
    customers = _build_features_as_of(daily_sales, last_day).drop("label")
    training_snapshot = _build_features_as_of(daily_sales, last_day - horizon_days)
    features = array_to_vector(array(*map(log1p, FEATURE_COLUMNS))).alias("features")
    training_df = scratch.checkpoint(training_snapshot.select(features, "label"))
    if not training_df.agg(F.min("label") < F.max("label")).first()[0]:
        return customers.withColumn("probability", lit(None).cast("double"))

    # Spark's L2 penalty is half the sum of squares and applies to standardized weights by default.
    regression = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=1e-7
    )
    model = regression.setMaxIter(_MAX_ITERATIONS).fit(training_df)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(f"The regression did not settle in {_MAX_ITERATIONS} passes")
    terms = (
        float(weight) * log1p(name)
        for weight, name in zip(model.coefficients, FEATURE_COLUMNS)
    )
    return customers.withColumn(
        "probability", 1 / (1 + exp(-sum(terms, model.intercept)))
    )
