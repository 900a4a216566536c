"""K-means customer segmentation, complementing the rule-based segments."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from starmart.session import run_concurrently
from starmart.storage import scratch

FEATURE_COLUMNS = ("recency_in_months", "total_orders", "total_sales")

_MAX_ITERATIONS = 300


def _standardize_features(customers: DataFrame) -> Column:
    """Return a vector of z-scores for recency, log orders and log sales; 0 if one is constant."""
    features = [
        F.col("recency_in_months"),
        log1p("total_orders"),
        log1p(greatest("total_sales", lit(0))),
    ]
    stats = customers.agg(
        *(struct(avg(col), stddev_pop(col)) for col in features)
    ).first()
    scaled = (
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(features, stats)
    )
    return array_to_vector(array(*scaled))


def cluster_customers(report: DataFrame, k: int = 4, n_init: int = 4) -> DataFrame:
    """Assign each row of the customer report to one of ``k`` clusters using k-means.

    Customers with identical features are fitted as one weighted point. K-means can converge to a
    poor local optimum, so ``n_init`` initializations run concurrently and the lowest-cost model is
    kept. Clusters are numbered from 1 by ascending spending.
    """
    customers = scratch.checkpoint(report.select("customer_key", *FEATURE_COLUMNS))
    features = _standardize_features(customers).alias("features")
    points = scratch.checkpoint(
        customers.groupBy(*FEATURE_COLUMNS).count().select(features, "count")
    )
    if points.isEmpty():
        return customers.withColumn("cluster", lit(1))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=k, weightCol="count", seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-3
        )
        return kmeans.fit(points)

    models = run_concurrently(
        report.sparkSession, {seed: partial(fit, seed) for seed in range(n_init)}
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} passes")

    sort_keys = [tuple(reversed(centroid)) for centroid in best_model.clusterCenters()]
    ranks = [sorted(sort_keys).index(key) + 1 for key in sort_keys]
    predictions = best_model.transform(customers.select("*", features))
    return predictions.select(
        *customers.columns, get(lit(ranks), "prediction").alias("cluster")
    )
