"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
iteration roughly halves the length of a path and never increases the number of edges.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least

from starmart.operators.joins import join_lookup
from starmart.storage import scratch


def connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each integer ``node`` in an edge list to its ``root``, its component's smallest node.

    Root nodes have no row of their own. Each iteration is materialized to truncate its lineage.
    """
    edges = df.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    edges, metrics = _checkpoint_edges(edges.filter("high != low"))
    previous_metrics = None
    while metrics != previous_metrics:
        previous_metrics = metrics
        edges, metrics = _checkpoint_edges(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _checkpoint_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize the distinct edges and return them with their convergence metrics.

    A step can only drop edges or lower their endpoints, so the same count and sum mean convergence.
    """
    observation = Observation()
    aggs = count("*").alias("pairs"), expr(
        "sum(cast(high AS decimal(20, 0)) + low) AS ends"
    )
    return scratch.stage(edges.distinct().observe(observation, *aggs)), observation.get


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    minima = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, minima, "low", "left").selectExpr(
        "high", "nvl(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges), "high")
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")
