"""Filtering on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``where``, but prevent predicate pushdown.

    Spark pushes a filter down by inlining the column expressions into it. For long expressions
    that doubles the work and can make the generated method too large for the JVM to compile. Spark
    does not push down a filter on a generator's output.
    """
    return (
        df.withColumn("_keep", explode(array(condition))).filter("_keep").drop("_keep")
    )
