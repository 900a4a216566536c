"""Grand totals for aggregated rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.storage import scratch


def with_total(
    df: DataFrame, column: str, output: str, where: str = "true"
) -> DataFrame:
    """Add ``output`` to every row: the sum of ``column`` over aggregated rows matching ``where``.

    The input is checkpointed, so the total neither recomputes the aggregation nor needs an
    unpartitioned window, which would move all rows into one task.
    """
    df = scratch.checkpoint(df)
    return df.withColumn(output, df.filter(where).agg(F.sum(column)).scalar())
