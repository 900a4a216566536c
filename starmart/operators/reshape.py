"""Union and unpivot helpers that combine several results into one long-format table."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def figures(
    df: DataFrame, aggs: Mapping[str, Column], name_col: str, value_col: str
) -> DataFrame:
    """Compute named aggregates in a single pass and unpivot them to one row each."""
    wide_df = df.agg(*aggs.values()).toDF(*aggs)
    return wide_df.unpivot([], None, name_col, value_col)
