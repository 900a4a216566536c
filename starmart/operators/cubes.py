"""Cube aggregations over slicer columns, each either fixed to one value or rolled up.

``slicers`` maps each column to the name of a grouping flag that is true where the column is rolled
up. The column is then null, and the flag distinguishes that from a null in the data.
"""

from collections.abc import Mapping, Sequence
from itertools import compress, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, sort_array, struct


def grouping_columns(slicers: Mapping[str, str]) -> list[str]:
    """Return the columns that identify a cube row: the grouping flags, then the slicer columns."""
    return [*slicers.values(), *slicers]


def cube(
    df: DataFrame,
    slicers: Mapping[str, str],
    *aggregates: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate over every grouping set of the slicers, always grouping by the ``within`` columns.

    Each row is processed once per grouping set, so pre-aggregate large tables first.
    """
    grouping_sets = [
        [*within, *compress(slicers, mask)]
        for mask in product((True, False), repeat=len(slicers))
    ]
    flags = (
        expr(f"grouping({column}) = 1 AS {flag}") for column, flag in slicers.items()
    )
    return df.groupingSets(grouping_sets, *within, *slicers).agg(*flags, *aggregates)


def distinct_count_cube(
    df: DataFrame, slicers: Mapping[str, str], column: str, output: str
) -> DataFrame:
    """Compute the exact distinct count of ``column`` for every cube row; null counts as a value.

    A plain cube would shuffle each value once per grouping set. Here it is shuffled once, to
    collect the cells (slicer value combinations) it occurs in. That set is bounded by the cube's
    size, however many rows the value has. Values with the same cells count toward the same groups,
    so those groups are expanded and deduplicated once per set of cells, within a single row.
    """

    def build_group_sql(mask: Sequence[bool]) -> str:
        flags = (
            f"{not active} AS {flag}" for flag, active in zip(slicers.values(), mask)
        )
        values = (
            f"if({active}, cell.{col}, NULL) AS {col}"
            for col, active in zip(slicers, mask)
        )
        return f"struct({', '.join([*flags, *values])})"

    structs_sql = ", ".join(
        map(build_group_sql, product((True, False), repeat=len(slicers)))
    )
    groups_sql = f"sort_array(flatten(transform(cells, cell -> array({structs_sql})))) AS reached"
    distinct_sql = (
        "inline(filter(reached, (setting, at) -> NOT setting <=> get(reached, at - 1)))"
    )
    return (
        df.groupBy(column)
        .agg(sort_array(collect_set(struct(*slicers))).alias("cells"))
        .groupBy("cells")
        .agg(count("*").alias("weight"))
        .selectExpr("weight", groups_sql)
        .selectExpr("weight", distinct_sql)
        .groupBy(grouping_columns(slicers))
        .agg(F.sum("weight").alias(output))
    )
