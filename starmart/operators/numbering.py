"""Gap-free row numbers in a given order, without moving all rows into one partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starmart.operators.joins import join_lookup
from starmart.storage import scratch

# monotonically_increasing_id stores the row number in its low bits, below the partition id.
ROW_BITS = 33


def with_dense_key(
    df: DataFrame, key: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Add ``key`` as the first column, counting up from ``start`` in ascending ``order_by``.

    Rows are range-partitioned by the sort, numbered within each partition, and offset by the row
    counts of the preceding partitions (one number each). The sorted rows are materialized first,
    so offsets and keys stay consistent if an executor is lost.

    Rows that tie on ``order_by`` get consecutive keys. The input partition id is the last sort
    column, so even a very large group of ties can span several range partitions.
    """
    sorted_df = scratch.stage(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .select(*df.columns, monotonically_increasing_id().alias("_position"))
    )
    partition_id = expr(f"int(shiftright(_position, {ROW_BITS}))")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_counts = (
        row_counts.get(index, 0) for index in range(max(row_counts, default=0))
    )
    offsets_json = json.dumps(list(accumulate(preceding_counts, initial=start)))
    offset = get(from_json(lit(offsets_json), "array<bigint>"), partition_id)
    row_number = offset + expr(f"_position % {1 << ROW_BITS}")
    return sorted_df.select(row_number.alias(key), *df.columns)


def with_group_index(
    df: DataFrame, output: str, group: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``output``, each row's zero-based index within its ``group``, which must not be null.

    Unlike a window function, this distributes a group of any size across many tasks.
    """
    numbered = with_dense_key(df, output, [group, *order_by])
    group_offsets = numbered.groupBy(group).agg(F.min(output).alias("_first"))
    joined = join_lookup(numbered, group_offsets, group)
    return joined.select(*df.columns, (col(output) - col("_first")).alias(output))
