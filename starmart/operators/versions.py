"""Operators on records that have several versions per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnull,
    last,
    lead,
    lit,
    pmod,
    spark_partition_id,
    struct,
    to_date,
    when,
)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``order_by``; nulls sort lowest.

    The remaining columns break ties, so the result is deterministic. This uses an aggregation
    rather than a window: each input partition shuffles only one candidate per key, and it also
    works on streaming DataFrames.
    """
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name not in {*key, *order_by}),
    ]
    latest = df.groupBy(*key).agg(F.max(struct(*sort_columns)).alias("_latest"))
    return latest.select(
        [name if name in key else f"_latest.{name}" for name in df.columns]
    )


def with_next_start(
    df: DataFrame,
    key: Column,
    start: str,
    tie_breakers: Sequence[str],
    output: str,
    num_salts: int = 256,
) -> DataFrame:
    """Add the start date of the key's next version, ordering by ``start`` with nulls first.

    Equivalent to ``lead`` over a window per key, but salted to avoid skew. Each day's versions are
    first split into ``num_salts`` buckets by input partition id, which also distributes exact
    duplicates. A version with a successor in its bucket must be superseded on the same day, so
    only the last version of each bucket goes through the per-key window.
    """
    order_by = [start, *tie_breakers]
    salt = pmod(spark_partition_id(), lit(num_salts))
    salted = df.withColumns({"_key": key, "_day": to_date(start), "_salt": salt})

    bucket_window = Window.partitionBy("_key", "_day", "_salt").orderBy(order_by)
    flagged = salted.withColumn("_settled_in", lead("_salt").over(bucket_window))

    key_window = Window.partitionBy("_key", "_settled_in").orderBy(order_by)
    same_day = expr("CASE WHEN _settled_in IS NOT NULL THEN _day END")
    next_start = when(isnull("_settled_in"), lead("_day").over(key_window))
    return flagged.select(*df.columns, coalesce(same_day, next_start).alias(output))


def join_as_of(events: DataFrame, versions: DataFrame, key: str, day: str) -> DataFrame:
    """Join each event to the latest version of its key on or before the event date.

    Both inputs must already have one row per key and day, so the date range bounds each window's
    size. They are unioned and forward-filled, which avoids joining every event to every version.
    Unmatched events get nulls; a null key or day never matches.
    """
    payload = [name for name in versions.columns if name not in (key, day)]
    starts = versions.dropna(subset=[key, day]).select(
        key, day, struct(payload).alias("_start")
    )
    timeline = events.unionByName(starts, allowMissingColumns=True)
    window = (
        Window.partitionBy(key)
        .orderBy(day, isnull("_start"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("_in_force", last("_start", ignorenulls=True).over(window))
        .filter(isnull("_start"))
        .select(*events.columns, "_in_force.*")
    )
