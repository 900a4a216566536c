"""Joins on skewed keys.

Adaptive query execution (AQE) splits a hot key across tasks, but only for some query plans. These
helpers rewrite joins so that the optimization applies.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, greatest

from starmart.storage import scratch

# A table of this size fits in a single task, so key skew is not a concern.
SMALL_TABLE_BYTES = 128 * 1024**2
HOT_KEY_ROWS = 1_000_000
_SAMPLES_PER_HOT_KEY = 100

# A deliberately high estimate of the size of one stored lookup row.
_LOOKUP_ROW_BYTES = 64


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` that may be grouped by the join key.

    AQE splits a skewed join only if both sides come directly from a shuffle, but an aggregate or
    window is already partitioned by its key. Hiding that from the planner costs one extra shuffle
    of the lookup, and keeps a hot key's rows from landing in a single task.
    """
    return rows.join(_mask_key_partitioning(lookup, key), key, how)


def _mask_key_partitioning(rows: DataFrame, key: str) -> DataFrame:
    return rows.withColumn(key, greatest(key, key))


def select_keys(rows: DataFrame, key: str) -> DataFrame:
    """Select a SQL expression's values as null-safe keys for ``filter_by_keys``."""
    return rows.selectExpr(f"struct({key} AS value) AS _key")


def filter_by_keys(
    rows: DataFrame, key: str, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys`` or, with ``left_anti``, those whose key is not.

    The keys are materialized first, so Spark knows their size before it shuffles any rows.
    """
    distinct_keys = scratch.stage(keys.distinct())
    return rows.join(distinct_keys, expr(f"struct({key} AS value) = _key"), how)


def get_hot_key_rows(lookup: DataFrame, fact: DataFrame, key: str) -> DataFrame | None:
    """Return all lookup rows for the most frequent keys in ``fact``, up to the broadcast threshold.

    Returns None if the whole lookup can be broadcast, or if the subset is too large to broadcast.
    """
    limit = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if limit < _LOOKUP_ROW_BYTES or _estimate_input_bytes(lookup) <= limit:
        return None
    key_counts = fact.groupBy(key).count()
    hot_keys = key_counts.orderBy(desc("count"), key).limit(limit // _LOOKUP_ROW_BYTES)
    df = scratch.stage(lookup.join(hot_keys, key, "left_semi"))
    return (
        df if _estimate_input_bytes(df) <= limit and df.count() < HOT_KEY_ROWS else None
    )


class SkewJoinTable:
    """The right side of a join on ``key`` in which either side may be skewed.

    AQE can split only the left side of a left join, but both sides of an inner join. A key that is
    hot in this table is guaranteed to match, so its rows use an inner join. Hot keys are detected
    once, by sampling; the sample only affects which join a row goes through, never the result.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        self._rows, self._key = rows, key
        self._hot_keys = self._find_hot_keys()

    def _find_hot_keys(self) -> DataFrame | None:
        """Materialize and return the keys with roughly ``HOT_KEY_ROWS`` rows or more, if any."""
        if _estimate_input_bytes(self._rows) <= SMALL_TABLE_BYTES:
            return None
        rate = min(_SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS, 1.0)
        counts = (
            self._rows.select(self._key)
            .dropna()
            .sample(rate, 0)
            .groupBy(self._key)
            .count()
        )
        hot_keys = scratch.stage(
            counts.filter(col("count") >= _SAMPLES_PER_HOT_KEY).drop("count")
        )
        return None if hot_keys.isEmpty() else hot_keys

    def joined_to(
        self, rows: DataFrame, how: str = "left", grouped: bool = False
    ) -> DataFrame:
        """Join ``rows`` to this table. Set ``grouped`` if ``rows`` has no hot keys."""
        lookup = self._rows
        key = self._key
        hot_keys = self._hot_keys
        if hot_keys is None:
            return (
                rows.join(lookup, key, how)
                if grouped
                else join_lookup(rows, lookup, key, how)
            )
        if how != "left":
            return join_lookup(_mask_key_partitioning(rows, key), lookup, key, how)

        def join_subset(filter_type: str, join_type: str) -> DataFrame:
            left, right = (
                side.join(hot_keys, key, filter_type) for side in (rows, lookup)
            )
            return join_lookup(_mask_key_partitioning(left, key), right, key, join_type)

        return join_subset("left_anti", "left").unionByName(
            join_subset("left_semi", "inner")
        )


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the sizes of a plan's inputs, as Spark's own join estimate multiplies the two sides."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
