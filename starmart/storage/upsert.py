"""Copy-on-write upserts that rewrite only the affected monthly partitions."""

from pyspark.sql import DataFrame

from starmart.storage import scratch
from starmart.storage.layer import Layer, Partitioning, TableVersion

MONTH_COLUMN = "dwh_month"


def partition_by_month(column: str, **ordering: str) -> Partitioning:
    """Return a monthly (yyyymm) partitioning on a date column. Null dates go to partition 0."""
    return Partitioning(
        MONTH_COLUMN, f"coalesce(year({column}) * 100 + month({column}), 0)", **ordering
    )


def partitions_of(rows: DataFrame, partitioning: Partitioning) -> set[int]:
    """Return the distinct partition values of ``rows``."""
    return {
        value
        for (value,) in rows.selectExpr(partitioning.expression).distinct().collect()
    }


def upsert_by_key(
    layer: Layer, target: TableVersion, rows: DataFrame, key: str
) -> TableVersion:
    """Return a new version in which ``rows`` replace all target rows with a matching key.

    Matches can be in any partition, so the key column of the whole table is scanned first.
    ``rows`` must not contain null keys, and is evaluated several times.
    """
    keys_df = scratch.stage(rows.select(key).distinct())
    matched_df = layer.read(target).join(keys_df, key, "left_semi")
    partitions = partitions_of(matched_df.unionByName(rows), target.partitioning)
    if not partitions:
        return target
    affected, unaffected = target.split(partitions)
    unmatched_df = layer.read(affected).join(keys_df, key, "left_anti")
    return layer.write(
        target.name, rows.unionByName(unmatched_df), target.partitioning
    ).added_to(unaffected)
