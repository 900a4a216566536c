"""Streaming aggregations that maintain one row per key.

Spark partially aggregates each input partition before the shuffle, so a hot key costs one
update per partition. A batch writes only the keys that it changed, regardless of table size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, trunc, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import months_apart
from starmart.functions.segments import customer_segment
from starmart.model.cleaning import clean_customers, clean_sales
from starmart.operators.reshape import union_all
from starmart.storage import scratch
from starmart.storage.layer import Layer, Snapshot, TableVersion
from starmart.storage.upsert import partition_by_month, partitions_of
from starmart.streaming.sink import start_stream

CURRENT_CUSTOMERS = "current_customers"
CUSTOMER_SEGMENTS = "customer_segments"
CUSTOMER_MONTHS = "customer_months"
MONTHLY_SALES = "monthly_sales"


def _start_customer_upsert_stream(
    df: DataFrame, layer: Layer, table: str, key: str, every: str | None
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, base: Snapshot) -> list[TableVersion]:
        return [
            layer.append(
                base.tables.get(table), layer.write_changes(table, key, batch_df)
            )
        ]

    return start_stream(df, layer, table, write_batch, every)


def maintain_customers(
    crm_df: DataFrame, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Upsert CRM records, which may arrive out of order, into the clean customer table.

    The state holds each customer's latest raw record, so an older one arriving late is ignored.
    """
    return _start_customer_upsert_stream(
        clean_customers(crm_df), layer, CURRENT_CUSTOMERS, "cst_id", every
    )


def maintain_segments(
    raw_sales_df: DataFrame, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the lifespan, total sales and segment of each customer with orders."""
    segments_df = (
        clean_sales(raw_sales_df)
        .filter("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
        .groupBy("sls_cust_id")
        .agg(
            F.min("sls_order_dt").alias("first_order_date"),
            F.max("sls_order_dt").alias("last_order_date"),
            months_apart("min(sls_order_dt)", "max(sls_order_dt)").alias("lifespan"),
            F.sum("sls_sales").alias("total_sales"),
        )
        .withColumn("customer_segment", customer_segment("lifespan", "total_sales"))
    )
    return _start_customer_upsert_stream(
        segments_df, layer, CUSTOMER_SEGMENTS, "sls_cust_id", every
    )


def maintain_monthly_sales(
    raw_sales_df: DataFrame, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each month's line count, sales, units and exact distinct customer count.

    A second table tracks the distinct (month, customer) pairs. Each batch appends its new pairs,
    then adds their count and the batch's measures to the existing monthly totals.
    """
    join_keys = ["month_start", "sls_cust_id"]
    partitioning = partition_by_month("month_start")
    measures = {
        "line_count": count("*"),
        "total_sales": F.sum("sls_sales"),
        "total_quantity": F.sum("sls_quantity"),
    }

    def write_batch(batch_df: DataFrame, base: Snapshot) -> list[TableVersion]:
        batch_totals_df = scratch.stage(
            batch_df.groupBy(
                trunc("sls_order_dt", "month").alias("month_start"), "sls_cust_id"
            ).agg(*(measure.alias(name) for name, measure in measures.items()))
        )
        partial_dfs = [batch_totals_df]
        pairs_df = batch_totals_df.select(join_keys).dropna()
        if existing_pairs := base.tables.get(CUSTOMER_MONTHS):
            affected_months, _ = existing_pairs.split(
                partitions_of(batch_totals_df, partitioning)
            )
            pairs_df = pairs_df.join(
                layer.read(affected_months), join_keys, "left_anti"
            )
            partial_dfs.append(layer.read(base.tables[MONTHLY_SALES]))
        new_pairs = layer.write(CUSTOMER_MONTHS, pairs_df, partitioning)
        partial_dfs.append(
            layer.read(new_pairs).selectExpr("month_start", "1L AS total_customers")
        )
        customer_count = zeroifnull(F.sum("total_customers")).alias("total_customers")
        sums = (F.sum(name).alias(name) for name in measures)
        monthly_df = (
            union_all(partial_dfs).groupBy("month_start").agg(*sums, customer_count)
        )
        return [
            layer.append(existing_pairs, new_pairs),
            layer.write(MONTHLY_SALES, monthly_df),
        ]

    dated_sales_df = clean_sales(raw_sales_df).filter("sls_order_dt IS NOT NULL")
    return start_stream(dated_sales_df, layer, MONTHLY_SALES, write_batch, every)
