"""Streaming jobs exposed as named queries over a ``folder`` of typed extracts.

Each query processes all available files and returns its output table. Given a warehouse
``location``, later calls process only new files; otherwise the table is temporary.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import CUSTOMERS, FACT_SALES, SALES
from starmart.sources.extracts import FILE_LINES, Extracts
from starmart.streaming import loads, summaries
from starmart.warehouse import Warehouse


def stream_file_ingest(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Route source file lines to the raw or quarantine tables, and return per-file counts."""
    bronze = Warehouse(spark, location).bronze
    loads.ingest_lines(
        Extracts(spark, folder).stream(FILE_LINES), bronze
    ).awaitTermination()
    return loads.ingest_progress(bronze)


def stream_fact_sales(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Clean new order lines, look up surrogate keys and append to the fact table exactly once."""
    extracts = Extracts(spark, folder)
    layer = Warehouse(spark, location).live(FACT_SALES)
    loads.append_fact(
        extracts.stream(SALES), extracts.star().table, layer
    ).awaitTermination()
    return layer.table(FACT_SALES)


def stream_customer_upsert(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert CRM records, which may arrive out of order, into the clean customer table."""
    layer = Warehouse(spark, location).live(summaries.CURRENT_CUSTOMERS)
    summaries.maintain_customers(
        Extracts(spark, folder).stream(CUSTOMERS), layer
    ).awaitTermination()
    return layer.table(summaries.CURRENT_CUSTOMERS)


def stream_monthly_sales(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Update monthly sales, units and distinct customers, including late-arriving order lines."""
    layer = Warehouse(spark, location).live(summaries.MONTHLY_SALES)
    summaries.maintain_monthly_sales(
        Extracts(spark, folder).stream(SALES), layer
    ).awaitTermination()
    return layer.table(summaries.MONTHLY_SALES)


def stream_customer_segments(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Update each customer's total sales, lifespan and segment from incoming order lines."""
    layer = Warehouse(spark, location).live(summaries.CUSTOMER_SEGMENTS)
    summaries.maintain_segments(
        Extracts(spark, folder).stream(SALES), layer
    ).awaitTermination()
    return layer.table(summaries.CUSTOMER_SEGMENTS)
