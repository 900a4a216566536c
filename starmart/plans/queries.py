"""Named queries that load or merge a ``folder`` of typed extracts.

Each query loads into the warehouse at ``location`` and returns the stored data or a summary.
If no location is given, it performs a dry run in a temporary warehouse.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.model.star import DerivedStar
from starmart.plans import (
    comparison,
    drills,
    increments,
    layers,
    merges,
    refresh,
    summaries,
)
from starmart.plans.run import LoadError, Run
from starmart.quality.dates import InvalidDatesError, find_invalid_dates
from starmart.schemas import CUSTOMERS, PRODUCTS, SALES
from starmart.sources.extracts import BUSINESS_TIME, Extracts
from starmart.sources.lines import DeliveredLines
from starmart.warehouse import Warehouse


def bronze_rejects(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Quarantine the delivery's invalid lines, and return them with their rejection reasons."""
    run = Run(Warehouse(spark, location))
    return layers.load_quarantine(
        run, DeliveredLines(Extracts(spark, folder).delivery())
    )


def load_silver(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    loaded_at: datetime = BUSINESS_TIME,
) -> DataFrame:
    """Reload silver; return row and missing-value counts, timestamp and duration per table."""
    warehouse = Warehouse(spark, location)
    raw_reader = Extracts(spark, folder).raw
    run = Run(warehouse)
    layers.load_silver(run, raw_reader, loaded_at)
    summary_df = summaries.silver_summary(warehouse, raw_reader)
    return summaries.with_load_seconds(summary_df, run, warehouse.silver)


def load_gold(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Reload gold atomically, and return each table's row count, key range and load duration."""
    warehouse = Warehouse(spark, location)
    run = Run(warehouse)
    layers.load_gold(run, Extracts(spark, folder).clean)
    return summaries.with_load_seconds(
        summaries.gold_summary(warehouse), run, warehouse.gold
    )


def load_audit(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load all three layers, and return each audited step's row count, duration and error."""
    run = Run(Warehouse(spark, location))
    refresh.load_extracts(run, Extracts(spark, folder).raw, BUSINESS_TIME)
    audit_df = run.warehouse.audit().filter(col("run_id") == run.id)
    return audit_df.select("layer", "step", "rows", "seconds", "error")


def gold_reload_rollback(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Report what readers see when a gold reload from the delivery fails and is retried."""
    extracts = Extracts(spark, folder)
    return drills.reload_drill(
        Warehouse(spark, location), extracts.clean, extracts.delivered
    )


def shared_report_views(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Report what another session sees in the report views when a reload fails and is retried."""
    extracts = Extracts(spark, folder)
    return drills.shared_views_drill(
        Warehouse(spark, location), extracts.clean, extracts.delivered
    )


def reload_changes(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return the customers, products and orders that a reload from the delivery would change."""
    extracts = Extracts(spark, folder)
    before = Warehouse(spark, location) if location else extracts
    return comparison.diff_stars(before.star(), DerivedStar(extracts.delivered))


def strict_date_gate(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Reload silver sales in strict mode, and return any invalid dates that blocked the load."""
    run = Run(Warehouse(spark, location))
    raw_reader = Extracts(spark, folder).raw
    try:
        layers.load_silver(run, raw_reader, BUSINESS_TIME, strict=True, tables=[SALES])
    except LoadError as error:
        if isinstance(error.__cause__, InvalidDatesError):
            return error.__cause__.dates
        raise
    return find_invalid_dates(raw_reader(SALES)).filter("false")


def merge_customer_delivery(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert the delivered customers into the stored table, keeping existing keys stable."""
    extracts = Extracts(spark, folder)
    run = Run(Warehouse(spark, location))
    return merges.merge_source(
        run, CUSTOMERS, extracts.raw, DeliveredLines(extracts.delivery())
    )


def merge_product_versions(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert the delivered product versions, adjusting validity periods of adjacent versions."""
    extracts = Extracts(spark, folder)
    run = Run(Warehouse(spark, location))
    return merges.merge_source(
        run, PRODUCTS, extracts.raw, DeliveredLines(extracts.delivery())
    )


def merge_sales_delivery(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected orders, and return a monthly reconciliation."""
    extracts = Extracts(spark, folder)
    run = Run(Warehouse(spark, location))
    return merges.merge_source(
        run, SALES, extracts.raw, DeliveredLines(extracts.delivery())
    )


def apply_delivery(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Merge the delivery's six sources into all three layers, and summarise the gold tables."""
    extracts = Extracts(spark, folder)
    run = Run(Warehouse(spark, location))
    if not run.warehouse.bronze.current().tables:
        refresh.load_extracts(run, extracts.raw, BUSINESS_TIME)
    increments.apply_delivery(run, DeliveredLines(extracts.delivery()), BUSINESS_TIME)
    return summaries.gold_summary(run.warehouse)
