"""Recovery drills: inject a failure into a load, retry it, and report what readers saw.

Run them against a spare location on the same storage as the production warehouse, to verify that
recovery works there before relying on it.
"""

from collections.abc import Callable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.reshape import union_all
from starmart.plans.layers import load_gold
from starmart.plans.refresh import refresh_warehouse
from starmart.plans.run import LoadError, Run, StepListener
from starmart.plans.summaries import gold_summary
from starmart.schemas import FACT_SALES, RAW_SCHEMAS, STAR_SCHEMAS, TableReader
from starmart.storage import scratch
from starmart.warehouse import Warehouse


class PlannedOutage(RuntimeError):
    """The failure injected by a recovery drill."""


def inject_outage(layer: str, step: str | None = None) -> StepListener:
    """Return a step listener that fails the given step, or every step of the layer by default."""

    def fail_step(current_layer: str, current_step: str) -> None:
        if current_layer == layer and step in (None, current_step):
            raise PlannedOutage(f"stopped before {current_layer} {current_step}")

    return fail_step


def _expect_outage(load: Callable[[], object]) -> None:
    try:
        load()
    except LoadError as error:
        if not isinstance(error.__cause__, PlannedOutage):
            raise
    else:
        raise RuntimeError("The load did not report its failure")


def _run_reload_phases(
    warehouse: Warehouse, old: TableReader, new: TableReader
) -> Iterator[str]:
    """Load gold from ``old``, fail a reload from ``new`` before the fact table, then retry it."""
    load_gold(Run(warehouse), old)
    yield "first"
    _expect_outage(
        lambda: load_gold(Run(warehouse, inject_outage("gold", FACT_SALES)), new)
    )
    yield "failed"
    load_gold(Run(warehouse), new)
    yield "retried"


def reload_drill(warehouse: Warehouse, old: TableReader, new: TableReader) -> DataFrame:
    """Report the star table row counts and total sales visible to a new reader in each phase."""
    columns = "table_name", "row_count", "total_sales"
    return union_all(
        gold_summary(warehouse).selectExpr(f"'{phase}' AS phase", *columns)
        for phase in _run_reload_phases(warehouse, old, new)
    )


def shared_views_drill(
    warehouse: Warehouse, old: TableReader, new: TableReader
) -> DataFrame:
    """Report what a long-lived session sees in each phase when it queries the views by name."""
    view_columns = {
        "report.customers": ("customer_segment", "total_sales", "last_order_date"),
        "report.products": ("product_segment", "total_sales", "last_sale_date"),
        "gold.fact_sales": ("string(NULL)", "sales_amount", "order_date"),
    }
    results_path = scratch.create_scratch_folder(warehouse.spark, "drill").path
    for phase in _run_reload_phases(warehouse, old, new):
        if phase == "first":
            prefix, reader_session = warehouse.share(), warehouse.spark.newSession()
        queries = (
            f"""SELECT '{phase}' AS phase, '{name}' AS object_name, segment, count(*) AS row_count,
                sum({sales}) AS total_sales, max({date_col}) AS latest_date
            FROM (SELECT *, {segment} AS segment FROM {prefix}{name}) GROUP BY segment"""
            for name, (segment, sales, date_col) in view_columns.items()
        )
        reader_session.sql(" UNION ALL ".join(queries)).write.parquet(
            results_path, mode="append"
        )
    return warehouse.spark.read.parquet(results_path)


def restart_drill(
    warehouse: Warehouse, source_folder: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Fail a refresh between bronze and silver, then restart it.

    Returns the row count visible to readers in each of the sixteen tables after each attempt.
    """
    refresh_args = warehouse.spark, source_folder, warehouse.folder.path, loaded_at
    _expect_outage(
        lambda: refresh_warehouse(*refresh_args, before_step=inject_outage("silver"))
    )
    after_failure = _row_counts(warehouse, "rows_after_stop")
    refresh_warehouse(*refresh_args)
    counts = union_all(
        [after_failure, _row_counts(warehouse, "rows_after_restart")]
    ).fillna(0)
    return counts.groupBy("layer", "table_name").agg(
        *(F.sum(name).alias(name) for name in ("rows_after_stop", "rows_after_restart"))
    )


def _row_counts(warehouse: Warehouse, column: str) -> DataFrame:
    return union_all(
        layer.read(version).selectExpr(
            f"'{layer.name}' AS layer",
            f"'{name}' AS table_name",
            f"count(*) AS {column}",
        )
        for layer in (warehouse.bronze, warehouse.silver, warehouse.gold)
        for name, version in layer.current().tables.items()
        if name in RAW_SCHEMAS or name in STAR_SCHEMAS
    )
