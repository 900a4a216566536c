"""Full warehouse refresh from source files or typed extracts."""

from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from starmart.plans.layers import load_bronze, load_gold, load_silver, replace_tables
from starmart.plans.run import Run, StepListener
from starmart.schemas import RAW_SCHEMAS, TableReader
from starmart.sources.extracts import BUSINESS_TIME
from starmart.sources.files import SourceFiles
from starmart.storage.layer import Layer
from starmart.warehouse import Warehouse, open_location


def refresh_warehouse(
    spark: SparkSession,
    source_folder: str,
    location: str,
    loaded_at: datetime | None = None,
    before_step: StepListener | None = None,
    strict: bool = False,
) -> Warehouse:
    """Load bronze, silver and gold in order from CSV files, and expose the reports as views.

    The first failure aborts the refresh with a ``LoadError``. A retry resumes after the last
    published layer if the source files are unchanged; in all other cases, all three layers are
    reloaded. In ``strict`` mode, an invalid date fails the refresh.
    """
    warehouse = Warehouse(spark, location)
    warehouse.create()
    run = Run(warehouse, before_step)

    with run.step(warehouse.bronze, "find_files"):
        files = SourceFiles.find(spark, source_folder)
    refresh_id = (
        _find_unfinished_refresh(warehouse, files) or f"{files.fingerprint()}/{run.id}"
    )

    if _get_refresh_id(warehouse.bronze) != refresh_id:
        load_bronze(run, files, refresh_id)
    if _get_refresh_id(warehouse.silver) != refresh_id:
        load_silver(run, warehouse.raw, loaded_at or datetime.now(), refresh_id, strict)
    load_gold(run, warehouse.clean, refresh_id)
    if warehouse.shared_prefix() is None:
        warehouse.share()
    return warehouse


def _get_refresh_id(layer: Layer) -> str | None:
    return layer.current().notes.get("refresh")


def _find_unfinished_refresh(warehouse: Warehouse, files: SourceFiles) -> str | None:
    """Return the ID of the refresh that loaded these files into bronze but not gold, if any."""
    refresh_id = _get_refresh_id(warehouse.bronze)
    files_match = refresh_id is not None and refresh_id.startswith(files.fingerprint())
    return (
        refresh_id
        if files_match and _get_refresh_id(warehouse.gold) != refresh_id
        else None
    )


def load_extracts(run: Run, raw_reader: TableReader, loaded_at: datetime) -> None:
    """Load all three layers from raw tables that are already typed."""
    warehouse = run.warehouse
    builders = {name: partial(raw_reader, name) for name in RAW_SCHEMAS}
    replace_tables(run, warehouse.bronze, builders, baseline=run.id)
    load_silver(run, warehouse.raw, loaded_at)
    load_gold(run, warehouse.clean)


def open_or_build_warehouse(
    spark: SparkSession, location: str, all_layers: bool = False
) -> Warehouse:
    """Open the warehouse at ``location``, or build a temporary one from typed extracts there.

    A temporary warehouse contains only the gold layer unless ``all_layers`` is set.
    """
    source = open_location(spark, location)
    if isinstance(source, Warehouse):
        return source
    run = Run(Warehouse(spark))
    if all_layers:
        load_extracts(run, source.raw, BUSINESS_TIME)
    else:
        load_gold(run, source.clean)
    return run.warehouse
