"""Full reloads of the bronze, silver and gold layers.

Each load writes all its tables and then publishes them atomically, so readers still see the
previous snapshot after a failure. In the snapshot metadata, ``refresh`` identifies the load's
refresh (if any), ``baseline`` the latest full bronze reload, and ``sources`` the input folders.
"""

from collections.abc import Callable, Collection, Mapping
from datetime import datetime
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starmart import schemas
from starmart.model.cleaning import clean_tables
from starmart.model.date_dimension import build_calendar
from starmart.model.dimensions import DIMENSIONS
from starmart.model.facts import CONTROL_TOTALS, build_fact
from starmart.plans.run import LoadError, Run
from starmart.quality.constraints import (
    ConstraintError,
    count_violations,
    require_valid_keys,
)
from starmart.quality.dates import require_valid_dates
from starmart.schemas import RAW_SCHEMAS, TableReader
from starmart.sources.lines import Delivery
from starmart.storage import scratch
from starmart.storage.layer import (
    Layer,
    Partitioning,
    Snapshot,
    SnapshotReader,
    TableVersion,
)
from starmart.storage.upsert import partition_by_month
from starmart.warehouse import LOAD_TIMESTAMP_COLUMN

SILVER_PARTITIONING = {schemas.SALES: partition_by_month("sls_order_dt")}
FACT_PARTITIONING = partition_by_month(
    "order_date", cluster_by="customer_key", sort_by="product_key"
)


def source_folders(tables: TableReader) -> dict[str, list[str]]:
    """Return each table's folders, or an empty dict if the reader is not backed by a snapshot."""
    versions = tables.snapshot.tables if isinstance(tables, SnapshotReader) else {}
    return {name: version.folders for name, version in versions.items()}


def replace_tables(
    run: Run,
    layer: Layer,
    builders: Mapping[str, Callable[[], DataFrame]],
    refresh_id: str | None = None,
    partitioning: Mapping[str, Partitioning] | None = None,
    **notes: Any,
) -> TableReader:
    """Rewrite the given tables, publish them atomically, and return a reader for the snapshot."""
    base = layer.current()
    versions = run.store(layer, builders, partitioning)
    return layer.reader(
        layer.publish(base, versions.values(), refresh=refresh_id, **notes)
    )


def load_raw_table(run: Run, delivery: Delivery, source: str) -> DataFrame:
    """Replace one raw table with its source's accepted lines, and return the stored rows."""
    builders = {source: partial(delivery.accepted, source)}
    return replace_tables(run, run.warehouse.bronze, builders)(source)


def load_quarantine(run: Run, delivery: Delivery) -> DataFrame:
    """Quarantine and return a delivery's rejected lines without loading the accepted ones."""
    bronze = run.warehouse.bronze
    base = bronze.current()
    writers = {schemas.QUARANTINE: partial(write_rejects, bronze, delivery)}
    (changes,) = run.write_each(bronze, writers).values()
    bronze.publish(
        base, [bronze.append(base.tables.get(changes.name), changes)], refresh=None
    )
    return bronze.read(changes)


def write_rejects(bronze: Layer, delivery: Delivery) -> TableVersion:
    """Write rejected lines for appending, keyed so that a redelivery creates no duplicates."""
    merge_key = "file_name, line_no, line_text"
    return bronze.write_changes(schemas.QUARANTINE, merge_key, delivery.rejected())


def load_bronze(run: Run, delivery: Delivery, refresh_id: str | None = None) -> None:
    """Replace the six raw tables, the quarantine table, and the list of loaded files."""
    builders = {source: partial(delivery.accepted, source) for source in RAW_SCHEMAS}
    builders |= {
        schemas.QUARANTINE: delivery.rejected,
        schemas.LOADED_FILES: delivery.file_names,
    }
    replace_tables(run, run.warehouse.bronze, builders, refresh_id, baseline=run.id)


def silver_rows(name: str, raw_df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Clean a table's raw rows and add ``loaded_at`` as the load timestamp.

    The timestamp is local time without a time zone. Cleaning rules use it as the current date.
    """
    timestamp = lit(loaded_at.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    return clean_tables(lambda _: raw_df, loaded_at.date())(name).withColumn(
        LOAD_TIMESTAMP_COLUMN, timestamp
    )


def load_silver(
    run: Run,
    raw_reader: TableReader,
    loaded_at: datetime,
    refresh_id: str | None = None,
    strict: bool = False,
    tables: Collection[str] = tuple(RAW_SCHEMAS),
) -> None:
    """Replace the silver tables, using ``loaded_at`` as each row's load timestamp.

    Invalid order dates become null. In ``strict`` mode they fail the load before any table write.
    """
    silver = run.warehouse.silver
    if strict:
        with run.step(silver, "date_gate"):
            require_valid_dates(raw_reader(schemas.SALES))

    def clean_table(name: str) -> DataFrame:
        return silver_rows(name, raw_reader(name), loaded_at)

    builders = {name: partial(clean_table, name) for name in tables}
    folders = source_folders(raw_reader)
    sources = silver.current().notes.get("sources", {}) | {
        name: folders.get(name) for name in tables
    }
    replace_tables(
        run, silver, builders, refresh_id, SILVER_PARTITIONING, sources=sources
    )


def write_fact(layer: Layer, fact_df: DataFrame) -> TableVersion:
    """Write fact rows with the partitioning readers expect, and record their control totals."""
    return layer.write(schemas.FACT_SALES, fact_df, FACT_PARTITIONING, CONTROL_TOTALS)


def load_gold(
    run: Run, clean_reader: TableReader, refresh_id: str | None = None
) -> None:
    """Rebuild the star schema. Surrogate keys are reassigned, so do not mix tables across loads."""
    gold = run.warehouse.gold
    base = gold.current()
    builders = {
        dimension.table: partial(dimension.build, clean_reader)
        for dimension in DIMENSIONS
    }
    builders[schemas.DIM_DATE] = lambda: build_calendar(clean_reader(schemas.SALES))

    def write_fact_sales() -> TableVersion:
        customers_df, products_df = (
            gold.read(versions[dim.table]) for dim in DIMENSIONS
        )
        return write_fact(
            gold, build_fact(clean_reader(schemas.SALES), customers_df, products_df)
        )

    with scratch.cleared_afterwards():
        versions = run.store(gold, builders)
        versions |= run.write_each(gold, {schemas.FACT_SALES: write_fact_sales})
    check_keys(run, versions)
    gold.publish(
        base,
        versions.values(),
        refresh=refresh_id,
        sources=source_folders(clean_reader),
    )


class CandidateOutcome(NamedTuple):
    """Whether a candidate star schema was published, and its violation count per constraint."""

    published: bool
    violations: DataFrame


def publish_candidate(run: Run, candidate: TableReader) -> CandidateOutcome:
    """Publish four externally built or corrected gold tables if they satisfy key constraints."""
    gold = run.warehouse.gold
    base = gold.current()
    versions = run.store(
        gold, {name: partial(candidate, name) for name in schemas.PRIMARY_KEYS}
    )
    writers = {
        schemas.FACT_SALES: lambda: write_fact(gold, candidate(schemas.FACT_SALES))
    }
    versions |= run.write_each(gold, writers)
    violations_df = count_violations(gold.reader(Snapshot(tables=versions)))
    try:
        check_keys(run, versions)
    except LoadError as error:
        if not isinstance(error.__cause__, ConstraintError):
            raise
        return CandidateOutcome(False, violations_df)
    gold.publish(base, versions.values(), refresh=None, sources={})
    return CandidateOutcome(True, violations_df)


def check_keys(run: Run, versions: dict[str, TableVersion]) -> None:
    """Fail the run if the four written gold tables violate a key constraint."""
    gold = run.warehouse.gold
    with run.step(gold, "key_rules"):
        require_valid_keys(gold.reader(Snapshot(tables=versions)))
