"""Incremental loads of a delivery through the bronze, silver and gold layers.

The delivery is merged into bronze. Silver and gold then process all upstream changes since their
last load, including rows appended by a stream. Only changed data is written. Each layer matches
the result of a full reload, except that existing surrogate keys are preserved.
"""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from starmart.functions.dates import date_from_yyyymmdd
from starmart.model.cleaning import ERP_ID_PREFIX, clean_sales
from starmart.model.date_dimension import build_calendar
from starmart.model.dimensions import CUSTOMER, DIMENSIONS, PRODUCT, Dimension
from starmart.model.facts import CONTROL_TOTALS, build_fact, order_lines
from starmart.operators.joins import select_keys, join_lookup, filter_by_keys
from starmart.operators.reshape import union_all
from starmart.plans import layers
from starmart.plans.run import Run
from starmart.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_DATE,
    FACT_SALES,
    LOADED_FILES,
    LOCATIONS,
    PRODUCTS,
    QUARANTINE,
    RAW_SCHEMAS,
    SALES,
)
from starmart.sources.lines import Delivery
from starmart.storage import scratch
from starmart.storage.layer import SnapshotReader, TableVersion
from starmart.storage.upsert import partitions_of


def _normalise_key_sql(expr: str) -> str:
    return f"upper(rtrim({expr}))"


# A delivery contains all rows for each key value it includes, so they replace the existing rows.
_MERGE_KEYS = {
    CUSTOMERS: "cst_id",
    PRODUCTS: "prd_id",
    SALES: "sls_ord_num",
    DEMOGRAPHICS: _normalise_key_sql(
        f"regexp_replace(cid, '(?i)^{ERP_ID_PREFIX}', '')"
    ),
    LOCATIONS: _normalise_key_sql("replace(cid, '-')"),
    CATEGORIES: _normalise_key_sql("id"),
}

# Raw rows are cleaned per group. These are the grouping keys before and after cleaning.
_RAW_GROUP_KEYS = _MERGE_KEYS | {PRODUCTS: _normalise_key_sql("substr(prd_key, 7)")}
_CLEAN_GROUP_KEYS = _MERGE_KEYS | {
    PRODUCTS: _normalise_key_sql("prd_key"),
    DEMOGRAPHICS: _normalise_key_sql("cid"),
    LOCATIONS: _normalise_key_sql("cid"),
}


def apply_delivery(run: Run, delivery: Delivery, loaded_at: datetime) -> None:
    """Merge a delivery into a loaded warehouse, publishing the star schema atomically.

    The merge is idempotent, so it is safe to retry after a failure.
    """
    with scratch.cleared_afterwards():
        merge_into_bronze(run, delivery)
        update_silver_incrementally(run, loaded_at)
        update_gold_incrementally(run)


def merge_into_bronze(run: Run, delivery: Delivery) -> None:
    """Upsert raw rows by merge key and append rejected lines to the quarantine table.

    Rows with a null key are dropped because they could not be deduplicated on redelivery.
    A customer's incoming records are also dropped if bronze already has a newer one.
    """
    bronze = run.warehouse.bronze
    bronze_reader = run.warehouse.raw

    def write_source(source: str) -> TableVersion:
        merge_key = _MERGE_KEYS[source]
        df = delivery.accepted(source).filter(f"{merge_key} IS NOT NULL")
        if source == CUSTOMERS:
            df = _drop_stale_customers(df, bronze_reader(CUSTOMERS))
        return bronze.write_changes(
            source, merge_key, df.distinct() if source == PRODUCTS else df
        )

    files_df = delivery.file_names()
    writers = {source: partial(write_source, source) for source in RAW_SCHEMAS} | {
        QUARANTINE: partial(layers.write_rejects, bronze, delivery),
        LOADED_FILES: partial(
            bronze.write_changes, LOADED_FILES, "file_name", files_df
        ),
    }
    base = bronze_reader.snapshot
    written = run.write_each(bronze, writers)
    merged = [
        bronze.append(base.tables.get(name), changes)
        for name, changes in written.items()
    ]
    bronze.publish(base, merged, refresh=None)


def _drop_stale_customers(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    incoming_df = scratch.stage(incoming_df)
    matched_df = filter_by_keys(
        existing_df, "cst_id", select_keys(incoming_df, "cst_id")
    )
    existing_dates_df, incoming_dates_df = (
        df.groupBy("cst_id").agg(
            struct(F.max("cst_create_date").alias("day")).alias(name)
        )
        for df, name in ((matched_df, "stored"), (incoming_df, "delivered"))
    )
    stale_df = existing_dates_df.join(incoming_dates_df, "cst_id").filter(
        "stored > delivered"
    )
    return join_lookup(incoming_df, stale_df, "cst_id", "left_anti")


@dataclass(frozen=True)
class _PendingChanges:
    """Changes in the upstream ``source`` layer not yet applied to the ``stored`` tables."""

    source: SnapshotReader
    stored: SnapshotReader

    def seen(self, table: str) -> list[str]:
        """Return the source table's folders that the stored tables were built from."""
        return self.stored.snapshot.notes.get("sources", {}).get(table) or []

    def has_changed(self, table: str) -> bool:
        return self.source.version(table).folders != self.seen(table)

    def is_rewritten(self, table: str) -> bool:
        """Return whether a source table was fully rewritten, so any row may have been deleted."""
        return self.source.version(table).folders[:1] != self.seen(table)[:1]

    def unseen_rows(self, table: str) -> DataFrame:
        """Return unprocessed source inserts and deletes, plus any rows compacted with them."""
        return self.source.layer.written_rows(
            self.source.version(table).without(self.seen(table))
        )

    def publish(self, versions: dict[str, TableVersion]) -> None:
        notes = {"refresh": None, "sources": layers.source_folders(self.source)}
        self.stored.layer.publish(self.stored.snapshot, versions.values(), **notes)


def update_silver_incrementally(run: Run, loaded_at: datetime) -> None:
    """Reprocess the key groups and monthly sales partitions that changed in bronze."""
    silver = run.warehouse.silver
    lag = _PendingChanges(run.warehouse.raw, silver.reader())

    def write_table(table: str) -> TableVersion:
        if not lag.is_rewritten(table):
            return (
                _rebuild_changed_months if table == SALES else _rebuild_changed_groups
            )(lag, table, loaded_at)
        clean_df = layers.silver_rows(table, lag.source(table), loaded_at)
        return silver.write(table, clean_df, layers.SILVER_PARTITIONING.get(table))

    changed_tables = filter(lag.has_changed, RAW_SCHEMAS)
    lag.publish(
        run.write_each(
            silver, {table: partial(write_table, table) for table in changed_tables}
        )
    )


def _get_superseded_rows(lag: _PendingChanges, version: TableVersion) -> DataFrame:
    """Return silver rows sharing a merge key with a pending raw row, whose group may differ."""
    key = _MERGE_KEYS[version.name]
    return filter_by_keys(
        lag.stored.layer.read(version),
        key,
        select_keys(lag.unseen_rows(version.name), key),
    )


def _rebuild_changed_groups(
    lag: _PendingChanges, table: str, loaded_at: datetime
) -> TableVersion:
    silver = lag.stored.layer
    raw_key = _RAW_GROUP_KEYS[table]
    clean_key = _CLEAN_GROUP_KEYS[table]
    group_keys_df = select_keys(lag.unseen_rows(table), raw_key)
    removed_df = None
    if table == PRODUCTS:
        removed_df = scratch.stage(_get_superseded_rows(lag, lag.stored.version(table)))
        group_keys_df = group_keys_df.union(select_keys(removed_df, clean_key))
    clean_df = layers.silver_rows(
        table, filter_by_keys(lag.source(table), raw_key, group_keys_df), loaded_at
    )
    changes = silver.write_changes(table, clean_key, clean_df, removed_df)
    return silver.append(lag.stored.version(table), changes)


def _rebuild_changed_months(
    lag: _PendingChanges, table: str, loaded_at: datetime
) -> TableVersion:
    existing = lag.stored.version(table)
    key = _MERGE_KEYS[table]
    months = partitions_of(clean_sales(lag.unseen_rows(table)), existing.partitioning)
    _, remaining = existing.split(months)
    if remaining.folders:
        months |= partitions_of(
            _get_superseded_rows(lag, remaining).dropna(subset=key),
            existing.partitioning,
        )
    # Filter on the raw integer date so the predicate is pushed down below the superseded-row check.
    has_valid_date = isnotnull(date_from_yyyymmdd("sls_order_dt"))
    month = when(has_valid_date, F.expr("sls_order_dt DIV 100")).otherwise(0)
    clean_df = layers.silver_rows(
        table, lag.source(table).filter(month.isin(months)), loaded_at
    )
    _, unchanged = existing.split(months)
    return lag.stored.layer.write(table, clean_df, existing.partitioning).added_to(
        unchanged
    )


def _affected_customers(lag: _PendingChanges) -> tuple[DataFrame, DataFrame]:
    """Return the existing dimension rows and rebuilt members for customers changed in silver."""
    erp_tables = (DEMOGRAPHICS, LOCATIONS)
    crm_key = _normalise_key_sql("cst_key")
    erp_key = _normalise_key_sql("cid")
    if any(map(lag.is_rewritten, (CUSTOMERS, *erp_tables))):
        return lag.stored(CUSTOMER.table), CUSTOMER.members(lag.source)
    erp_keys_df = union_all(
        select_keys(lag.unseen_rows(table), erp_key) for table in erp_tables
    )
    matched_df = filter_by_keys(lag.source(CUSTOMERS), crm_key, erp_keys_df)
    ids_df = scratch.stage(
        select_keys(union_all([matched_df, lag.unseen_rows(CUSTOMERS)]), "cst_id")
    )
    crm_df = scratch.stage(filter_by_keys(lag.source(CUSTOMERS), "cst_id", ids_df))
    tables = {
        table: filter_by_keys(lag.source(table), erp_key, select_keys(crm_df, crm_key))
        for table in erp_tables
    }
    members_df = CUSTOMER.members((tables | {CUSTOMERS: crm_df}).get)
    return filter_by_keys(lag.stored(CUSTOMER.table), "customer_id", ids_df), members_df


def _affected_products(lag: _PendingChanges) -> tuple[DataFrame, DataFrame]:
    """Return the existing dimension rows and rebuilt members for products changed in silver."""
    if any(map(lag.is_rewritten, (PRODUCTS, CATEGORIES))):
        return lag.stored(PRODUCT.table), PRODUCT.members(lag.source)
    products_df = lag.source(PRODUCTS)
    business_key = _CLEAN_GROUP_KEYS[PRODUCTS]
    category_ids_df = select_keys(lag.unseen_rows(CATEGORIES), _normalise_key_sql("id"))
    matched_df = filter_by_keys(
        products_df, _normalise_key_sql("cat_id"), category_ids_df
    )
    keys_df = scratch.stage(
        select_keys(union_all([matched_df, lag.unseen_rows(PRODUCTS)]), business_key)
    )
    tables = {
        PRODUCTS: filter_by_keys(products_df, business_key, keys_df),
        CATEGORIES: lag.source(CATEGORIES),
    }
    existing_df = filter_by_keys(
        lag.stored(PRODUCT.table), _normalise_key_sql("product_number"), keys_df
    )
    return existing_df, PRODUCT.members(tables.get)


def update_gold_incrementally(run: Run) -> None:
    """Update changed dimension members and rebuild fact partitions whose rows or keys changed."""
    gold = run.warehouse.gold
    lag = _PendingChanges(run.warehouse.clean, gold.reader())
    if not lag.stored.snapshot.notes.get("sources"):
        layers.load_gold(run, lag.source)
        return
    relinked: dict[Dimension, DataFrame] = {}

    def update_dimension(dimension: Dimension) -> TableVersion:
        old_df, members_df = (
            _affected_customers if dimension == CUSTOMER else _affected_products
        )(lag)
        old_df, key = scratch.stage(old_df), dimension.key
        max_key = lag.stored(dimension.table).agg(F.max(key)).first()[0] or 0
        new_df = dimension.with_stable_keys(members_df, old_df, max_key + 1)
        removed_df = old_df.join(new_df, key, "left_anti")
        added_df = new_df.filter(col(key) > max_key)
        join_keys_df = removed_df.union(added_df).select(
            dimension.business_key().alias(dimension.link)
        )
        relinked[dimension] = scratch.stage(join_keys_df.distinct())
        changes = gold.write_changes(
            dimension.table, key, new_df.subtract(old_df), removed_df
        )
        return gold.append(lag.stored.version(dimension.table), changes)

    writers = {
        dimension.table: partial(update_dimension, dimension)
        for dimension in DIMENSIONS
    }
    writers[DIM_DATE] = lambda: gold.write(DIM_DATE, build_calendar(lag.source(SALES)))
    versions = run.write_each(gold, writers)
    dimensions = [gold.read(versions[dim.table]) for dim in DIMENSIONS]
    versions |= run.write_each(
        gold, {FACT_SALES: partial(_rebuild_fact_partitions, lag, relinked, dimensions)}
    )
    rebuilt = versions[FACT_SALES].without(lag.stored.version(FACT_SALES).folders)
    layers.check_keys(run, versions | {FACT_SALES: rebuilt})
    lag.publish(versions)


def _rebuild_fact_partitions(
    lag: _PendingChanges,
    relinked: dict[Dimension, DataFrame],
    dimensions: list[DataFrame],
) -> TableVersion:
    gold = lag.stored.layer
    existing = lag.stored.version(FACT_SALES)
    sales = lag.source.version(SALES)
    months = sales.without(lag.seen(SALES)).partitions | (
        existing.partitions - sales.partitions
    )
    _, remaining = sales.split(months)
    if remaining.folders:
        lines_df = order_lines(lag.source.layer.read(remaining))
        affected_dfs = (
            lines_df.join(keys_df, dim.link, "left_semi")
            for dim, keys_df in relinked.items()
        )
        months |= partitions_of(union_all(affected_dfs), existing.partitioning)

    (affected_sales, _), (replaced, unchanged) = sales.split(months), existing.split(
        months
    )
    written = layers.write_fact(
        gold, build_fact(lag.source.layer.read(affected_sales), *dimensions)
    )
    agg_exprs = (F.expr(sql).alias(name) for name, sql in CONTROL_TOTALS.items())
    replaced_totals = gold.read(replaced).agg(*agg_exprs).first().asDict()
    totals = {
        name: existing.totals[name] - replaced_totals[name] + written.totals[name]
        for name in replaced_totals
    }
    return replace(written.added_to(unchanged), totals=totals)
