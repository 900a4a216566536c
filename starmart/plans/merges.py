"""Incremental merges into standalone clean tables, outside the bronze, silver and gold layers.

Each ``store_*`` job initialises a live table from raw rows, and the matching ``merge_*`` job
upserts newly delivered raw rows. Merges are idempotent and publish a single snapshot atomically.
See ``increments`` for merges into the three layers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct, trunc

from starmart import schemas
from starmart.model.cleaning import clean_customers, clean_products, clean_sales
from starmart.operators.joins import select_keys, filter_by_keys
from starmart.operators.numbering import with_dense_key
from starmart.operators.reshape import union_all
from starmart.plans.run import Run
from starmart.schemas import TableReader
from starmart.sources.lines import Delivery
from starmart.storage import scratch
from starmart.storage.layer import Layer
from starmart.storage.upsert import partition_by_month, upsert_by_key

CUSTOMER_TABLE = "customers"
PRODUCT_TABLE = "product_history"
SALES_TABLE = "sales"

# The history retains each version's raw record because versions are ordered by raw values.
RAW_RECORD = "dwh_raw_record"
_PRODUCT_KEY_SQL = f"upper(rtrim({RAW_RECORD}.prd_key))"


def store_customers(layer: Layer, raw: DataFrame) -> None:
    """Initialise the customer table, assigning surrogate keys from 1 in customer ID order."""
    base = layer.current()
    customers_df = with_dense_key(clean_customers(raw), "customer_key", ["cst_id"])
    layer.publish(base, [layer.write(CUSTOMER_TABLE, customers_df)])


def merge_customers(layer: Layer, delivered: DataFrame) -> DataFrame:
    """Upsert customers, and return the table with the ``action`` taken on each row.

    New IDs continue the surrogate key sequence and existing keys never change. An incoming record
    overwrites the existing one, nulls included, unless the incoming record is older.
    """
    base = layer.current()
    existing_df = layer.reader(base)(CUSTOMER_TABLE)
    incoming_df = clean_customers(delivered)
    record = struct(incoming_df.columns)
    lookup_df = existing_df.select("cst_id", "customer_key", record.alias("old"))
    is_not_older = expr(
        "old.cst_create_date IS NULL OR cst_create_date >= old.cst_create_date"
    )
    is_new = isnull("customer_key")
    max_key = existing_df.agg(F.max("customer_key")).first()[0] or 0
    with scratch.cleared_afterwards():
        changed_df = scratch.stage(
            incoming_df.join(lookup_df, "cst_id", "left")
            .filter(is_new | (is_not_older & (record != col("old"))))
            .drop("old")
        )
        new_df = changed_df.filter(is_new).drop("customer_key")
        inserts_df = with_dense_key(
            new_df, "customer_key", ["cst_id"], start=max_key + 1
        )
        upserts_df = inserts_df.unionByName(changed_df.filter(~is_new))
        changes = layer.write_changes(CUSTOMER_TABLE, "cst_id", upserts_df)
    merged = layer.append(base.tables[CUSTOMER_TABLE], changes)
    layer.publish(base, [merged])

    action_sql = f"if(customer_key > {max_key}, 'inserted', 'updated') AS action"
    return (
        layer.read(merged)
        .join(layer.read(changes).selectExpr("cst_id", action_sql), "cst_id", "left")
        .selectExpr(*existing_df.columns, "nvl(action, 'unchanged') AS action")
    )


def _build_product_history(raw: DataFrame) -> DataFrame:
    return clean_products(raw.withColumn(RAW_RECORD, struct(raw.columns)))


def store_products(layer: Layer, raw: DataFrame) -> None:
    """Initialise the product history table."""
    layer.publish(
        layer.current(), [layer.write(PRODUCT_TABLE, _build_product_history(raw))]
    )


def merge_products(layer: Layer, delivered: DataFrame) -> DataFrame:
    """Upsert product versions by ID, and return the full history.

    Only products that gain or lose a version are recomputed and rewritten.
    """
    base = layer.current()
    existing_df = layer.reader(base)(PRODUCT_TABLE)
    with scratch.cleared_afterwards():
        incoming_df = scratch.stage(delivered.filter("prd_id IS NOT NULL").distinct())
        ids_df = select_keys(incoming_df, "prd_id")
        replaced_df = scratch.stage(filter_by_keys(existing_df, "prd_id", ids_df))
        records_df = incoming_df.select(struct(incoming_df.columns).alias(RAW_RECORD))
        affected_keys_df = select_keys(
            union_all([records_df, replaced_df]), _PRODUCT_KEY_SQL
        )
        history_df = filter_by_keys(
            existing_df, _PRODUCT_KEY_SQL, affected_keys_df
        ).select(f"{RAW_RECORD}.*")
        versions_df = filter_by_keys(
            history_df, "prd_id", ids_df, "left_anti"
        ).unionByName(incoming_df)
        changes = layer.write_changes(
            PRODUCT_TABLE,
            _PRODUCT_KEY_SQL,
            _build_product_history(versions_df),
            replaced_df,
        )
    merged = layer.append(base.tables[PRODUCT_TABLE], changes)
    layer.publish(base, [merged])
    return layer.read(merged).drop(RAW_RECORD)


def store_sales(layer: Layer, raw: DataFrame) -> None:
    """Initialise the clean sales table, partitioned by order month."""
    base = layer.current()
    layer.publish(
        base,
        [
            layer.write(
                SALES_TABLE, clean_sales(raw), partition_by_month("sls_order_dt")
            )
        ],
    )


def merge_sales(layer: Layer, delivered: DataFrame) -> DataFrame:
    """Upsert whole orders, and return a reconciliation of line counts per order month.

    Only partitions that gain or lose a line are rewritten. Incoming lines with a null order number
    are dropped because they could not be deduplicated on redelivery.
    """
    base = layer.current()
    existing = layer.reader(base).version(SALES_TABLE)

    def aggregate_by_month(lines_df: DataFrame, state: str) -> DataFrame:
        return lines_df.groupBy(
            trunc("sls_order_dt", "month").alias("month_start")
        ).agg(count("*").alias(state), F.sum("sls_sales").alias(f"{state}_sales"))

    with scratch.cleared_afterwards():
        incoming_df = scratch.stage(
            clean_sales(delivered.filter("sls_ord_num IS NOT NULL"))
        )
        merged = upsert_by_key(layer, existing, incoming_df, "sls_ord_num")
        incoming_totals_df = scratch.checkpoint(
            aggregate_by_month(incoming_df, "added")
        )
    layer.publish(base, [merged])

    written = merged.without(existing.folders)
    versions = {
        "old": existing.without(merged.folders),
        "new": written,
        "kept": merged.without(written.folders),
    }
    totals_dfs = (
        aggregate_by_month(layer.read(version), state)
        for state, version in versions.items()
    )
    return (
        union_all([incoming_totals_df, *totals_dfs])
        .fillna(0, ["added", *versions])
        .groupBy("month_start")
        .agg(
            expr("sum(kept + old) AS lines_before"),
            expr("sum(old + added - new) AS lines_removed"),
            expr("sum(added) AS lines_added"),
            expr("sum(kept + new) AS lines_after"),
            expr("sum(nvl(kept_sales, new_sales)) AS sales_after"),
        )
    )


_MERGE_JOBS = {
    schemas.CUSTOMERS: (CUSTOMER_TABLE, store_customers, merge_customers),
    schemas.PRODUCTS: (PRODUCT_TABLE, store_products, merge_products),
    schemas.SALES: (SALES_TABLE, store_sales, merge_sales),
}


def _get_baseline(layer: Layer) -> str | None:
    return layer.current().notes.get("baseline")


def _is_initialised(run: Run, layer: Layer) -> bool:
    """Return whether a live layer has tables and matches the current bronze baseline."""
    return bool(layer.current().tables) and _get_baseline(layer) == _get_baseline(
        run.warehouse.bronze
    )


def merge_source(
    run: Run, source: str, initial_reader: TableReader, delivery: Delivery
) -> DataFrame:
    """Merge one CRM source's accepted lines into its live table, and return the merge result.

    The table is initialised from ``initial_reader`` on first use and after each full reload.
    """
    table, initialise, merge = _MERGE_JOBS[source]
    layer = run.warehouse.live(table)
    if not _is_initialised(run, layer):
        with run.step(layer, "start"):
            initialise(layer, initial_reader(source))
            layer.publish(
                layer.current(), [], baseline=_get_baseline(run.warehouse.bronze)
            )
    with run.step(layer, "merge"):
        return merge(layer, delivery.accepted(source))
