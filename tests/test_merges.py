"""Test that incremental merges match a full recomputation and are idempotent."""

from datetime import date, datetime

import pytest

from starmart import schemas
from starmart.plans import merges, queries
from starmart.plans.layers import load_bronze
from starmart.plans.run import Run
from starmart.sources.extracts import FILE_LINES
from starmart.sources.lines import DeliveredLines
from tests.made_up import as_file_lines, customer, make_order_line, product
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted,
    run_reference_sql,
    write_extracts,
)


def test_customer_merge_matches_reference_upsert(spark, messy):
    existing_rows = sorted(run_reference_sql(messy, "silver_customers"))
    expected = {
        row[0]: (key, *row, "unchanged")
        for key, row in enumerate(existing_rows, start=1)
    }
    for row in sorted(run_reference_sql(messy, "silver_customers", on_delivery=True)):
        existing = expected.get(row[0])
        if existing is None:
            expected[row[0]] = (len(expected) + 1, *row, "inserted")
        elif (row[-1] or date.min) >= (existing[-2] or date.min) and row != existing[
            1:-1
        ]:
            expected[row[0]] = (existing[0], *row, "updated")
    assert {row[-1] for row in expected.values()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert_same_rows(queries.merge_customer_delivery(spark, messy), expected.values())


def test_customer_surrogate_keys_are_stable_across_merges(spark, warehouse):
    layer = warehouse.live("customers")
    merges.store_customers(
        layer, create_df(spark, schemas.CUSTOMERS, map(customer, (20, 30, 40)))
    )
    batch = [
        customer(10),
        customer(20, cst_lastname=None),
        customer(30, cst_lastname="Stale", cst_create_date=None),
        customer(40, cst_firstname=" Ana "),
    ]
    first_merge_df = merges.merge_customers(
        layer, create_df(spark, schemas.CUSTOMERS, batch)
    )
    assert collect_sorted(
        first_merge_df.select("customer_key", "cst_id", "cst_lastname", "action")
    ) == [
        (1, 20, None, "updated"),
        (2, 30, "Bo", "unchanged"),
        (3, 40, "Bo", "unchanged"),
        (4, 10, "Bo", "inserted"),
    ]
    second_merge_df = merges.merge_customers(
        layer, create_df(spark, schemas.CUSTOMERS, [customer(5)])
    )
    keys = dict(second_merge_df.select("cst_id", "customer_key").collect())
    assert keys == {20: 1, 30: 2, 40: 3, 10: 4, 5: 5}


def test_product_merge_matches_full_recomputation(spark, messy, messy_tables, tmp_path):
    batch = {
        row
        for row in run_reference_sql(messy, "delivered_crm_prd_info")
        if row[0] is not None
    }
    batch_ids = {row[0] for row in batch}
    raw_rows = [
        row for row in messy_tables[schemas.PRODUCTS] if row[0] not in batch_ids
    ] + list(batch)
    expected = run_reference_sql(
        write_extracts(tmp_path, {schemas.PRODUCTS: raw_rows}), "silver_products"
    )
    assert_same_rows(queries.merge_product_versions(spark, messy), expected)


def test_product_merge_recomputes_end_dates_of_adjacent_versions(spark, warehouse):
    def make_version(product_id: int, key: str, year: int) -> tuple:
        return product(
            product_id, prd_key=f"CY-RD-{key}", prd_start_dt=datetime(year, 1, 1)
        )

    layer = warehouse.live("products")
    history = [
        make_version(1, "A", 2020),
        make_version(2, "A", 2024),
        make_version(3, "B", 2020),
    ]
    merges.store_products(
        layer,
        create_df(spark, schemas.PRODUCTS, [*history, make_version(4, "B", 2021)]),
    )
    batch_df = create_df(
        spark,
        schemas.PRODUCTS,
        [make_version(5, "A", 2022), make_version(4, "C", 2021)] * 2,
    )
    assert collect_sorted(
        merges.merge_products(layer, batch_df).select("prd_id", "prd_end_dt")
    ) == [
        (1, date(2021, 12, 31)),
        (2, None),
        (3, None),
        (4, None),
        (5, date(2023, 12, 31)),
    ]


def test_sales_merge_moves_corrected_order_to_new_month(spark, warehouse):
    layer = warehouse.live("sales")
    null_key_line = make_order_line(3, 1, 20240105, 1, sls_ord_num=None)
    existing_rows = [
        make_order_line(1, 1, 20240105, 10, sls_ord_num="A"),
        make_order_line(2, 1, 20230105, 5),
        null_key_line,
    ]
    merges.store_sales(layer, create_df(spark, schemas.SALES, existing_rows))
    batch = [make_order_line(1, 1, 20240205, 30, sls_ord_num="A")] * 2 + [null_key_line]
    assert collect_sorted(
        merges.merge_sales(layer, create_df(spark, schemas.SALES, batch))
    ) == [
        (date(2023, 1, 1), 1, 0, 0, 1, 5),
        (date(2024, 1, 1), 2, 1, 0, 1, 1),
        (date(2024, 2, 1), 0, 0, 2, 2, 60),
    ]


def test_merges_accumulate_until_full_reload(spark, warehouse):
    def make_batch(customer_id: int) -> DeliveredLines:
        lines = as_file_lines(
            {schemas.SALES: [make_order_line(customer_id, 1, 20240105, 1)]},
            damaged=False,
        )
        return DeliveredLines(create_df(spark, FILE_LINES, lines))

    def merge_batch(customer_id: int) -> list[int]:
        merges.merge_source(
            Run(warehouse), schemas.SALES, warehouse.raw, make_batch(customer_id)
        )
        return sorted(
            row.sls_cust_id for row in warehouse.live("sales").table("sales").collect()
        )

    load_bronze(Run(warehouse), make_batch(1))
    assert [merge_batch(2), merge_batch(3)] == [[1, 2], [1, 2, 3]]
    load_bronze(Run(warehouse), make_batch(4))
    assert merge_batch(5) == [4, 5]


@pytest.mark.parametrize(
    ("merge", "table"),
    [
        (queries.merge_customer_delivery, merges.CUSTOMER_TABLE),
        (queries.merge_product_versions, merges.PRODUCT_TABLE),
        (queries.merge_sales_delivery, merges.SALES_TABLE),
    ],
)
def test_merge_is_idempotent(spark, warehouse, messy, merge, table):
    merge(spark, messy, warehouse.folder.path)
    first_merge_rows = collect_sorted(warehouse.live(table).table(table))
    merge(spark, messy, warehouse.folder.path)
    assert collect_sorted(warehouse.live(table).table(table)) == first_merge_rows


@pytest.mark.parametrize(
    "merge", [queries.merge_customer_delivery, queries.merge_product_versions]
)
def test_merge_with_empty_source_and_target_returns_no_rows(spark, empty, merge):
    assert merge(spark, empty).count() == 0
