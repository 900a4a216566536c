"""Tests that incremental merges stay consistent, match a full reload and write only changed data."""

from datetime import datetime
from pathlib import Path

from starmart import schemas
from starmart.analysis.queries import historical_margin
from starmart.cli import main
from starmart.model.cleaning import clean_tables
from starmart.model.star import DerivedStar
from starmart.plans import increments, queries
from starmart.plans.comparison import diff_stars
from starmart.quality.gold import star_summary
from starmart.sources.extracts import BUSINESS_DATE, FILE_LINES
from tests.made_up import as_file_lines, customer, make_order_line, product
from tests.support import (
    assert_same_rows,
    collect_sorted,
    build_test_star,
    write_extracts,
    write_source_files,
)


def test_apply_delivery_updates_star_and_is_idempotent(spark, warehouse, tmp_path):
    existing = {
        schemas.CUSTOMERS: [customer(1), customer(2)],
        schemas.LOCATIONS: [
            ("K-1", "DE"),
            ("k1 ", "Norway"),
            ("K2", "US"),
            (None, "DE"),
        ],
        schemas.PRODUCTS: [product(1), product(7)],
        schemas.SALES: [
            make_order_line(1, 1, 20240105, 10),
            make_order_line(3, 2, 20230106, 20),
            make_order_line(2, 7, 0, 5),
        ],
    }
    stale_record = customer(2, cst_gndr="M", cst_create_date=None)
    delivery = {
        schemas.CUSTOMERS: [
            customer(3, cst_gndr=None),
            customer("not a number"),
            stale_record,
        ],
        schemas.LOCATIONS: [("K1", "Chile"), (None, "Peru")],
        schemas.DEMOGRAPHICS: [("NASK3", None, "male")],
        schemas.CATEGORIES: [("CY_RD", "Cycles", "Racers", "Yes")],
        schemas.PRODUCTS: [product(2), product(7, prd_key="CY-RD-renamed")],
        schemas.SALES: [
            make_order_line(1, 1, 20240105, 15),
            make_order_line(2, 2, 20240207, 30),
        ],
    }
    folder = write_extracts(
        tmp_path / "in", existing | {FILE_LINES: as_file_lines(delivery, False)}
    )
    for _ in range(2):
        queries.apply_delivery(spark, folder, warehouse.folder.path)
        columns = (
            "customer_key",
            "customer_id",
            "country",
            "gender",
            "category",
            "sales_amount",
        )
        assert collect_sorted(warehouse.star().lines(*columns)) == [
            (1, 1, "Chile", "Female", "Cycles", 15),
            (3, 2, "United States", "Female", "Cycles", 30),
            (3, 2, "United States", "Female", None, 5),
            (4, 3, None, "Male", "Cycles", 20),
        ]
    assert warehouse.clean(schemas.LOCATIONS).count() == 3
    assert collect_sorted(warehouse.raw(schemas.QUARANTINE).select("reason")) == [
        ("bad_value",)
    ]


def test_partition_scan_skips_months_present_in_delivery(
    spark, warehouse, tmp_path, monkeypatch
):
    scanned_partitions = set()
    partitions_of = increments.partitions_of

    def spy_partitions_of(df, partitioning):
        files = (
            name for name in df.inputFiles() if f"/silver/{schemas.SALES}/" in name
        )
        scanned_partitions.update(Path(name).parent.name for name in files)
        return partitions_of(df, partitioning)

    monkeypatch.setattr(increments, "partitions_of", spy_partitions_of)
    moved_order = {"sls_ord_num": "moved"}
    existing = {
        schemas.SALES: [
            make_order_line(1, 1, 20240105, 10),
            make_order_line(1, 1, 20230106, 20, **moved_order),
        ]
    }
    delivery = as_file_lines(
        {schemas.SALES: [make_order_line(1, 1, 20240107, 30, **moved_order)]}, False
    )
    folder = write_extracts(tmp_path / "in", existing | {FILE_LINES: delivery})
    queries.apply_delivery(spark, folder, warehouse.folder.path)
    assert scanned_partitions == {"dwh_month=202301"}
    assert collect_sorted(warehouse.star().lines("sales_amount")) == [(10,), (30,)]


def test_merge_of_dirty_data_matches_full_reload(spark, warehouse, messy):
    queries.apply_delivery(spark, messy, warehouse.folder.path)
    read_reloaded = clean_tables(warehouse.raw, BUSINESS_DATE)
    for table in schemas.RAW_SCHEMAS:
        assert_same_rows(warehouse.clean(table), read_reloaded(table))
    assert diff_stars(warehouse.star(), DerivedStar(warehouse.clean)).collect() == []


def test_totals_stay_consistent_across_refresh_merge_ingest_and_reload(
    spark, warehouse, tmp_path
):
    location = warehouse.folder.path
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def write_delivery(
        name: str, customers: list[tuple], sales: list[tuple], **extra_tables
    ) -> str:
        tables = {schemas.CUSTOMERS: customers, schemas.SALES: sales, **extra_tables}
        return write_source_files(tmp_path / name, as_file_lines(tables, damaged=False))

    def assert_total_sales(total: int) -> None:
        summary_df = star_summary(warehouse.star(), warehouse.clean(schemas.SALES))
        metrics = {name: value for name, value, _ in summary_df.collect()}
        assert (
            metrics["row_diff"],
            metrics["sales_diff"],
            metrics["gold_total_sales"],
        ) == (0, 0, total)
        assert (
            warehouse.gold.current().tables[schemas.FACT_SALES].totals["Line Amounts"]
            == total
        )
        assert (
            sum(row.total_sales for row in warehouse.report_view("customers").collect())
            == total
        )

    sales = [
        make_order_line(10, 1, 20230105, 100),
        make_order_line(10, 1, 20240105, 150),
    ]
    products = {schemas.PRODUCTS: [product(1)]}
    landing_dir = write_delivery(
        "landing", [customer(10), customer("x")], sales, **products
    )
    assert main(["refresh", landing_dir, location]) == 0
    old_files = set(
        warehouse.star().lines("sales_amount", "country", "cost").inputFiles()
    )

    staged_before = set(checkpoint_dir.glob("staged-*"))
    assert (
        main(
            [
                "merge",
                write_delivery(
                    "a", [customer(5)], [make_order_line(5, 1, 20240207, 1000)]
                ),
                location,
            ]
        )
        == 0
    )
    assert set(checkpoint_dir.glob("staged-*")) == staged_before
    assert_total_sales(1250)
    assert old_files < set(
        warehouse.star().lines("sales_amount", "country", "cost").inputFiles()
    )
    assert collect_sorted(
        warehouse.star().customers("customer_key", "customer_id")
    ) == [(1, 10), (2, 5)]

    write_delivery("landing/late", [], [make_order_line(10, 1, 20240309, 7)])
    assert main(["ingest", landing_dir, location]) == 0
    correction_dir = write_delivery(
        "b", [customer("y")], [make_order_line(5, 1, 20240207, 900)]
    )
    assert main(["merge", correction_dir, location]) == 0
    assert_total_sales(1157)
    assert warehouse.raw(schemas.QUARANTINE).count() == 2
    assert (
        sum(row.costed_sales for row in historical_margin(spark, location).collect())
        == 1157
    )

    for layer in ("silver", "gold"):
        assert main(["load", layer, location]) == 0
    assert_total_sales(1157)


def test_diff_stars_ignores_surrogate_key_changes(spark):
    before = {
        schemas.CUSTOMERS: [customer(2), customer(3)],
        schemas.PRODUCTS: [product(1), product(2)],
        schemas.SALES: [make_order_line(2, 1, 20240101, 5)] * 3
        + [make_order_line(3, 1, 20240102, 6)],
    }
    after = {
        schemas.CUSTOMERS: [customer(1), customer(2), customer(3, cst_lastname="bo")],
        schemas.PRODUCTS: [product(1), product(3, prd_start_dt=datetime(2019, 1, 1))],
        schemas.SALES: [
            *before[schemas.SALES][2:],
            make_order_line(9, 9, 0, 1, sls_ord_num=None),
        ],
    }
    assert collect_sorted(
        diff_stars(build_test_star(spark, before), build_test_star(spark, after))
    ) == [
        ("dim_customers", "1", "added", 0, 1, 0, 1),
        ("dim_customers", "3", "changed", 1, 1, 1, 1),
        ("dim_products", "P2", "removed", 1, 0, 1, 0),
        ("dim_products", "P3", "added", 0, 1, 0, 1),
        ("fact_sales", "O2-20240101", "changed", 3, 1, 2, 0),
        ("fact_sales", None, "added", 0, 1, 0, 1),
    ]
