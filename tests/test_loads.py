"""Test the tables written by full reloads and the data visible to readers after a failure."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, substring_index

from starmart import schemas
from starmart.model.reports import get_top_report_rows
from starmart.plans import drills, layers, queries, summaries
from starmart.plans.refresh import refresh_warehouse
from starmart.plans.run import LoadError, Run
from starmart.sources.extracts import BUSINESS_TIME, FILE_LINES, Extracts
from starmart.sources.files import SourceFiles
from starmart.warehouse import LOAD_TIMESTAMP_COLUMN, Warehouse
from tests.made_up import as_file_lines, customer, make_order_line, product
from tests.support import (
    assert_same_rows,
    clean_reader,
    collect_sorted,
    run_reference_sql,
    write_extracts,
    write_source_files,
)

CLEAN_STATEMENTS = {
    schemas.CUSTOMERS: "silver_customers",
    schemas.PRODUCTS: "silver_products",
    schemas.SALES: "silver_sales",
    schemas.DEMOGRAPHICS: "silver_demographics",
    schemas.LOCATIONS: "silver_locations",
}

SAMPLE_TABLES = {
    schemas.CUSTOMERS: [customer(1), customer(2)],
    schemas.PRODUCTS: [product(1)],
    schemas.SALES: [
        make_order_line(1, 1, 20220105, 10),
        make_order_line(2, 1, 20230105, 20),
    ],
}
UPDATED_TABLES = SAMPLE_TABLES | {
    schemas.CUSTOMERS: [customer(2)],
    schemas.SALES: [make_order_line(2, 1, 20240105, 70)],
}


def cells(rows: list[tuple], value) -> int:
    return sum(row.count(value) for row in rows)


@pytest.fixture(scope="module")
def source_folder(tmp_path_factory, messy_tables) -> str:
    return write_source_files(
        tmp_path_factory.mktemp("delivery"), messy_tables[FILE_LINES]
    )


@pytest.fixture(scope="module")
def refreshed(spark, source_folder, tmp_path_factory) -> Warehouse:
    """A warehouse that has been refreshed twice from the same files."""
    warehouse_path = str(tmp_path_factory.mktemp("refreshed"))
    refresh_warehouse(spark, source_folder, warehouse_path, datetime(2020, 1, 1))
    return refresh_warehouse(spark, source_folder, warehouse_path, BUSINESS_TIME)


def test_repeated_refresh_matches_single_load(refreshed, messy):
    for table in schemas.RAW_SCHEMAS:
        assert refreshed.raw(table).schema == schemas.RAW_SCHEMAS[table]
        assert_same_rows(
            refreshed.raw(table), run_reference_sql(messy, f"delivered_{table}")
        )
    for table, statement in CLEAN_STATEMENTS.items():
        expected = [
            (*row, BUSINESS_TIME)
            for row in run_reference_sql(messy, statement, on_delivery=True)
        ]
        assert_same_rows(refreshed.silver.table(table), expected)
    for table, schema in schemas.STAR_SCHEMAS.items():
        stored_df = refreshed.gold.table(table)
        assert stored_df.schema.simpleString() == schema.simpleString()
        assert_same_rows(stored_df, run_reference_sql(messy, table, on_delivery=True))


def test_malformed_lines_are_quarantined_with_file_position(refreshed, messy):
    quarantine_df = refreshed.raw(schemas.QUARANTINE)
    relative_path = substring_index("file_name", "/", -2)
    assert_same_rows(
        quarantine_df.withColumn("file_name", relative_path),
        run_reference_sql(messy, "bronze_rejects"),
    )


def test_bronze_summary(refreshed, messy):
    reject_table_names = [row[2] for row in run_reference_sql(messy, "bronze_rejects")]
    expected = [
        (
            table,
            column,
            len(values),
            reject_table_names.count(table),
            values.count(None),
            len({*values} - {None}),
        )
        for table, schema in schemas.RAW_SCHEMAS.items()
        for column, values in zip(
            schema.names, zip(*run_reference_sql(messy, f"delivered_{table}"))
        )
    ]
    assert_same_rows(summaries.bronze_summary(refreshed), expected)


def test_top_report_rows_are_ranked_by_sales(refreshed, messy):
    top_rows = (
        get_top_report_rows(refreshed.star(), count=3)
        .orderBy("report", "position")
        .collect()
    )
    for report, sales_index in (("customers", 9), ("products", 10)):
        rows = run_reference_sql(messy, f"report_{report}", on_delivery=True)
        expected = sorted(
            rows,
            key=lambda row: (
                row[sales_index] is None,
                -(row[sales_index] or 0),
                row[0],
            ),
        )[:3]
        actual = [
            (row.entity_key, row.total_sales)
            for row in top_rows
            if row.report == report
        ]
        assert actual == [(row[0], row[sales_index]) for row in expected]


def test_header_only_files_produce_empty_tables(spark, tmp_path):
    folder = write_source_files(tmp_path / "in", as_file_lines({}, damaged=False))
    warehouse = refresh_warehouse(spark, folder, str(tmp_path / "warehouse"))
    assert [row[2:] for row in summaries.bronze_summary(warehouse).collect()] == [
        (0, 0, 0, 0)
    ] * 32
    assert {row[1:] for row in summaries.gold_summary(warehouse).collect()} == {
        (0, 0, None, None, None)
    }


def test_restart_skips_completed_layers_and_audits_both_attempts(
    warehouse, source_folder, messy
):
    counts_df = drills.restart_drill(warehouse, source_folder, BUSINESS_TIME)
    expected = run_reference_sql(messy, "stored_row_counts", on_delivery=True)
    assert_same_rows(
        counts_df,
        [
            (layer, table, count if layer == "bronze" else 0, count)
            for layer, table, count in expected
        ],
    )

    steps = warehouse.audit().orderBy("started_at").collect()
    first_run, second_run = (
        [step for step in steps if step.run_id == steps[index].run_id]
        for index in (0, -1)
    )
    assert {step.layer for step in first_run if step.error} == {"silver"}
    assert all(
        step.error.startswith("PlannedOutage") for step in first_run if step.error
    )
    assert [step.step for step in second_run if step.layer == "bronze"] == [
        "find_files"
    ]
    assert set(expected) <= {(step.layer, step.step, step.rows) for step in steps}
    assert all(step.seconds >= 0 for step in steps)


def test_restart_reloads_bronze_when_source_files_change(spark, warehouse, tmp_path):
    folder = write_source_files(
        tmp_path / "in", as_file_lines(SAMPLE_TABLES, damaged=False)
    )
    with pytest.raises(LoadError, match="Loading gold failed"):
        refresh_warehouse(
            spark, folder, warehouse.folder.path, None, drills.inject_outage("gold")
        )
    Path(folder, "cust_info_late.csv").write_text("header\n3,K3,Cy,Do,S,F,\n")
    refresh_warehouse(spark, folder, warehouse.folder.path)
    assert collect_sorted(warehouse.star().customers("customer_id")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_corrupt_file_fails_refresh_with_file_name_in_error(spark, warehouse, tmp_path):
    folder = write_source_files(
        tmp_path / "in", as_file_lines(SAMPLE_TABLES, damaged=False)
    )
    # Simulate a corrupt file: the content is not a valid gzip stream.
    Path(folder, "sales_details_9.csv.gz").write_bytes(b"not compressed")
    with pytest.raises(
        LoadError, match=r"bronze failed at(?s:.*)sales_details_9.csv.gz"
    ):
        refresh_warehouse(spark, folder, warehouse.folder.path)
    assert warehouse.bronze.current().tables == {}


def test_silver_load_summary(spark, warehouse, messy, messy_tables):
    summary_df = queries.load_silver(spark, messy, warehouse.folder.path)
    clean_tables = {
        table: run_reference_sql(messy, statement)
        for table, statement in CLEAN_STATEMENTS.items()
    }
    clean_tables[schemas.CATEGORIES] = messy_tables[schemas.CATEGORIES]
    expected = [
        (
            name,
            len(messy_tables[name]),
            len(rows),
            cells(rows, None),
            cells(rows, "n/a"),
        )
        for name, rows in clean_tables.items()
    ]
    assert_same_rows(summary_df.drop(LOAD_TIMESTAMP_COLUMN, "load_seconds"), expected)
    assert all(
        row[-2] == BUSINESS_TIME and row.load_seconds > 0
        for row in summary_df.collect()
    )


def test_gold_load_summary(spark, messy):
    summary_df = queries.load_gold(spark, messy)
    expected = []
    for table in schemas.STAR_SCHEMAS:
        rows = run_reference_sql(messy, table)
        if table == schemas.FACT_SALES:
            metrics = None, None, sum(row[6] or 0 for row in rows)
        else:
            metrics = min(row[0] for row in rows), max(row[0] for row in rows), None
        expected.append((table, len(rows), cells(rows, None), *metrics))
    assert_same_rows(
        summary_df.filter("load_seconds > 0").drop("load_seconds"), expected
    )


def test_audit_records_row_counts_for_all_tables(spark, messy):
    steps_df = queries.load_audit(spark, messy).filter("error IS NULL AND seconds > 0")
    expected = [
        *run_reference_sql(messy, "stored_row_counts"),
        ("gold", "key_rules", None),
    ]
    assert_same_rows(steps_df.select("layer", "step", "rows"), expected)


def test_failed_gold_reload_rolls_back_and_retry_replaces_tables(spark, messy):
    expected = []
    for phase, on_delivery in (("first", False), ("failed", False), ("retried", True)):
        for table in schemas.STAR_SCHEMAS:
            rows = run_reference_sql(messy, table, on_delivery)
            total_sales = (
                sum(row[6] or 0 for row in rows)
                if table == schemas.FACT_SALES
                else None
            )
            expected.append((phase, table, len(rows), total_sales))
    assert_same_rows(queries.gold_reload_rollback(spark, messy), expected)


def test_views_reflect_only_successful_loads_of_their_warehouse(
    spark, warehouse, tmp_path
):
    def collect_report() -> list[tuple]:
        return collect_sorted(
            spark.sql("SELECT customer_number, total_sales FROM report_customers")
        )

    layers.load_gold(Run(warehouse), clean_reader(spark, SAMPLE_TABLES))
    warehouse.register_views()
    updated_reader = Extracts(
        spark, write_extracts(tmp_path / "later", UPDATED_TABLES)
    ).clean

    def read_with_task_failure(name: str):
        error_expr = expr("bigint(raise_error(concat('lost ', sls_ord_num)))")
        return updated_reader(name).withColumns(
            {"sls_sales": error_expr} if name == schemas.SALES else {}
        )

    with pytest.raises(LoadError, match="failed at fact_sales"):
        layers.load_gold(Run(warehouse), read_with_task_failure)
    layers.load_gold(Run(Warehouse(spark)), updated_reader)
    assert collect_report() == [("K1", 10), ("K2", 20)]
    layers.load_gold(Run(warehouse), updated_reader)
    assert collect_report() == [("K2", 70)]


def test_load_raw_table_overwrites_only_target_table(
    spark, warehouse, source_folder, messy
):
    files = SourceFiles.find(spark, source_folder)
    for table in (schemas.SALES, schemas.LOCATIONS, schemas.LOCATIONS):
        stored_df = layers.load_raw_table(Run(warehouse), files, table)
        assert stored_df.schema == schemas.RAW_SCHEMAS[table]
    for table in (schemas.SALES, schemas.LOCATIONS):
        assert_same_rows(
            warehouse.raw(table), run_reference_sql(messy, f"delivered_{table}")
        )


def test_shared_views_expose_only_successful_reloads_to_other_sessions(
    spark, warehouse
):
    initial_reader = clean_reader(spark, SAMPLE_TABLES)
    updated_reader = clean_reader(spark, UPDATED_TABLES)
    actual_df = drills.shared_views_drill(warehouse, initial_reader, updated_reader)
    old_metrics = (30, date(2023, 1, 5))
    new_metrics = (70, date(2024, 1, 5))
    assert_same_rows(
        actual_df,
        [
            row
            for phase, row_count, metrics in (
                ("first", 2, old_metrics),
                ("failed", 2, old_metrics),
                ("retried", 1, new_metrics),
            )
            for row in (
                (phase, "report.customers", "New", row_count, *metrics),
                (phase, "report.products", "Low-Performer", 1, *metrics),
                (phase, "gold.fact_sales", None, row_count, *metrics),
            )
        ],
    )
    tables = spark.newSession().catalog.listTables(f"{warehouse.shared_prefix()}report")
    assert [table.name for table in tables if table.tableType == "VIEW"] == [
        "customers",
        "products",
    ]


def test_strict_refresh_fails_and_reports_all_invalid_dates(spark, warehouse, tmp_path):
    overrides = {"sls_ord_num": "A", "sls_ship_dt": -2024011, "sls_due_dt": 202401011}
    tables = SAMPLE_TABLES | {
        schemas.SALES: [
            make_order_line(1, 1, 20240230, 1, **overrides),
            make_order_line(1, 1, 0, 1),
        ]
    }
    folder = write_source_files(tmp_path / "in", as_file_lines(tables, damaged=False))
    with pytest.raises(LoadError, match="2 dates are impossible") as exc_info:
        refresh_warehouse(spark, folder, warehouse.folder.path, strict=True)
    assert collect_sorted(exc_info.value.__cause__.dates) == [
        ("A", "P1", 1, "sls_order_dt", 20240230),
        ("A", "P1", 1, "sls_ship_dt", -2024011),
    ]
    assert warehouse.silver.current().tables == warehouse.gold.current().tables == {}

    valid_folder = write_extracts(tmp_path / "sound", SAMPLE_TABLES)
    assert (
        queries.strict_date_gate(spark, valid_folder, warehouse.folder.path).collect()
        == []
    )
    assert warehouse.clean(schemas.SALES).count() == 2
