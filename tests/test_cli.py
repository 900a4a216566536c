"""End-to-end CLI tests, from the initial load to an incremental merge."""

import shutil
from pathlib import Path

import pytest

from starmart import schemas
from starmart.cli import _SORT_COLUMNS, main, named_queries
from starmart.warehouse import Warehouse
from tests.made_up import as_file_lines, customer, make_order_line, product
from tests.support import collect_sorted, write_source_files

SAMPLE_TABLES = {
    schemas.CUSTOMERS: [customer(1, cst_lastname="Núñez"), customer(2)],
    schemas.PRODUCTS: [product(1)],
    schemas.SALES: [
        make_order_line(1, 1, 20230105, 1111),
        make_order_line(2, 1, 20240105, 2222),
    ],
}


def write_delivery(folder, tables) -> str:
    return write_source_files(folder, as_file_lines(tables, damaged=False))


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("cli")
    assert (
        main(
            [
                "refresh",
                write_delivery(root / "in", SAMPLE_TABLES),
                str(root / "warehouse"),
            ]
        )
        == 0
    )
    return str(root / "warehouse")


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (["query", "top_customers", "{}"], "Núñez"),
        (["sql", "{}", "SELECT sum(total_sales) FROM report_customers"], "3333"),
        (
            [
                "measure",
                "{}",
                "gross_profit",
                "--by",
                "gender",
                "--where",
                "order_year=2024",
            ],
            "2212",
        ),
        (
            [
                "query",
                "monthly_sales",
                "{}",
                "--order-by",
                "total_sales",
                "--rows",
                "1",
            ],
            "1111",
        ),
        (["query", "revenue_by_customer", "{}", "--rows", "1"], "2222"),
        (
            ["query", "monthly_sales_trend", "{}", "--where", "year_month=2024-01"],
            "3333",
        ),
        (
            [
                "query",
                "order_detail",
                "{}",
                "--customer-key",
                "1",
                "--where",
                "cost=10",
            ],
            "1111",
        ),
        (["share", "{}", "--prefix", "shop_"], "shop_report"),
        (["check", "{}", "--expect", "gold_total_sales=3333"], "3333  ok"),
        (["load", "dashboard", "{}"], "Products Without Sales"),
        (["audit", "{}"], "key_rules"),
        (["unused", "{}"], ""),
        (["list"], "cohort_retention"),
    ],
)
def test_commands_succeed_on_loaded_warehouse(location, capsys, command, shown):
    assert main([argument.format(location) for argument in command]) == 0
    assert shown in capsys.readouterr().out


def test_check_fails_on_control_total_mismatch(location):
    assert main(["check", location, "--expect", "gold_total_sales=3334"]) == 1


def test_query_exports_result_to_csv(spark, location, tmp_path):
    output_path = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "cost_bands",
                location,
                "--output",
                output_path,
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert collect_sorted(spark.read.csv(output_path, header=True)) == [
        ("Below 100", "1")
    ]


def test_merge_upserts_later_delivery(spark, location, tmp_path):
    warehouse_copy = str(shutil.copytree(location, tmp_path / "warehouse"))
    delivery = {
        schemas.CUSTOMERS: [customer(3)],
        schemas.SALES: [make_order_line(2, 1, 20240105, 5)],
    }
    assert (
        main(["merge", write_delivery(tmp_path / "in", delivery), warehouse_copy]) == 0
    )
    warehouse = Warehouse(spark, warehouse_copy)
    assert collect_sorted(warehouse.clean(schemas.SALES).select("sls_sales")) == [
        (1111,),
        (5,),
    ]
    assert collect_sorted(warehouse.star().lines("sales_amount")) == [(1111,), (5,)]


def test_new_files_are_ingested_once_and_compacted(spark, tmp_path):
    location = str(tmp_path / "warehouse")
    landing_dir = tmp_path / "landing zone"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_before = set(checkpoint_dir.glob("staged-*"))
    for day, customer_id in (("monday", 1), ("tuesday", 2)):
        write_delivery(
            landing_dir / day,
            {schemas.CUSTOMERS: [customer(customer_id), customer("x")]},
        )
        assert main(["ingest", str(landing_dir), location]) == 0
    (landing_dir / "notes.txt").write_text("not a source")
    assert main(["ingest", str(landing_dir), location]) == 0
    assert set(checkpoint_dir.glob("staged-*")) == staged_before

    assert main(["compact", location]) == 0
    bronze = Warehouse(spark, location).bronze
    assert len(bronze.current().tables[schemas.CUSTOMERS].folders) == 1
    assert collect_sorted(bronze.table(schemas.CUSTOMERS)) == [customer(1), customer(2)]
    assert (
        collect_sorted(bronze.table(schemas.QUARANTINE).select("reason"))
        == [("bad_value",)] * 2
    )


def test_into_option_persists_stream_and_rejects_read_only_query(
    spark, sample, tmp_path
):
    assert (
        main(["query", "stream_customer_segments", sample, "--into", str(tmp_path)])
        == 0
    )
    assert Warehouse(spark, tmp_path).live("customer_segments").current().number == 1
    with pytest.raises(SystemExit, match="stores nothing"):
        main(["query", "cost_bands", sample, "--into", str(tmp_path)])


def test_exit_codes_distinguish_failed_checks_from_failed_jobs(spark, tmp_path, capsys):
    location = str(tmp_path / "warehouse")
    assert main(["load", "silver", location]) == 2
    assert "is not published" in capsys.readouterr().err
    source = write_delivery(tmp_path / "in", SAMPLE_TABLES | {schemas.CUSTOMERS: []})
    for layer in ("bronze", "silver", "gold"):
        assert main(["load", layer, location, "--source", source]) == 0
    assert main(["check", location]) == 1
    assert capsys.readouterr().out.count("FAILED") == 1


def test_default_sort_columns_exist(spark, location):
    for name, column in _SORT_COLUMNS.items():
        assert column in named_queries()[name](spark, location).columns


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in named_queries().values())
