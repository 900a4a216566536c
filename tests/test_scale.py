"""Query plan properties required for the jobs to scale to a large cluster."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from starmart import schemas
from starmart.analysis import revenue, trends
from starmart.dashboard.cross_check import cross_check_reports
from starmart.dashboard.drillthrough import (
    compute_monthly_sales_per_entity,
    order_detail,
)
from starmart.dashboard.measures import evaluate_measures, slice_star
from starmart.dashboard.overview import (
    compute_executive_kpis,
    leaderboards,
    slicer_measures,
)
from starmart.model.cleaning import clean_tables
from starmart.model.dimensions import customer_members
from starmart.model.facts import FACT_COLUMNS, build_fact
from starmart.model.reports import customer_report, product_report
from starmart.model.star import CUSTOMER_IDENTITY, DerivedStar
from starmart.operators import joins
from starmart.plans import comparison
from starmart.plans.layers import write_fact
from starmart.quality.gold import find_orphan_keys
from starmart.quality.silver import SilverChecks, find_sales_date_violations
from starmart.schemas import TableReader
from starmart.sources.extracts import BUSINESS_DATE, Extracts
from starmart.sources.lines import parse_accepted_lines, rejected_lines, with_verdict
from tests.made_up import customer, make_order_line, product
from tests.support import (
    assert_same_rows,
    create_df,
    build_test_star,
    run_reference_sql,
    write_extracts,
)

ROW_COUNT = 24_000

# Thresholds scaled down so that small tables get the same query plans as large ones.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffles(plan):
    def get_shuffle_row_counts(df: DataFrame) -> list[float]:
        """Run a query and return the row count of each shuffle stage."""
        df.collect()
        return list(
            map(float, re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan(df)))
        )

    return get_shuffle_row_counts


@pytest.fixture(scope="module")
def busy_shop(tmp_path_factory) -> str:
    """Synthetic extracts with few customers, large orders, and sales skewed to seven products."""
    product_ids = (i % 7 if i % 20 else i // 20 for i in range(ROW_COUNT))
    tables = {
        schemas.CUSTOMERS: [customer(customer_id) for customer_id in range(1, 40)],
        schemas.LOCATIONS: [("K1", "DE"), ("K1", "US")],
        schemas.PRODUCTS: [
            *map(product, range(1, 2000)),
            product(2000, prd_key="CY-GV-P3"),
        ],
        schemas.SALES: [
            make_order_line(i % 40, product_id, 20240105, i + 1)
            for i, product_id in enumerate(product_ids)
        ],
    }
    return write_extracts(tmp_path_factory.mktemp("busy"), tables)


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash("*"))
    )
    row_counts = [row_count for _, row_count, _ in partition_stats_df.collect()]
    return max(row_counts) / sum(row_counts)


def make_skewed_tables(spark, hot_table: str) -> TableReader:
    """Build synthetic cleaned tables in which a third of the rows in `hot_table` have key 0."""

    def make_raw_table(name: str) -> DataFrame:
        key_expr = "if(id % 3 = 0, 0, id)" if name == hot_table else "id"
        text_expr = "md5(string(id))"
        exprs_by_table = {
            schemas.CUSTOMERS: [
                "id",
                f"'K' || {key_expr}",
                text_expr,
                "'B'",
                "'S'",
                "'F'",
                "NULL",
            ],
            schemas.PRODUCTS: [
                "id",
                f"'CY-RD-P' || {key_expr}",
                "'Item'",
                "1",
                "'R'",
                "NULL",
                "NULL",
            ],
            schemas.SALES: [
                text_expr,
                f"'P' || {key_expr}",
                key_expr,
                *["20240105"] * 3,
                *["1"] * 3,
            ],
            schemas.LOCATIONS: [f"'K' || {key_expr}", text_expr],
        }
        if name not in exprs_by_table:
            return create_df(spark, name, [])
        expr_field_pairs = zip(exprs_by_table[name], schemas.RAW_SCHEMAS[name])
        columns = (
            expr(sql).cast(field.dataType).alias(field.name)
            for sql, field in expr_field_pairs
        )
        return spark.range(0, ROW_COUNT, numPartitions=12).select(*columns)

    return clean_tables(make_raw_table, BUSINESS_DATE)


@pytest.mark.parametrize("column", ["customer_key", CUSTOMER_IDENTITY, "country"])
def test_skewed_customer_and_product_partitions_are_split(
    spark, settings, plan, column
):
    settings(LARGE_CLUSTER_SETTINGS)
    lines_df = DerivedStar(make_skewed_tables(spark, schemas.SALES)).lines(
        "order_number", column
    )
    assert len(lines_df.collect()) == ROW_COUNT
    assert plan(lines_df, "simple").count("skew=true") == 2
    assert max_partition_share(lines_df) < 0.15


def test_fact_load_uses_skew_joins(spark, settings, plan):
    settings(LARGE_CLUSTER_SETTINGS)
    read_clean = make_skewed_tables(spark, schemas.SALES)
    star = DerivedStar(read_clean)
    fact_df = build_fact(read_clean(schemas.SALES), star.customers(), star.products())
    assert len(fact_df.collect()) == ROW_COUNT
    assert plan(fact_df, "simple").count("skew=true") == 2


@pytest.mark.parametrize("hot_table", [schemas.CUSTOMERS, schemas.LOCATIONS])
def test_customer_number_join_handles_skew_on_either_side(
    spark, settings, monkeypatch, hot_table
):
    expected = customer_members(make_skewed_tables(spark, hot_table)).collect()
    settings(LARGE_CLUSTER_SETTINGS)
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    members_df = customer_members(make_skewed_tables(spark, hot_table))
    assert_same_rows(members_df, expected)
    assert max_partition_share(members_df) < 0.15


def test_derived_star_handles_skewed_erp_customer_key(spark, settings, monkeypatch):
    settings(LARGE_CLUSTER_SETTINGS)
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    star = DerivedStar(make_skewed_tables(spark, schemas.LOCATIONS))
    for df in (star.lines("order_number", "country"), star.subtotals("country")):
        assert df.where("country IS NOT NULL").count() == ROW_COUNT
        assert max_partition_share(df) < 0.15


def test_customer_or_product_point_lookup_can_skip_most_row_groups(
    spark, settings, warehouse
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"parquet.block.size": "4000"})
    key_exprs = {"customer_key": "pmod(xxhash64(id), 5000)", "product_key": "id % 997"}
    column_exprs = key_exprs | {"order_date": "DATE'2024-01-05'"}
    lines_df = spark.range(ROW_COUNT).selectExpr(
        *(f"{column_exprs.get(column, 1)} {column}" for column in FACT_COLUMNS)
    )
    stored_df = warehouse.gold.read(write_fact(warehouse.gold, lines_df))
    footers = [pq.read_metadata(file) for file in stored_df.inputFiles()]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    for key in key_exprs:
        column_stats = [
            row_group.column(FACT_COLUMNS.index(key)).statistics
            for row_group in row_groups
        ]
        assert (
            0
            < sum(stats.min <= 500 <= stats.max for stats in column_stats)
            < len(row_groups) / 4
        )


def test_results_are_unchanged_after_shuffle_output_loss(spark, settings, messy):
    """Simulate executor loss by unregistering one map output per shuffle, forcing recomputation."""
    settings(LARGE_CLUSTER_SETTINGS)
    lines_df = (
        Extracts(spark, messy)
        .star()
        .lines("product_name", CUSTOMER_IDENTITY, "sales_amount")
    )
    jvm_context = spark.sparkContext._jsc.sc()
    first_shuffle_id = jvm_context.newShuffleId()
    expected = lines_df.collect()

    map_output_tracker = jvm_context.env().mapOutputTracker()
    block_manager = jvm_context.env().blockManager()
    shuffle_ids = list(
        filter(
            map_output_tracker.containsShuffle,
            range(first_shuffle_id, jvm_context.newShuffleId()),
        )
    )
    for shuffle_id in shuffle_ids:
        map_output_tracker.unregisterMapOutput(
            shuffle_id, 0, block_manager.blockManagerId()
        )
    assert len(shuffle_ids) > 5
    assert_same_rows(lines_df.collect(), expected)


def test_sales_cleaning_and_line_validation_do_not_shuffle(spark, sample, plan):
    extracts = Extracts(spark, sample)
    assert "Exchange" not in plan(extracts.clean(schemas.SALES))
    assert "Exchange" not in plan(with_verdict(extracts.delivery()))


def test_per_row_codegen_stays_below_jit_method_size_limit(spark, sample, plan):
    extracts = Extracts(spark, sample)
    checks = SilverChecks(extracts.raw, extracts.clean, BUSINESS_DATE)
    for df in (
        rejected_lines(extracts.delivery()),
        parse_accepted_lines(extracts.delivery(), schemas.SALES),
        find_sales_date_violations(extracts.raw(schemas.SALES)),
        checks.offending_rows("sales_date_order"),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))
        assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize(
    "analysis",
    [customer_report, product_report, leaderboards, order_detail, trends.monthly_sales],
)
def test_plans_have_no_forced_broadcast_cross_join_or_python_udf(
    settings, sample_warehouse, plan, analysis
):
    settings(LARGE_CLUSTER_SETTINGS)
    physical_plan = plan(analysis(sample_warehouse.star()))
    assert not re.search(
        "Broadcast|CartesianProduct|NestedLoop|Python|Pandas", physical_plan
    )


def test_unused_tables_and_columns_are_pruned(sample_warehouse, plan):
    physical_plan = plan(revenue.items_by_country(sample_warehouse.star()))
    assert re.findall("ReadSchema: (.*)", physical_plan) == [
        "struct<customer_key:bigint,quantity:int>",
        "struct<customer_key:bigint,country:string>",
    ]


def test_order_lines_are_aggregated_before_dimension_join(
    settings, sample_warehouse, plan
):
    settings(LARGE_CLUSTER_SETTINGS)
    physical_plan = plan(sample_warehouse.star().sales_by("category"), "simple")
    assert re.search(
        r"Join(?s:.*)partial_sum\(sales_amount(?s:.*)FileScan", physical_plan
    )


def test_slicer_and_drillthrough_filters_are_pushed_down(sample_warehouse, plan):
    star = sample_warehouse.star()
    for selection in (
        {"order_year": [2024]},
        {"calendar_year": [2024]},
        {"month_number": [6]},
    ):
        sales_df = evaluate_measures(star, ["total_sales"], ["country"], selection)
        for df in (compute_executive_kpis(star, selection), sales_df):
            assert re.search(r"PartitionFilters: \[.*dwh_month", plan(df))
    assert (
        plan(order_detail(star, customer_key=7)).count("EqualTo(customer_key,7)") == 2
    )


@pytest.mark.parametrize(
    "selection",
    [
        {"order_year": [2024]},
        {"year_month": ["2024-02"]},
        {"month_start": [date(2024, 12, 1)]},
    ],
)
def test_date_slicers_are_pushed_down_to_raw_sales_scan(spark, sample, plan, selection):
    extracts = Extracts(spark, sample)
    for start_date, analysis in [
        (20230101, lambda star: compute_executive_kpis(star, selection)),
        (
            20240101,
            lambda star: evaluate_measures(star, ["total_sales"], selection=selection),
        ),
        (
            20240101,
            lambda star: slice_star(star, selection).lines(
                "order_number", "order_date"
            ),
        ),
    ]:
        pruned_df = analysis(extracts.star())
        assert f"GreaterThanOrEqual(sls_order_dt,{start_date})" in plan(pruned_df)
        assert "LessThanOrEqual(sls_order_dt,20241231)" in plan(pruned_df)
        assert_same_rows(pruned_df, analysis(DerivedStar(extracts.clean)).collect())


def test_slicers_without_order_year_do_not_push_down_date_range(spark, sample, plan):
    star = Extracts(spark, sample).star()
    shipped_df = evaluate_measures(
        star, ["total_sales"], [], {"calendar_year": [2024]}, "shipping_date"
    )
    for df in (shipped_df, compute_executive_kpis(star, {"month_number": [6]})):
        assert "OrEqual(sls_order_dt" not in plan(df)


def test_leaderboards_apply_window_group_limit_before_shuffle(sample_warehouse, plan):
    assert re.search(
        r"row_number\(\), 10, Partial", plan(leaderboards(sample_warehouse.star()))
    )


def test_order_detail_joins_hot_products_without_shuffle(
    spark, settings, busy_shop, shuffles
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    lines_df = order_detail(Extracts(spark, busy_shop).star())
    assert max(shuffles(lines_df)) < ROW_COUNT / 4
    assert_same_rows(lines_df, run_reference_sql(busy_shop, "order_detail"))


@pytest.mark.parametrize("report", [customer_report, product_report])
def test_report_distinct_counts_avoid_expand_operator(sample_warehouse, plan, report):
    assert "Expand" not in plan(report(sample_warehouse.star()))


def test_orphan_check_avoids_joining_or_shuffling_order_lines(
    spark, busy_shop, plan, shuffles
):
    orphans_df = find_orphan_keys(Extracts(spark, busy_shop).clean)
    assert "Join" not in plan(orphans_df)
    assert max(shuffles(orphans_df)) < ROW_COUNT / 4
    assert_same_rows(orphans_df, run_reference_sql(busy_shop, "check_orphans"))


def test_cross_check_avoids_joining_order_lines_per_side(
    spark, settings, busy_shop, shuffles
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    diff_df = cross_check_reports(Extracts(spark, busy_shop).star())
    assert max(shuffles(diff_df)) < ROW_COUNT / 4


def test_star_diff_counts_unmatched_orders_without_comparing_rows(
    spark, busy_shop, shuffles, monkeypatch
):
    sales = [
        make_order_line(2, 2, 20240105, 3),
        make_order_line(2, 2, 20240105, 4),
        make_order_line(2, 9, 0, 1, sls_ord_num=None),
    ]
    tables = {schemas.CUSTOMERS: [customer(2)], schemas.PRODUCTS: [product(2)]}
    stars = Extracts(spark, busy_shop).star(), build_test_star(
        spark, tables | {schemas.SALES: sales}
    )
    diff_df = comparison.diff_stars(*stars)
    assert max(shuffles(diff_df)) < ROW_COUNT / 4
    monkeypatch.setattr(comparison, "_MOST_ORDERS_TO_PICK_OUT", 0)
    assert_same_rows(diff_df, comparison.diff_stars(*stars))


def test_slicer_measures_avoid_joining_order_lines_per_count(
    spark, settings, busy_shop, shuffles
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    measures_df = slicer_measures(Extracts(spark, busy_shop).star())
    assert max(shuffles(measures_df)) < ROW_COUNT / 4
    assert_same_rows(measures_df, run_reference_sql(busy_shop, "slicer_measures"))
