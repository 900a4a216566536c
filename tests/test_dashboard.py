"""Tests for dashboard measures, slicers, drill-through and the persisted model."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit

from starmart import schemas
from starmart.dashboard import model
from starmart.dashboard.drillthrough import order_detail
from starmart.dashboard.measures import (
    AGGREGATES,
    FORMULAS,
    evaluate_measures,
    slice_star,
)
from starmart.dashboard.overview import compute_executive_kpis
from starmart.dashboard.pages import Dashboard
from starmart.dashboard.periods import (
    compute_daily_time_intelligence,
    compute_monthly_time_intelligence,
    compute_yearly_trend,
)
from starmart.dashboard.products import find_unsold_products
from starmart.dashboard.queries import approx_slicer_counts
from starmart.model.reports import customer_report
from starmart.plans.layers import load_gold, write_fact
from starmart.plans.run import LoadError, Run
from starmart.sql_statements import build_standalone_sql
from starmart.warehouse import Warehouse
from tests.made_up import CATEGORIES, customer, make_order_line, product
from tests.support import (
    STATEMENTS,
    assert_same_rows,
    clean_reader,
    connect_duckdb,
    collect_sorted,
    build_test_star,
)

SAMPLE_TABLES = {
    schemas.CUSTOMERS: [customer(1), customer(2, cst_gndr=None), customer(3)],
    schemas.LOCATIONS: [("K1", "DE"), ("K2", "")],
    schemas.PRODUCTS: [product(1), product(2, prd_line=None, prd_cost=30)],
    schemas.CATEGORIES: CATEGORIES,
    schemas.SALES: [
        make_order_line(1, 1, 20220101, 100),
        make_order_line(1, 1, 20231205, 40),
        make_order_line(1, 2, 20231205, 30, sls_quantity=2),
        make_order_line(2, 1, 20240120, 50, sls_ship_dt=20240402),
        make_order_line(None, 9, 0, 7, sls_ord_num=None),
    ],
}


@pytest.fixture(scope="module")
def shop(spark) -> Warehouse:
    warehouse = Warehouse(spark)
    load_gold(Run(warehouse), clean_reader(spark, SAMPLE_TABLES))
    return warehouse


@pytest.fixture(params=["stored", "derived"])
def star(request, spark, shop):
    return (
        shop.star()
        if request.param == "stored"
        else build_test_star(spark, SAMPLE_TABLES)
    )


def test_all_measures_without_slicers(star):
    assert evaluate_measures(star, [*AGGREGATES, *FORMULAS]).first().asDict() == {
        "total_sales": 257,
        "total_quantity": 6,
        "total_cost": 90,
        "line_count": 5,
        "total_orders": 4,
        "total_customers": 3,
        "first_order_date": date(2022, 1, 1),
        "last_order_date": date(2024, 1, 20),
        "gross_profit": 167,
        "profit_margin": 167 / 257,
        "avg_order_value": 257 / 4,
        "avg_selling_price": 257 / 6,
        "avg_sales_per_customer": 257 / 3,
        "lines_per_order": 5 / 4,
    }


def test_slicers_filter_on_display_labels(star):
    selection = {"country": ["Unknown", "Germany"], "order_year": [2023, 2024]}
    assert_same_rows(
        evaluate_measures(
            star, ["gross_profit"], ["country", "product_line"], selection
        ),
        [("Germany", "Road", 30), ("Germany", "Unknown", 0), ("Unknown", "Road", 40)],
    )


def test_quantity_slicer_filters_before_aggregation(star):
    result_df = evaluate_measures(
        star, ["total_sales"], ["category"], {"quantity": [2]}
    )
    assert collect_sorted(result_df) == [("Cycles", 60)]


def test_calendar_attributes_follow_date_role(star):
    group_by = ["calendar_year", "calendar_quarter"]
    weekdays = {"is_weekend": [False]}
    assert collect_sorted(
        evaluate_measures(star, ["total_sales"], group_by, weekdays)
    ) == [(2023, 4, 100)]
    shipped_df = evaluate_measures(
        star, ["total_sales"], group_by, weekdays, date_role="shipping_date"
    )
    assert collect_sorted(shipped_df) == [(2023, 4, 100), (2024, 2, 50)]


def test_analyses_run_on_sliced_star(star):
    sliced_star = slice_star(
        star, {"country": ["Germany"], "calendar_year": [2022, 2024]}
    )
    assert collect_sorted(
        customer_report(sliced_star).select("customer_key", "total_sales")
    ) == [(1, 100)]
    assert collect_sorted(
        find_unsold_products(sliced_star).select("product_number")
    ) == [("P2",)]


def test_unknown_measure_is_reported_in_error(shop):
    with pytest.raises(ValueError, match="Unknown measures: happiness"):
        evaluate_measures(shop.star(), ["total_sales", "happiness"])


def test_prior_period_measures_ignore_year_slicer(star):
    monthly_df = compute_monthly_time_intelligence(
        star, (), {"order_year": [2024], "product_line": ["Road"]}
    )
    assert collect_sorted(monthly_df) == [
        (date(2024, 1, 1), 50, 50, 190, 40, None, 0.25, None)
    ]


@pytest.fixture(scope="module")
def two_januaries(spark):
    """Build a star with sales of 100 in Jan 2023, 150 in Jan 2024 and 50 after the customer turns 30."""
    sales_by_date = {20230110: 100, 20240110: 150, 20240610: 50}
    tables = SAMPLE_TABLES | {
        schemas.DEMOGRAPHICS: [("K1", date(1994, 3, 1), "F")],
        schemas.SALES: [
            make_order_line(1, 1, date_key, amount)
            for date_key, amount in sales_by_date.items()
        ],
    }
    warehouse = Warehouse(spark)
    load_gold(Run(warehouse), clean_reader(spark, tables))
    return warehouse.star()


@pytest.mark.parametrize(
    "january",
    [
        {"year_month": ["2024-01"]},
        {"month_start": [date(2024, 1, 1)]},
        {"calendar_year": [2024], "month_short": ["Jan"]},
        {"order_year": [2024], "calendar_quarter": [1], "month_number": [1, 6]},
    ],
)
def test_time_intelligence_uses_history_outside_date_slicers(two_januaries, january):
    monthly_df = compute_monthly_time_intelligence(two_januaries, (), january)
    assert collect_sorted(monthly_df) == [
        (date(2024, 1, 1), 150, 150, 250, None, 100, None, 0.5)
    ]
    assert collect_sorted(compute_executive_kpis(two_januaries, january)) == [
        (150, 1, 1, 150.0, 100, 0.5)
    ]


def test_day_slicer_preserves_running_totals_and_is_rejected_at_monthly_grain(
    two_januaries,
):
    selection = {"date_key": [20240610]}
    daily_df = compute_daily_time_intelligence(two_januaries, (), selection)
    assert collect_sorted(daily_df) == [(date(2024, 6, 10), 50, 200, 300, None, 100)]
    with pytest.raises(ValueError, match="date_key is finer"):
        compute_monthly_time_intelligence(two_januaries, (), selection)


def test_selection_applies_to_all_pages_without_changing_ages(two_januaries):
    selection = {"calendar_year": 2023, "country": "Germany", "category": None}
    dashboard = Dashboard(two_januaries, selection)
    assert ("age_group", "30-39", 100, 1.0) in collect_sorted(dashboard.breakdowns())
    assert collect_sorted(
        customer_report(dashboard.sliced).select("age", "recency_in_months")
    ) == [(30, 17)]
    assert [
        row.sales_amount for row in dashboard.order_lines(customer_key=1).collect()
    ] == [100]


def test_year_without_sales_reports_100_percent_decline(star):
    kpis_df = compute_executive_kpis(
        star, {"order_year": [2024], "country": ["Germany"]}
    )
    assert collect_sorted(kpis_df) == [(None, 0, 0, None, 100, -1.0)]


def test_yoy_growth_requires_complete_years(star):
    assert_same_rows(
        compute_yearly_trend(star).select("order_year", "is_complete", "sales_yoy"),
        [
            (2022, True, None),
            (2023, True, 0.0),
            (2024, False, None),
            (None, False, None),
        ],
    )


def test_drillthrough_filters_by_customer_or_product(star):
    def get_sales_amounts(**keys) -> list[int]:
        return sorted(row.sales_amount for row in order_detail(star, **keys).collect())

    assert get_sales_amounts(customer_key=1) == [40, 60, 100]
    assert get_sales_amounts(product_key=1) == [40, 50, 100]
    assert get_sales_amounts(customer_key=2, product_key=2) == []


def test_model_is_published_only_if_reconciliation_passes(shop, monkeypatch):
    model.refresh_model(Run(shop))
    read_table = shop.dashboard.reader()
    label_columns = (
        "country",
        "gender",
        "age_group",
        "orders_bucket",
        "orders_bucket_order",
    )
    assert collect_sorted(
        read_table(schemas.DIM_CUSTOMERS).select("customer_id", *label_columns)
    ) == [
        (1, "Germany", "Female", "Unknown", "2 orders", 3),
        (2, "Unknown", "Unknown", "Unknown", "1 order", 2),
        (3, None, "Female", "Unknown", "No orders", 1),
    ]
    assert collect_sorted(read_table(schemas.DIM_PRODUCTS).select("product_line")) == [
        ("Road",),
        ("Unknown",),
    ]
    assert (
        collect_sorted(read_table("report_customers").select("age_group"))
        == [("Unknown",)] * 2
    )
    other_tables = schemas.FACT_SALES, schemas.DIM_DATE, "report_products"
    assert [read_table(name).count() for name in other_tables] == [5, 1096, 2]

    published = shop.dashboard.current()
    monkeypatch.setattr(
        model, "show_unknown", lambda df: df.withColumn("category", lit("?"))
    )
    with pytest.raises(LoadError, match="2 figures differ") as exc_info:
        model.refresh_model(Run(shop))
    assert collect_sorted(exc_info.value.__cause__.differences) == [
        ("Sales by Category", "?", 250.0, None),
        ("Sales by Category", "Cycles", None, 250.0),
    ]
    assert shop.dashboard.current() == published


def test_reconciliation_fails_when_fact_differs_from_control_totals(spark, warehouse):
    load_gold(Run(warehouse), clean_reader(spark, SAMPLE_TABLES))
    gold = warehouse.gold
    base = warehouse.gold.current()
    altered_fact = write_fact(
        gold, gold.table(schemas.FACT_SALES).replace(7, 8, "sales_amount")
    )
    gold.publish(
        base, [replace(altered_fact, totals=base.tables[schemas.FACT_SALES].totals)]
    )
    with pytest.raises(LoadError, match="2 figures differ") as exc_info:
        model.refresh_model(Run(warehouse))
    assert collect_sorted(exc_info.value.__cause__.differences)[0] == (
        "Line Amounts",
        None,
        258,
        257,
    )


@pytest.mark.parametrize("extracts", ["messy", "larger_sample", "empty"])
def test_estimated_counts_are_within_tolerance(spark, request, extracts):
    folder = request.getfixturevalue(extracts)
    exact_sql = f"""
        SELECT grouping(order_year) = 1, grouping(category) = 1, grouping(shown_country) = 1,
            order_year, category, shown_country,
            count(*), count(DISTINCT order_number), count(DISTINCT customer_key)
        FROM ({build_standalone_sql("star_lines", STATEMENTS)})
        GROUP BY CUBE (order_year, category, shown_country) HAVING count(*) > 0"""
    expected = {
        row[:7]: row[7:] for row in connect_duckdb(folder).execute(exact_sql).fetchall()
    }
    estimates = {
        row[:7]: row[7:] for row in approx_slicer_counts(spark, folder).collect()
    }
    assert estimates.keys() == expected.keys()
    for group_key, counts in expected.items():
        assert estimates[group_key] == pytest.approx(counts, rel=0.03, abs=1)
