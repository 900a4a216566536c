"""Validate estimates and models against direct calculations and held-out purchases."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from starmart import schemas
from starmart.learning import queries
from starmart.learning.clusters import cluster_customers
from starmart.learning.forecast import forecast_sales
from starmart.learning.repeat_purchase import predict_repeat_purchases
from tests.made_up import make_order_line
from tests.support import (
    assert_same_rows,
    clean_reader,
    create_df,
    collect_sorted,
    build_test_star,
    run_reference_sql,
)

PURCHASES_SCHEMA = "customer_key bigint, product_key bigint, subcategory string"
CATALOGUE_SCHEMA = "product_key bigint, subcategory string"


@pytest.fixture(params=["messy", "larger_sample"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_order_values_within_rank_tolerance(spark, folder):
    orders = defaultdict(list)
    for order_number, _, _, order_date, _, _, amount, _, _ in run_reference_sql(
        folder, "silver_sales"
    ):
        if None not in (order_number, order_date, amount):
            orders[order_number].append((order_date, amount))
    totals_by_year = defaultdict(list)
    for lines in orders.values():
        totals_by_year[min(lines)[0].year].append(sum(amount for _, amount in lines))

    estimates = queries.approx_order_value_quantiles(spark, folder).collect()
    assert len(estimates) == 5 * len(totals_by_year)
    for year, percentile, count, value in estimates:
        ranks = [
            rank
            for rank, total in enumerate(sorted(totals_by_year[year]), start=1)
            if total == value
        ]
        assert count == len(totals_by_year[year])
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 1000 + 1
        )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def best_kmeans_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(40):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(40):
            centroids = compute_centroids(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_clustering_converges_with_near_optimal_cost(spark, folder):
    rows = collect_sorted(queries.customer_clusters(spark, folder))
    report = [
        (row[0], *row[7:10]) for row in run_reference_sql(folder, "report_customers")
    ]
    assert_same_rows([row[:4] for row in rows], report)

    points = np.array(
        [
            (recency, np.log1p(orders), np.log1p(max(sales or 0, 0)))
            for _, recency, orders, sales, _ in rows
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row[4] for row in rows]) - 1
    assert set(labels) == {0, 1, 2, 3}
    distances = squared_distances(points, compute_centroids(points, labels))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[np.arange(len(rows)), labels].sum() <= 1.1 * best_kmeans_cost(
        points
    )


@pytest.mark.parametrize("distinct", [1, 3, 4, 5])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct):
    rows = [
        (key, min(key, distinct - 1), 3, [None, -5, 0][key % 3]) for key in range(300)
    ]
    schema = "customer_key bigint, recency_in_months int, total_orders bigint, total_sales bigint"
    clustered = cluster_customers(create_df(spark, schema, rows)).collect()
    assert {row.cluster for row in clustered} == set(range(1, min(distinct, 4) + 1))
    assert len({(row.recency_in_months, row.cluster) for row in clustered}) == distinct


def test_repeat_probabilities_match_newtons_method(spark, folder):
    lines_by_customer = defaultdict(list)
    for _, _, customer_id, order_date, _, _, amount, _, _ in run_reference_sql(
        folder, "silver_sales"
    ):
        if None not in (customer_id, order_date):
            lines_by_customer[customer_id].append((order_date, amount or 0))

    def compute_rfm_features(cutoff: date) -> dict[int, tuple]:
        history = {
            key: [line for line in lines if line[0] <= cutoff]
            for key, lines in lines_by_customer.items()
        }
        return {
            key: (
                (cutoff - max(lines)[0]).days,
                len(dict(lines)),
                max(sum(x for _, x in lines), 0),
            )
            for key, lines in history.items()
            if lines
        }

    def build_design_matrix(features: dict) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(features)), np.log1p(list(features.values()))]
        )

    last_order_date = max(max(lines)[0] for lines in lines_by_customer.values())
    training_features = compute_rfm_features(last_order_date - timedelta(365))
    scoring_features = compute_rfm_features(last_order_date)
    x = build_design_matrix(training_features)
    y = np.array(
        [
            max(lines_by_customer[key])[0] > last_order_date - timedelta(365)
            for key in training_features
        ]
    )
    weights = np.zeros(4)
    penalty = np.diag([0, 0.002, 0.002, 0.002])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) / len(y) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + penalty @ weights)

    actual = {
        row[0]: row[1:]
        for row in queries.repeat_purchase_model(spark, folder).collect()
    }
    assert {key: row[:3] for key, row in actual.items()} == scoring_features
    expected = 1 / (1 + np.exp(-build_design_matrix(scoring_features) @ weights))
    assert [actual[key][3] for key in scoring_features] == pytest.approx(
        expected, abs=1e-6
    )


def test_repeat_probability_is_null_with_single_class_labels(spark):
    sales = [
        make_order_line(1, 1, 20220101, 5),
        make_order_line(1, 1, 20240101, -9, sls_quantity=-1),
    ]
    scored_df = predict_repeat_purchases(
        clean_reader(spark, {schemas.SALES: sales})(schemas.SALES)
    )
    assert collect_sorted(scored_df) == [(1, 0, 2, 0, None)]


def test_forecast_matches_least_squares_solver(spark, folder):
    categories = {row[0]: row[5] for row in run_reference_sql(folder, "dim_products")}
    fact_rows = run_reference_sql(folder, "fact_sales")
    lines = [(categories.get(row[1]), row[3], row[6]) for row in fact_rows if row[3]]

    def to_month_index(day: date) -> int:
        return day.year * 12 + day.month - 1

    order_dates = [order_date for _, order_date, _ in lines]
    months = range(
        to_month_index(min(order_dates) - timedelta(1)) + 1,
        to_month_index(max(order_dates) + timedelta(1)),
    )
    monthly_sales = defaultdict(Counter)
    for category, order_date, amount in lines:
        if to_month_index(order_date) in months:
            monthly_sales[category][to_month_index(order_date)] += amount or 0

    def build_features(month: int) -> list[float]:
        return [month - months.start, *np.eye(12)[month % 12]]

    expected = []
    for category, series in monthly_sales.items():
        coefficients, *_ = np.linalg.lstsq(
            list(map(build_features, months)), [series[month] for month in months]
        )
        expected += [
            (
                category,
                date(month // 12, month % 12 + 1, 1),
                len(months),
                coefficients @ build_features(month),
            )
            for month in range(months.stop, months.stop + 12)
        ]
    assert expected
    assert_same_rows(queries.sales_forecast(spark, folder), expected)


@pytest.mark.parametrize(
    ("first", "last", "rows"),
    [(20220101, 20231231, 12), (20220102, 20231231, 0), (20220101, 20231230, 0)],
)
def test_forecast_requires_two_years_of_complete_months(spark, first, last, rows):
    star = build_test_star(
        spark,
        {
            schemas.SALES: [
                make_order_line(1, 1, first, 10),
                make_order_line(1, 1, last, 10),
            ]
        },
    )
    assert forecast_sales(star).count() == rows


def purchases_in_order(folder: str) -> list[tuple]:
    subcategories = {
        row[0]: row[6] for row in run_reference_sql(folder, "dim_products")
    }
    lines = sorted(
        row[3:0:-1]
        for row in run_reference_sql(folder, "fact_sales")
        if None not in row[1:4]
    )
    return list(
        dict.fromkeys(
            (customer_key, product_key, subcategories[product_key])
            for _, customer_key, product_key in lines
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_order_value_quantiles,
        queries.customer_clusters,
        queries.repeat_purchase_model,
        queries.sales_forecast,
    ],
)
def test_empty_warehouse_returns_no_rows(spark, empty_warehouse, query):
    assert query(spark, empty_warehouse.folder.path).collect() == []
