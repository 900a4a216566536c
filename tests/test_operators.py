"""Test generic operators against brute-force references, with skewed keys, duplicates and nulls."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import combinations, product
from math import prod

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lead, lit, to_date

from starmart.operators import series
from starmart.operators.components import connected_components
from starmart.operators.cubes import distinct_count_cube
from starmart.operators.itemsets import frequent_itemsets
from starmart.operators.numbering import with_dense_key
from starmart.operators.versions import join_as_of, with_next_start
from tests.support import assert_same_rows, create_df


@pytest.fixture(autouse=True)
def many_partitions(settings):
    """Disable AQE coalescing, which would merge small inputs into one partition and hide bugs."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.mark.parametrize("partitions", [1, 13])
def test_dense_keys_follow_sort_order_regardless_of_partitioning(
    spark, rng, partitions
):
    names = [None, "", "a", "B", "é", "ｚ", "𐐀"]
    rows = [(rng.choice(names), rng.randrange(40)) for _ in range(600)] + [
        ("a", 7)
    ] * 400
    keyed_df = with_dense_key(
        create_df(spark, "name string, n int", rows).repartition(partitions),
        "key",
        ["name", "n"],
        11,
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or "", row[1])
    )
    assert_same_rows(
        keyed_df, [(key, *row) for key, row in enumerate(sorted_rows, start=11)]
    )


def test_dense_key_distributes_duplicate_rows_across_tasks(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=8).select(
        lit("same").alias("name")
    )
    keyed_df = with_dense_key(duplicates_df, "key", ["name"])
    assert len(keyed_df.inputFiles()) >= 4
    assert sorted(row.key for row in keyed_df.collect()) == list(range(1, 8001))


@pytest.mark.parametrize("salts", [1, 3, 256])
def test_next_start_matches_unsalted_window(spark, rng, salts):
    start_times = [
        None,
        *(datetime(2024, 1, 1) + timedelta(hours=9 * step) for step in range(12)),
    ]
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(60)}"]),
            rng.choice(start_times),
            i % 9,
        )
        for i in range(900)
    ]
    versions_df = create_df(
        spark, "key string, start timestamp_ntz, id int", rows
    ).repartition(5)
    next_start = lead(to_date("start")).over(
        Window.partitionBy("key").orderBy("start", "id")
    )
    assert_same_rows(
        with_next_start(versions_df, col("key"), "start", ["id"], "next", salts),
        versions_df.withColumn("next", next_start),
    )


def test_as_of_join_selects_latest_version_on_or_before_event_date(spark):
    versions = [("a", 5, 50), ("a", 9, None), ("b", None, 1), (None, 1, 2)]
    events = [("a", 4), ("a", 5), ("a", 8), ("a", 9), ("a", None), ("b", 3), (None, 3)]
    joined_df = join_as_of(
        create_df(spark, "key string, day int", events),
        create_df(spark, "key string, day int, cost int", versions),
        "key",
        "day",
    )
    assert_same_rows(
        joined_df, [(*event, 50 if event in events[1:3] else None) for event in events]
    )


def test_distinct_count_cube_covers_all_grouping_sets(spark, rng):
    rows = [
        (
            rng.choice([1, 2, None]),
            rng.choice("xyz"),
            rng.choice([None, 0, rng.randrange(150)]),
        )
        for _ in range(700)
    ]
    values_by_group = defaultdict(set)
    for (a, b, value), (all_a, all_b) in product(
        rows, product((False, True), repeat=2)
    ):
        values_by_group[all_a, all_b, None if all_a else a, None if all_b else b].add(
            value
        )
    cube_df = distinct_count_cube(
        create_df(spark, "a int, b string, value int", rows),
        {"a": "all_a", "b": "all_b"},
        "value",
        "n",
    )
    assert_same_rows(
        cube_df,
        [(*group_key, len(values)) for group_key, values in values_by_group.items()],
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark, rng):
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    components = [
        list(range(-5, 140)),
        shuffled_nodes,
        [2**62, 500, 501],
        list(range(2000, 2300)),
    ]
    edges = [
        edge for component in components[:3] for edge in zip(component, component[1:])
    ]
    edges += [
        (501, 2**62),
        (7, 7),
        (9999, 9999),
        *((2299, node) for node in components[3]),
    ]
    edges += edges[:20]
    actual_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert_same_rows(
        actual_df,
        [
            (node, min(component))
            for component in components
            for node in component
            if node != min(component)
        ],
    )


def test_frequent_itemsets_match_brute_force_counts(spark, rng):
    baskets = [
        rng.choices("abcdefghi", range(9, 0, -1), k=rng.randint(1, 7))
        for _ in range(200)
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in combinations(sorted(set(basket)), size)
    )
    expected = [
        (
            *[*itemset, None][:3],
            n,
            n / 200,
            n / 200 / prod(counts[(item,)] / 200 for item in itemset),
        )
        for itemset, n in counts.items()
        if len(itemset) > 1 and n >= 10
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    rows += [(None, "a"), (None, "b"), (999, None), (0, None)]
    basket_items_df = create_df(spark, "basket int, item string", rows)
    assert_same_rows(
        frequent_itemsets(basket_items_df, "basket", "item", 3, 2, Fraction(1, 20)),
        expected,
    )


def test_same_day_last_year_handles_leap_day(spark):
    days = [date(2023, 2, 28), date(2023, 3, 1), date(2024, 2, 28), date(2024, 2, 29)]
    totals_df = create_df(spark, "day date, sales int", zip(days, [1, 2, 3, 4]))
    filled_df = series.fill_periods(
        totals_df, [], "day", "day", lit(days[0]), lit(date(2025, 3, 2))
    )
    prior_year_df = filled_df.select(
        "day", series.same_day_last_year("sales", [], "day")
    ).toDF("day", "was")
    assert dict(prior_year_df.filter("was IS NOT NULL").collect()) == {
        date(2024, 2, 28): 1,
        date(2024, 2, 29): 1,
        date(2024, 3, 1): 2,
        date(2025, 2, 28): 3,
    }
