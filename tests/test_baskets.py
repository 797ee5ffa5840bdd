"""Tests the market basket reports against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import count
from pathlib import Path

import pytest

from tests.compare import collect_sorted_rows
from tests.datasets import load_rows, write
from tillroll.analytics.baskets import approx_frequent_baskets, frequent_item_sets
from tillroll.analytics.menu import menu_reach_selection
from tillroll.schema import ORDER_ITEMS, ORDERS


def load_baskets(data_dir: Path) -> dict[int, set[int]]:
    baskets = defaultdict(set)
    for line_item in load_rows(data_dir, ORDER_ITEMS):
        if line_item["quantity"] > 0:
            baskets[line_item["order_id"]].add(line_item["item_id"])
    return baskets


def brute_force_frequent_itemsets(data_dir: Path) -> list[tuple]:
    baskets = load_baskets(data_dir)
    min_support = max(5, len(baskets) / 500)
    orders_by_item = defaultdict(set)
    for order_id, items in baskets.items():
        for item in items:
            orders_by_item[item].add(order_id)
    itemsets = [
        ((item,), orders)
        for item, orders in orders_by_item.items()
        if len(orders) >= min_support
    ]
    for items, orders in itemsets:
        for item in orders_by_item:
            if (
                item > items[-1]
                and len(shared_orders := orders & orders_by_item[item]) >= min_support
            ):
                itemsets.append(((*items, item), shared_orders))
    return sorted((items, len(items), len(orders)) for items, orders in itemsets)


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"], indirect=True)
def test_frequent_item_sets(spark, data):
    assert collect_sorted_rows(
        frequent_item_sets(spark, data)
    ) == brute_force_frequent_itemsets(data)


def test_frequent_item_sets_finds_long_itemsets_with_oversized_order(
    large_spark, tmp_path
):
    rng = random.Random(0)
    baskets = [rng.sample(range(30), 4) for _ in range(200)]
    baskets += [[2, 3, 5, 7, 11, 2**40]] * 5 + [range(20_000)]
    ids = count()
    line_items = [
        (next(ids), order_id, item, 1)
        for order_id, items in enumerate(baskets)
        for item in items
    ]
    data_dir = write(tmp_path, {ORDER_ITEMS: line_items})
    actual = collect_sorted_rows(frequent_item_sets(large_spark, data_dir))
    assert actual == brute_force_frequent_itemsets(data_dir)
    assert max(size for _, size, _ in actual) == 6


@pytest.mark.parametrize("data", ["large", "awkward", "empty"], indirect=True)
def test_approx_frequent_baskets_stays_within_error_bounds(spark, data):
    true_counts = Counter(tuple(sorted(items)) for items in load_baskets(data).values())
    threshold = true_counts.total() / 1000
    estimates = dict(collect_sorted_rows(approx_frequent_baskets(spark, data)))
    assert {
        basket for basket, num_orders in true_counts.items() if num_orders > threshold
    } <= set(estimates)
    for basket, estimate in estimates.items():
        assert true_counts[basket] >= threshold / 2
        assert abs(estimate - true_counts[basket]) <= threshold / 2


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"], indirect=True)
def test_menu_reach_matches_greedy_max_coverage(spark, data):
    baskets = load_baskets(data)
    buyers = defaultdict(set)
    for order in load_rows(data, ORDERS):
        for item in (
            baskets[order["order_id"]] if order["customer_id"] is not None else ()
        ):
            buyers[item].add(order["customer_id"])
    expected, covered = [], set()
    while len(expected) < 10 and any(
        customers - covered for customers in buyers.values()
    ):
        item = min(buyers, key=lambda item: (-len(buyers[item] - covered), item))
        newly_covered = buyers[item] - covered
        covered |= newly_covered
        expected.append((len(expected) + 1, item, len(newly_covered), len(covered)))
    assert collect_sorted_rows(menu_reach_selection(spark, data)) == expected
