"""Tests that sketch estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from tests.compare import collect_sorted_rows
from tests.datasets import load_rows
from tillroll.analytics import sketches
from tillroll.schema import ORDERS

parametrize_all_datasets = pytest.mark.parametrize(
    "data", ["large", "awkward", "empty", "skewed"], indirect=True
)


@parametrize_all_datasets
def test_distinct_customers(session, data):
    customers = defaultdict(list)
    for order in load_rows(data, ORDERS):
        if order["customer_id"] is not None:
            for period in (f"{order['order_timestamp']:%Y-%m}", "all"):
                customers[order["store_id"], period].append(order["customer_id"])
    estimates = collect_sorted_rows(sketches.approx_distinct_customers(session, data))
    assert [row[:2] for row in estimates] == sorted(customers)
    for store, period, order_count, estimate in estimates:
        assert order_count == len(customers[store, period])
        assert estimate == pytest.approx(
            len(set(customers[store, period])), rel=0.05, abs=2
        )


@parametrize_all_datasets
def test_order_value_percentiles(session, data):
    totals = defaultdict(list)
    for order in load_rows(data, ORDERS):
        totals[order["store_id"]].append(order["total_amount"])
    estimates = collect_sorted_rows(
        sketches.approx_order_value_percentiles(session, data)
    )
    assert [row[:2] for row in estimates] == sorted(
        (store, len(totals[store])) for store in totals
    )
    for store, order_count, *percentiles in estimates:
        sorted_totals = sorted(totals[store])
        for quantile, value in zip(
            sketches.PERCENTILES.values(), percentiles, strict=True
        ):
            assert value in sorted_totals
            assert bisect_left(sorted_totals, value) <= (quantile + 0.005) * order_count
            assert (
                bisect_right(sorted_totals, value) >= (quantile - 0.005) * order_count
            )


@parametrize_all_datasets
def test_store_overlap_is_exact_below_sketch_capacity(session, data):
    customers = defaultdict(set)
    for order in load_rows(data, ORDERS):
        if order["customer_id"] is not None:
            customers[order["store_id"]].add(order["customer_id"])
    assert collect_sorted_rows(sketches.approx_store_overlap(session, data)) == [
        (a, b, len(customers[a] & customers[b]), len(customers[a] | customers[b]))
        for a, b in combinations(sorted(customers), 2)
    ]


def test_store_overlap_is_within_tolerance_above_sketch_capacity(spark):
    customer_expr = "id div 2 + id % 2 * 250000 AS customer_id"
    orders = spark.range(2_000_000).selectExpr("id % 2 AS store_id", customer_expr)
    [overlap] = sketches.approx_store_overlap(spark, {ORDERS: orders}).collect()
    assert overlap.approx_either == pytest.approx(1_250_000, rel=0.05)
    assert overlap.approx_shared == pytest.approx(750_000, abs=12_500)
