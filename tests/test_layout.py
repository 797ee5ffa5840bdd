"""Tests for the storage layouts used in place of indexes: data skipping and shuffle-free joins."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests.compare import max_partition_fraction, get_query_plan, count_scanned_rows
from tests.datasets import load_rows
from tillroll.plans import layout
from tillroll.schema import ORDER_ITEMS, ORDERS
from tillroll.sources.database import Database, ScratchDatabase


@pytest.fixture(scope="module")
def laid_out(large_spark, medium_data) -> Database:
    database = ScratchDatabase(large_spark)
    layout.write_clustered(medium_data, database)
    layout.write_lookups(medium_data, database)
    return database


def test_clustered_tables_join_without_a_shuffle(laid_out):
    assert "Exchange" not in get_query_plan(
        laid_out[ORDERS].join(laid_out[ORDER_ITEMS], "order_id")
    )


def test_store_filter_scans_only_matching_rows(laid_out, medium_data):
    order_counts = Counter(
        order["store_id"] for order in load_rows(medium_data, ORDERS)
    )
    store_id = sorted(order_counts)[len(order_counts) // 2]
    assert (
        count_scanned_rows(laid_out[ORDERS].filter(col("store_id") == store_id))
        == order_counts[store_id]
    )


def test_one_week_filter_skips_most_orders(laid_out, medium_data):
    start = datetime(2024, 6, 3, 12)
    end = datetime(2024, 6, 10, 12)
    timestamps = [order["order_timestamp"] for order in load_rows(medium_data, ORDERS)]
    week_df = layout.read_orders_between(laid_out, start, end)
    assert week_df.count() == sum(start <= ts < end for ts in timestamps)
    assert 0 < count_scanned_rows(week_df) < len(timestamps) / 4


@pytest.mark.parametrize(("column", "table"), layout.LOOKUPS.items())
def test_point_lookup_skips_most_rows(laid_out, medium_data, column, table):
    values = [row[column] for row in load_rows(medium_data, table)]
    distinct_values = sorted(set(values) - {None})
    value = distinct_values[len(distinct_values) // 2]
    lookup_df = layout.read_lookup(laid_out, column)
    matched_df = lookup_df.filter(col(column) == value)
    assert (lookup_df.count(), matched_df.count()) == (len(values), values.count(value))
    assert count_scanned_rows(matched_df) < len(values) / 5


def test_skewed_key_is_distributed_across_files(large_spark, skewed_data):
    database = ScratchDatabase(large_spark)
    layout.write_lookups(skewed_data, database)
    assert max_partition_fraction(layout.read_lookup(database, "item_id")) < 0.3
