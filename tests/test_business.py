"""Tests the results and row order of the standard business reports on hand-checkable data."""

from __future__ import annotations

from decimal import Decimal

from tests.compare import get_query_plan
from tests.datasets import create_df
from tillroll.analytics import business
from tillroll.schema import CUSTOMERS, ORDERS
from tillroll.sources.tables import read


def test_revenue_per_store_distinguishes_stores_in_same_city(spark, tidy_data):
    assert business.revenue_per_store(spark, tidy_data).collect() == [
        (1, "Avon", "1 Oak St", Decimal("37.02")),
        (2, "Avon", "2 Elm St", Decimal("31.53")),
    ]


def test_top_customers_distinguishes_same_name_customers_and_breaks_ties_by_id(
    spark, tidy_data
):
    assert business.top_customers(spark, tidy_data).collect() == [
        (1, "Sam", "Lee", Decimal("25.00")),
        (2, "Sam", "Lee", Decimal("25.00")),
        (3, "Kai", "Roy", Decimal("6.55")),
    ]


def test_top_customers_excludes_unmatched_customer_ids_before_limit(
    large_spark, tidy_data
):
    orders = create_df(
        large_spark, ORDERS, [(i, i, 1, None, str(i)) for i in range(500)]
    )
    tables = {ORDERS: orders, CUSTOMERS: read(large_spark, tidy_data, CUSTOMERS)}
    top_customers = business.top_customers(large_spark, tables, k=2).collect()
    assert [customer.customer_id for customer in top_customers] == [4, 3]


def test_most_popular_item_counts_units_and_breaks_ties_by_id(spark, tidy_data):
    assert business.most_popular_item(spark, tidy_data).collect() == [
        (1, "Large Garden", 5)
    ]


def test_average_order_value_rounds_half_up(spark, tidy_data):
    assert business.average_order_value(spark, tidy_data).collect() == [
        (Decimal("11.43"),)
    ]


def test_average_order_value_just_under_half_a_cent_rounds_to_zero(spark):
    totals = ["0.01"] * 10_000 + ["0.00"] * 10_001
    orders = create_df(
        spark,
        ORDERS,
        [(order_id, 1, 1, None, total) for order_id, total in enumerate(totals)],
    )
    assert business.average_order_value(spark, {ORDERS: orders}).collect() == [(0,)]


def test_busiest_hours_uses_wall_clock_time_in_dst_gap(spark, tidy_data):
    assert business.busiest_hours(spark, tidy_data).collect() == [
        (12, 3),
        (0, 1),
        (2, 1),
        (23, 1),
    ]


def test_reports_support_database_source(spark, database):
    counts = business.table_row_counts(spark, database).collect()
    assert [count for _, count in counts] == [3, 4, 3, 4, 4, 6, 8]


def test_top_customers_prunes_columns_and_avoids_global_sort(spark, small_data):
    plan = get_query_plan(business.top_customers(spark, small_data))
    assert "ReadSchema: struct<customer_id:bigint,total_amount:decimal(10,2)>" in plan
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert "TakeOrderedAndProject" in plan
