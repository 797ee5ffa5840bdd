"""Tests of report column types and results against hand-computed values on small datasets."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from tests.compare import get_query_plan, collect_sorted_rows
from tests.datasets import CLEAN_DATA, write
from tillroll.analytics import audits, customers, inventory, menu, rush, stores
from tillroll.plans.renumbering import merge_duplicate_accounts
from tillroll.schema import CUSTOMERS, ORDER_ITEMS, ORDERS

MARCH = date(2024, 3, 1)


def assert_result(
    result: DataFrame, expected_types: str, expected_rows: list[tuple]
) -> None:
    """Assert column types and rows, comparing decimals as strings so that scale is checked too."""
    assert " ".join(dtype for _, dtype in result.dtypes) == expected_types
    rows = collect_sorted_rows(result)
    actual_rows = [
        tuple(str(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]
    assert actual_rows == expected_rows


def march(day: int) -> date:
    return date(2024, 3, day)


def test_daily_sales_fill_date_gaps_and_use_seven_day_rolling_window(spark, tidy_data):
    result = stores.daily_store_sales(spark, tidy_data).filter("store_id = 2")
    assert_result(
        result,
        "bigint date bigint decimal(20,2) decimal(20,2) decimal(20,2)",
        [
            (2, march(2), 1, "25.00", "25.00", "25.00"),
            (2, march(3), 1, "2.50", "27.50", "27.50"),
            *((2, march(day), 0, "0.00", "27.50", "27.50") for day in range(4, 9)),
            (2, march(9), 0, "0.00", "2.50", "27.50"),
            (2, march(10), 1, "4.03", "4.03", "31.53"),
        ],
    )


def test_sales_rollup_counts_each_order_once_per_level(spark, tidy_data):
    assert_result(
        stores.sales_rollup(spark, tidy_data),
        "string string bigint string bigint decimal(30,2) bigint",
        [
            ("all", None, None, None, 11, "68.53", 5),
            ("category", None, None, "Drink", 5, "12.50", 3),
            ("category", None, None, "Pizza", 5, "52.00", 3),
            ("category", None, None, "Side", 1, "4.03", 1),
            ("city", "Avon", None, None, 11, "68.53", 5),
            ("store", "Avon", 1, None, 5, "37.00", 2),
            ("store", "Avon", 2, None, 6, "31.53", 3),
            ("store_category", "Avon", 1, "Drink", 2, "5.00", 1),
            ("store_category", "Avon", 1, "Pizza", 3, "32.00", 2),
            ("store_category", "Avon", 2, "Drink", 3, "7.50", 2),
            ("store_category", "Avon", 2, "Pizza", 2, "20.00", 1),
            ("store_category", "Avon", 2, "Side", 1, "4.03", 1),
        ],
    )


def test_peak_rush_spans_midnight_excludes_end_and_picks_earliest_tie(spark, tmp_path):
    start = datetime(2024, 3, 1, 23, 30)
    offsets = {1: -200, 2: 0, 4: 0, 8: 59, 16: 60, 32: 61}
    orders = [
        (key, 1, 1, start + timedelta(minutes=offset), str(key))
        for key, offset in offsets.items()
    ]
    assert_result(
        rush.store_peak_rush(spark, write(tmp_path, {ORDERS: orders})),
        "bigint timestamp_ntz bigint decimal(20,2)",
        [(1, start, 3, "14.00")],
    )


def test_top_items_are_ranked_within_each_store(spark, tidy_data):
    assert_result(
        stores.top_items_per_store(spark, tidy_data),
        "bigint date int bigint string bigint",
        [
            (1, MARCH, 1, 1, "Large Garden", 3),
            (1, MARCH, 2, 2, "500ml Soda", 2),
            (2, MARCH, 1, 2, "500ml Soda", 3),
            (2, MARCH, 2, 1, "Large Garden", 2),
            (2, MARCH, 3, 3, "Flatbread", 1),
        ],
    )


def test_customer_share_denominator_includes_anonymous_orders(spark, tidy_data):
    assert_result(
        stores.top_customers_per_store(spark, tidy_data),
        "bigint int bigint string string decimal(20,2) double",
        [
            (1, 1, 1, "Sam", "Lee", "25.00", pytest.approx(25 / 37.02)),
            (1, 2, 3, "Kai", "Roy", "0.02", pytest.approx(0.02 / 37.02)),
            (2, 1, 2, "Sam", "Lee", "25.00", pytest.approx(25 / 31.53)),
            (2, 2, 3, "Kai", "Roy", "6.53", pytest.approx(6.53 / 31.53)),
        ],
    )


def test_cohort_retention_groups_by_calendar_month(spark, tmp_path):
    visits = [
        (1, "01-31"),
        (1, "02-01"),
        (1, "02-20"),
        (2, "01-01"),
        (3, "02-29"),
        (None, "01-05"),
    ]
    orders = [
        (key, customer, 1, f"2024-{day}", "1.50")
        for key, (customer, day) in enumerate(visits)
    ]
    assert_result(
        customers.cohort_retention(spark, write(tmp_path, {ORDERS: orders})),
        "date int bigint bigint double decimal(20,2)",
        [
            (date(2024, 1, 1), 0, 2, 2, 1.0, "3.00"),
            (date(2024, 1, 1), 1, 1, 2, 0.5, "3.00"),
            (date(2024, 2, 1), 0, 1, 1, 1.0, "1.50"),
        ],
    )


def test_tied_customers_get_equal_value_scores(spark, tidy_data):
    assert_result(
        customers.customer_value_scores(spark, tidy_data),
        "bigint int bigint decimal(20,2) int int int",
        [
            (1, 10, 1, "25.00", 1, 1, 2),
            (2, 9, 1, "25.00", 2, 1, 2),
            (3, 0, 3, "6.55", 4, 4, 1),
        ],
    )


def test_order_history_counts_calendar_days_between_orders(spark, tidy_data):
    assert_result(
        customers.customer_order_history(spark, tidy_data),
        "bigint bigint bigint int decimal(20,2)",
        [
            (1, 1, 1, None, "25.00"),
            (2, 2, 1, None, "25.00"),
            (4, 3, 1, None, "2.50"),
            (5, 3, 2, 7, "6.53"),
            (6, 3, 3, 1, "6.55"),
        ],
    )


def test_duplicate_order_requires_same_basket_within_two_minutes(spark, tmp_path):
    offsets = {1: 0, 2: 60, 3: 120, 4: 240.000001}
    noon = datetime(2024, 3, 1, 12)
    orders = [
        (key, 1, 1, noon + timedelta(seconds=offset), "5.00")
        for key, offset in offsets.items()
    ]
    quantities = [(1, 2), (2, 3), (3, 1), (3, 1), (4, 2)]
    lines = [
        (key, order, 1, quantity, "2.50")
        for key, (order, quantity) in enumerate(quantities)
    ]
    data_dir = write(tmp_path, {ORDERS: orders, ORDER_ITEMS: lines})
    assert_result(
        audits.double_submitted_orders(spark, data_dir),
        "bigint bigint bigint bigint decimal(10,2)",
        [(3, 1, 1, 1, "5.00")],
    )


def test_price_history_starts_new_period_when_price_reverts(spark, tmp_path):
    daily_prices = [(1, "3.00"), (4, "3.00"), (5, "3.00"), (5, "4.00"), (9, "3.00")]
    orders = [(day, 1, 1, f"2024-03-0{day}", "0.00") for day in (1, 4, 5, 9)]
    lines = [(key, day, 7, 1, price) for key, (day, price) in enumerate(daily_prices)]
    assert_result(
        menu.item_price_history(
            spark, write(tmp_path, {ORDERS: orders, ORDER_ITEMS: lines})
        ),
        "bigint date date decimal(10,2) bigint",
        [
            (7, march(1), march(4), "3.00", 2),
            (7, march(5), march(5), "4.00", 1),
            (7, march(9), march(9), "3.00", 1),
        ],
    )


def test_elasticity_is_minus_two_when_doubling_price_quarters_share(spark, tmp_path):
    orders = [
        (week, 1, 1, datetime(2024, 1, 1) + timedelta(weeks=week), "0")
        for week in range(8)
    ]
    lines = [(week, week, 1, 1, "2.00" if week % 2 else "1.00") for week in range(8)]
    lines += [(8 + week, week, 2, 7 if week % 2 else 1, "5.00") for week in range(8)]
    assert_result(
        menu.item_price_elasticity(
            spark, write(tmp_path, {ORDERS: orders, ORDER_ITEMS: lines})
        ),
        "bigint bigint double double",
        [(1, 8, pytest.approx(-2), pytest.approx(math.log(0.5)))],
    )


def test_daily_usage_is_derived_from_recipes(spark, tidy_data):
    assert_result(
        inventory.ingredient_daily_usage(spark, tidy_data),
        "bigint date bigint decimal(30,2) bigint",
        [
            (1, march(1), 1, "0.80", 1),
            (1, march(1), 2, "0.10", 1),
            (1, march(2), 1, "0.40", 1),
            (2, march(2), 1, "0.80", 2),
            (2, march(2), 2, "0.10", 1),
            (2, march(3), 2, "0.05", 1),
            (2, march(10), 1, "0.20", 1),
        ],
    )


def test_daily_usage_does_not_shuffle_after_recipe_fan_out(spark, small_data):
    plan = get_query_plan(inventory.ingredient_daily_usage(spark, small_data))
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("ingredient_id" in line for line in shuffles)


def test_stock_cover_is_null_for_unused_ingredient(spark, tidy_data):
    assert_result(
        inventory.ingredient_stock_cover(spark, tidy_data),
        "bigint string string decimal(10,2) decimal(30,2) double",
        [
            (1, "Flour", "kg", "50.00", "2.20", pytest.approx(50 * 28 / 2.2)),
            (2, "Syrup", "liters", "10.00", "0.25", 1120.0),
            (3, "Salt", "kg", "0.00", "0.00", None),
        ],
    )


def test_ingredient_reach_counts_each_order_once(spark, tidy_data):
    assert_result(
        inventory.ingredient_customer_reach(spark, tidy_data),
        "bigint date bigint bigint bigint bigint",
        [(1, MARCH, 4, 1, 3, 2), (2, MARCH, 3, 0, 3, 2)],
    )


def test_transitive_duplicates_merge_into_first_account(spark, tmp_path):
    # Fictional customers. Accounts 1 and 2 share an email, and accounts 2 and 3 a phone number.
    accounts = [
        (1, "Sam", "Lee", "a@example.com", "555-0101"),
        (2, "Sam", "Lee", "A@example.com ", "555-0102"),
        (3, "S.", "Lee", "c@example.com", "(555) 0102"),
        (4, "Sam", "Lee", "d@example.com", "555-0104"),
    ]
    assert_result(
        merge_duplicate_accounts(
            spark, write(tmp_path, CLEAN_DATA | {CUSTOMERS: accounts})
        ),
        "bigint bigint bigint decimal(20,2)",
        [(1, 2, 5, "56.55"), (4, 0, 0, "0.00")],
    )
