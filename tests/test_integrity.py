"""Tests that each schema constraint flags an injected violation and accepts a valid edge case."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.datasets import CLEAN_DATA, create_df, write
from tillroll.analytics.audits import audit_database, find_mismatched_tables
from tillroll.errors import IntegrityError, SchemaMismatchError
from tillroll.operators.integrity import bad_rows, validate_table
from tillroll.plans.appending import append_rows
from tillroll.schema import (
    CUSTOMERS,
    INGREDIENTS,
    MENU_ITEMS,
    ORDER_ITEMS,
    ORDERS,
    RECIPES,
)
from tillroll.sources.tables import read_all_tables, create_summary_df

NOW = datetime(2025, 1, 2, 3, 4, 5)


@pytest.mark.parametrize(
    ("table", "added", "reasons"),
    [
        (ORDERS, (7, 1, None, NOW, "1.00"), ["store_id:missing"]),
        (ORDERS, (7, None, 1, NOW, "-1.00"), []),
        (ORDERS, (None, 1, 1, NOW, "1.00"), ["order_id:missing"]),
        (ORDERS, (1, 1, 1, NOW, "1.00"), ["order_id:repeated"] * 2),
        (ORDERS, (1 - 64, 1, 1, NOW, "1.00"), []),
        (RECIPES, (1, 1, "1.00"), ["item_id+ingredient_id:repeated"] * 2),
        (RECIPES, (1, 2, "1.00"), []),
        (ORDER_ITEMS, (9, 99, 1, None, "1.00"), ["quantity:missing,order_id:unknown"]),
        (CUSTOMERS, (5, "", "", "a@example.com", "1"), ["email:repeated"] * 2),
        (CUSTOMERS, (5, "", "", "A@example.com", "555-0001"), []),
        (CUSTOMERS, (5, "", "", "", "1" * 20 + " "), ["phone_number:too_long"]),
        (CUSTOMERS, (5, "", "", "", "🍕" * 20), []),
    ],
)
def test_validate_table_checks_constraints_on_added_row(
    spark, tidy_data, table, added, reasons
):
    df = create_df(spark, table, [*CLEAN_DATA[table], added])
    validated_df = validate_table(df, table, read_all_tables(spark, tidy_data))
    assert collect_sorted_values(bad_rows(validated_df), "reasons") == reasons


def test_append_returns_generated_ids_and_defaults(spark, database):
    batch_df = create_summary_df(
        spark, [("Yeast", "kg"), ("Basil", "kg")], "name string, unit string"
    )
    appended_df = append_rows(database, INGREDIENTS, batch_df, NOW, order_by=["name"])
    expected = [(4, "Basil", 0, "kg"), (5, "Yeast", 0, "kg")]
    assert collect_sorted_rows(appended_df, *INGREDIENTS.columns) == expected
    assert collect_sorted_rows(database[INGREDIENTS])[3:] == expected


def test_conflict_with_existing_row_rejects_entire_batch(spark, database):
    batch_df = create_summary_df(
        spark, [("Yeast", "kg"), ("Salt", "kg")], "name string, unit string"
    )
    with pytest.raises(IntegrityError) as exc_info:
        append_rows(database, INGREDIENTS, batch_df, NOW)
    assert collect_sorted_rows(exc_info.value.bad_rows, "name", "reasons") == [
        ("Salt", "name:repeated")
    ]
    assert database[INGREDIENTS].count() == 3

    with pytest.raises(IntegrityError):
        append_rows(database, RECIPES, create_df(spark, RECIPES, [(1, 1, "1.00")]), NOW)
    with pytest.raises(SchemaMismatchError, match="colour"):
        append_rows(
            database, INGREDIENTS, batch_df.withColumnRenamed("unit", "colour"), NOW
        )


def test_out_of_range_price_is_rejected_instead_of_stored_as_null(spark, database):
    rows = [("Gold Leaf", "Side", Decimal("99999999.995"))]
    batch_df = create_summary_df(
        spark, rows, "name string, category string, price decimal(14,3)"
    )
    with pytest.raises(IntegrityError) as exc_info:
        append_rows(database, MENU_ITEMS, batch_df, NOW)
    assert collect_sorted_values(exc_info.value.bad_rows, "reasons") == [
        "price:out_of_range"
    ]


def test_valid_database_passes_audit(spark, tidy_data):
    assert audit_database(spark, tidy_data).isEmpty()


def test_checksums_ignore_row_order_and_detect_swapped_column_values(
    spark, tidy_data, tmp_path
):
    modified_data = {table: rows[::-1] for table, rows in CLEAN_DATA.items()}
    swapped_row = (3, 1, None, "2024-03-02 00:00:00", "12.00")
    modified_data[ORDERS] = [
        swapped_row if order[0] == 3 else order for order in modified_data[ORDERS]
    ]
    modified_data[RECIPES] += modified_data[RECIPES][:1] * 2
    assert find_mismatched_tables(spark, tidy_data, write(tmp_path, modified_data)) == [
        RECIPES.name,
        ORDERS.name,
    ]


def test_checksums_distinguish_different_duplicated_rows(spark, tmp_path):
    left_source, right_source = (
        write(tmp_path / str(i), {RECIPES: [CLEAN_DATA[RECIPES][i]] * 2})
        for i in (0, 1)
    )
    assert find_mismatched_tables(spark, left_source, right_source) == [RECIPES.name]
