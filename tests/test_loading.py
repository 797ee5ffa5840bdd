"""Tests that loads validate their input, reject a non-empty target, and can be restarted."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.datasets import CLEAN_DATA, load_rows, write
from tests.failures import PartialWriteFailure, StagedFailure
from tillroll.errors import TargetInUseError
from tillroll.functions.clock import DEFAULT_LOAD_TIME
from tillroll.plans import lifecycle, loading, renumbering
from tillroll.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, STORES, TABLES
from tillroll.sources.database import ScratchDatabase
from tillroll.synthetic.tables import Sizes


@pytest.fixture
def torn_data(tmp_path):
    """The clean dataset without its first store and customer, leaving orphaned orders."""
    return write(
        tmp_path,
        CLEAN_DATA | {table: CLEAN_DATA[table][1:] for table in (STORES, CUSTOMERS)},
    )


def test_populate_requires_reset_of_non_empty_database(database):
    with pytest.raises(TargetInUseError, match="reset it first"):
        loading.populate(database, Sizes(), 0, DEFAULT_LOAD_TIME)
    lifecycle.reset(database)
    report = loading.populate(database, Sizes(), 0, DEFAULT_LOAD_TIME).collect()

    counts = {row.table_name: row.row_count for row in report}
    assert 63 <= counts.pop("menu_item_ingredients") <= 126
    assert counts.pop("order_items") == pytest.approx(16_535, abs=450)
    assert list(counts.values()) == [4, 1200, 45, 21, 5500]
    assert all(
        row.max_id in (row.row_count, None) and row.bad_rows == 0 for row in report
    )
    assert min(collect_sorted_values(database[ORDERS], "total_amount")) >= Decimal(
        "1.50"
    )


@pytest.mark.parametrize("data", ["awkward", "empty"], indirect=True)
def test_populate_database_matches_source_row_counts(spark, data):
    report = {
        name: stats for name, *stats in loading.populate_database(spark, data).collect()
    }
    for table in (CUSTOMERS, ORDERS):
        count = len(load_rows(data, table))
        assert report[table.name] == [count, count or None, 0]


def test_invalid_rows_abort_load_and_are_reported(spark, torn_data):
    database = ScratchDatabase(spark)
    assert loading.load(torn_data, database).faulty_tables == [ORDERS]
    assert all(database[table].isEmpty() for table in TABLES)
    assert collect_sorted_rows(
        database.reports("rejected_orders"), "order_id", "reasons"
    ) == [
        (1, "customer_id:unknown,store_id:unknown"),
        (3, "store_id:unknown"),
        (6, "store_id:unknown"),
    ]


def test_salvage_rejects_dependent_rows_but_keeps_orders_of_missing_customers(
    spark, tmp_path
):
    incomplete_data = CLEAN_DATA | {
        STORES: CLEAN_DATA[STORES][1:],
        CUSTOMERS: CLEAN_DATA[CUSTOMERS][2:],
    }
    database = ScratchDatabase(spark)
    loading.salvage(write(tmp_path, incomplete_data), database)
    assert collect_sorted_rows(database[ORDERS], "order_id", "customer_id") == [
        (2, None),
        (4, 3),
        (5, 3),
    ]
    assert collect_sorted_values(
        database.reports("rejected_order_items"), "order_item_id"
    ) == [1, 2, 6]


def test_staged_load_recovers_from_two_failures(spark, tidy_data):
    database = ScratchDatabase(spark)
    for _ in range(2):
        with pytest.raises(StagedFailure):
            loading.load_orders_in_stages(
                tidy_data, PartialWriteFailure(spark, database.name)
            )
    loading.load_orders_in_stages(tidy_data, database)

    assert collect_sorted_values(database[ORDER_ITEMS], "order_item_id") == list(
        range(1, 9)
    )
    totals = [
        str(total)
        for _, total in collect_sorted_rows(
            database[ORDERS], "order_id", "total_amount"
        )
    ]
    assert totals == ["25.00", "25.00", "12.00", "2.50", "4.03", "0.00"]
    with pytest.raises(TargetInUseError):
        loading.load_orders_in_stages(tidy_data, database)


def test_renumbering_returns_old_to_new_id_mappings(spark, torn_data):
    database = ScratchDatabase(spark)
    mappings = renumbering.reload_renumbered(torn_data, database)
    assert collect_sorted_rows(mappings[CUSTOMERS]) == [(2, 1), (3, 2), (4, 3)]
    customer_ids = [
        customer
        for _, customer in collect_sorted_rows(
            database[ORDERS], "order_id", "customer_id"
        )
    ]
    assert customer_ids == [None, 1, None, 2, 2, 2]
