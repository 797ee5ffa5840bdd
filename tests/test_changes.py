"""Tests for jobs that modify a populated database: stored rows, reports and idempotency.

All sign-ups and documents are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.datasets import create_df, write
from tests.failures import PartialWriteFailure, StagedFailure
from tillroll.analytics.audits import reconcile_order_totals, table_checksums
from tillroll.functions.clock import DEFAULT_LOAD_TIME
from tillroll.plans import (
    corrections,
    deletes,
    inserts,
    intake,
    migration,
    signups,
    tickets,
)
from tillroll.schema import (
    CHANGE_REQUESTS,
    CUSTOMERS,
    INGREDIENTS,
    INSERT_ROWS,
    MENU_ITEMS,
    NEW_CUSTOMERS,
    NEW_ORDER_ITEMS,
    NEW_ORDERS,
    ORDER_DOCUMENTS,
    ORDER_ITEMS,
    ORDERS,
    RECIPES,
    STORES,
    TABLES,
)
from tillroll.session import run_concurrently
from tillroll.sources.database import Database, WorkingCopy
from tillroll.sources.tables import read, create_summary_df

NOW = datetime(2025, 1, 2, 3, 4, 5)

SIGNUPS = [
    (1, 1, "Ada", "Oak", "e@example.com", "555-0105", NOW),
    (2, 2, "Bo", "Elm", "f@example.com", "555-0106", NOW),
    (3, 2, "Cy", None, "g@example.com", "555-0101", NOW),
]
HEADERS = [(1, 1, 70, 4, 3, NOW, None, NOW), (2, 1, 71, None, 1, NOW, None, NOW)]
LINES = [
    (1, 70, 1, 1, 1, NOW),
    (2, 70, 2, 2, 2, NOW),
    (3, 71, 1, 1, 1, NOW),
    (4, 71, 2, 9, 1, NOW),
]
DOCUMENT = {
    "store": {"phone_number": "555-0001"},
    "items": [{"name": "Sorbet", "unit_price": 3}],
}
DOCUMENTS = [
    (1, json.dumps(DOCUMENT)),
    (2, json.dumps(DOCUMENT | {"items": []})),
    (3, '{"cut'),
]


def make_request(
    row_id: int, request_type: str, amount: str | None = None, **key: int
) -> tuple:
    key_values = [key.get(column) for column in CHANGE_REQUESTS.columns[3:8]]
    return row_id, row_id, request_type, *key_values, amount, NOW


def test_backfill_reports_old_totals_and_is_idempotent(spark, database):
    new_lines = [(9, 4, 1, 1, "1.00"), (10, 5, 1, 2, "99999999.99")]
    database.insert({ORDER_ITEMS: create_df(spark, ORDER_ITEMS, new_lines)})
    changes = corrections.backfill_totals(database)
    assert collect_sorted_rows(changes.applied) == [(4, Decimal("3.50"))]
    assert collect_sorted_rows(
        database.reports("backfilled_totals"), "order_id", "old_total", "reasons"
    ) == [
        (4, Decimal("2.50"), None),
        (5, Decimal("4.03"), "line_total:out_of_range"),
    ]
    files_before = database[ORDERS].inputFiles()
    assert corrections.backfill_totals(database).applied.isEmpty()
    assert database[ORDERS].inputFiles() == files_before


@pytest.mark.parametrize("ansi", [True, False])
def test_overflowing_order_keeps_total_and_reports_exact_line_sum(
    spark, database, ansi
):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    database = Database(session, database.name)
    lines = [(i + 9, 6, 1, 2**31 - 1, "999.99") for i in range(43_000)]
    database.insert({ORDER_ITEMS: create_df(session, ORDER_ITEMS, lines)})
    expected = [(6, Decimal("92340873403031790.00"))]
    assert (
        collect_sorted_rows(
            corrections.backfill_totals(database).ignored, "order_id", "line_total"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            reconcile_order_totals(session, database), "order_id", "line_total"
        )
        == expected
    )
    assert collect_sorted_rows(database[ORDERS], "order_id", "total_amount")[-1] == (
        6,
        Decimal("0.02"),
    )


def test_ignored_corrections_include_reasons(spark, database):
    requests = [
        make_request(1, "set_total", "-1.005", order_id=1),
        make_request(2, "set_total", "99999999.995", order_id=1),
        make_request(3, "set_total", None, order_id=99),
    ]
    changes = corrections.set_totals(
        database, create_df(spark, CHANGE_REQUESTS, requests * 2)
    )
    assert collect_sorted_rows(changes.applied) == [(1, Decimal("-1.01"))]
    assert collect_sorted_rows(changes.ignored, "row_id", "reasons") == [
        (2, "new_amount:out_of_range"),
        (3, "new_amount:missing,order_id:unknown"),
    ]


def test_delete_request_is_rejected_if_any_item_has_sales(spark, database):
    requests_df = create_summary_df(
        spark, [(1, 1), (1, 4)], "request_id bigint, item_id bigint"
    )
    decisions_df = deletes.delete_rows(database, {MENU_ITEMS: requests_df})[MENU_ITEMS]
    assert collect_sorted_rows(decisions_df, "item_id", "child_rows", "refused") == [
        (1, 4, True),
        (4, 0, True),
    ]
    assert database[MENU_ITEMS].count() == database[RECIPES].count() == 4


def test_deleted_ids_are_not_reused_until_truncate(spark, database):
    requests_df = create_summary_df(
        spark, [(1, 5), (1, 6)], "request_id bigint, order_id bigint"
    )
    deletes.delete_rows(database, {ORDERS: requests_df})
    assert collect_sorted_values(database[ORDER_ITEMS], "order_item_id") == list(
        range(1, 8)
    )
    assert (database.next_id(ORDERS), database.next_id(ORDER_ITEMS)) == (7, 9)
    database.truncate([ORDERS])
    assert (database.next_id(ORDERS), database.next_id(ORDER_ITEMS)) == (1, 1)


def test_rows_can_be_deleted_by_a_composite_key(spark, database):
    schema = "request_id bigint, item_id bigint, ingredient_id bigint"
    deletes.delete_rows(
        database, {RECIPES: create_summary_df(spark, [(1, 1, 1), (1, 2, 1)], schema)}
    )
    assert collect_sorted_values(database[RECIPES], "item_id") == [2, 3, 4]


def test_invalid_signup_rejects_entire_batch(spark, database):
    result = signups.append_signups(
        database, create_df(spark, NEW_CUSTOMERS, SIGNUPS), NOW
    )
    assert collect_sorted_rows(
        result.inserted, "row_id", "customer_id", "created_at"
    ) == [(1, 5, NOW)]
    assert collect_sorted_rows(result.rejected, "row_id", "reasons") == [
        (2, "batch_id:rejected"),
        (3, "last_name:missing,phone_number:taken"),
    ]


def test_interrupted_ticket_load_is_recovered_before_new_ids_are_assigned(
    spark, database
):
    headers_df = create_df(spark, NEW_ORDERS, HEADERS)
    lines_df = create_df(spark, NEW_ORDER_ITEMS, LINES)
    with pytest.raises(StagedFailure):
        tickets.load_tickets(
            PartialWriteFailure(spark, database.name), headers_df, lines_df
        )
    migration.migrate_orders(
        database, create_df(spark, ORDER_DOCUMENTS, DOCUMENTS), NOW
    )
    result = tickets.load_tickets(database, headers_df, lines_df)

    assert collect_sorted_rows(result.loaded) == [(70, 7)]
    assert collect_sorted_rows(database[ORDERS], "order_id", "total_amount")[6:] == [
        (7, 17),
        (8, 3),
    ]
    new_lines = collect_sorted_rows(
        database[ORDER_ITEMS], "order_item_id", "order_id", "item_id"
    )[8:]
    assert new_lines == [(9, 7, 1), (10, 7, 2), (11, 8, 4)]
    assert collect_sorted_rows(result.refused_headers, "ticket_id", "reasons") == [
        (71, "lines:invalid")
    ]
    assert collect_sorted_values(result.refused_lines, "reasons") == [
        "item_id:unknown",
        "ticket_id:refused",
    ]


@pytest.mark.parametrize(
    ("late_headers", "late_lines"),
    [([(3, 2, 70, 4, 2, NOW, None, NOW)], []), ([], [(5, 70, 3, 4, 1, NOW)])],
)
def test_late_arriving_rows_for_loaded_ticket_are_rejected(
    spark, database, late_headers, late_lines
):
    for headers, lines in (([], []), (late_headers, late_lines)):
        result = tickets.load_tickets(
            database,
            create_df(spark, NEW_ORDERS, HEADERS[:1] + headers),
            create_df(spark, NEW_ORDER_ITEMS, LINES[:2] + lines),
        )
    assert collect_sorted_values(result.refused_headers, "reasons") == [
        "ticket_id:changed_after_load"
    ]
    assert collect_sorted_values(result.refused_lines, "row_id") == [
        1,
        2,
        *(line[0] for line in late_lines),
    ]
    assert collect_sorted_rows(
        database[ORDERS], "order_id", "store_id", "total_amount"
    )[6:] == [(7, 3, 17)]


def test_append_batches_applies_defaults_and_rejects_invalid_batches(spark, database):
    def make_ingredient_row(
        row_id: int, batch_id: int, name: str, *omitted_columns: str
    ) -> list:
        record = {
            "row_id": row_id,
            "batch_id": batch_id,
            "table_name": "ingredients",
            "name": name,
        }
        record |= {"unit": "kg", "omitted_columns": list(omitted_columns)}
        return [record.get(column) for column in INSERT_ROWS.columns]

    feed = [
        make_ingredient_row(1, 1, "Basil", "stock_quantity"),
        make_ingredient_row(2, 2, "Sage", "stock_quantity"),
        make_ingredient_row(3, 2, "Basil"),
    ]
    results = inserts.append_batches(
        database, create_df(spark, INSERT_ROWS, feed * 2), NOW
    )
    assert collect_sorted_rows(database[INGREDIENTS])[3:] == [(4, "Basil", 0, "kg")]
    assert collect_sorted_rows(results[INGREDIENTS].refused, "row_id", "reasons") == [
        (2, "batch_id:rejected"),
        (3, "stock_quantity:missing,name:taken"),
    ]


def test_migration_is_idempotent_until_orders_are_truncated(spark, database):
    documents_df = create_df(spark, ORDER_DOCUMENTS, DOCUMENTS)
    for _ in range(2):
        result = migration.migrate_orders(database, documents_df, NOW)
    assert collect_sorted_rows(database[ORDERS])[6:] == [(7, None, 1, NOW, 3)]
    assert collect_sorted_rows(result.quarantined) == [
        (*DOCUMENTS[1], "invalid", "items:missing"),
        (*DOCUMENTS[2], "malformed", "body:no_json_object"),
    ]
    database.truncate([ORDERS])
    assert collect_sorted_rows(
        migration.migrate_orders(database, documents_df, NOW).loaded
    ) == [(1, 1)]


def test_feeds_are_ingested_exactly_once_across_failure_and_rerun(
    spark, database, tmp_path
):
    requests = [
        make_request(1, "set_price", "99.00", item_id=1),
        make_request(2, "delete_store", store_id=3),
        make_request(3, "delete_order", order_id=2),
        make_request(4, "delete_customer", customer_id=1),
    ]
    pending_feeds = {
        NEW_CUSTOMERS: SIGNUPS,
        NEW_ORDERS: HEADERS,
        NEW_ORDER_ITEMS: LINES,
    }
    feeds = write(tmp_path, pending_feeds | {CHANGE_REQUESTS: requests})
    with pytest.raises(StagedFailure):
        intake.ingest_feeds(PartialWriteFailure(spark, database.name), feeds, NOW)
    result = intake.ingest_feeds(database, feeds, NOW)
    assert [count for _, count in result.row_counts.collect()] == [3, 4, 3, 4, 4, 6, 7]
    assert result.steps.collect() == [
        ("new_accounts", 1, 2),
        ("tickets", 1, 1),
        ("totals", 0, 0),
        ("prices", 1, 0),
        ("deletes", 2, 1),
    ]
    # The ticket uses the old price, and its order blocks the deletion of store 3.
    assert collect_sorted_rows(database[ORDERS])[-1] == (7, 4, 3, NOW, 17)
    assert collect_sorted_values(database[STORES], "store_id") == [1, 2, 3]
    assert collect_sorted_values(database[CUSTOMERS], "customer_id") == [2, 3, 4, 5]

    checksums = collect_sorted_rows(table_checksums(spark, database))
    intake.ingest_feeds(database, feeds, NOW)
    assert collect_sorted_rows(table_checksums(spark, database)) == checksums


def test_ingestion_matches_running_jobs_sequentially(spark, awkward_data):
    def run_jobs_sequentially() -> Database:
        database = WorkingCopy(spark, awkward_data, TABLES)
        feeds = (NEW_CUSTOMERS, NEW_ORDERS, NEW_ORDER_ITEMS, CHANGE_REQUESTS)
        signups_df, headers_df, lines_df, requests_df = (
            read(spark, awkward_data, feed) for feed in feeds
        )
        signups.append_signups(database, signups_df, DEFAULT_LOAD_TIME)
        tickets.load_tickets(database, headers_df, lines_df)
        corrections.set_totals(database, requests_df)
        corrections.set_prices(database, requests_df)
        deletes.delete_rows(database, deletes.split_requests_by_table(requests_df))
        return database

    expected_db, actual_df = run_concurrently(
        spark, run_jobs_sequentially, lambda: intake.take_in_feeds(spark, awkward_data)
    )
    for table in TABLES:
        columns = [column for column in table.columns if column in actual_df.columns]
        table_df = actual_df.filter(actual_df.table_name == table.name)
        assert collect_sorted_rows(table_df, *columns) == collect_sorted_rows(
            expected_db[table], *columns
        )
