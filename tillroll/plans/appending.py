"""Append rows to a populated database, like ``INSERT ... RETURNING``."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tillroll.errors import IntegrityError, SchemaMismatchError
from tillroll.operators.integrity import bad_rows, validate_table
from tillroll.operators.ordering import assign_keys, close_gaps, number_by_partition
from tillroll.operators.skew import skew_join, prefilter_by_batch
from tillroll.operators.updates import apply_defaults
from tillroll.schema import ORDER_ITEMS, ORDERS, Table
from tillroll.session import run_for_each, run_concurrently
from tillroll.sources.database import Database
from tillroll.sources.scratch import materialize

_ORDER_TABLES = (ORDERS, ORDER_ITEMS)
_PENDING = "pending"


def assign_ids_and_defaults(
    database: Database,
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    load_time: datetime,
) -> DataFrame:
    """Assign the table's next ids to new rows in ``order_by`` order and apply column defaults."""
    numbered = assign_keys(df, table.id, order_by, database.next_id(table))
    return apply_defaults(numbered, table, load_time)


def append_rows(
    database: Database,
    table: Table,
    df: DataFrame,
    load_time: datetime,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Append a batch that has any subset of the table's columns, and return it with its ids.

    Missing columns get their defaults, and missing ids are assigned in ``order_by`` order. The sort
    columns need not belong to the table. Any invalid row rejects the batch with ``IntegrityError``.
    """
    if unknown_cols := sorted(set(df.columns) - {*table.columns, *order_by}):
        raise SchemaMismatchError(
            f"{table.name} has no column {', '.join(unknown_cols)}"
        )
    if table in _ORDER_TABLES:
        recover_pending_append(database)
    if table.id is None or table.id in df.columns:
        batch = apply_defaults(materialize(df), table, load_time)
    else:
        batch = assign_ids_and_defaults(
            database, table, df, order_by or df.columns, load_time
        )
    invalid_rows = bad_rows(
        validate_table(batch, table, database, stored=database[table])
    )
    if count := invalid_rows.count():
        raise IntegrityError(
            f"{count} rows break the rules of {table.name}", invalid_rows
        )
    database.insert({table: batch})
    return batch


class OrderJournal:
    """Appends orders and their lines exactly once per ``origin``, the source system's order number.

    Two tables cannot be appended to atomically. Id assignment requires materializing the rows
    anyway, so they are written to staging tables and a marker then records them as pending. An
    interrupted run is recovered from there, and an ingested origin is never assigned a second id.
    """

    def __init__(self, database: Database, origin: str) -> None:
        self._database, self._origin = database, origin
        recover_pending_append(database)

    def admitted(self) -> DataFrame | None:
        """Return each origin ingested so far, with its ``order_id`` and extra header columns."""
        ingested = self._database.read_beside(ORDERS, f"admitted_by_{self._origin}")
        return None if ingested is None else ingested.drop("run")

    def append(
        self, headers: DataFrame, lines: DataFrame, *extra_cols: str
    ) -> DataFrame:
        """Append the new orders in ``headers`` (one row per origin) and their ``lines``.

        Order ids are assigned by origin, and line ids by origin and ``line_no``. Lines without a
        header are ignored. Returns ``admitted()``, including the header columns in ``extra_cols``.
        """
        database, origin = self._database, self._origin
        headers = headers.select(origin, *ORDERS.columns[1:], *extra_cols)
        lines = lines.select(origin, "line_no", "item_id", "quantity", "unit_price")
        if (ingested := self.admitted()) is not None:
            headers = headers.join(
                prefilter_by_batch(ingested, headers, origin), origin, "anti"
            )
        start_ids = run_for_each(database.spark, database.next_id, _ORDER_TABLES)

        def stage_with_ids(table: Table, sorted_df: DataFrame) -> DataFrame:
            numbered = number_by_partition(sorted_df, table.id)
            staged = database.write_beside(table, _PENDING, origin, numbered)
            return close_gaps(staged, table.id, start_ids[table])

        orders = stage_with_ids(ORDERS, headers.orderBy(origin))
        lines = skew_join(lines, orders.select(origin, "order_id"), origin)
        lines = stage_with_ids(ORDER_ITEMS, lines.orderBy(origin, "line_no"))
        marker = {
            "origin": origin,
            **{table.name: start_ids[table] for table in _ORDER_TABLES},
        }
        database.set_note(ORDERS, _PENDING, json.dumps(marker))
        _store(database, marker, orders, {ORDERS: orders, ORDER_ITEMS: lines})
        return self.admitted()


def recover_pending_append(database: Database) -> None:
    """Insert any orders and lines that an interrupted run staged but did not commit."""
    if (marker_json := database.notes(ORDERS).get(_PENDING)) is None:
        _drop_pending(database)
        return
    marker = json.loads(marker_json)
    pending = {}
    missing = {}
    for table in _ORDER_TABLES:
        staged = database.read_beside(table, _PENDING).drop("run")
        pending[table] = close_gaps(staged, table.id, marker[table.name])
        existing = prefilter_by_batch(
            database[table].select(table.id), pending[table], table.id
        )
        missing[table] = pending[table].join(existing, table.id, "anti")
    _store(database, marker, pending[ORDERS], missing)


def _store(
    database: Database, marker: dict, orders: DataFrame, inserts: dict[Table, DataFrame]
) -> None:
    ingested = orders.drop(*ORDERS.columns[1:])
    run_id = f"from_{marker[ORDERS.name]}"
    run_concurrently(
        database.spark,
        lambda: database.insert(inserts),
        lambda: database.write_beside(
            ORDERS, f"admitted_by_{marker['origin']}", run_id, ingested
        ),
    )
    database.set_note(ORDERS, _PENDING, None)
    _drop_pending(database)


def _drop_pending(database: Database) -> None:
    for table in _ORDER_TABLES:
        database.drop_beside(table, _PENDING)
