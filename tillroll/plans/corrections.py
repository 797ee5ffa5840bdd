"""Update stored amounts: backfill order totals and apply total and price change requests."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from tillroll.functions.money import sum_line_amounts, to_money
from tillroll.operators import integrity
from tillroll.operators.skew import flag_matches
from tillroll.operators.updates import compute_line_totals, update_by_key
from tillroll.operators.versions import deduplicate_feed, get_latest_versions
from tillroll.schema import (
    CHANGE_REQUESTS,
    MENU_ITEMS,
    MONEY,
    ORDER_ITEMS,
    ORDERS,
    ForeignKey,
    Table,
)
from tillroll.session import run_concurrently
from tillroll.sources.database import TableChange, Database, WorkingCopy
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, read


@dataclass(frozen=True)
class AmountChanges:
    """The amount applied to each key, and the ignored changes with their rejection reasons."""

    applied: DataFrame
    ignored: DataFrame


def backfill_totals(database: Database) -> AmountChanges:
    """Replace each stored total with the sum of the order's lines at the prices charged.

    Orders with no lines, or whose sum overflows the money type, keep their total. Every mismatch
    is logged in the ``backfilled_totals`` report. If none can be corrected, nothing is rewritten.
    """
    old_totals = database[ORDERS].select(
        "order_id", col("total_amount").alias("old_total")
    )
    joined = old_totals.join(compute_line_totals(database[ORDER_ITEMS]), "order_id")
    mismatches = joined.filter("old_total != line_total")
    mismatches = integrity.with_reasons(
        mismatches, [integrity.fits_type_rule("line_total", MONEY)]
    )
    mismatches = database.file_report(ORDERS, "backfilled_totals", mismatches)
    new_total = to_money("line_total").alias("total_amount")
    applied = integrity.get_valid_rows(mismatches).select("order_id", new_total)
    _update_amounts(database, ORDERS, applied)
    return AmountChanges(applied, integrity.bad_rows(mismatches))


def set_totals(database: Database, requests: DataFrame) -> AmountChanges:
    """Apply the latest valid ``set_total`` change request for each order."""
    return _set_amounts(database, ORDERS, "total_amount", requests, "set_total")


def set_prices(database: Database, requests: DataFrame) -> AmountChanges:
    """Apply ``set_price`` change requests to the menu. Existing order lines keep their prices."""
    return _set_amounts(database, MENU_ITEMS, "price", requests, "set_price")


def backfill_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the backfill of order totals from their lines.

    Runs ``backfill_totals`` on a working copy and returns every order with a ``changed`` flag.
    """
    database = WorkingCopy(spark, source, [ORDERS])
    changes = backfill_totals(database)
    return flag_matches(database[ORDERS], changes.applied, "order_id", "changed")


def update_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the pending corrections to order totals.

    Runs ``set_totals`` on a working copy and returns every order, flagging those that ``matched``
    a valid request.
    """
    database = WorkingCopy(spark, source, [ORDERS])
    changes = set_totals(database, read(spark, source, CHANGE_REQUESTS))
    return flag_matches(database[ORDERS], changes.applied, "order_id", "matched")


def update_menu_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the pending price changes, showing that historical sales are not repriced.

    Runs ``set_prices`` on a working copy. Returns each item's old and new price and past revenue.
    """
    database = WorkingCopy(spark, source, [MENU_ITEMS])
    set_prices(database, read(spark, source, CHANGE_REQUESTS))
    lines = database[ORDER_ITEMS]
    item_revenue = lines.groupBy("item_id").agg(
        sum_line_amounts().alias("past_revenue")
    )
    return (
        read(spark, source, MENU_ITEMS)
        .selectExpr("item_id", "price AS old_price")
        .join(database[MENU_ITEMS].select("item_id", "price"), "item_id")
        .join(item_revenue, "item_id", "left")
        .withColumn("past_revenue", zeroifnull("past_revenue"))
    )


def _set_amounts(
    database: Database,
    table: Table,
    column: str,
    requests: DataFrame,
    request_type: str,
) -> AmountChanges:
    requests = requests.filter(col("request_type") == request_type)
    flagged, fk_rules = integrity.foreign_key_rules(
        requests, [ForeignKey(table.id, table)], database
    )
    rules = [
        *integrity.required(table.id, "new_amount"),
        *integrity.domain_rules(requests, CHANGE_REQUESTS),
        *fk_rules,
    ]
    validated = materialize(integrity.with_reasons(flagged, rules))
    amounts = integrity.get_valid_rows(validated).select(
        table.id, "received_at", "row_id", to_money("new_amount").alias(column)
    )
    applied = get_latest_versions(amounts, [table.id]).select(table.id, column)
    invalid_requests = deduplicate_feed(integrity.bad_rows(validated))
    ignored, _ = run_concurrently(
        database.spark,
        lambda: database.file_report(
            table, f"ignored_{request_type}", invalid_requests
        ),
        lambda: _update_amounts(database, table, applied),
    )
    return AmountChanges(applied, ignored)


def _update_amounts(database: Database, table: Table, amounts: DataFrame) -> None:
    if not amounts.isEmpty():
        apply_updates = partial(update_by_key, updates=amounts, key=table.id)
        database.update({table: TableChange([amounts.select(table.id)], apply_updates)})
