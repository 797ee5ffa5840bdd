"""Ingest all pending feeds into a live database."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.analytics.audits import table_checksum
from tillroll.analytics.business import table_row_counts
from tillroll.functions.clock import DEFAULT_LOAD_TIME
from tillroll.operators import union_tables, union_all
from tillroll.plans.corrections import set_prices, set_totals
from tillroll.plans.deletes import delete_rows, split_requests_by_table
from tillroll.plans.signups import append_signups
from tillroll.plans.tickets import load_tickets
from tillroll.schema import (
    CHANGE_REQUESTS,
    CUSTOMERS,
    NEW_CUSTOMERS,
    NEW_ORDER_ITEMS,
    NEW_ORDERS,
    ORDER_ITEMS,
    TABLES,
)
from tillroll.session import run_concurrently
from tillroll.sources.database import Database, WorkingCopy
from tillroll.sources.tables import Source, read, create_summary_df

_FEEDS = (NEW_CUSTOMERS, NEW_ORDERS, NEW_ORDER_ITEMS, CHANGE_REQUESTS)
_PROGRESS = "intake"


@dataclass(frozen=True)
class Intake:
    """Per-step ``accepted`` and ``set_aside`` counts, and table row counts after ingestion."""

    steps: DataFrame
    row_counts: DataFrame


def ingest_feeds(database: Database, feeds: Source, load_time: datetime) -> Intake:
    """Apply the sign-ups, tickets, totals, prices and deletes in ``feeds``, in that order.

    Tickets load before price changes so that they use the prices at the time of sale, and before
    deletes so that the stores and items they reference can't be deleted. Progress on the latest
    feeds is checkpointed in the catalog. A rerun with the same feeds resumes from the checkpoint,
    and is a no-op if all steps have completed.
    """
    spark = database.spark
    pending_feeds = {feed: read(spark, feeds, feed) for feed in _FEEDS}
    requests = pending_feeds[CHANGE_REQUESTS]

    def new_accounts() -> tuple[DataFrame, DataFrame]:
        result = append_signups(database, pending_feeds[NEW_CUSTOMERS], load_time)
        return result.inserted, result.rejected

    def tickets() -> tuple[DataFrame, DataFrame]:
        result = load_tickets(
            database, pending_feeds[NEW_ORDERS], pending_feeds[NEW_ORDER_ITEMS]
        )
        return result.accepted_headers, result.refused_headers

    def totals() -> tuple[DataFrame, DataFrame]:
        result = set_totals(database, requests)
        return result.applied, result.ignored

    def prices() -> tuple[DataFrame, DataFrame]:
        result = set_prices(database, requests)
        return result.applied, result.ignored

    def deletes() -> tuple[DataFrame, DataFrame]:
        results = delete_rows(database, split_requests_by_table(requests)).values()
        status_df = union_all(
            df.select("request_id", "refused").distinct() for df in results
        )
        return status_df.filter("NOT refused"), status_df.filter("refused")

    checksums = union_all(df.agg(table_checksum(df)) for df in pending_feeds.values())
    fingerprint = str(checksums.agg(F.sum("checksum")).first()[0])
    # Keep the checkpoint on ORDER_ITEMS: any reset of the sales data truncates it and clears it too.
    completed_steps = json.loads(database.notes(ORDER_ITEMS).get(_PROGRESS, "{}")).get(
        fingerprint, []
    )
    for step in (new_accounts, tickets, totals, prices, deletes)[
        len(completed_steps) :
    ]:
        completed_steps.append(
            [step.__name__, *run_concurrently(spark, *(df.count for df in step()))]
        )
        database.set_note(
            ORDER_ITEMS, _PROGRESS, json.dumps({fingerprint: completed_steps})
        )
    steps_df = create_summary_df(
        spark, completed_steps, "step string, accepted bigint, set_aside bigint"
    )
    return Intake(steps_df, table_row_counts(spark, database))


def take_in_feeds(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run a full ingestion: sign-ups, tickets, corrections and deletes, in that order.

    Runs ``ingest_feeds`` on a working copy, and returns every resulting row of the seven tables
    with its ``table_name``, its ids and the columns that ingestion can write.
    """
    database = WorkingCopy(spark, source, TABLES)
    ingest_feeds(database, source, DEFAULT_LOAD_TIME)
    return union_tables({table: database[table] for table in TABLES}).select(
        "table_name",
        *(table.id for table in TABLES if table.id),
        *CUSTOMERS.columns[1:],
        "price",
        "order_timestamp",
        "total_amount",
        "quantity",
        "unit_price",
    )
