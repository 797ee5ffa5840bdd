"""Streaming ingestion of order headers, order lines and customer sign-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.money import GRAND_TOTAL_TYPE, line_amount, to_money
from tillroll.functions.text import truncate_phone
from tillroll.operators import integrity
from tillroll.operators.integrity import (
    ValidationRule,
    bad_rows,
    get_valid_rows,
    with_reasons,
)
from tillroll.operators.skew import flag_matches, prefilter_by_batch
from tillroll.operators.versions import ARRIVAL_ORDER, compute_version_deltas
from tillroll.plans.tickets import price_lines
from tillroll.schema import (
    BIGINT,
    CUSTOMERS,
    MENU_ITEMS,
    NEW_CUSTOMERS,
    NEW_ORDER_ITEMS,
    NEW_ORDERS,
)
from tillroll.sources.scratch import cached
from tillroll.sources.shelf import Snapshot
from tillroll.sources.tables import Source
from tillroll.streaming.job import LiveJob
from tillroll.streaming.state import (
    KeyedTable,
    distinct_table,
    merge_all,
    version_table,
)

QUARANTINE = distinct_table("quarantine", ["row_id"])


class OrderIngest(LiveJob):
    """Upsert the latest valid header per ticket. Invalid rows go only to ``QUARANTINE``."""

    tickets = version_table("tickets", NEW_ORDERS.key)

    def update(self, batch_df: DataFrame, snapshot: Snapshot) -> None:
        flagged, fk_rules = integrity.foreign_key_rules(
            batch_df, NEW_ORDERS.foreign_keys, self
        )
        rules = [*integrity.row_rules(batch_df, NEW_ORDERS), *fk_rules]
        with cached(with_reasons(flagged, rules)) as checked:
            valid = get_valid_rows(checked).withColumn(
                "total_amount", to_money("total_amount")
            )
            merge_all(
                snapshot,
                {self.tickets: valid.drop("batch_id"), QUARANTINE: bad_rows(checked)},
            )

    def result(self) -> DataFrame:
        return self.tickets.read(self.shelf.current()).select(
            "ticket_id",
            "row_id",
            "customer_id",
            "store_id",
            "order_timestamp",
            "total_amount",
        )


def _combine_ticket_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("ticket_id").agg(
        F.max("header").alias("header"),
        zeroifnull(F.sum("line_count")).alias("line_count"),
        zeroifnull(F.sum("total_amount")).cast(GRAND_TOTAL_TYPE).alias("total_amount"),
    )


class OrderTotals(LiveJob):
    """Compute each ticket's total at menu prices, whether its header or lines arrive first.

    Each ticket is stored as one row with its latest header and running sums, regardless of its
    line count.
    """

    feeds = (NEW_ORDERS, NEW_ORDER_ITEMS)
    lines = version_table("lines", NEW_ORDER_ITEMS.key)
    tickets = KeyedTable("tickets", NEW_ORDERS.key, _combine_ticket_parts)

    def update(self, batch_df: DataFrame, snapshot: Snapshot) -> None:
        is_header = col("feed") == NEW_ORDERS.name
        headers = batch_df.filter(is_header & isnotnull("ticket_id")).select(
            "ticket_id", struct(*ARRIVAL_ORDER, "store_id").alias("header")
        )
        raw_lines = batch_df.filter(~is_header).select(*NEW_ORDER_ITEMS.columns)
        lines = get_valid_rows(price_lines(raw_lines, self[MENU_ITEMS])).select(
            *self.lines.key, *ARRIVAL_ORDER, line_amount().alias("amount")
        )
        deltas = compute_version_deltas(
            self.lines.stored_for(snapshot, raw_lines), lines, self.lines.key
        ).select(
            "ticket_id",
            col("sign").cast(BIGINT).alias("line_count"),
            expr("sign * amount").alias("total_amount"),
        )
        parts = deltas.unionByName(headers, allowMissingColumns=True)
        merge_all(snapshot, {self.lines: lines, self.tickets: parts})

    def result(self) -> DataFrame:
        status = when(isnull("header"), "no_header").when(
            col("line_count") == 0, "no_lines"
        )
        return self.tickets.read(self.shelf.current()).select(
            "ticket_id",
            status.otherwise("matched").alias("status"),
            "header.store_id",
            "line_count",
            "total_amount",
        )


def _combine_attempts(signups: DataFrame) -> DataFrame:
    detail_cols = ["row_id", "first_name", "last_name", "phone_number", "received_at"]
    first_signup = min_by(struct(*detail_cols), struct(*ARRIVAL_ORDER)).alias("first")
    combined = signups.groupBy("email").agg(
        first_signup, F.sum("attempts").alias("attempts")
    )
    return combined.select("email", "first.*", "attempts")


class CustomerSignups(LiveJob):
    """Keep the first valid sign-up for each unregistered email and count its ``attempts``.

    Sign-ups that are invalid or match an existing customer's email or phone go to ``QUARANTINE``.
    """

    feeds = (NEW_CUSTOMERS,)
    counted = distinct_table("counted", ["row_id"])
    admitted = KeyedTable("admitted", ("email",), _combine_attempts)

    def update(self, batch_df: DataFrame, snapshot: Snapshot) -> None:
        signups = batch_df.withColumn("phone_number", truncate_phone("phone_number"))
        flagged = signups
        rules = integrity.row_rules(signups, NEW_CUSTOMERS)
        for column in ("email", "phone_number"):
            existing = prefilter_by_batch(
                self[CUSTOMERS].select(column), signups, column
            ).distinct()
            flagged = flag_matches(flagged, existing, column, f"_{column}_taken")
            rules.append(ValidationRule(column, "taken", col(f"_{column}_taken")))
        with cached(with_reasons(flagged, rules)) as checked:
            valid = get_valid_rows(checked).drop("batch_id")
            attempts = self.counted.unseen(snapshot, valid, batch_df).withColumn(
                "attempts", lit(1)
            )
            updates = {self.admitted: attempts, self.counted: valid.select("row_id")}
            merge_all(snapshot, updates | {QUARANTINE: bad_rows(checked)})

    def result(self) -> DataFrame:
        return self.admitted.read(self.shelf.current())


def stream_order_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Stream pending headers and return the latest valid version of each ticket."""
    return OrderIngest(spark, source).replay()


def stream_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Stream pending headers and lines, match them, and total each ticket at menu prices."""
    return OrderTotals(spark, source).replay()


def stream_customer_signups(spark: SparkSession, source: Source) -> DataFrame:
    """Stream pending sign-ups and return the first valid one for each unregistered email."""
    return CustomerSignups(spark, source).replay()
