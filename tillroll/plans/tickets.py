"""Validate and load point-of-sale tickets: order headers and lines without ids or prices yet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    when,
    xxhash64,
)

from tillroll.functions.money import line_amount, sum_line_amounts, to_money
from tillroll.operators import integrity
from tillroll.operators.integrity import (
    ValidationRule,
    bad_rows,
    get_valid_rows,
    with_reasons,
)
from tillroll.operators.skew import flag_matches, skew_join, prefilter_by_batch
from tillroll.operators.updates import snapshot_prices
from tillroll.operators.versions import deduplicate_feed, get_latest_versions
from tillroll.plans.appending import OrderJournal
from tillroll.schema import (
    INT,
    MENU_ITEMS,
    MONEY,
    NEW_ORDER_ITEMS,
    NEW_ORDERS,
    ORDER_ITEMS,
    ORDERS,
)
from tillroll.session import run_for_each, run_concurrently
from tillroll.sources.database import Database, WorkingCopy
from tillroll.sources.outbox import Target, publish
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, read


@dataclass(frozen=True)
class TicketLoadResult:
    """The ``order_id`` of each ticket loaded so far, and this run's accepted and rejected rows."""

    loaded: DataFrame
    accepted_headers: DataFrame
    refused_headers: DataFrame
    refused_lines: DataFrame


def price_lines(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Add the menu's ``unit_price`` and a ``reasons`` column listing validation failures."""
    unknown_item_rule = ValidationRule(
        "item_id", "unknown", expr("item_id IS NOT NULL AND unit_price IS NULL")
    )
    rules = [*integrity.row_rules(lines, NEW_ORDER_ITEMS), unknown_item_rule]
    return with_reasons(snapshot_prices(lines, menu_items), rules)


def price_latest_lines(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Price the latest version of each line, valid or not. Lines with a null key are dropped."""
    keyed_lines = lines.filter(~integrity.any_null(NEW_ORDER_ITEMS.key))
    return get_latest_versions(
        price_lines(keyed_lines, menu_items), NEW_ORDER_ITEMS.key
    )


def store_priced_lines(
    lines: DataFrame, menu_items: DataFrame, target: Target = None
) -> DataFrame:
    """Publish valid lines at current prices as ``priced_lines``, the rest as ``unpriced_lines``.

    Returns the stored priced lines, a snapshot that is unaffected by later menu changes.
    """
    validated = materialize(price_latest_lines(lines, menu_items))
    priced = get_valid_rows(validated).select(
        "ticket_id", "line_no", "item_id", col("quantity").cast(INT), "unit_price"
    )
    with publish(lines.sparkSession, target) as outbox:
        outbox.write_all(
            {
                "priced_lines": priced.withColumn("line_amount", line_amount()),
                "unpriced_lines": bad_rows(validated),
            }
        )
    return outbox.read("priced_lines")


def load_tickets(
    database: Database, headers: DataFrame, lines: DataFrame
) -> TicketLoadResult:
    """Append the latest version of each valid ticket as an order with lines at menu prices.

    The total is computed from the lines; the header's amount is ignored. A ticket that fails any
    rule is written in full to the ``refused_ticket_headers`` and ``refused_ticket_lines`` reports.

    The job is safe to restart or rerun on a growing feed: previously loaded tickets are skipped.
    If one has new or changed rows, its order is left unchanged and the ticket is reported as
    ``changed_after_load``, because the order may have been corrected or deleted since the load.
    """
    spark = database.spark
    journal = OrderJournal(database, "ticket_id")
    headers, lines = run_concurrently(
        spark,
        lambda: materialize(
            get_latest_versions(headers.filter(isnotnull("ticket_id")), NEW_ORDERS.key)
        ),
        lambda: materialize(price_latest_lines(lines, database[MENU_ITEMS])),
    )
    line_stats = lines.groupBy("ticket_id").agg(
        count("reasons").alias("_bad_lines"),
        sum_line_amounts(when(isnull("reasons"), col("quantity"))).alias("line_total"),
        bit_xor(xxhash64("row_id")).alias("_line_versions"),
    )
    flagged, fk_rules = integrity.foreign_key_rules(
        headers, NEW_ORDERS.foreign_keys, database
    )
    rules = [
        *integrity.required("store_id", "order_timestamp"),
        *fk_rules,
        ValidationRule("lines", "missing", isnull("_bad_lines")),
        ValidationRule("lines", "invalid", col("_bad_lines") > 0),
        integrity.fits_type_rule("line_total", MONEY),
    ]
    version_hash = xxhash64("row_id", "_line_versions")
    flagged = flagged.join(line_stats, "ticket_id", "left").withColumn(
        "version", version_hash
    )
    if (journal_entries := journal.admitted()) is not None:
        loaded_versions = journal_entries.selectExpr(
            "ticket_id", "version AS _loaded_version"
        )
        flagged = flagged.join(
            prefilter_by_batch(loaded_versions, headers, "ticket_id"),
            "ticket_id",
            "left",
        )
        rules.append(
            ValidationRule(
                "ticket_id", "changed_after_load", expr("version != _loaded_version")
            )
        )
    validated = materialize(with_reasons(flagged, rules))
    accepted = get_valid_rows(validated).withColumn(
        "total_amount", to_money("line_total")
    )
    rejected_lines = skew_join(lines, accepted.select("ticket_id"), "ticket_id", "anti")
    rejected_lines = rejected_lines.fillna("ticket_id:refused", "reasons")

    loaded, *rejected = run_concurrently(
        spark,
        lambda: journal.append(accepted, get_valid_rows(lines), "version"),
        lambda: database.file_report(
            ORDERS, "refused_ticket_headers", bad_rows(validated)
        ),
        lambda: database.file_report(ORDERS, "refused_ticket_lines", rejected_lines),
    )
    return TicketLoadResult(loaded.select("ticket_id", "order_id"), accepted, *rejected)


def load_new_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run loading the pending tickets as orders and lines, with new ids and menu prices.

    Runs ``load_tickets`` on a working copy, and returns each accepted ticket's stored order with
    its line count and first line id.
    """
    database = WorkingCopy(spark, source, [ORDERS, ORDER_ITEMS])
    first_new_ids = run_for_each(spark, database.next_id, (ORDERS, ORDER_ITEMS))
    headers = read(spark, source, NEW_ORDERS)
    lines = read(spark, source, NEW_ORDER_ITEMS)
    loaded = load_tickets(database, headers, lines).loaded
    new_orders = database[ORDERS].filter(col("order_id") >= first_new_ids[ORDERS])
    new_lines = database[ORDER_ITEMS].filter(
        col("order_item_id") >= first_new_ids[ORDER_ITEMS]
    )
    line_stats = new_lines.groupBy("order_id").agg(
        count("*").alias("line_count"), F.min("order_item_id").alias("first_line_id")
    )
    return (
        loaded.join(new_orders, "order_id")
        .join(line_stats, "order_id")
        .select(
            "ticket_id",
            *ORDERS.columns[:-1],
            "line_count",
            "first_line_id",
            "total_amount",
        )
    )


def validate_order_batches(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Validate each batch of order headers independently and return one row per batch.

    A batch with any invalid row is rejected. Publishes to ``target`` the ``decisions``, the
    ``accepted`` batches with amounts rounded to cents, and the ``rejected`` batches with reasons.
    """
    headers = materialize(deduplicate_feed(read(spark, source, NEW_ORDERS)))
    parents = {
        fk.parent: read(spark, source, fk.parent) for fk in NEW_ORDERS.foreign_keys
    }
    unique_key = ["batch_id", "ticket_id"]
    flagged, fk_rules = integrity.foreign_key_rules(
        headers, NEW_ORDERS.foreign_keys, parents
    )
    duplicates = integrity.find_duplicate_values(headers, unique_key)
    flagged = materialize(
        flag_matches(flagged, duplicates, unique_key, "_repeated", base=headers)
    )
    rule_groups = {
        "null_rows": integrity.required_rules(NEW_ORDERS),
        "repeated_rows": [ValidationRule("ticket_id", "repeated", col("_repeated"))],
        "orphan_rows": fk_rules,
        "overflow_rows": integrity.domain_rules(headers, NEW_ORDERS),
    }
    counts = flagged.groupBy("batch_id").agg(
        count("*").alias("row_count"),
        *(
            count(integrity.format_reasons(rules)).alias(name)
            for name, rules in rule_groups.items()
        ),
    )
    validated = with_reasons(
        flagged, [rule for rules in rule_groups.values() for rule in rules]
    )
    accepted, rejected = integrity.split_batches(validated)
    with publish(spark, target) as outbox:
        outbox.write_all(
            {
                "decisions": counts.withColumn("accepted", greatest(*rule_groups) == 0),
                "accepted": accepted.withColumn(
                    "total_amount", to_money("total_amount")
                ),
                "rejected": rejected,
            }
        )
    return outbox.read("decisions")
