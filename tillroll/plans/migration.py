"""Migrate the legacy JSON order documents to the normalized tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_size,
    col,
    collect_set,
    count,
    expr,
    forall,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    struct,
    when,
)

from tillroll.functions.clock import DEFAULT_LOAD_TIME
from tillroll.functions.money import sum_line_amounts, to_money
from tillroll.functions.text import truncate_phone
from tillroll.operators import integrity
from tillroll.operators.integrity import ValidationRule
from tillroll.operators.ordering import assign_keys, next_id
from tillroll.operators.skew import is_broadcastable, skew_join, prefilter_by_batch
from tillroll.plans.appending import OrderJournal
from tillroll.schema import (
    CUSTOMERS,
    MENU_ITEMS,
    MONEY,
    ORDER_DOCUMENTS,
    ORDER_ITEMS,
    ORDERS,
    STORES,
)
from tillroll.session import run_concurrently
from tillroll.sources.database import Database, WorkingCopy
from tillroll.sources.documents import (
    CUSTOMER_FIELDS,
    explode_document_lines,
    parse_documents,
)
from tillroll.sources.outbox import Target, publish
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, read


@dataclass(frozen=True)
class MigrationResult:
    """The ``order_id`` of each document migrated so far, and the documents this run quarantined."""

    loaded: DataFrame
    quarantined: DataFrame


def migrate_orders(
    database: Database, documents: DataFrame, load_time: datetime
) -> MigrationResult:
    """Append each valid document as an order, preserving the document's line prices.

    Stores are matched by phone, items by name and customers by email, using the lowest id if
    several match. An unmatched customer results in a null ``customer_id``. Invalid documents are
    written to ``quarantined_documents`` with their body, ``status`` and ``reasons``. Reruns skip
    documents that are already migrated.
    """
    # Raw bodies make up most of the data, so keep them only for documents that may be quarantined.
    required_cols = [
        "document_id",
        "is_object",
        "order_timestamp",
        "store_phone",
        "email",
        "items",
    ]
    body = when(_passes_precheck(database), None).otherwise(col("body")).alias("body")
    parsed_df = parse_documents(documents, load_time).select(*required_cols, body)
    parsed_df = materialize(parsed_df.dropDuplicates(["document_id"]))
    lines = _get_valid_lines(parsed_df, database[MENU_ITEMS])
    validated_df = materialize(_validate_documents(parsed_df, lines, database))

    valid_df = integrity.get_valid_rows(validated_df).withColumn(
        "total_amount", to_money("line_total")
    )
    errors_df = integrity.bad_rows(validated_df).selectExpr(
        "document_id",
        "if(is_object, 'invalid', 'malformed') AS status",
        "if(is_object, reasons, 'body:no_json_object') AS reasons",
    )
    bodies = parsed_df.select("document_id", "body").filter(isnotnull("body"))
    rejected_df = bodies.join(errors_df, "document_id", "right")
    loaded_df, quarantined_df = run_concurrently(
        database.spark,
        lambda: OrderJournal(database, "document_id").append(valid_df, lines),
        lambda: database.file_report(ORDERS, "quarantined_documents", rejected_df),
    )
    return MigrationResult(loaded_df, quarantined_df)


def migrate_order_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run migrating the legacy JSON documents to orders and lines, quarantining invalid ones.

    Runs ``migrate_orders`` against empty order tables, and returns each document's ``status`` with
    the resulting order, if any.
    """
    database = WorkingCopy(spark, source, [])
    database.create_tables([ORDERS, ORDER_ITEMS])
    migration = migrate_orders(
        database, read(spark, source, ORDER_DOCUMENTS), DEFAULT_LOAD_TIME
    )
    line_counts = (
        database[ORDER_ITEMS].groupBy("order_id").agg(count("*").alias("line_count"))
    )
    loaded_df = (
        migration.loaded.join(database[ORDERS], "order_id")
        .join(line_counts, "order_id")
        .selectExpr(
            "document_id",
            "'loaded' AS status",
            "store_id",
            "customer_id",
            "order_timestamp",
            "line_count",
            "total_amount",
        )
    )
    quarantined_df = migration.quarantined.select("document_id", "status")
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)


def migrate_document_customers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish one row per email in the documents, with its existing customer id or a new one.

    Customer details come from the email's document with the highest ``document_id``. New ids
    continue from the existing ones, in order of each email's first appearance.
    """
    customers = read(spark, source, CUSTOMERS)
    parsed_df = parse_documents(read(spark, source, ORDER_DOCUMENTS), DEFAULT_LOAD_TIME)
    details = struct(
        "first_name", "last_name", truncate_phone("phone_number").alias("phone_number")
    )
    doc_customers = materialize(
        parsed_df.select("document_id", *CUSTOMER_FIELDS)
        .filter(~integrity.any_null(CUSTOMER_FIELDS))
        .distinct()
        .groupBy("email")
        .agg(
            max_by(details, "document_id").alias("details"),
            F.min("document_id").alias("first_document"),
            count("*").alias("document_count"),
        )
        .join(_get_min_ids(customers, "customer_id", "email"), "email", "left")
        .withColumn("is_new", isnull("customer_id"))
    )
    first_id = next_id(customers, "customer_id")
    new_customers = assign_keys(
        doc_customers.filter("is_new"), "customer_id", ["first_document"], first_id
    )
    output_df = doc_customers.filter("NOT is_new").unionByName(new_customers)
    with publish(spark, target) as outbox:
        columns = ["email", "customer_id", "is_new", "details.*", "document_count"]
        outbox.write("document_customers", output_df.select(columns))
    return outbox.read("document_customers")


def document_lines_with_defaults(
    spark: SparkSession, source: Source, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return typed document lines with defaults applied, before item matching or validation."""
    parsed_df = parse_documents(read(spark, source, ORDER_DOCUMENTS), load_time)
    # Duplicate documents yield identical lines, which are much cheaper to shuffle than raw bodies.
    return explode_document_lines(parsed_df, "order_timestamp").distinct()


def _passes_precheck(database: Database) -> Column:
    """Build a shuffle-free predicate that is never true for an invalid document.

    It collects all store phone numbers and menu item names, so it is always false unless both are
    small enough to broadcast.
    """
    phones = database[STORES].select("phone_number")
    item_names = database[MENU_ITEMS].select("name")
    if not (is_broadcastable(phones) and is_broadcastable(item_names)):
        return lit(False)

    def is_amount_in_range(item: Column) -> Column:
        return to_money(
            item["unit_price"] * item["quantity"] * size("items")
        ).isNotNull()

    unknown_names = array_except(
        "items.item_name", item_names.agg(collect_set("name")).scalar()
    )
    return (
        isnotnull("order_timestamp")
        & array_contains(
            phones.agg(collect_set("phone_number")).scalar(), col("store_phone")
        )
        & (array_size("items") > 0)
        & forall("items", is_amount_in_range)
        & (size(unknown_names) == 0)
    )


def _get_valid_lines(parsed_df: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Return the document lines that match a menu item and have a non-null quantity and price."""
    items = _get_min_ids(menu_items, "item_id", "name").toDF("item_name", "item_id")
    lines = explode_document_lines(parsed_df).filter(
        ~integrity.any_null(["quantity", "unit_price"])
    )
    return skew_join(lines, items, "item_name")


def _validate_documents(
    parsed_df: DataFrame, lines: DataFrame, database: Database
) -> DataFrame:
    """Return each document header with its store, customer, total and validation ``reasons``."""
    stores = _get_min_ids(database[STORES], "store_id", "phone_number")
    customers = prefilter_by_batch(
        database[CUSTOMERS].select("email", "customer_id"), parsed_df, "email"
    )
    headers = parsed_df.selectExpr(
        "document_id",
        "is_object",
        "order_timestamp",
        "store_phone AS phone_number",
        "email",
        "array_size(items) AS _lines",
    )
    joined_df = skew_join(
        headers, _get_min_ids(customers, "customer_id", "email"), "email", "left"
    )
    joined_df = skew_join(joined_df, stores, "phone_number", "left", base=headers)
    line_totals = lines.groupBy("document_id").agg(
        count("*").alias("_good_lines"), sum_line_amounts().alias("line_total")
    )
    rules = [
        ValidationRule("store", "unknown", isnull("store_id")),
        ValidationRule("order_timestamp", "invalid", isnull("order_timestamp")),
        ValidationRule("items", "missing", expr("coalesce(_lines, 0) = 0")),
        ValidationRule("items", "invalid", expr("coalesce(_good_lines, 0) < _lines")),
        integrity.fits_type_rule("line_total", MONEY),
    ]
    with_totals_df = joined_df.drop("email", "phone_number").join(
        line_totals, "document_id", "left"
    )
    return integrity.with_reasons(with_totals_df, rules)


def _get_min_ids(df: DataFrame, id_column: str, key_column: str) -> DataFrame:
    return df.groupBy(key_column).agg(F.min(id_column).alias(id_column))
