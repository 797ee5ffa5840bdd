"""Export data for downstream consumers. A rerun overwrites the previous export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillroll.analytics import business
from tillroll.functions.draws import random_fraction, random_bits
from tillroll.functions.money import TOTAL_TYPE, line_amount
from tillroll.functions.text import full_name
from tillroll.operators import union_all
from tillroll.operators.skew import flag_matches, skew_join
from tillroll.operators.updates import with_line_totals
from tillroll.schema import BIGINT, CUSTOMERS, MENU_ITEMS, ORDER_ITEMS, ORDERS, STORES
from tillroll.session import run_for_each
from tillroll.sources import text_formats
from tillroll.sources.database import Database, ScratchDatabase
from tillroll.sources.outbox import Target, publish
from tillroll.sources.tables import Source, read
from tillroll.synthetic.tables import DEFAULT_SEED
from tillroll.synthetic.text import pseudonymize_person

# Maps each business question to (report function, subject column, measure column).
BUSINESS_QUESTIONS = {
    "store_revenue": (business.revenue_per_store, "store_id", "total_revenue"),
    "top_customers": (business.top_customers, "customer_id", "lifetime_spend"),
    "popular_item": (business.most_popular_item, "item_id", "total_quantity_sold"),
    "average_order_value": (business.average_order_value, None, "average_order_value"),
    "busiest_hours": (business.busiest_hours, "hour_of_day", "number_of_orders"),
}

SALES_EXTRACT_SCHEMA = """
    order_item_id bigint, order_id bigint, order_timestamp timestamp_ntz, store_id bigint,
    city string, customer_id bigint, customer_name string, item_id bigint, item_name string,
    category string, quantity int, line_amount decimal(20,2)
"""
RECEIPT_SCHEMA = """
    order_id bigint, customer_id bigint, store_id bigint, order_timestamp timestamp_ntz,
    total_amount decimal(10,2),
    receipt_lines array<struct<
        order_item_id: bigint, item_name: string, quantity: int, unit_price: decimal(10,2)>>
"""


def publish_business_report(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish all five reports together, each under its key in ``BUSINESS_QUESTIONS``.

    Returns the union of the published reports as ``subject_id`` and ``measure``, ranked within
    each question.
    """
    with publish(spark, target) as outbox:

        def write_report(question: str) -> None:
            build_report, _, _ = BUSINESS_QUESTIONS[question]
            outbox.write(question, build_report(spark, source))

        run_for_each(spark, write_report, BUSINESS_QUESTIONS)

    reports = union_all(
        outbox.read(question).select(
            lit(question).alias("question"),
            (col(subject) if subject else lit(None)).cast(BIGINT).alias("subject_id"),
            col(measure).cast(TOTAL_TYPE).alias("measure"),
        )
        for question, (_, subject, measure) in BUSINESS_QUESTIONS.items()
    )
    rank_window = Window.partitionBy("question").orderBy(desc("measure"), "subject_id")
    rank = row_number().over(rank_window).alias("place")
    return reports.select("question", rank, "subject_id", "measure")


def dashboard_sales_extract(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish denormalized order lines as the CSV dataset ``sales``, excluding orphan lines."""
    customer_names = read(spark, source, CUSTOMERS).select(
        "customer_id", full_name("first_name", "last_name").alias("customer_name")
    )
    cities = read(spark, source, STORES).select("store_id", "city")
    menu = read(spark, source, MENU_ITEMS).selectExpr(
        "item_id", "name AS item_name", "category"
    )

    orders = skew_join(
        read(spark, source, ORDERS).drop("total_amount"),
        customer_names,
        "customer_id",
        "left",
    )
    lines = read(spark, source, ORDER_ITEMS)
    sales = skew_join(lines, orders, "order_id")
    # Join the small dimension tables last to avoid shuffling their columns with the order lines.
    sales = skew_join(
        skew_join(sales, cities, "store_id", "left"),
        menu,
        "item_id",
        "left",
        base=lines,
    )
    sales = sales.withColumn("line_amount", line_amount())
    with publish(spark, target) as outbox:
        text_formats.write_csv(
            outbox, "sales", sales.to(StructType.fromDDL(SALES_EXTRACT_SCHEMA))
        )
    return text_formats.read_csv(outbox, "sales", SALES_EXTRACT_SCHEMA)


def export_order_receipts(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish the ``receipts`` dataset: one JSON document per order, with lines sorted by id.

    An order's lines are collected into a single row, so they must fit within the 2 GB row limit.
    """
    item_names = read(spark, source, MENU_ITEMS).selectExpr(
        "item_id", "name AS item_name"
    )
    line_struct = struct("order_item_id", "item_name", "quantity", "unit_price")
    receipt_lines = (
        skew_join(read(spark, source, ORDER_ITEMS), item_names, "item_id", "left")
        .groupBy("order_id")
        .agg(sort_array(collect_list(line_struct)).alias("receipt_lines"))
    )
    receipts = read(spark, source, ORDERS).join(receipt_lines, "order_id", "left")
    receipts = receipts.withColumn("receipt_lines", coalesce("receipt_lines", array()))
    with publish(spark, target) as outbox:
        text_formats.write_json(outbox, "receipts", receipts)
    return text_formats.read_json(outbox, "receipts", RECEIPT_SCHEMA)


def masked_customer_export(
    spark: SparkSession, source: Source, target: Target = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Publish ``masked_customers``: real ids and creation times with synthetic PII.

    Real names, emails and phone numbers are never read, so they can't be recovered from the export.
    """
    non_pii_df = read(spark, source, CUSTOMERS).select("customer_id", "created_at")
    masked_df = non_pii_df.withColumns(pseudonymize_person(seed, "customer_id")).select(
        *CUSTOMERS.columns
    )
    with publish(spark, target) as outbox:
        outbox.write("masked_customers", masked_df)
    return outbox.read("masked_customers")


def write_sample(source: Source, database: Database, share: float, seed: int) -> None:
    """Write a sample of customers, with all their orders and lines, to an empty database.

    ``share`` is the sampling fraction. Orders without a matching customer are sampled individually
    at the same rate.
    """
    spark = database.spark
    database.prepare_empty([CUSTOMERS, ORDERS, ORDER_ITEMS])

    def is_sampled(key: str) -> Column:
        return random_fraction(random_bits(seed, f"sample by {key}", key)) < share

    customers = read(spark, source, CUSTOMERS)
    # Filter before the join: only orders sampled by either key need a customer lookup.
    candidates = read(spark, source, ORDERS).filter(
        is_sampled("customer_id") | is_sampled("order_id")
    )
    orders = flag_matches(candidates, customers, "customer_id", "known").filter(
        when(col("known"), is_sampled("customer_id")).otherwise(is_sampled("order_id"))
    )
    database.insert(
        {CUSTOMERS: customers.filter(is_sampled("customer_id")), ORDERS: orders}
    )
    lines = read(spark, source, ORDER_ITEMS)
    sampled_ids = database[ORDERS].select("order_id")
    database.insert({ORDER_ITEMS: skew_join(lines, sampled_ids, "order_id", "semi")})


def sample_consistent_subset(
    spark: SparkSession,
    source: Source,
    target: Database | None = None,
    share: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create a small development dataset with all orders and lines of each sampled customer.

    Runs ``write_sample`` against ``target`` or a scratch database, and returns each sampled order
    with its line count.
    """
    database = target or ScratchDatabase(spark)
    write_sample(source, database, share, seed)
    orders = with_line_totals(database[ORDERS], database[ORDER_ITEMS])
    return orders.select("order_id", "customer_id", "total_amount", "line_count")
