"""Reassign primary keys and update the foreign keys that reference them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from tillroll.analytics.customers import duplicate_account_groups
from tillroll.functions.money import sum_money
from tillroll.operators.ordering import assign_keys
from tillroll.operators.skew import skew_join
from tillroll.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, Table
from tillroll.session import run_concurrently
from tillroll.sources.database import (
    TableChange,
    Database,
    ScratchDatabase,
    WorkingCopy,
)
from tillroll.sources.tables import Source, read


def reload_renumbered(source: Source, database: Database) -> dict[Table, DataFrame]:
    """Load customers, orders and order lines with sequential ids from 1, ordered by their old ids.

    Orphaned order lines are dropped, and references to unknown customers are set to null. Returns
    an old-to-new id mapping for each table, with the old id column prefixed by ``old_``.
    """
    spark = database.spark
    database.prepare_empty([CUSTOMERS, ORDERS, ORDER_ITEMS])
    customers, orders = run_concurrently(
        spark,
        lambda: _renumber(CUSTOMERS, read(spark, source, CUSTOMERS)),
        lambda: _renumber(ORDERS, read(spark, source, ORDERS)),
    )
    parents = {
        CUSTOMERS: customers,
        ORDERS: _remap_foreign_key(orders, CUSTOMERS, customers, "left"),
    }
    matched_lines = _remap_foreign_key(
        read(spark, source, ORDER_ITEMS), ORDERS, orders, "inner"
    )
    lines, _ = run_concurrently(
        spark,
        lambda: _renumber(ORDER_ITEMS, matched_lines),
        lambda: database.insert(parents),
    )
    database.insert({ORDER_ITEMS: lines})
    renumbered = {CUSTOMERS: customers, ORDERS: orders, ORDER_ITEMS: lines}
    return {table: _build_id_mapping(table, df) for table, df in renumbered.items()}


def reload_with_fresh_keys(
    spark: SparkSession, source: Source, target: Database | None = None
) -> DataFrame:
    """Reload customers, orders and order lines with sequential ids from 1.

    Runs ``reload_renumbered`` against ``target`` or a scratch database, and returns each stored
    line with its old id and its order's ``customer_id``.
    """
    database = target or ScratchDatabase(spark)
    line_ids = reload_renumbered(source, database)[ORDER_ITEMS]
    order_customers = database[ORDERS].select("order_id", "customer_id")
    return (
        skew_join(database[ORDER_ITEMS], order_customers, "order_id")
        .join(line_ids, "order_item_id")
        .select(
            *line_ids.columns,
            *order_customers.columns,
            "item_id",
            "quantity",
            "unit_price",
        )
    )


def merge_accounts(database: Database, groups: DataFrame) -> DataFrame:
    """Reassign each duplicate account's orders to its ``group_id`` and delete the duplicate.

    ``groups`` is the output of ``duplicate_account_groups``, or an approved subset of it. The
    deleted accounts are returned and written to the ``merged_accounts`` report.
    """
    duplicates = groups.filter("customer_id != group_id").select(
        "customer_id", "group_id"
    )
    merged = database.file_report(CUSTOMERS, "merged_accounts", duplicates)
    ids = merged.select("customer_id")

    def reassign_orders(orders: DataFrame) -> DataFrame:
        joined = skew_join(orders, merged, "customer_id", "left")
        return joined.withColumn("customer_id", coalesce("group_id", "customer_id"))

    def drop_merged(accounts: DataFrame) -> DataFrame:
        return accounts.join(ids, "customer_id", "anti")

    database.delete(
        {
            ORDERS: TableChange([ids], reassign_orders),
            CUSTOMERS: TableChange([ids], drop_merged),
        }
    )
    return merged


def merge_duplicate_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run merging each customer's duplicate accounts into their first account.

    Runs ``merge_accounts`` on a working copy, and returns each remaining account with its merged
    account count, order count and lifetime spend after the merge.
    """
    database = WorkingCopy(spark, source, [CUSTOMERS, ORDERS])
    merged = merge_accounts(database, duplicate_account_groups(spark, database))
    merge_counts = merged.groupBy(col("group_id").alias("customer_id")).agg(
        count("*").alias("accounts_absorbed")
    )
    order_stats = (
        database[ORDERS]
        .groupBy("customer_id")
        .agg(count("*").alias("order_count"), sum_money().alias("lifetime_spend"))
    )
    accounts = database[CUSTOMERS].select("customer_id")
    accounts = accounts.join(merge_counts, "customer_id", "left").join(
        order_stats, "customer_id", "left"
    )
    return accounts.fillna(0)


def _renumber(table: Table, df: DataFrame) -> DataFrame:
    old_id = f"old_{table.id}"
    return assign_keys(df.withColumnRenamed(table.id, old_id), table.id, [old_id])


def _build_id_mapping(table: Table, renumbered: DataFrame) -> DataFrame:
    return renumbered.select(f"old_{table.id}", table.id)


def _remap_foreign_key(
    df: DataFrame, parent: Table, renumbered: DataFrame, how: str
) -> DataFrame:
    old_id = f"old_{parent.id}"
    id_mapping = _build_id_mapping(parent, renumbered)
    return skew_join(
        df.withColumnRenamed(parent.id, old_id), id_mapping, old_id, how
    ).drop(old_id)
