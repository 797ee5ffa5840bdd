"""Partition, bucket and sort the large tables so that queries don't need indexes."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count, lit, zeroifnull

from tillroll.functions.clock import day_of, month_of, timestamp_ntz_literal
from tillroll.functions.money import GRAND_TOTAL_TYPE, sum_line_amounts, sum_money
from tillroll.operators import union_all
from tillroll.operators.skew import estimate_size_bytes, find_hot_keys, skew_join
from tillroll.schema import (
    CHANGE_REQUESTS,
    CUSTOMERS,
    NEW_CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    TEXT,
)
from tillroll.session import run_for_each, run_concurrently
from tillroll.sources.database import Database, ScratchDatabase
from tillroll.sources.tables import Source, read

# Maps each lookup column to its source table.
LOOKUPS = {
    "email": CUSTOMERS,
    "phone_number": CUSTOMERS,
    "customer_id": ORDERS,
    "item_id": ORDER_ITEMS,
}

_MIN_BUCKET_BYTES = 4 * 2**20
# Each orders bucket is split across the store partitions, so it must be large to avoid small files.
_MAX_BUCKET_BYTES = 2 * 2**30
_ROW_GROUPS_PER_FILE = 8
_MIN_LOOKUP_FILES = 16
_MAX_LOOKUP_FILE_BYTES = 512 * 2**20


def write_clustered(
    source: Source, database: Database, num_buckets: int | None = None
) -> None:
    """Create read-only, bucketed copies of the orders and lines in ``database`` for analytics.

    Both are bucketed identically on ``order_id``, so joining them needs no shuffle. Orders are also
    partitioned by store, and each file is sorted by timestamp across several row groups. A store
    filter therefore prunes partitions, and a filter on the added ``order_date`` skips row groups.
    """
    spark = database.spark
    orders = read(spark, source, ORDERS)
    lines = read(spark, source, ORDER_ITEMS)
    num_buckets = num_buckets or _bucket_count(lines)

    def write_orders() -> None:
        num_orders, num_stores = orders.agg(
            count("*"), approx_count_distinct("store_id")
        ).first()
        rows_per_group = (
            num_orders // (max(num_stores, 1) * num_buckets * _ROW_GROUPS_PER_FILE) + 1
        )
        orders_with_date = orders.withColumn("order_date", day_of("order_timestamp"))
        writer = orders_with_date.repartition(
            num_buckets, "order_id"
        ).write.partitionBy("store_id")
        writer.bucketBy(num_buckets, "order_id").sortBy("order_timestamp")
        writer.option("parquet.block.row.count.limit", rows_per_group)
        writer.saveAsTable(database.qualified(ORDERS.name), "parquet")

    def write_lines() -> None:
        writer = (
            _repartition_by_bucket(lines, num_buckets)
            .write.bucketBy(num_buckets, "order_id")
            .sortBy("order_id")
        )
        writer.saveAsTable(database.qualified(ORDER_ITEMS.name), "parquet")

    run_concurrently(spark, write_orders, write_lines)


def read_orders_between(
    database: Database, start: datetime, end: datetime
) -> DataFrame:
    """Read the clustered orders from ``start`` (inclusive) to ``end`` (exclusive).

    Spark doesn't push ``timestamp_ntz`` predicates down to Parquet, so row group skipping relies
    on the ``order_date`` filter.
    """
    order_ts = col("order_timestamp")
    date_filter = col("order_date").between(start.date(), end.date())
    return database[ORDERS].filter(
        date_filter
        & (order_ts >= timestamp_ntz_literal(start))
        & (order_ts < timestamp_ntz_literal(end))
    )


def write_lookups(source: Source, database: Database) -> None:
    """Create a read-only table copy for each entry in ``LOOKUPS``, e.g. ``orders_by_customer_id``.

    Each copy is globally sorted by its lookup column, so an equality filter can skip files using
    Parquet footer statistics. The id is the secondary sort key, which spreads a hot key (such as a
    house account or a best seller) across as many files and tasks as it needs.
    """

    def write_lookup(column: str) -> None:
        df = read(database.spark, source, LOOKUPS[column])
        sort_cols = (column, LOOKUPS[column].id)
        num_files = max(
            math.ceil(estimate_size_bytes(df) / _MAX_LOOKUP_FILE_BYTES),
            _MIN_LOOKUP_FILES,
        )
        sorted_df = df.repartitionByRange(num_files, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
        sorted_df.write.saveAsTable(_lookup_table_name(database, column), "parquet")

    run_for_each(database.spark, write_lookup, LOOKUPS)


def read_lookup(database: Database, column: str) -> DataFrame:
    """Read the lookup table that ``write_lookups`` created for ``column``."""
    return database.spark.table(_lookup_table_name(database, column))


def write_clustered_facts(
    spark: SparkSession, source: Source, target: Database | None = None
) -> DataFrame:
    """Write orders and lines in a layout optimized for joins and for store and time filters.

    Runs ``write_clustered`` against ``target`` or a scratch database, and returns the written
    tables' order count, revenue, line count and units per store and month.
    """
    database = target or ScratchDatabase(spark)
    write_clustered(source, database)
    group_cols = ["store_id", "order_month"]
    orders = database[ORDERS].withColumn("order_month", month_of("order_timestamp"))
    lines = database[ORDER_ITEMS].select("order_id", "quantity")
    line_stats = (
        skew_join(lines, orders.select("order_id", *group_cols), "order_id")
        .groupBy(*group_cols)
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("units"))
    )
    return (
        orders.groupBy(*group_cols)
        .agg(count("*").alias("order_count"), sum_money().alias("revenue"))
        .join(line_stats, group_cols, "left")
        .fillna(0, ["line_count", "units"])
    )


def write_lookup_tables(
    spark: SparkSession, source: Source, target: Database | None = None
) -> DataFrame:
    """Write customers, orders and lines sorted for lookups by email, phone, customer and item.

    Runs ``write_lookups`` against ``target`` or a scratch database, then looks up every key in the
    sign-ups and change requests. Returns each key's row count, min and max id, and total amount.
    """
    database = target or ScratchDatabase(spark)
    write_lookups(source, database)
    amount_exprs = {
        CUSTOMERS: lit(None),
        ORDERS: sum_money(),
        ORDER_ITEMS: sum_line_amounts(),
    }

    def summarize_lookup(column: str) -> DataFrame:
        table = LOOKUPS[column]
        feed = read(
            spark, source, NEW_CUSTOMERS if table is CUSTOMERS else CHANGE_REQUESTS
        )
        lookup_keys = feed.select(column).dropna().distinct()
        match_stats = (
            skew_join(read_lookup(database, column), lookup_keys, column, "semi")
            .groupBy(column)
            .agg(
                count("*").alias("row_count"),
                F.min(table.id).alias("first_id"),
                F.max(table.id).alias("last_id"),
                amount_exprs[table].cast(GRAND_TOTAL_TYPE).alias("amount"),
            )
        )
        return lookup_keys.join(match_stats, column, "left").select(
            lit(column).alias("lookup_name"),
            col(column).cast(TEXT).alias("lookup_value"),
            zeroifnull("row_count").alias("row_count"),
            "first_id",
            "last_id",
            "amount",
        )

    return union_all(run_for_each(spark, summarize_lookup, LOOKUPS).values())


def _lookup_table_name(database: Database, column: str) -> str:
    return database.qualified(f"{LOOKUPS[column].name}_by_{column}")


def _bucket_count(lines: DataFrame) -> int:
    """Return the number of buckets: one per core, subject to the bucket size and count limits."""
    spark = lines.sparkSession
    size_bytes = estimate_size_bytes(lines)
    target_buckets = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BUCKET_BYTES + 2
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(
        max(target_buckets, math.ceil(size_bytes / _MAX_BUCKET_BYTES)), max_buckets
    )


def _repartition_by_bucket(lines: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition to write one file per bucket, with separate partitions for skewed orders."""
    hot_keys = find_hot_keys(lines, ["order_id"])
    if hot_keys is None:
        return lines.repartition(num_buckets, "order_id")
    non_skewed_df = lines.filter(~hot_keys.matches).repartition(num_buckets, "order_id")
    return non_skewed_df.union(
        lines.filter(hot_keys.matches).repartition(hot_keys.pieces, "order_item_id")
    )
