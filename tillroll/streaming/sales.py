"""Sales metrics, updated incrementally as tickets and corrections arrive."""

from __future__ import annotations

import hashlib
import math
from datetime import timedelta
from os import PathLike
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, row_number

from tillroll.analytics.business import get_top_customers
from tillroll.analytics.stores import daily_sales
from tillroll.functions.clock import day_of, truncate_to_hour, exceeds_interval
from tillroll.functions.money import TOTAL_TYPE, mean_money, sum_money, to_money
from tillroll.operators.integrity import any_null
from tillroll.operators.skew import skew_join
from tillroll.schema import (
    BIGINT,
    CUSTOMERS,
    INT,
    MENU_ITEMS,
    NEW_ORDER_ITEMS,
    ORDERS,
    STORES,
)
from tillroll.sources.database import Database
from tillroll.sources.files import Location
from tillroll.sources.shelf import Snapshot
from tillroll.sources.tables import Source
from tillroll.streaming.job import StreamingSumJob

LATENESS_THRESHOLD = timedelta(minutes=60)


class RevenuePerStore(StreamingSumJob):
    """Orders, revenue and mean order value per known store, from each ticket's latest version."""

    group = ("store_id",)
    count_name = "order_count"

    def usable(self, batch_df: DataFrame) -> DataFrame:
        return skew_join(
            _with_valid_amount(batch_df),
            self[STORES].select("store_id"),
            "store_id",
            "semi",
        )

    def measures(self) -> dict[str, Column]:
        return {"total_revenue": col("amount")}

    def report(self, sums: DataFrame) -> DataFrame:
        store_totals = (
            self[STORES].select("store_id", "city", "address").join(sums, "store_id")
        )
        avg_order_value = mean_money("total_revenue", "order_count")
        return store_totals.withColumn("average_order_value", avg_order_value)


class TopCustomers(StreamingSumJob):
    """Top ten customers by spend, from historical orders and each ticket's latest version."""

    group = ("customer_id",)
    count_name = "order_count"

    def history(self) -> DataFrame:
        customer_orders = self[ORDERS].filter(isnotnull("customer_id"))
        return customer_orders.groupBy("customer_id").agg(
            count("*").alias("order_count"), sum_money().alias("lifetime_spend")
        )

    def usable(self, batch_df: DataFrame) -> DataFrame:
        return _with_valid_amount(batch_df)

    def measures(self) -> dict[str, Column]:
        return {"lifetime_spend": col("amount")}

    def report(self, sums: DataFrame) -> DataFrame:
        return get_top_customers(sums.drop("order_count"), self[CUSTOMERS], 10)

    def update_report(self, snapshot: Snapshot, deltas: DataFrame) -> None:
        """Re-rank the previous top customers together with those affected by the batch.

        No other customer can enter the top ten unless a top customer's spend decreases or the
        customers table changes. In those cases, or if that table isn't file-based, fall back to
        ranking all customers.
        """
        version = self._customers_version()
        candidates = None
        if version is not None and "report" in snapshot:
            top_rows = snapshot.read("report").collect()
            if {row.customers_version for row in top_rows} == {version}:
                candidates = self._contenders(snapshot, deltas, top_rows)
        ranked = self.report(
            self.sums.read(snapshot) if candidates is None else candidates
        )
        version_col = lit(version).cast("string")
        snapshot.write("report", ranked.withColumn("customers_version", version_col))

    def result(self) -> DataFrame:
        return super().result().drop("customers_version")

    def _contenders(
        self, snapshot: Snapshot, deltas: DataFrame, top_rows: list[Row]
    ) -> DataFrame | None:
        """Return sums for the top and affected customers; None if a top customer's spend fell."""
        ids = (
            snapshot.read("report")
            .select(*self.group)
            .union(deltas.select(*self.group))
        )
        stored = self.sums.stored_for(snapshot, ids).join(ids, "customer_id", "semi")
        sums = self.sums.combine(stored)
        top_sums = sums.filter(
            col("customer_id").isin([row.customer_id for row in top_rows])
        )
        current_spend = dict(top_sums.select("customer_id", "lifetime_spend").collect())
        no_decrease = all(
            current_spend.get(row.customer_id, -math.inf) >= row.lifetime_spend
            for row in top_rows
        )
        return sums if no_decrease else None

    def _customers_version(self) -> str | None:
        if not isinstance(self.source, str | PathLike | Database):
            return None
        files = sorted(self[CUSTOMERS].inputFiles())
        file_mtimes = [
            (file, Location(self.spark, unquote(file)).modified()) for file in files
        ]
        return hashlib.sha256(repr(file_mtimes).encode()).hexdigest()


class PopularItems(StreamingSumJob):
    """Lines and units per menu item, from each line's latest version, ranked by ``place``."""

    feeds = (NEW_ORDER_ITEMS,)
    group = ("item_id",)
    count_name = "line_count"

    def usable(self, batch_df: DataFrame) -> DataFrame:
        valid = batch_df.filter(col("quantity").try_cast(INT).isNotNull())
        return skew_join(valid, self[MENU_ITEMS].select("item_id"), "item_id", "semi")

    def measures(self) -> dict[str, Column]:
        return {"total_quantity_sold": col("quantity")}

    def report(self, sums: DataFrame) -> DataFrame:
        """Rank items by units sold. The unpartitioned window is bounded by the menu size."""
        item_totals = self[MENU_ITEMS].select("item_id", "name").join(sums, "item_id")
        window = Window.orderBy(desc("total_quantity_sold"), "item_id")
        return item_totals.withColumn("place", row_number().over(window))


class HourlyOrders(StreamingSumJob):
    """Total and late-arriving orders per store and clock hour, from each ticket's first version."""

    group = ("store_id", "hour_start")
    count_name = "number_of_orders"
    pick = staticmethod(F.min)

    def usable(self, batch_df: DataFrame) -> DataFrame:
        return _filter_with_store_and_timestamp(batch_df).withColumn(
            "hour_start", truncate_to_hour("order_timestamp")
        )

    def measures(self) -> dict[str, Column]:
        is_late = exceeds_interval("received_at", "order_timestamp", LATENESS_THRESHOLD)
        return {"late_orders": is_late.cast(BIGINT)}


class DailySales(StreamingSumJob):
    """Orders and revenue per store and date. Historical orders are aggregated only once."""

    group = ("store_id", "order_date")
    count_name = "order_count"

    def history(self) -> DataFrame:
        return daily_sales(self[ORDERS])

    def usable(self, batch_df: DataFrame) -> DataFrame:
        return _with_valid_amount(
            _filter_with_store_and_timestamp(batch_df)
        ).withColumn("order_date", day_of("order_timestamp"))

    def measures(self) -> dict[str, Column]:
        return {"revenue": col("amount")}


def stream_revenue_per_store(spark: SparkSession, source: Source) -> DataFrame:
    """Stream pending tickets and return each store's revenue and mean order value."""
    return RevenuePerStore(spark, source).replay()


def stream_top_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Stream pending tickets and return the top ten spenders, including historical orders."""
    return TopCustomers(spark, source).replay()


def stream_popular_items(spark: SparkSession, source: Source) -> DataFrame:
    """Stream pending order lines and rank menu items by units sold."""
    return PopularItems(spark, source).replay()


def stream_hourly_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Stream pending tickets and count total and late-arriving orders per store and hour."""
    return HourlyOrders(spark, source).replay()


def refresh_daily_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate historical orders by store and date, then merge in pending tickets."""
    return DailySales(spark, source).replay()


def _with_valid_amount(headers: DataFrame) -> DataFrame:
    """Keep headers whose total fits the money type, adding it as ``amount`` at cent precision."""
    amount = to_money("total_amount").cast(TOTAL_TYPE)
    return headers.withColumn("amount", amount).filter(isnotnull("amount"))


def _filter_with_store_and_timestamp(headers: DataFrame) -> DataFrame:
    return headers.filter(~any_null(["store_id", "order_timestamp"]))
