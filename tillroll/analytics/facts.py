"""Helpers for the order and order line fact tables, shared by several reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.clock import day_of
from tillroll.operators.skew import skew_join
from tillroll.schema import ORDER_ITEMS, ORDERS
from tillroll.sources.tables import Source, read


def join_lines_with_orders(
    spark: SparkSession,
    source: Source,
    line_columns: Sequence[str],
    order_columns: Sequence[Column | str],
) -> DataFrame:
    """Inner join order lines to orders, keeping only the join key and the requested columns."""
    lines = read(spark, source, ORDER_ITEMS).select("order_id", *line_columns)
    orders = read(spark, source, ORDERS).select("order_id", *order_columns)
    return skew_join(lines, orders, "order_id")


def get_date_range(
    orders: DataFrame, timestamp_column: str = "order_timestamp"
) -> tuple[date, date]:
    """Return the first and last order dates, or a placeholder for both if there are no orders."""
    order_date = day_of(timestamp_column)
    min_date, max_date = orders.agg(F.min(order_date), F.max(order_date)).first()
    return (min_date, max_date) if min_date else (date(1970, 1, 1), date(1970, 1, 1))
