"""Set-based insert and update logic: column defaults, price snapshots and order totals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when, zeroifnull

from tillroll.functions.clock import timestamp_ntz_literal
from tillroll.functions.money import sum_line_amounts
from tillroll.operators.skew import skew_join
from tillroll.schema import Default, Field, Table


def apply_defaults(rows: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Add the columns of ``table`` missing from ``rows``, filled with their defaults or null.

    Explicit nulls are treated as intentional and preserved.
    """
    missing = [field for field in table.fields if field.name not in rows.columns]
    return rows.withColumns(
        {field.name: get_column_default(field, load_time) for field in missing}
    )


def get_column_default(field: Field, load_time: datetime) -> Column:
    """Return the default value of ``field``, or null if it has none."""
    use_load_time = field.default is Default.LOAD_TIME
    return (
        timestamp_ntz_literal(load_time) if use_load_time else lit(field.default)
    ).cast(field.type)


def update_by_key(rows: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Overwrite the columns present in ``updates`` for rows that match on ``key``.

    Unmatched rows are unchanged and unknown keys are ignored. ``updates`` must be unique by key.
    """
    columns = [column for column in updates.columns if column != key]
    joined = skew_join(
        rows, updates.select(key, struct(*columns).alias("_new")), key, "left"
    )
    is_matched = isnotnull("_new")
    updated_cols = {
        column: when(is_matched, col(f"_new.{column}")).otherwise(col(column))
        for column in columns
    }
    return joined.withColumns(updated_cols).select(*rows.columns)


def snapshot_prices(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Add the current menu price as ``unit_price``, or null for an unknown item.

    Store the result: recomputing it after a price change would reprice historical orders.
    """
    prices = menu_items.select("item_id", col("price").alias("unit_price"))
    return skew_join(lines, prices, "item_id", "left").select(
        *lines.columns, "unit_price"
    )


def compute_line_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines into ``line_count`` and ``line_total`` per order, at the prices charged."""
    return lines.groupBy("order_id").agg(
        count("*").alias("line_count"), sum_line_amounts().alias("line_total")
    )


def with_line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_count`` and ``line_total``, which are 0 and null for an order without lines."""
    joined = orders.join(compute_line_totals(lines), "order_id", "left")
    return joined.withColumn("line_count", zeroifnull("line_count"))
