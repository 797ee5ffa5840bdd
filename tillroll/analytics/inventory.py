"""Ingredient usage reports, derived from sales and recipes."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when, zeroifnull

from tillroll.analytics.facts import get_date_range, join_lines_with_orders
from tillroll.functions.clock import day_of, month_of, timestamp_ntz_literal
from tillroll.functions.money import GRAND_TOTAL_TYPE
from tillroll.operators.baskets import filter_purchases
from tillroll.operators.bitsets import count_members, to_singleton_bitsets, union_by
from tillroll.operators.ordering import assign_keys
from tillroll.operators.skew import skew_join
from tillroll.schema import INGREDIENTS, ORDER_ITEMS, ORDERS, RECIPES
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, read


def ingredient_daily_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute ingredient usage per store and day. Negative quantities reduce the total.

    Sales are aggregated per item, which bounds each store-day by the menu size, and repartitioned
    by store and day before the recipe join fans out. If the recipes are broadcast, no further
    shuffle is needed.
    """
    order_date = day_of("order_timestamp").alias("order_date")
    return (
        join_lines_with_orders(
            spark, source, ["item_id", "quantity"], ["store_id", order_date]
        )
        .groupBy("store_id", "order_date", "item_id")
        .agg(F.sum("quantity").alias("units"), count("*").alias("lines"))
        .repartition("store_id", "order_date")
        .join(read(spark, source, RECIPES), "item_id")
        .groupBy("store_id", "order_date", "ingredient_id")
        .agg(
            _quantity_used().alias("quantity_used"), F.sum("lines").alias("line_count")
        )
    )


def ingredient_stock_cover(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each ingredient's days of cover from usage in the 28 days up to the latest order.

    ``days_of_cover`` is null for an ingredient with no positive net usage in that period.
    """
    lookback_days = 28
    orders = read(spark, source, ORDERS)
    _, last_order_date = get_date_range(orders)
    start_time = datetime.combine(
        last_order_date - timedelta(days=lookback_days - 1), time.min
    )
    recent_orders = orders.filter(
        col("order_timestamp") >= timestamp_ntz_literal(start_time)
    ).select("order_id")
    lines = read(spark, source, ORDER_ITEMS).select("order_id", "item_id", "quantity")
    usage = (
        skew_join(lines, recent_orders, "order_id", "semi")
        .groupBy("item_id")
        .agg(F.sum("quantity").alias("units"))
        .join(read(spark, source, RECIPES), "item_id")
        .groupBy("ingredient_id")
        .agg(_quantity_used().alias("used"))
    )
    days_of_cover = (col("stock_quantity") * lookback_days) / col("used").cast("double")
    return (
        read(spark, source, INGREDIENTS)
        .join(usage, "ingredient_id", "left")
        .select(
            "ingredient_id",
            "name",
            "unit",
            "stock_quantity",
            zeroifnull("used").alias("used_28d"),
            when(col("used") > 0, days_of_cover).alias("days_of_cover"),
        )
    )


def ingredient_customer_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct orders, customers and stores per ingredient and month, to scope a recall.

    Each order, customer-month and store-month is shuffled as one row with an ingredient bitset.
    Counting the bitsets gives exact distinct counts without exploding to a row per ingredient.
    """
    recipes = read(spark, source, RECIPES).select("item_id", "ingredient_id")
    ingredient_ids = recipes.select("ingredient_id").distinct()
    bit_positions = assign_keys(ingredient_ids, "member", ["ingredient_id"], start=0)
    item_bitsets = union_by(
        to_singleton_bitsets(
            skew_join(recipes, bit_positions, "ingredient_id"), "member"
        ),
        "item_id",
    )
    purchases = filter_purchases(read(spark, source, ORDER_ITEMS)).select(
        "order_id", "item_id"
    )
    order_bitsets = union_by(
        skew_join(purchases, materialize(item_bitsets), "item_id"), "order_id"
    )

    unpivot_expr = """stack(3,
        if(customer_id IS NULL, 'anonymous', 'order'), order_id,
        'customer', customer_id,
        'store', store_id) AS (kind, id)"""
    entity_bitsets = (
        order_bitsets.join(read(spark, source, ORDERS), "order_id")
        .withColumn("order_month", month_of("order_timestamp"))
        .selectExpr("*", unpivot_expr)
        .filter(isnotnull("id"))
    )

    def count_entities(*kinds: str) -> Column:
        return F.sum(when(col("kind").isin(*kinds), col("sets")).otherwise(0))

    return (
        count_members(
            union_by(entity_bitsets, "order_month", "kind", "id"), "order_month", "kind"
        )
        .join(bit_positions, "member")
        .groupBy("ingredient_id", "order_month")
        .agg(
            count_entities("order", "anonymous").alias("order_count"),
            count_entities("anonymous").alias("anonymous_orders"),
            count_entities("customer").alias("customer_count"),
            count_entities("store").alias("store_count"),
        )
    )


def _quantity_used() -> Column:
    return expr("sum(units * quantity_required)").cast(GRAND_TOTAL_TYPE)
