"""Each store's peak 60-minute sliding window, for kitchen capacity planning."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tillroll.functions.clock import interval_literal, slot_of
from tillroll.functions.money import TOTAL_TYPE
from tillroll.operators.ordering import with_running_totals, top_k_per_group
from tillroll.operators.skew import skew_join
from tillroll.schema import ORDERS
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, read

_WINDOW_DURATION = timedelta(minutes=60)
_SLOT_DURATION = timedelta(minutes=15)
_SLOTS_PER_WINDOW = _WINDOW_DURATION // _SLOT_DURATION
_LEAVES, _ENTERS = -1, 1


def store_peak_rush(spark: SparkSession, source: Source) -> DataFrame:
    """Find each store's 60-minute window with the most orders, breaking ties by earliest start.

    Windows start at an order's timestamp. Counts per 15-minute slot prune nearly all start times.
    As a window's start slides through a remaining slot, that slot's orders leave the window and
    those of the slot an hour later enter it. This is a running total, so no self-join is needed.
    """
    order_time = col("order_timestamp")
    step = col("step")
    slot = slot_of(order_time, _SLOT_DURATION)
    orders = read(spark, source, ORDERS).drop("customer_id").withColumn("slot", slot)
    events = skew_join(
        orders, materialize(_get_boundary_slots(orders)), ["store_id", "slot"]
    ).withColumns(
        {
            "rush_start": when(step == _LEAVES, order_time).otherwise(
                order_time - interval_literal(_WINDOW_DURATION)
            ),
            "signed_amount": step * col("total_amount"),
        }
    )
    running_totals = with_running_totals(
        events,
        ["store_id", "first_slot"],
        ["rush_start", "step", "order_id"],
        totals={"orders_gained": "step", "amount_gained": "signed_amount"},
    )
    # Just before an order leaves, the window starts at that order. Among orders with the same
    # timestamp, the window of the first to leave includes them all, so it ranks highest.
    candidate_windows = running_totals.filter(step == _LEAVES).select(
        "store_id",
        "rush_start",
        expr("opening_orders + orders_gained + 1").alias("order_count"),
        expr("opening_amount + amount_gained + total_amount")
        .cast(TOTAL_TYPE)
        .alias("revenue"),
    )
    return top_k_per_group(
        candidate_windows, ["store_id"], "order_count", "rush_start", 1
    ).drop("place")


def _get_boundary_slots(orders: DataFrame) -> DataFrame:
    """Return two rows per candidate ``first_slot`` of the peak: itself and the slot an hour later.

    Both hold the totals for the hour beginning at the start of ``first_slot``. The window functions
    run over one row per slot, so the date range bounds their partition size.
    """
    store_window = Window.partitionBy("store_id")

    def sum_forward_slots(column: str, num_slots: int) -> Column:
        return F.sum(column).over(
            store_window.orderBy("slot").rangeBetween(0, num_slots - 1)
        )

    boundaries_expr = f"stack(2, slot, {_LEAVES}, slot + {_SLOTS_PER_WINDOW}, {_ENTERS}) AS (slot, step)"
    return (
        orders.groupBy("store_id", "slot")
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("amount"))
        .withColumns(
            {
                "opening_orders": sum_forward_slots("orders", _SLOTS_PER_WINDOW),
                "opening_amount": sum_forward_slots("amount", _SLOTS_PER_WINDOW),
                "at_most": sum_forward_slots("orders", _SLOTS_PER_WINDOW + 1),
            }
        )
        .withColumn("to_beat", F.max("opening_orders").over(store_window))
        .filter("at_most >= to_beat")
        .selectExpr(
            "store_id",
            "slot AS first_slot",
            "opening_orders",
            "opening_amount",
            boundaries_expr,
        )
    )
