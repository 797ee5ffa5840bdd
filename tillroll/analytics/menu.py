"""Menu analytics from historical sales: price history, price elasticity and customer reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    struct,
    zeroifnull,
)

from tillroll.analytics.facts import join_lines_with_orders
from tillroll.functions.clock import day_of, week_of
from tillroll.functions.money import GRAND_TOTAL_TYPE
from tillroll.operators.baskets import collect_item_sets, filter_purchases
from tillroll.operators.ordering import top_k
from tillroll.operators.skew import skew_join
from tillroll.schema import MENU_ITEMS, ORDER_ITEMS
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, read, create_summary_df


def item_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct each item's constant-price periods from the order lines.

    The daily price is the mode across that day's lines, which filters out coupon discounts. Days
    without sales don't end a period. The windows run over one row per item and date.
    """
    day = day_of("order_timestamp").alias("day")
    daily_prices = (
        join_lines_with_orders(spark, source, ["item_id", "unit_price"], [day])
        .groupBy("item_id", "day", "unit_price")
        .agg(count("*").alias("lines"))
        .groupBy("item_id", "day")
        .agg(modal_price().alias("unit_price"))
    )
    item_window = Window.partitionBy("item_id").orderBy("day")
    price_changed = col("unit_price") != lag("unit_price").over(item_window)
    return (
        daily_prices.withColumn("period", count_if(price_changed).over(item_window))
        .groupBy("item_id", "period", "unit_price")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            count("*").alias("sale_days"),
        )
        .select("item_id", "first_date", "last_date", "unit_price", "sale_days")
    )


def modal_price() -> Column:
    """Return an aggregate for the ``unit_price`` with the most ``lines``, the highest if tied."""
    return F.max(struct("lines", "unit_price"))["unit_price"]


def revenue_at_current_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each menu item's actual revenue with the same units sold at its current price."""
    menu = read(spark, source, MENU_ITEMS).select("item_id", "price")
    # Multiply once per distinct price to avoid wide decimal arithmetic while scanning the lines.
    sales_by_price = (
        read(spark, source, ORDER_ITEMS)
        .groupBy("item_id", "unit_price")
        .agg(F.sum("quantity").alias("units"), count("*").alias("lines"))
    )
    item_sales = (
        skew_join(sales_by_price, menu, "item_id")
        .groupBy("item_id")
        .agg(
            F.sum("units").alias("units"),
            expr("sum(units * unit_price)").alias("charged"),
            expr("sum(lines) FILTER (WHERE unit_price != price)").alias("repriced"),
        )
    )
    charged_revenue = zeroifnull("charged").cast(GRAND_TOTAL_TYPE)
    current_revenue = (zeroifnull("units") * col("price")).cast(GRAND_TOTAL_TYPE)
    return menu.join(item_sales, "item_id", "left").select(
        "item_id",
        zeroifnull("units").alias("units"),
        charged_revenue.alias("charged_revenue"),
        current_revenue.alias("current_revenue"),
        (current_revenue - charged_revenue).cast(GRAND_TOTAL_TYPE).alias("difference"),
        zeroifnull("repriced").alias("repriced_lines"),
    )


def item_price_elasticity(
    spark: SparkSession, source: Source, min_weeks: int = 8
) -> DataFrame:
    """Estimate each item's price elasticity of demand.

    ``elasticity`` is the slope of a log-log least-squares regression of the item's weekly share of
    all units on its modal price that week. Using shares controls for seasonality. Items with fewer
    than ``min_weeks`` weeks of sales, or with only one price, are excluded.
    """
    week = week_of("order_timestamp").alias("week")
    weekly_sales = (
        join_lines_with_orders(
            spark, source, ["item_id", "quantity", "unit_price"], [week]
        )
        .filter("quantity > 0 AND unit_price > 0")
        .groupBy("item_id", "week", "unit_price")
        .agg(count("*").alias("lines"), F.sum("quantity").alias("units"))
        .groupBy("item_id", "week")
        .agg(modal_price().alias("price"), F.sum("units").alias("units"))
        .withColumn(
            "share", col("units") / F.sum("units").over(Window.partitionBy("week"))
        )
    )
    log_share = ln("share")
    log_price = ln("price")
    return (
        weekly_sales.groupBy("item_id")
        .agg(
            count("*").alias("week_count"),
            regr_slope(log_share, log_price).alias("elasticity"),
            regr_intercept(log_share, log_price).alias("intercept"),
            (F.min("price") < F.max("price")).alias("price_moved"),
        )
        .filter((col("week_count") >= min_weeks) & col("price_moved"))
        .drop("price_moved")
    )


def menu_reach_selection(
    spark: SparkSession, source: Source, size: int = 10
) -> DataFrame:
    """Greedily select up to ``size`` items, each adding the most customers not yet reached.

    Customers who bought the same set of items are aggregated into one row with a count. Each
    iteration scans those sets once and collects a single row to the driver.
    """
    purchases = filter_purchases(
        join_lines_with_orders(spark, source, ["item_id", "quantity"], ["customer_id"])
    )
    customer_item_sets = collect_item_sets(
        purchases.filter(isnotnull("customer_id")), "customer_id"
    )
    item_set_counts = materialize(customer_item_sets.groupBy("item_ids").count())

    selections, customers_reached = [], 0
    for rank in range(1, size + 1):
        selected_ids = lit([item_id for _, item_id, *_ in selections]).cast(
            "array<bigint>"
        )
        uncovered_sets = item_set_counts.filter(
            ~arrays_overlap("item_ids", selected_ids)
        )
        candidates = uncovered_sets.select(
            explode("item_ids").alias("item_id"), "count"
        )
        marginal_gains = candidates.groupBy("item_id").agg(
            F.sum("count").alias("added")
        )
        best_item = top_k(marginal_gains, "added", "item_id", 1).first()
        if best_item is None:
            break
        customers_reached += best_item.added
        selections.append((rank, best_item.item_id, best_item.added, customers_reached))
    schema = (
        "pick_no int, item_id bigint, customers_added bigint, customers_reached bigint"
    )
    return create_summary_df(spark, selections, schema)
