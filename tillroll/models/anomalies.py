"""Score orders for anomalies against store and customer baselines, to prioritize audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    greatest,
    hour,
    isnotnull,
    lit,
    ln,
    log1p,
    signum,
    zeroifnull,
)

from tillroll.operators.skew import skew_join
from tillroll.schema import INT, MENU_ITEMS, ORDER_ITEMS, ORDERS
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, read

SCORE_COMPONENTS = ("time", "basket", "price", "total")

# Minimum standard deviation for each order feature. The floor prevents tiny differences from
# producing huge scores at stores with near-zero variance.
_MIN_STDDEV = {
    "size": 0.2,
    "rarity": 0.2,
    "price_gap": 0.02,
    "amount": 0.2,
    "total_gap": 0.02,
}
# Weight of the store-level prior in a customer's baseline, as a pseudo-count of orders.
_PRIOR_ORDERS = 5
_DEGREES_OF_FREEDOM = 4
_HOURS_PER_SLOT = 2


def unusual_order_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with its ``SCORE_COMPONENTS`` scores, their sum and the ``main_reason``.

    Scores measure surprisal in nats: 0 is as expected, and each additional 1 is e times less
    likely. An order's baseline blends its store's statistics with the customer's other orders, so
    a large basket is normal for a caterer but anomalous for a lunch customer.

    * time: the time of day.
    * basket: the number of units, and how rarely the items are sold.
    * price: the deviation of charged prices from menu prices.
    * total: the stored total, and its deviation from the sum of the line items.
    """
    orders_df = materialize(_build_order_features(spark, source))
    customer_stats_df = _aggregate_baseline_stats(
        orders_df.filter(isnotnull("customer_id")), "customer"
    )
    joined_df = skew_join(orders_df, customer_stats_df, "customer_id", "left")
    joined_df = skew_join(
        joined_df,
        materialize(_aggregate_baseline_stats(orders_df, "store")),
        "store_id",
    )
    scores = {
        "time_score": _time_anomaly_score(),
        "basket_score": _feature_anomaly_score("size")
        + _feature_anomaly_score("rarity"),
        "price_score": _feature_anomaly_score("price_gap"),
        "total_score": _feature_anomaly_score("amount")
        + _feature_anomaly_score("total_gap"),
    }
    score_structs = [
        F.expr(f"struct({name}_score AS score, '{name}' AS name)")
        for name in SCORE_COMPONENTS
    ]
    return joined_df.withColumns(scores).select(
        *ORDERS.columns,
        *scores,
        F.expr(" + ".join(scores)).alias("unusual_score"),
        greatest(*score_structs)["name"].alias("main_reason"),
    )


def _build_order_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with its time ``slot`` and the log-scaled features in ``_MIN_STDDEV``."""
    order_items_df = read(spark, source, ORDER_ITEMS).selectExpr(
        "order_id", "item_id", "double(quantity)", "double(unit_price)"
    )
    prices_df = read(spark, source, MENU_ITEMS).selectExpr("item_id", "double(price)")
    item_stats_df = materialize(
        order_items_df.groupBy("item_id").count().join(prices_df, "item_id", "left")
    )
    baskets_df = (
        skew_join(order_items_df, item_stats_df, "item_id")
        .groupBy("order_id")
        .agg(
            F.expr("sum(abs(quantity))").alias("units"),
            F.expr("-avg(ln(count))").alias("rarity"),
            F.expr("sum(abs(quantity * (unit_price - price)))").alias("off_menu"),
            F.expr("sum(abs(quantity * price))").alias("at_menu"),
            F.expr("sum(quantity * unit_price)").alias("charged"),
        )
    )
    log_amount = _signed_log(col("total_amount"))
    return (
        read(spark, source, ORDERS)
        .join(baskets_df, "order_id", "left")
        .select(
            *ORDERS.columns,
            (hour("order_timestamp") / _HOURS_PER_SLOT).cast(INT).alias("slot"),
            log1p(zeroifnull("units")).alias("size"),
            "rarity",
            log1p(col("off_menu") / (col("at_menu") + 1)).alias("price_gap"),
            log_amount.alias("amount"),
            F.abs(log_amount - _signed_log(zeroifnull("charged"))).alias("total_gap"),
        )
    )


def _signed_log(amount: Column) -> Column:
    return signum(amount) * log1p(F.abs(amount))


def _aggregate_baseline_stats(orders_df: DataFrame, entity: str) -> DataFrame:
    """Aggregate counts and sums per store or customer, to support leave-one-out statistics."""
    slot_counts_sql = ", ".join(
        f"count_if(slot = {slot})" for slot in range(24 // _HOURS_PER_SLOT)
    )
    agg_exprs = {"orders": "count(*)", "slots": f"array({slot_counts_sql})"}
    for feature in _MIN_STDDEV:
        agg_exprs[f"{feature}_count"] = f"count({feature})"
        agg_exprs[f"{feature}_sum"] = f"sum({feature})"
        agg_exprs[f"{feature}_squares"] = f"sum({feature} * {feature})"
    columns = [
        F.expr(expr).alias(f"{entity}_{name}") for name, expr in agg_exprs.items()
    ]
    return orders_df.groupBy(f"{entity}_id").agg(*columns)


def _leave_one_out_mean(sum_stat: str, count_stat: str, contribution: str) -> Column:
    """Return the mean over the customer's other orders, shrunk towards the store mean.

    The mean is ``sum_stat / count_stat``. ``contribution`` is a SQL expression for what the
    current order adds to ``sum_stat``.
    """
    other_sum = F.expr(f"coalesce(customer_{sum_stat} - {contribution}, 0)")
    other_count = F.expr(f"greatest(customer_{count_stat} - 1, 0)")
    store_mean = F.expr(f"try_divide(store_{sum_stat}, store_{count_stat})")
    return (other_sum + _PRIOR_ORDERS * store_mean) / (other_count + _PRIOR_ORDERS)


def _feature_anomaly_score(feature: str) -> Column:
    """Score a feature's deviation from its baseline under a heavy-tailed t-distribution."""
    mean = _leave_one_out_mean(f"{feature}_sum", f"{feature}_count", feature)
    mean_square = _leave_one_out_mean(
        f"{feature}_squares", f"{feature}_count", f"{feature} * {feature}"
    )
    variance = greatest(mean_square - mean**2, lit(_MIN_STDDEV[feature] ** 2))
    z_squared = (col(feature) - mean) ** 2 / variance
    return zeroifnull(
        (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(z_squared / _DEGREES_OF_FREEDOM)
    )


def _time_anomaly_score() -> Column:
    """Score the rarity of the order's time slot relative to the store's peak slot."""
    peak_frequency = array_max("store_slots") / col("store_orders")
    return greatest(
        ln(peak_frequency / _leave_one_out_mean("slots[slot]", "orders", "1")), lit(0.0)
    )
