"""Market basket analysis. A basket is the set of items purchased in an order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit

from tillroll.operators.baskets import (
    count_cooccurrences,
    find_frequent_itemsets,
    collect_item_sets,
    filter_purchases,
)
from tillroll.operators.skew import flag_matches, partial_merge_key
from tillroll.schema import ORDER_ITEMS
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, read


def item_pair_affinity(
    spark: SparkSession, source: Source, min_orders: int = 5
) -> DataFrame:
    """Compute confidence and lift for item pairs that occur in at least ``min_orders`` orders."""
    baskets = _build_frequent_item_baskets(read(spark, source, ORDER_ITEMS), min_orders)
    pair_counts = materialize(
        count_cooccurrences(baskets).filter(col("together") >= min_orders)
    )
    item_counts = pair_counts.filter("item_a = item_b")
    return (
        pair_counts.filter("item_a < item_b")
        .join(item_counts.selectExpr("item_a", "together AS orders_a"), "item_a")
        .join(item_counts.selectExpr("item_b", "together AS orders_b"), "item_b")
        .selectExpr(
            "item_a",
            "item_b",
            "together AS orders_together",
            "together / orders_a AS confidence_a_to_b",
            "together / orders_b AS confidence_b_to_a",
            f"together / orders_a * {baskets.count()} / orders_b AS lift",
        )
    )


def frequent_item_sets(
    spark: SparkSession,
    source: Source,
    min_orders: int = 5,
    min_share: Fraction = Fraction(1, 500),
) -> DataFrame:
    """Find itemsets of any size whose support meets both ``min_orders`` and ``min_share``."""
    baskets = _build_frequent_item_baskets(read(spark, source, ORDER_ITEMS), min_orders)
    min_support_count = max(min_orders, math.ceil(baskets.count() * min_share))
    return find_frequent_itemsets(baskets, min_support_count).selectExpr(
        "item_ids", "size(item_ids) AS set_size", "together AS order_count"
    )


def approx_frequent_baskets(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Estimate counts for complete baskets that occur in more than one in ``one_in`` orders.

    Most baskets are unique, so exact counts would shuffle the orders a second time. A
    frequent-items sketch per task avoids that. It never undercounts, and with eight counters per
    reportable basket it overcounts by less than half the threshold.
    """
    baskets = collect_item_sets(filter_purchases(read(spark, source, ORDER_ITEMS)))
    basket_key_expr = "array_join(cast(item_ids AS array<string>), ',')"
    max_items_tracked = 8 * one_in
    sketches = baskets.groupBy(partial_merge_key(spark)).agg(
        count("*").alias("orders"),
        expr(f"approx_top_k_accumulate({basket_key_expr}, {max_items_tracked})").alias(
            "sketch"
        ),
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {2 * one_in})"
    return (
        # Group by a constant so empty input yields no groups. Combining zero sketches would fail.
        sketches.groupBy(lit("all"))
        .agg(F.sum("orders").alias("orders"), expr(top_k_expr).alias("common"))
        .select("orders", inline("common"))
        .filter(col("count") * one_in > col("orders"))
        .selectExpr(
            "cast(split(item, ',') AS array<bigint>) AS item_ids",
            "count AS approx_orders",
        )
    )


def _build_frequent_item_baskets(lines: DataFrame, min_orders: int) -> DataFrame:
    """Build all baskets, pruning items with too few lines to occur in ``min_orders`` orders."""
    purchases = filter_purchases(lines).select("order_id", "item_id")
    frequent_items = materialize(
        purchases.groupBy("item_id").count().filter(col("count") >= min_orders)
    )
    flagged_df = flag_matches(purchases, frequent_items, "item_id", "common")
    masked_df = flagged_df.selectExpr(
        "order_id", "if(common, item_id, NULL) AS item_id"
    )
    return materialize(collect_item_sets(masked_df))
