"""Approximate analytics using sketches: mergeable, bounded-size summaries built per task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from tillroll.functions.clock import month_of
from tillroll.functions.money import from_cents, to_cents
from tillroll.operators.skew import partial_merge_key
from tillroll.schema import ORDERS
from tillroll.session import shuffle_partitions
from tillroll.sources.outbox import Target, publish
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, read

# 2^14 HyperLogLog registers take 16 KB and have a standard error of 0.8%.
_DISTINCT_COUNT_BITS = 14
# 2^17 theta-sketch entries take 1 MB; intersection error is at most 0.3% of the union.
_OVERLAP_BITS = 17
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_monthly_customer_sketches(orders: DataFrame) -> DataFrame:
    """Count non-anonymous orders and build an HLL ``sketch`` of customers per store and month."""
    return (
        orders.filter(isnotnull("customer_id"))
        .groupBy("store_id", month_of("order_timestamp").alias("month"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", _DISTINCT_COUNT_BITS).alias("sketch"),
        )
    )


def estimate_customers_per_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate customers per store and caller-defined ``period_name``."""
    return sketches.groupBy("store_id", "period_name").agg(
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
    )


def approx_distinct_customers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Estimate distinct customers per store, for each month and for ``all`` months combined.

    The monthly sketches are published to ``target``, and the estimates use only those sketches.
    """
    with publish(spark, target) as outbox:
        outbox.write(
            "customer_sketches",
            build_monthly_customer_sketches(read(spark, source, ORDERS)),
        )
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    stored_sketches = outbox.read("customer_sketches")
    return estimate_customers_per_period(
        stored_sketches.withColumn("period_name", explode(periods))
    )


def approx_order_value_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 order totals per store. Each is an observed order total."""
    cents = to_cents("total_amount")
    quantiles = percentile_approx(
        cents, list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    percentile_columns = {
        name: from_cents(col("cents")[i]) for i, name in enumerate(PERCENTILES)
    }
    return (
        read(spark, source, ORDERS)
        .groupBy("store_id")
        .agg(count("*").alias("order_count"), quantiles.alias("cents"))
        .withColumns(percentile_columns)
        .drop("cents")
    )


def approx_store_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the customer intersection and union of each store pair to find competing locations.

    Orders are reduced to one sketch per store, so only the output is quadratic in the number of
    stores. The self-join is partitioned into tiles, and a sketch is shuffled once per tile.
    """
    sketches = materialize(
        read(spark, source, ORDERS)
        .filter(isnotnull("customer_id"))
        .groupBy("store_id", partial_merge_key(spark))
        .agg(theta_sketch_agg("customer_id", _OVERLAP_BITS).alias("sketch"))
        .groupBy("store_id")
        .agg(theta_union_agg("sketch", _OVERLAP_BITS).alias("sketch"))
    )
    num_bands = math.isqrt(shuffle_partitions(spark)) + 1
    store_band = pmod(F.hash("store_id"), lit(num_bands))
    all_bands = explode(sequence(lit(0), lit(num_bands - 1)))

    def replicate_to_tiles(side: str, other_side: str) -> DataFrame:
        return sketches.select(
            col("store_id").alias(f"store_{side}"),
            col("sketch").alias(f"sketch_{side}"),
            store_band.alias(f"band_{side}"),
            all_bands.alias(f"band_{other_side}"),
        )

    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _OVERLAP_BITS)
    )
    join_keys = ["band_a", "band_b"]
    return (
        replicate_to_tiles("a", "b")
        .repartition(num_bands * num_bands, *join_keys)
        .join(replicate_to_tiles("b", "a"), join_keys)
        .filter("store_a < store_b")
        .withColumn("approx_either", union_size)
        .withColumn("approx_shared", least(intersection_size, "approx_either"))
        .select("store_a", "store_b", "approx_shared", "approx_either")
    )
