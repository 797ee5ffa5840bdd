"""Recommend menu items a customer has not bought, based on similar customers' purchases."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    posexplode,
    size,
    sort_array,
    struct,
)

from tillroll.analytics.facts import get_date_range, join_lines_with_orders
from tillroll.functions.clock import day_of
from tillroll.models.clustering import assign_clusters
from tillroll.models.evaluation import EvaluationResult, holdout_start
from tillroll.operators.baskets import filter_purchases
from tillroll.operators.skew import skew_join
from tillroll.schema import MENU_ITEMS, ORDERS
from tillroll.sources.outbox import Target
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, read

# Smooth each cluster with this many average customers to shrink small ones toward the global mean.
_PRIOR_CUSTOMERS = 10


def backtest_recommendations(
    spark: SparkSession,
    source: Source,
    top_k: int = 5,
    horizon: int = 60,
    num_clusters: int = 16,
    seed: int = 0,
) -> EvaluationResult:
    """Backtest ``top_k`` recommendations per customer, holding out the last ``horizon`` days.

    Customers are clustered by purchase history and recommended their cluster's most popular items
    that they have not yet bought. Items are ranked once per cluster, so the cost scales with
    customers rather than customers times items. The baseline ranks by global popularity.
    """
    _, last_day = get_date_range(read(spark, source, ORDERS))
    held_out = (day_of("order_timestamp") >= holdout_start(last_day, horizon)).alias(
        "held_out"
    )
    lines_df = join_lines_with_orders(
        spark, source, ["item_id", "quantity"], ["customer_id", held_out]
    )
    menu_df = read(spark, source, MENU_ITEMS).select("item_id")
    customers_df = materialize(
        skew_join(
            filter_purchases(lines_df).filter(isnotnull("customer_id")),
            menu_df,
            "item_id",
            "semi",
        )
        .groupBy("customer_id")
        .agg(
            expr("collect_set(item_id) FILTER (WHERE NOT held_out)").alias("tried"),
            expr("collect_set(item_id) FILTER (WHERE held_out)").alias("bought_later"),
        )
        .filter("size(tried) > 0")
    )
    customers_df = _assign_clusters(customers_df, menu_df, num_clusters, seed)
    rankings_df = materialize(_rank_items_by_cluster(customers_df, num_clusters))

    def top_unseen_items(ranking_col: str) -> Column:
        candidates = F.slice(ranking_col, 1, size("tried") + top_k)
        return F.slice(array_except(candidates, "tried"), 1, top_k)

    def count_hits(ranking_col: str) -> Column:
        return F.sum(
            size(array_intersect(top_unseen_items(ranking_col), "bought_later"))
        )

    ranked_df = skew_join(customers_df, rankings_df, "taste")
    metrics_df = ranked_df.agg(count_hits("by_taste"), count_hits("by_all")).toDF(
        "model_hits", "baseline_hits"
    )
    exploded_items = posexplode(top_unseen_items("by_taste")).alias("at", "item_id")
    recommendations_df = ranked_df.select("*", exploded_items).selectExpr(
        "customer_id",
        "at + 1 AS place",
        "item_id",
        "array_contains(bought_later, item_id) AS hit",
    )
    return EvaluationResult(
        "recommendation", recommendations_df, metrics_df.first().asDict()
    )


def recommend_menu_items(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Recommend five new items per customer and flag those they bought in the last 60 days.

    The model and baseline hit counts are written to ``target`` as ``recommendation_figures``.
    """
    return backtest_recommendations(spark, source).reported(target)


def _assign_clusters(
    customers_df: DataFrame, menu_df: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Cluster customers using one binary feature per menu item.

    The vocabulary collected to the driver is only as long as a single centroid.
    """
    vocab = [str(item) for (item,) in sorted(menu_df.distinct().collect())]
    encoder = CountVectorizerModel.from_vocabulary(
        vocab or [""], "names", "features", binary=True
    )
    tokens_df = customers_df.withColumn("names", col("tried").cast("array<string>"))
    features_df = encoder.transform(tokens_df).drop("names")
    params = {"distanceMeasure": "cosine"}
    return materialize(
        assign_clusters(features_df, "taste", num_clusters, seed, maxIter=10, **params)
    )


def _rank_items_by_cluster(customers_df: DataFrame, num_clusters: int) -> DataFrame:
    """Rank all purchased items by per-cluster (``by_taste``) and global (``by_all``) popularity."""

    def rank_by(score: Column) -> Column:
        entries = collect_list(struct((-score).alias("rank"), "item_id"))
        return sort_array(entries)["item_id"]

    cluster_counts = array(
        *(expr(f"count_if(taste = {i})") for i in range(num_clusters))
    )
    buyer_counts_df = (
        customers_df.select("taste", explode("tried").alias("item_id"))
        .groupBy("item_id")
        .agg(count("*").alias("buyers"), cluster_counts.alias("per_taste"))
        .select(
            "item_id", "buyers", posexplode("per_taste").alias("taste", "taste_buyers")
        )
    )
    prior_weight = _PRIOR_CUSTOMERS / max(customers_df.count(), 1)
    smoothed_score = col("taste_buyers") + col("buyers") * prior_weight
    return buyer_counts_df.groupBy("taste").agg(
        rank_by(smoothed_score).alias("by_taste"),
        rank_by(col("buyers")).alias("by_all"),
    )
