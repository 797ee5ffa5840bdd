"""Cluster customers by the mix of menu categories that they buy."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, expr, isnotnull

from tillroll.analytics.facts import join_lines_with_orders
from tillroll.models.clustering import assign_clusters
from tillroll.models.evaluation import EvaluationResult
from tillroll.operators.baskets import filter_purchases
from tillroll.operators.skew import skew_join
from tillroll.schema import MENU_ITEMS
from tillroll.sources.outbox import Target
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, read, create_summary_df

CATEGORIES = ("Pizza", "Drink", "Side", "Dessert")
SHARE_COLUMNS = [f"{category.lower()}_share" for category in CATEGORIES]


def compute_category_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each category's share of the units purchased by each customer."""
    lines_df = filter_purchases(
        join_lines_with_orders(spark, source, ["item_id", "quantity"], ["customer_id"])
    )
    menu_df = read(spark, source, MENU_ITEMS).filter(col("category").isin(*CATEGORIES))
    share_exprs = [
        expr(f"sum(if(category = '{category}', quantity, 0)) / sum(quantity)").alias(
            column
        )
        for category, column in zip(CATEGORIES, SHARE_COLUMNS, strict=True)
    ]
    purchases_df = skew_join(lines_df, menu_df.select("item_id", "category"), "item_id")
    return (
        purchases_df.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(*share_exprs)
    )


def find_segments(
    shares_df: DataFrame, num_segments: int = 6, seed: int = 0
) -> EvaluationResult:
    """Add a k-means ``segment`` column to the output of ``compute_category_shares``.

    The metrics contain each segment's size and centroid.
    """
    features_df = materialize(shares_df).withColumn(
        "features", array_to_vector(array(*SHARE_COLUMNS))
    )
    segmented_df = assign_clusters(
        features_df, "segment", num_segments, seed, starts=3, maxIter=100, tol=2e-3
    )
    profiles = (
        segmented_df.groupBy("segment")
        .agg(count("*"), *map(avg, SHARE_COLUMNS))
        .collect()
    )
    metrics = {
        segment: {"size": size, "centre": centroid}
        for segment, size, *centroid in profiles
    }
    ddl_fields = [
        "segment int",
        "size bigint",
        *(f"{column} double" for column in SHARE_COLUMNS),
    ]
    summary_df = create_summary_df(
        shares_df.sparkSession, profiles, ", ".join(ddl_fields)
    )
    return EvaluationResult("segment", segmented_df, metrics, summary_df)


def segment_customers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Return each purchasing customer's category shares and assign them to one of six segments.

    Segment sizes and centroids are written to ``target`` as ``segment_figures``.
    """
    return find_segments(compute_category_shares(spark, source)).reported(target)
