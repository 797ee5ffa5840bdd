"""Weighted k-means for data with many duplicate feature vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillroll.session import run_for_each
from tillroll.sources.scratch import materialize


def assign_clusters(
    rows: DataFrame,
    label_column: str,
    num_clusters: int,
    seed: int,
    starts: int = 1,
    **kmeans_params,
) -> DataFrame:
    """Replace the ``features`` vector column with a zero-based cluster id in ``label_column``.

    The model is fitted on the distinct vectors, weighted by row count, and the number of clusters
    is capped at the number of distinct vectors. ``starts`` random initializations run in parallel
    and the model with the lowest training cost is used. ``kmeans_params`` are passed to Spark's
    ``KMeans``.
    """
    points_df = materialize(rows.groupBy("features").count())
    k = min(num_clusters, points_df.count())
    if k < 2:
        return rows.drop("features").withColumn(label_column, lit(0))

    def fit(run_idx: int) -> KMeansModel:
        kmeans = KMeans(
            k=k,
            initMode="random",
            seed=seed + run_idx,
            weightCol="count",
            **kmeans_params,
        )
        return kmeans.setPredictionCol(label_column).fit(points_df)

    models = run_for_each(rows.sparkSession, fit, range(starts)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(rows).drop("features")
