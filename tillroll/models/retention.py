"""Predict which customers will order again, to identify valuable customers at risk of churn."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, date_diff, isnotnull, lit, log1p

from tillroll.analytics.facts import get_date_range
from tillroll.functions.clock import day_of
from tillroll.models.evaluation import EvaluationResult, holdout_start
from tillroll.schema import ORDERS
from tillroll.sources.outbox import Target
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, read

# Feature lookback is capped by the longest window and by the history available for training, so
# features have the same meaning in training and inference.
_LOOKBACK_DAYS = (30, 90, 180)


def backtest_returns(orders: DataFrame, horizon: int = 90) -> EvaluationResult:
    """Backtest a logistic regression that predicts who orders in the last ``horizon`` days.

    Training features are computed one horizon before the holdout, and the label is whether the
    customer ordered again before the holdout began. If the history is too short, its second half
    is used as the label window and the return probability is extrapolated to the full horizon.
    """
    first_day, last_day = get_date_range(orders)
    cutoff = holdout_start(last_day, horizon)
    label_days = min(max((cutoff - first_day).days // 2, 1), horizon)
    history_days = max((cutoff - first_day).days - label_days, 1)
    age = date_diff(lit(cutoff), day_of("order_timestamp"))
    customers_df = materialize(
        orders.filter(isnotnull("customer_id"))
        .select("customer_id", age.alias("age"))
        .groupBy("customer_id")
        .agg(
            F.expr("count_if(age > 0)").alias("past_orders"),
            F.expr("any(age <= 0)").alias("returned"),
            _build_activity_features(0, history_days).alias("habits"),
            F.expr(f"any(age > {label_days})").alias("known_earlier"),
            F.expr(f"double(any(age BETWEEN 1 AND {label_days}))").alias("label"),
            _build_activity_features(label_days, history_days).alias("earlier_habits"),
        )
        .filter("past_orders > 0")
    )
    train_df = customers_df.filter("known_earlier")
    num_examples, num_positives = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < num_positives < num_examples:
        estimator = LogisticRegression(regParam=1e-3, tol=1e-4)
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector("earlier_habits"))
        )
        scored_df = model.transform(
            customers_df.withColumn("features", array_to_vector("habits"))
        )
        probability = vector_to_array("probability")[1]
    else:
        # A classifier needs both classes; fall back to Laplace's rule of succession.
        scored_df = customers_df
        probability = lit((num_positives + 1) / (num_examples + 2))
    probability = 1 - (1 - probability) ** (horizon / label_days)
    predictions_df = scored_df.select(
        "customer_id",
        "past_orders",
        "returned",
        probability.alias("return_probability"),
    )
    return EvaluationResult(
        "return", predictions_df, _evaluate_predictions(predictions_df)
    )


def predict_customer_return(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Return each existing customer's probability of ordering in the last 90 days, and the outcome.

    ROC AUC and calibration metrics are written to ``target`` as ``return_figures``.
    """
    return backtest_returns(read(spark, source, ORDERS)).reported(target)


def _build_activity_features(offset_days: int, history_days: int) -> Column:
    """Build frequency, recency and tenure features as of ``offset_days`` before the holdout."""
    age = f"(age - {offset_days})"
    max_lookback = min(_LOOKBACK_DAYS[-1], history_days)
    feature_exprs = [
        *(
            f"count_if({age} BETWEEN 1 AND {min(days, history_days)})"
            for days in _LOOKBACK_DAYS
        ),
        f"least(min({age}) FILTER (WHERE {age} > 0), {max_lookback})",
        f"least(max({age}) FILTER (WHERE {age} > 0), {max_lookback})",
    ]
    return array(*(log1p(F.expr(expr)) for expr in feature_exprs))


def _evaluate_predictions(predictions_df: DataFrame) -> dict:
    outcomes_df = predictions_df.selectExpr(
        "double(returned) AS label", "return_probability"
    )
    calibration = outcomes_df.selectExpr(
        "avg(label) AS share_returned", "avg(return_probability) AS mean_probability"
    ).first()
    auc = None
    if calibration.share_returned not in (None, 0, 1):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="return_probability")
        auc = evaluator.evaluate(outcomes_df)
    return {"area_under_roc": auc, **calibration.asDict()}
