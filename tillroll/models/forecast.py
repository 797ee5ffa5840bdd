"""Forecast each store's daily number of orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_diff,
    explode,
    expr,
    lit,
    sequence,
    zeroifnull,
)

from tillroll.analytics.facts import get_date_range
from tillroll.analytics.stores import daily_sales
from tillroll.models.evaluation import EvaluationResult, holdout_start
from tillroll.schema import ORDERS
from tillroll.sources.outbox import Target
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, read

_LEVEL_DAYS = 28
_SHARE_HALF_LIFE_DAYS = 90


def backtest_forecast(orders: DataFrame, horizon: int = 28) -> EvaluationResult:
    """Backtest the forecast on the last ``horizon`` days, with each store's mean as the baseline.

    Per-store daily counts are too noisy to estimate trend or weekly seasonality, so both are
    estimated across all stores. The forecast is the product of the recent chain-wide level, a
    weekday factor and the store's recency-weighted share of orders.
    """
    daily_df = materialize(daily_sales(orders).drop("revenue"))
    first_day, last_day = get_date_range(daily_df, "order_date")
    cutoff = holdout_start(last_day, horizon)
    history_days = max((cutoff - first_day).days, 1)

    age = date_diff(lit(cutoff), "order_date")
    weighted_orders = col("order_count") * F.pow(0.5, age / _SHARE_HALF_LIFE_DAYS)
    train_df = daily_df.withColumns({"age": age, "weighted": weighted_orders}).filter(
        "age > 0"
    )
    weekday_rates = lit(_estimate_weekday_order_rates(train_df, cutoff, history_days))
    forecasts_df = (
        train_df.groupBy("store_id")
        .agg(
            F.sum("order_count").alias("past_orders"), F.sum("weighted").alias("weight")
        )
        .withColumn("order_date", explode(sequence(lit(cutoff), lit(last_day))))
        .join(daily_df, ["store_id", "order_date"], "left")
        .select(
            "store_id",
            "order_date",
            zeroifnull("order_count").alias("actual_orders"),
            (col("past_orders") / history_days).alias("baseline_orders"),
            (col("weight") * weekday_rates[F.weekday("order_date")]).alias(
                "forecast_orders"
            ),
        )
    )
    errors_df = forecasts_df.selectExpr(
        "sum(pow(forecast_orders - actual_orders, 2)) AS model_squared_error",
        "sum(pow(baseline_orders - actual_orders, 2)) AS baseline_squared_error",
    )
    return EvaluationResult("forecast", forecasts_df, errors_df.first().asDict())


def forecast_store_orders(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Return actual, baseline and forecast orders per store for the last four weeks.

    The model and baseline squared errors are written to ``target`` as ``forecast_figures``.
    """
    return backtest_forecast(read(spark, source, ORDERS)).reported(target)


def _estimate_weekday_order_rates(
    train_df: DataFrame, cutoff: date, history_days: int
) -> list[float]:
    """Return expected chain-wide orders per unit of store weight for each weekday, Monday first."""
    weekday_totals_df = train_df.groupBy(F.weekday("order_date").alias("weekday")).agg(
        F.sum("order_count").alias("orders"),
        expr(f"sum(if(age <= {_LEVEL_DAYS}, order_count, 0))").alias("recent"),
        F.sum("weighted").alias("weight"),
    )
    by_weekday = {row.weekday: row for row in weekday_totals_df.collect()}
    total_weight = sum(row.weight for row in by_weekday.values())
    if not total_weight:
        return [0.0] * 7
    daily_mean = sum(row.orders for row in by_weekday.values()) / history_days
    level = sum(row.recent for row in by_weekday.values()) / min(
        history_days, _LEVEL_DAYS
    )

    def seasonal_factor(weekday: int) -> float:
        latest_age = (cutoff.weekday() - weekday - 1) % 7 + 1
        num_days = len(range(latest_age, history_days + 1, 7))
        order_count = by_weekday[weekday].orders if weekday in by_weekday else 0
        # Smooth with one average day so a weekday missing from the history gets a factor of 1.
        return (order_count / daily_mean + 1) / (num_days + 1)

    return [level * seasonal_factor(weekday) / total_weight for weekday in range(7)]
