"""Tests that models beat their baselines on holdout dates and handle edge cases and empty input."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.compare import collect_sorted_rows
from tests.datasets import CLEAN_DATA, load_rows, write
from tillroll.models import anomalies, forecast, recommendations, retention, segments
from tillroll.schema import MENU_ITEMS, ORDER_ITEMS, ORDERS
from tillroll.sources.tables import read

parametrize_edge_case_datasets = pytest.mark.parametrize(
    "data", ["awkward", "tidy", "empty", "skewed"], indirect=True
)


def split_orders(
    data_dir: Path, holdout_days: int
) -> tuple[list[dict], list[dict], date]:
    """Hold out the last ``holdout_days`` days and return (train, holdout, holdout start date)."""
    orders = [
        order | {"day": order["order_timestamp"].date()}
        for order in load_rows(data_dir, ORDERS)
    ]
    cutoff = max((order["day"] for order in orders), default=date.max) - timedelta(
        holdout_days - 1
    )
    train = [order for order in orders if order["day"] < cutoff]
    return train, [order for order in orders if order["day"] >= cutoff], cutoff


def test_forecast_beats_store_mean_baseline(spark, large_data):
    result = forecast.backtest_forecast(read(spark, large_data, ORDERS))
    pdf = result.rows.toPandas()
    errors = {
        "model_squared_error": ((pdf.forecast_orders - pdf.actual_orders) ** 2).sum(),
        "baseline_squared_error": (
            (pdf.baseline_orders - pdf.actual_orders) ** 2
        ).sum(),
    }
    assert result.metrics == pytest.approx(errors)
    assert errors["model_squared_error"] < 0.8 * errors["baseline_squared_error"]


@parametrize_edge_case_datasets
def test_forecast_covers_every_training_store_and_holdout_date(session, data):
    train, holdout, cutoff = split_orders(data, 28)
    train_counts = Counter(order["store_id"] for order in train)
    holdout_counts = Counter((order["store_id"], order["day"]) for order in holdout)
    rows = collect_sorted_rows(forecast.forecast_store_orders(session, data))
    days = [cutoff + timedelta(offset) for offset in range(28)]
    assert [row[:2] for row in rows] == [
        (store, day) for store in sorted(train_counts) for day in days
    ]
    for store, day, order_count, baseline, predicted in rows:
        history_days = (cutoff - min(order["day"] for order in train)).days
        assert (order_count, baseline) == (
            holdout_counts[store, day],
            train_counts[store] / history_days,
        )
        assert 0 <= predicted < math.inf


@pytest.mark.parametrize(
    ("backtest", "days", "columns"),
    [
        (forecast.backtest_forecast, 28, ["store_id", "order_date", "forecast_orders"]),
        (retention.backtest_returns, 90, ["customer_id", "return_probability"]),
    ],
)
def test_holdout_orders_do_not_leak_into_predictions(
    spark, small_data, backtest, days, columns
):
    _, _, cutoff = split_orders(small_data, days)
    orders = read(spark, small_data, ORDERS)
    order_date = col("order_timestamp").cast("date")
    filtered_orders = orders.where(
        ~order_date.between(cutoff, cutoff + timedelta(days - 2))
    )
    expected, actual = (
        collect_sorted_rows(backtest(df).rows, *columns)
        for df in (orders, filtered_orders)
    )
    assert [row[-1] for row in actual] == pytest.approx([row[-1] for row in expected])


def test_return_probabilities_rank_well_and_are_calibrated(spark, medium_data):
    result = retention.backtest_returns(read(spark, medium_data, ORDERS))
    pdf = result.rows.toPandas()
    positives = pdf.returned.sum()
    negatives = (~pdf.returned).sum()
    auc = (
        pdf.return_probability.rank()[pdf.returned].mean() - (positives + 1) / 2
    ) / negatives
    assert auc > 0.7
    assert result.metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert pdf.return_probability.mean() == pytest.approx(pdf.returned.mean(), abs=0.1)


def test_return_probabilities_rank_and_stay_calibrated_with_short_history(
    spark, medium_data
):
    _, _, cutoff = split_orders(medium_data, 180)
    orders = read(spark, medium_data, ORDERS).where(
        col("order_timestamp").cast("date") >= cutoff
    )
    metrics = retention.backtest_returns(orders).metrics
    # A 90-day history shows little churn, which caps any model's AUC at about two thirds here.
    assert metrics["area_under_roc"] > 0.63
    assert metrics["mean_probability"] == pytest.approx(
        metrics["share_returned"], abs=0.05
    )


@pytest.mark.parametrize(
    ("model", "name", "first_column"),
    [
        (
            forecast.forecast_store_orders,
            "forecast",
            "baseline_squared_error model_squared_error",
        ),
        (
            retention.predict_customer_return,
            "return",
            "area_under_roc mean_probability share_returned",
        ),
        (
            recommendations.recommend_menu_items,
            "recommendation",
            "baseline_hits model_hits",
        ),
        (segments.segment_customers, "segment", "0 1 2 3 4 5"),
    ],
)
def test_model_writes_metrics(spark, small_data, tmp_path, model, name, first_column):
    model(spark, small_data, tmp_path)
    metrics = collect_sorted_rows(spark.read.parquet(str(tmp_path / f"{name}_figures")))
    assert [str(row[0]) for row in metrics] == first_column.split()
    assert all(value >= 0 for row in metrics for value in row[1:])


@parametrize_edge_case_datasets
def test_every_training_customer_gets_a_return_probability(session, data):
    train, holdout, _ = split_orders(data, 90)
    train_counts = Counter(
        order["customer_id"] for order in train if order["customer_id"] is not None
    )
    returning_ids = {order["customer_id"] for order in holdout}
    rows = collect_sorted_rows(retention.predict_customer_return(session, data))
    assert [row[:3] for row in rows] == [
        (key, train_counts[key], key in returning_ids) for key in sorted(train_counts)
    ]
    assert all(0 <= row[3] <= 1 for row in rows)


@pytest.mark.parametrize(
    "data", ["medium", "awkward", "empty", "skewed"], indirect=True
)
def test_recommendations_exclude_seen_items_and_beat_popularity_baseline(
    session, data, medium_data
):
    train, holdout, _ = split_orders(data, 60)
    menu_ids = {item["item_id"] for item in load_rows(data, MENU_ITEMS)}
    baskets = defaultdict(set)
    for line in load_rows(data, ORDER_ITEMS):
        if line["quantity"] > 0 and line["item_id"] in menu_ids:
            baskets[line["order_id"]].add(line["item_id"])
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for orders, purchases in ((train, train_items), (holdout, holdout_items)):
        for order in orders:
            if order["customer_id"] is not None and order["order_id"] in baskets:
                purchases[order["customer_id"]] |= baskets[order["order_id"]]
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    result = recommendations.backtest_recommendations(session, data)
    recommended = defaultdict(set)
    hits = 0
    baseline_hits = 0
    for customer, rank, item, hit in collect_sorted_rows(result.rows):
        recommended[customer].add(item)
        assert (rank, hit) == (
            len(recommended[customer]),
            item in holdout_items[customer],
        )
        hits += hit
    assert set(recommended) <= set(train_items)
    for customer, items in train_items.items():
        unseen = [item for item in best_sellers if item not in items]
        assert recommended[customer] <= set(unseen) and len(
            recommended[customer]
        ) == len(unseen[:5])
        baseline_hits += len(holdout_items[customer].intersection(unseen[:5]))
    if len(train_items) >= 1000:
        assert result.metrics == {"model_hits": hits, "baseline_hits": baseline_hits}
    # Customers in the other datasets order at random, so there are no preferences to learn.
    if data == medium_data:
        assert hits > baseline_hits


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(
    spark, medium_data
):
    result = segments.find_segments(
        segments.compute_category_shares(spark, medium_data)
    )
    pdf = result.rows.toPandas()
    shares = pdf[segments.SHARE_COLUMNS].to_numpy()
    centroids = pdf.groupby("segment")[segments.SHARE_COLUMNS].mean().to_numpy()
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() > 0.95
    assert ((shares - centroids[pdf.segment]) ** 2).mean() < 0.35 * shares.var(
        axis=0
    ).mean()
    assert np.allclose(
        [result.metrics[segment]["centre"] for segment in range(6)], centroids
    )


@parametrize_edge_case_datasets
def test_segments_report_correct_category_shares_per_customer(session, data):
    category_by_item = {
        item["item_id"]: item["category"] for item in load_rows(data, MENU_ITEMS)
    }
    customer_by_order = {
        order["order_id"]: order["customer_id"] for order in load_rows(data, ORDERS)
    }
    units_by_customer = defaultdict(Counter)
    for line in load_rows(data, ORDER_ITEMS):
        customer = customer_by_order.get(line["order_id"])
        category = category_by_item.get(line["item_id"])
        if (
            customer is not None
            and category in segments.CATEGORIES
            and line["quantity"] > 0
        ):
            units_by_customer[customer][category] += line["quantity"]
    rows = collect_sorted_rows(segments.segment_customers(session, data))
    assert [row[0] for row in rows] == sorted(units_by_customer)
    for customer, *shares, segment in rows:
        units = units_by_customer[customer]
        assert shares == pytest.approx(
            [units[c] / units.total() for c in segments.CATEGORIES]
        )
        assert segment in range(6)


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    rng, orders, lines = random.Random(0), [], []

    def add_order(hour=12, quantity=None, price=12, overcharge=0) -> int:
        key = len(orders)
        quantity = quantity or rng.randint(1, 3)
        timestamp = datetime(2024, 1, 1, hour) + timedelta(days=key)
        orders.append((key, key % 10, 1, timestamp, str(quantity * price + overcharge)))
        lines.append((key, key, 1, quantity, str(price)))
        return key

    for _ in range(300):
        add_order()
    expected_reasons = {
        add_order(hour=3): "time",
        add_order(price=6): "price",
        add_order(overcharge=40): "total",
    }
    bulk_order_id = add_order(quantity=90)
    data_dir = write(
        tmp_path,
        {MENU_ITEMS: CLEAN_DATA[MENU_ITEMS], ORDERS: orders, ORDER_ITEMS: lines},
    )
    top_anomalies = (
        anomalies.unusual_order_scores(spark, data_dir)
        .orderBy(desc("unusual_score"))
        .limit(4)
    )
    reasons = dict(collect_sorted_rows(top_anomalies, "order_id", "main_reason"))
    assert reasons.pop(bulk_order_id) in ("basket", "total")
    assert reasons == expected_reasons


@parametrize_edge_case_datasets
def test_every_order_gets_a_finite_score(session, data):
    scores = collect_sorted_rows(
        anomalies.unusual_order_scores(session, data), "order_id", "unusual_score"
    )
    assert [key for key, _ in scores] == sorted(
        order["order_id"] for order in load_rows(data, ORDERS)
    )
    assert all(0 <= score < math.inf for _, score in scores)
