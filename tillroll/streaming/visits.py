"""Sessionize streaming orders so that follow-up orders count as part of the same visit."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, floor, minute

from tillroll.functions.clock import day_of, truncate_to_hour, exceeds_interval
from tillroll.operators.integrity import any_null
from tillroll.sources.shelf import Snapshot
from tillroll.sources.tables import Source
from tillroll.streaming.job import LiveJob
from tillroll.streaming.state import KeyedTable, distinct_table, merge_all

MAX_GAP_MINUTES = 30
_VISITOR_KEY = ("customer_id", "store_id")


def join_visits(spans: DataFrame) -> DataFrame:
    """Merge spans per customer and store that overlap or are at most ``MAX_GAP_MINUTES`` apart.

    Spans that start in the same half-hour bucket always merge, so they are pre-aggregated. This
    limits the window to 48 rows per day, even for a hot key such as a house account.
    """
    visit_aggs = [
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("event_count").alias("event_count"),
    ]
    bucket = [
        truncate_to_hour("visit_start"),
        floor(minute("visit_start") / MAX_GAP_MINUTES),
    ]
    window = Window.partitionBy(*_VISITOR_KEY).orderBy("visit_start")
    prev_max_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = exceeds_interval(
        "visit_start", prev_max_end, timedelta(minutes=MAX_GAP_MINUTES)
    )
    return (
        spans.groupBy(*_VISITOR_KEY, *bucket)
        .agg(*visit_aggs)
        .withColumn("visit_no", count_if(is_new_visit).over(window))
        .groupBy(*_VISITOR_KEY, "visit_no")
        .agg(*visit_aggs)
        .drop("visit_no")
    )


class CustomerVisits(LiveJob):
    """Track visits per customer and store. A late-arriving order can merge two stored visits."""

    # The date comes first because Spark doesn't push TIMESTAMP_NTZ filters down to Parquet.
    events = distinct_table("events", ["order_date", "order_timestamp", *_VISITOR_KEY])
    visits = KeyedTable("visits", _VISITOR_KEY, join_visits)

    def update(self, batch_df: DataFrame, snapshot: Snapshot) -> None:
        with_date = batch_df.withColumn("order_date", day_of("order_timestamp"))
        events = with_date.select(*self.events.key).filter(~any_null(self.events.key))
        spans = self.events.unseen(snapshot, events, events).selectExpr(
            *_VISITOR_KEY,
            "order_timestamp AS visit_start",
            "order_timestamp AS visit_end",
            "1 AS event_count",
        )
        merge_all(snapshot, {self.events: events, self.visits: spans})

    def result(self) -> DataFrame:
        return self.visits.read(self.shelf.current())


def stream_customer_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Stream pending tickets and group them into visits that end after 30 minutes of inactivity."""
    return CustomerVisits(spark, source).replay()
