"""Tests that streaming jobs recover from failures and tolerate any batching, order or duplicates."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import (
    assert_matches_sql,
    collect_sorted_rows,
    count_scanned_rows,
    collect_sorted_values,
)
from tests.datasets import create_df
from tests.failures import StagedFailure
from tillroll.queries import STREAMING_JOBS, REPLAYS
from tillroll.schema import CUSTOMERS, NEW_ORDER_ITEMS, NEW_ORDERS, ORDERS, STORES
from tillroll.sources.database import Database
from tillroll.sources.shelf import SnapshotStore
from tillroll.statements import load_query_sql
from tillroll.streaming.ingest import QUARANTINE, OrderIngest
from tillroll.streaming.job import LiveJob, read_feed_stream
from tillroll.streaming.sales import PopularItems, RevenuePerStore, TopCustomers
from tillroll.streaming.state import sum_table
from tillroll.streaming.visits import CustomerVisits

NOON = datetime(2025, 1, 2, 12)


def make_order_header(
    row_id: int, ticket: int, store: int, amount: str = "1.00", minute: int = 0
) -> tuple:
    return row_id, 1, ticket, 1, store, NOON + timedelta(minutes=minute), amount, NOON


def run_available_now(job: LiveJob, landing_dir: Path) -> None:
    streams = [
        read_feed_stream(job.spark, feed, str(landing_dir / feed.name), 1)
        for feed in job.feeds
    ]
    job.start(*streams, availableNow=True).awaitTermination()


@pytest.mark.parametrize(
    ("job_type", "replay"), [*zip(STREAMING_JOBS.values(), REPLAYS, strict=True)]
)
def test_batch_replay_after_failure_is_idempotent(
    spark, awkward_data, tmp_path, job_type, replay
):
    for feed in job_type.feeds:
        feed_table = pq.read_table(awkward_data / f"{feed.name}.parquet")
        (tmp_path / feed.name).mkdir()
        for index, part in enumerate((feed_table[400:], feed_table[:450])):
            pq.write_table(part, tmp_path / feed.name / f"{index}.parquet")

    class FailBeforeSparkCommitJob(job_type):
        def deliver(self, batch):
            super().deliver(batch)
            raise StagedFailure

    with pytest.raises(StreamingQueryException, match="StagedFailure"):
        run_available_now(
            FailBeforeSparkCommitJob(spark, awkward_data, tmp_path / "state"), tmp_path
        )
    restarted_job = job_type(spark, awkward_data, tmp_path / "state")
    run_available_now(restarted_job, tmp_path)
    assert_matches_sql(restarted_job.result(), load_query_sql(replay), awkward_data)


def test_correction_reassigns_revenue_and_failed_batch_is_not_committed(
    spark, tidy_data
):
    class FailOnReportJob(RevenuePerStore):
        def report(self, sums):
            raise StagedFailure

    job = RevenuePerStore(spark, tidy_data)
    correction = create_df(
        spark, NEW_ORDERS, [make_order_header(2, ticket=7, store=2, amount="4.00")]
    )
    job.deliver(
        create_df(
            spark, NEW_ORDERS, [make_order_header(1, ticket=7, store=1, amount="3.00")]
        )
    )
    with pytest.raises(StagedFailure):
        FailOnReportJob(spark, tidy_data, job.shelf.root).deliver(correction)
    assert collect_sorted_rows(
        job.result(), "store_id", "order_count", "total_revenue"
    ) == [(1, 1, 3)]
    job.deliver(correction)
    assert collect_sorted_rows(
        job.result(), "store_id", "order_count", "total_revenue"
    ) == [(2, 1, 4)]


def test_store_added_by_another_application_is_visible_in_next_batch(spark, database):
    session = spark.newSession()
    job = OrderIngest(session, Database(session, database.name))
    job.deliver(
        create_df(session, NEW_ORDERS, [make_order_header(1, ticket=1, store=9)])
    )
    database.insert(
        {STORES: create_df(spark, STORES, [(9, "9 Fir St", "Bray", "555-0009")])}
    )
    job.deliver(
        create_df(session, NEW_ORDERS, [make_order_header(2, ticket=2, store=9)])
    )
    assert collect_sorted_rows(job.result(), "ticket_id") == [(2,)]


def test_late_order_merges_two_stored_visits(spark, tidy_data):
    job = CustomerVisits(spark, tidy_data)
    job.deliver(
        create_df(
            spark,
            NEW_ORDERS,
            [make_order_header(1, 1, 1), make_order_header(2, 2, 1, minute=60)],
        )
    )
    assert job.result().count() == 2
    job.deliver(create_df(spark, NEW_ORDERS, [make_order_header(3, 3, 1, minute=30)]))
    assert collect_sorted_rows(job.result()) == [
        (1, 1, NOON, NOON + timedelta(hours=1), 3)
    ]


def test_visits_batch_does_not_scan_events_from_earlier_days(large_spark, tidy_data):
    job = CustomerVisits(large_spark, tidy_data)
    earlier_orders = [make_order_header(key, key, 1, minute=key) for key in range(99)]
    job.deliver(create_df(large_spark, NEW_ORDERS, earlier_orders))
    next_day_df = create_df(
        large_spark, NEW_ORDERS, [make_order_header(99, 99, 1, minute=24 * 60)]
    )
    next_day_df = next_day_df.selectExpr("*", "date(order_timestamp) AS order_date")
    assert (
        count_scanned_rows(job.events.stored_for(job.shelf.current(), next_day_df)) == 0
    )


def test_item_ranking_is_materialized_with_each_batch(spark, tidy_data):
    job = PopularItems(spark, tidy_data)
    job.deliver(
        create_df(
            spark, NEW_ORDER_ITEMS, [(1, 7, 1, 4, 2, NOON), (2, 7, 2, 3, 5, NOON)]
        )
    )
    report_df = job.shelf.current().read("report")
    assert collect_sorted_rows(report_df) == [
        (3, "Flatbread", 1, 5, 1),
        (4, "Sorbet", 1, 2, 2),
    ]


def test_full_rerank_runs_only_when_top_customer_spend_drops_or_accounts_change(
    spark, database
):
    ranked_row_counts = []

    class TopCustomersSpy(TopCustomers):
        def report(self, sums):
            ranked_row_counts.append(sums.count())
            return super().report(sums)

    def process_order(row_id: int, customer: int, amount: str) -> list[int]:
        ticket = (row_id, 1, customer, customer, 1, NOON, amount, NOON)
        job.deliver(create_df(spark, NEW_ORDERS, [ticket]))
        return collect_sorted_values(job.result(), "customer_id")

    orders = create_df(
        spark, ORDERS, [(key, key, 1, NOON, f"{key}0.00") for key in range(10, 22)]
    )
    accounts = create_df(spark, CUSTOMERS, [(key,) for key in range(10, 22)])
    database.insert({CUSTOMERS: accounts.filter("customer_id < 21"), ORDERS: orders})
    job = TopCustomersSpy(spark, database)
    assert process_order(1, 1, "1.00") == [*range(11, 21)]
    assert process_order(2, 3, "500.00") == [3, *range(12, 21)]
    assert process_order(3, 3, "1.00") == [*range(11, 21)]
    database.insert({CUSTOMERS: accounts.filter("customer_id = 21")})
    assert process_order(4, 2, "1.00") == [*range(12, 22)]
    assert ranked_row_counts == [15, 11, 15, 15]


def test_batch_is_upserted_without_rewriting_large_table(large_spark, tidy_data):
    job = OrderIngest(large_spark, tidy_data)
    job.deliver(
        create_df(
            large_spark,
            NEW_ORDERS,
            [make_order_header(key, key, 1) for key in range(100)],
        )
    )
    [base_dir] = job.shelf.current().folders(job.tickets.name)
    job.deliver(
        create_df(
            large_spark,
            NEW_ORDERS,
            [make_order_header(100, 0, 2), make_order_header(101, 1, store=9)],
        )
    )

    snapshot = job.shelf.current()
    assert snapshot.folders(job.tickets.name)[0] == base_dir
    assert collect_sorted_rows(job.result(), "ticket_id", "store_id")[:3] == [
        (0, 2),
        (1, 1),
        (2, 1),
    ]
    assert collect_sorted_rows(QUARANTINE.read(snapshot), "row_id", "reasons") == [
        (101, "store_id:unknown")
    ]


def test_small_merges_are_compacted_without_rewriting_base_directory(large_spark):
    table = sum_table("sums", ["id"])
    snapshot_store = SnapshotStore(large_spark)
    with snapshot_store.publish() as snapshot:
        table.merge(
            snapshot, large_spark.range(50_000).selectExpr("id", "1L AS amount")
        )
        [base_dir] = snapshot.folders(table.name)
        for key in range(12):
            table.merge(
                snapshot, large_spark.sql(f"SELECT {key % 3}L AS id, -1L AS amount")
            )
            data_dirs = snapshot.folders(table.name)
            assert data_dirs[0] == base_dir and len(data_dirs) <= 5
    sums = table.read(snapshot).filter("id < 4")
    assert collect_sorted_rows(sums) == [(0, -3), (1, -3), (2, -3), (3, 1)]
