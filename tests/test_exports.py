"""Tests for export completeness, overwrite behavior and PII masking."""

from __future__ import annotations

import csv
import math
from collections import Counter
from itertools import product

import pytest

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.datasets import EDGE_CASE_STRINGS, load_rows
from tests.failures import StagedFailure
from tillroll.functions.clock import DEFAULT_LOAD_TIME
from tillroll.plans import exports, tickets
from tillroll.schema import CUSTOMERS, NEW_ORDERS, ORDER_ITEMS, ORDERS
from tillroll.sources import text_formats
from tillroll.sources.database import ScratchDatabase
from tillroll.sources.outbox import publish
from tillroll.sources.tables import read, read_all_tables, create_summary_df
from tillroll.synthetic.tables import DEFAULT_SEED, synthesize_customers


@pytest.mark.parametrize(
    ("write", "read_back"),
    [
        (text_formats.write_csv, text_formats.read_csv),
        (text_formats.write_json, text_formats.read_json),
    ],
)
def test_text_formats_round_trip_edge_case_strings(spark, write, read_back):
    texts = [
        None,
        *(first + second for first, second in product(EDGE_CASE_STRINGS, repeat=2)),
    ]
    schema = "first string, id int, last string"
    df = create_summary_df(
        spark, [(text, i, text) for i, text in enumerate(texts)], schema
    )
    with publish(spark) as outbox:
        write(outbox, "texts", df)
    assert collect_sorted_rows(
        read_back(outbox, "texts", schema)
    ) == collect_sorted_rows(df)


def test_rerun_overwrites_extract_with_standard_csv(
    spark, awkward_data, tidy_data, tmp_path
):
    for source in (awkward_data, tidy_data):
        exports.dashboard_sales_extract(spark, source, tmp_path)
    lines_per_file = [
        path.read_text().splitlines() for path in (tmp_path / "sales").rglob("*.csv")
    ]
    sales = [sale for lines in lines_per_file for sale in csv.DictReader(lines)]
    assert Counter(sale["customer_name"] for sale in sales) == {
        "Sam Lee": 5,
        "Kai Roy": 2,
        "": 1,
    }


def test_failed_run_publishes_nothing_and_cleans_up_staging(spark, tmp_path):
    with publish(spark, tmp_path) as outbox:
        outbox.write("numbers", spark.range(1))
    with pytest.raises(StagedFailure), publish(spark, tmp_path) as failing_outbox:
        failing_outbox.write("numbers", spark.range(10))
        raise StagedFailure
    assert [path.name for path in tmp_path.iterdir()] == ["numbers"]
    assert outbox.read("numbers").count() == 1


def test_masking_changes_every_synthetic_customer(spark):
    customers_df = synthesize_customers(spark, 1200, DEFAULT_SEED, DEFAULT_LOAD_TIME)
    masked_df = exports.masked_customer_export(spark, {CUSTOMERS: customers_df})
    for column in ("first_name", "last_name", "email", "phone_number"):
        assert set(collect_sorted_values(masked_df, column)).isdisjoint(
            collect_sorted_values(customers_df, column)
        )


def test_each_header_batch_is_fully_accepted_or_fully_rejected(
    spark, awkward_data, tmp_path
):
    decisions_df = tickets.validate_order_batches(spark, awkward_data, tmp_path)
    accepted_by_batch = dict(collect_sorted_rows(decisions_df, "batch_id", "accepted"))
    accepted_by_row = {
        row["row_id"]: accepted_by_batch[row["batch_id"]]
        for row in load_rows(awkward_data, NEW_ORDERS)
    }
    for name, is_accepted in (("accepted", True), ("rejected", False)):
        expected = sorted(
            row_id
            for row_id in accepted_by_row
            if accepted_by_row[row_id] is is_accepted
        )
        assert (
            collect_sorted_values(spark.read.parquet(str(tmp_path / name)), "row_id")
            == expected
        )
    assert all(
        collect_sorted_values(spark.read.parquet(str(tmp_path / "rejected")), "reasons")
    )


def test_masking_preserves_ids_and_does_not_depend_on_pii(spark, awkward_data):
    customers_df = read(spark, awkward_data, CUSTOMERS)
    masked_df = exports.masked_customer_export(spark, awkward_data)
    non_pii_df = customers_df.select("customer_id", "created_at")
    assert collect_sorted_rows(masked_df, *non_pii_df.columns) == collect_sorted_rows(
        non_pii_df
    )
    for field in (field for field in CUSTOMERS.fields if field.max_length):
        values = collect_sorted_values(masked_df, field.name)
        assert all(0 < len(value) <= field.max_length for value in values)
        assert set(values).isdisjoint(collect_sorted_values(customers_df, field.name))
        assert len(set(values)) == len(values) or not field.unique
    masked_from_ids_df = exports.masked_customer_export(spark, {CUSTOMERS: non_pii_df})
    assert collect_sorted_rows(masked_from_ids_df) == collect_sorted_rows(masked_df)


@pytest.mark.parametrize("data", ["medium", "awkward"], indirect=True)
def test_sample_keeps_full_customer_history_regardless_of_partitioning(
    spark, large_spark, data
):
    database = ScratchDatabase(spark)
    sample = collect_sorted_rows(
        exports.sample_consistent_subset(spark, data, database)
    )
    sampled_orders = {order_id for order_id, *_ in sample}
    all_customers = {customer["customer_id"] for customer in load_rows(data, CUSTOMERS)}
    sampled_customers = set(collect_sorted_values(database[CUSTOMERS], "customer_id"))
    customer_by_order = {
        order["order_id"]: order["customer_id"] for order in load_rows(data, ORDERS)
    }
    unmatched_orders = {
        order_id
        for order_id in customer_by_order
        if customer_by_order[order_id] not in all_customers
    }

    assert sampled_orders - unmatched_orders == {
        order_id
        for order_id in customer_by_order
        if customer_by_order[order_id] in sampled_customers
    }
    for subset, population in (
        (sampled_customers, all_customers),
        (sampled_orders & unmatched_orders, unmatched_orders),
    ):
        assert (
            abs(len(subset) - len(population) / 10)
            <= 2 * math.sqrt(len(population)) + 2
        )
    line_counts = Counter(line["order_id"] for line in load_rows(data, ORDER_ITEMS))
    assert all(
        line_count == line_counts[order_id] for order_id, *_, line_count in sample
    )

    repartitioned_tables = {
        table: df.repartition(3)
        for table, df in read_all_tables(large_spark, data).items()
    }
    assert (
        collect_sorted_rows(
            exports.sample_consistent_subset(large_spark, repartitioned_tables)
        )
        == sample
    )
