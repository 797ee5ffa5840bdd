"""Tests for creating, updating, truncating and dropping database tables."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.datasets import create_df
from tillroll.errors import NotPublishedError, SchemaMismatchError, TargetInUseError
from tillroll.functions.clock import DEFAULT_LOAD_TIME
from tillroll.plans import corrections, deletes, lifecycle, migration
from tillroll.schema import (
    CHANGE_REQUESTS,
    CUSTOMERS,
    INGREDIENTS,
    ORDER_DOCUMENTS,
    ORDER_ITEMS,
    ORDERS,
    RECIPES,
    STORES,
    TABLES,
)
from tillroll.sources.database import (
    RANGE_ROWS_CONF,
    TableChange,
    Database,
    ScratchDatabase,
)
from tillroll.sources.tables import read_all_tables


def list_data_files(df: DataFrame) -> list[Path]:
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


def test_create_tables_changes_nothing_if_any_table_exists(spark):
    database = ScratchDatabase(spark)
    database.create_tables([ORDERS])
    spark.range(1).createOrReplaceTempView("not_a_table")
    with pytest.raises(TargetInUseError, match="orders"):
        database.create_tables()
    assert database.table_names() == ["orders"]


def test_deploy_rejects_source_with_schema_mismatch(spark, tidy_data):
    tables = read_all_tables(spark, tidy_data)
    with pytest.raises(SchemaMismatchError, match="stores"):
        lifecycle.deploy_schema(spark, tables | {STORES: tables[STORES].drop("city")})


def test_database_name_rejects_sql_injection(spark):
    with pytest.raises(ValueError):
        Database(spark, "shop`; DROP DATABASE other; --")


def make_delete_change(df: DataFrame, condition: str) -> TableChange:
    ids_df = df.filter(condition).select(df[0])
    return TableChange(
        [ids_df], lambda affected_df: affected_df.filter(f"NOT ({condition})")
    )


@pytest.fixture
def ranged(large_spark) -> Database:
    """Create 1,000 orders with sparse IDs and two lines each, in 100-row range partitions."""
    session = large_spark.newSession()
    session.conf.set(RANGE_ROWS_CONF, 100)
    database = ScratchDatabase(session)
    database.create_tables([ORDERS, ORDER_ITEMS])
    orders_df = create_df(
        session, ORDERS, [(i**5, 1, 1, None, "1.00") for i in range(1000)]
    )
    lines_df = create_df(
        session, ORDER_ITEMS, [(i, (i // 2) ** 5, 1, 1) for i in range(2000)]
    )
    database.insert({ORDERS: orders_df, ORDER_ITEMS: lines_df})
    return database


def test_change_rewrites_only_the_affected_partition(ranged):
    def get_rewritten_partitions(table) -> set[Path]:
        return {
            file.parent
            for file in files_before[table] - set(list_data_files(ranged[table]))
        }

    files_before = {
        table: set(list_data_files(ranged[table])) for table in (ORDERS, ORDER_ITEMS)
    }
    assert len({file.parent for file in files_before[ORDERS]}) == 10
    request = (1, 1, "set_total", None, None, None, None, 500**5, "7.00", None)
    corrections.set_totals(ranged, create_df(ranged.spark, CHANGE_REQUESTS, [request]))
    assert (
        len(get_rewritten_partitions(ORDERS)),
        len(get_rewritten_partitions(ORDER_ITEMS)),
    ) == (1, 0)

    deletes.delete_rows(
        ranged, {ORDERS: ranged.spark.sql("SELECT 1L request_id, 32L order_id")}
    )
    assert (
        len(get_rewritten_partitions(ORDERS)),
        len(get_rewritten_partitions(ORDER_ITEMS)),
    ) == (2, 1)
    assert ranged[ORDERS].agg(count("*"), F.sum("total_amount")).first() == (999, 1005)
    assert ranged[ORDER_ITEMS].count() == 1998


def test_partitions_can_be_emptied_and_repopulated(ranged):
    middle_ids_condition = f"order_id BETWEEN {250**5} AND {749**5}"
    ranged.update({ORDERS: make_delete_change(ranged[ORDERS], middle_ids_condition)})
    assert ranged[ORDERS].count() == 500
    ranged.insert({ORDERS: create_df(ranged.spark, ORDERS, [(500**5,), (-7,)])})
    ranged.update({ORDERS: make_delete_change(ranged[ORDERS], f"order_id != {500**5}")})
    assert collect_sorted_values(ranged[ORDERS], "order_id") == [500**5]


def test_append_creates_new_partition_when_last_is_full(ranged):
    for offset in (0, 60, 120):
        new_rows = [(2**52 + i,) for i in range(offset, offset + 60)]
        ranged.insert({ORDERS: create_df(ranged.spark, ORDERS, new_rows)})
    sizes_df = (
        ranged.spark.table(ranged.qualified(ORDERS.name)).groupBy("id_range").count()
    )
    assert (
        sizes_df.count() == 12 and max(collect_sorted_values(sizes_df, "count")) <= 105
    )


def test_failed_update_leaves_all_tables_unchanged(database):
    rows_before = {
        table: collect_sorted_rows(database[table]) for table in (ORDERS, ORDER_ITEMS)
    }
    ids_df = database[ORDERS].select("order_id")
    divide_by_zero_expr = expr("6 DIV (order_id - 5)")
    failing_change = TableChange(
        [ids_df], lambda df: df.withColumn("order_id", divide_by_zero_expr)
    )
    delete_change = TableChange([ids_df], lambda df: df.limit(0))
    for changes in ((failing_change, delete_change), (delete_change, failing_change)):
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            database.update(dict(zip(rows_before, changes, strict=True)))
        assert {
            table: collect_sorted_rows(database[table]) for table in rows_before
        } == rows_before


def test_deleted_rows_are_purged_when_path_has_special_characters(
    spark, tidy_data, tmp_path
):
    database = Database(spark, "odd_folder").create(str(tmp_path / "it's a shop"))
    database.create_tables([STORES])
    database.insert({STORES: read_all_tables(spark, tidy_data)[STORES]})
    for store_id in (3, 2):
        database.update(
            {STORES: make_delete_change(database[STORES], f"store_id = {store_id}")}
        )
    assert collect_sorted_values(database[STORES], "store_id") == [1]
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 1
    )


def test_truncate_cascades_and_resets_ids_of_truncated_tables_only(database):
    database.set_note(RECIPES, "state", "it's half done")
    files = list_data_files(database[RECIPES])
    files += list_data_files(
        database.file_report(RECIPES, "odd_recipes", database[RECIPES])
    )
    assert database.truncate([INGREDIENTS]) == [INGREDIENTS, RECIPES]
    assert not any(file.exists() for file in files) and not database.notes(RECIPES)
    assert [database.next_id(table) for table in TABLES] == [4, 5, 1, 5, None, 7, 9]
    with pytest.raises(NotPublishedError):
        database.reports("odd_recipes")


def test_drop_tables_removes_data_files_and_preserves_unrelated_tables(spark, database):
    database[STORES].write.saveAsTable(database.qualified("store_archive"))
    archive_files = list_data_files(spark.table(database.qualified("store_archive")))
    deletes.delete_rows(
        database, {CUSTOMERS: spark.sql("SELECT 1L request_id, 1L customer_id")}
    )
    migration.migrate_orders(
        database, create_df(spark, ORDER_DOCUMENTS, [(1, "{}")]), DEFAULT_LOAD_TIME
    )
    database.drop_tables()
    database.drop_tables()
    assert database.table_names() == ["store_archive"]
    assert spark.table(database.qualified("store_archive")).count() == 3
    assert set(archive_files[0].parents[1].rglob("*.parquet")) == set(archive_files)
    database.create_tables()
    assert database[CUSTOMERS].isEmpty()
