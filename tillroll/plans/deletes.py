"""Delete rows under the schema's restrict, cascade and set-null rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, every, isnotnull, isnull, lit

from tillroll.analytics.business import table_row_counts
from tillroll.operators import union_all
from tillroll.operators.deletes import (
    check_delete_requests,
    plan_deletes,
    find_restricted_ids,
)
from tillroll.operators.skew import flag_matches, skew_join
from tillroll.schema import (
    CHANGE_REQUESTS,
    CUSTOMERS,
    INGREDIENTS,
    MENU_ITEMS,
    ORDER_ITEMS,
    ORDERS,
    RECIPES,
    STORES,
    TABLES,
    Table,
)
from tillroll.session import run_for_each, run_concurrently
from tillroll.sources.database import Database, WorkingCopy
from tillroll.sources.tables import Source, read, read_all_tables, create_summary_df

REQUEST_TYPES = {
    STORES: "delete_store",
    CUSTOMERS: "delete_customer",
    INGREDIENTS: "delete_ingredient",
    MENU_ITEMS: "delete_item",
    ORDERS: "delete_order",
}


def split_requests_by_table(
    change_requests: DataFrame, tables: Iterable[Table] = REQUEST_TYPES
) -> dict[Table, DataFrame]:
    """Split the change feed's delete requests by table, in the format ``delete_rows`` expects."""

    def select_requests(table: Table) -> DataFrame:
        table_requests = change_requests.filter(
            col("request_type") == REQUEST_TYPES[table]
        )
        return table_requests.select("request_id", table.id)

    return {table: select_requests(table) for table in tables}


def delete_rows(
    database: Database, requests: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Apply per-table delete requests, each a ``request_id`` with the keys to delete.

    All requests are validated before any write, so their order doesn't matter. The decisions (see
    ``check_delete_requests``) are returned and logged in the ``deletes_from_<table>`` report. Only
    the id ranges affected by an accepted request are rewritten.
    """
    accepted = {}

    def validate_requests(table: Table) -> DataFrame:
        decisions = check_delete_requests(database, table, requests[table])
        decisions = database.file_report(table, f"deletes_from_{table.name}", decisions)
        if not (ids := decisions.filter("NOT refused")).isEmpty():
            accepted[table] = ids
        return decisions

    decisions = run_for_each(database.spark, validate_requests, requests)
    database.delete(plan_deletes(accepted))
    return decisions


def blocked_deletes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stores, items and ingredients whose requested delete a foreign key restricts."""
    tables = read_all_tables(spark, source)
    blocked = []
    request_count = count_distinct("request_id").alias("request_count")
    for table, requests in split_requests_by_table(
        read(spark, source, CHANGE_REQUESTS)
    ).items():
        if (restricted_ids := find_restricted_ids(tables, table)) is not None:
            blocked.append(
                restricted_ids.join(
                    requests.groupBy(table.id).agg(request_count), table.id
                )
                .join(tables[table], table.id, "semi")
                .select(lit(table.name).alias("table_name"), "*")
                .withColumnRenamed(table.id, "blocked_id")
            )
    return union_all(blocked)


def delete_orders_cascade(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the requested order deletes, cascading to their lines.

    Runs ``delete_rows`` on a working copy. Returns each remaining line with its order's total, and
    one row for each remaining order without lines.
    """
    database = WorkingCopy(spark, source, [ORDERS, ORDER_ITEMS])
    delete_rows(
        database,
        split_requests_by_table(read(spark, source, CHANGE_REQUESTS), [ORDERS]),
    )
    orders = database[ORDERS].select("order_id", "total_amount")
    lines = database[ORDER_ITEMS]
    # Avoid a full outer join, which can't split a skewed order's lines across tasks.
    empty_orders = orders.join(lines.select("order_id").distinct(), "order_id", "anti")
    lines_with_totals = skew_join(lines, orders, "order_id", "left")
    return lines_with_totals.unionByName(empty_orders, allowMissingColumns=True)


def delete_customers_keep_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the requested customer deletes, keeping their orders to preserve revenue.

    Runs ``delete_rows`` on a working copy and returns every order with a ``detached`` flag.
    """
    database = WorkingCopy(spark, source, [CUSTOMERS, ORDERS])
    delete_rows(
        database,
        split_requests_by_table(read(spark, source, CHANGE_REQUESTS), [CUSTOMERS]),
    )
    return _mark_detached(read(spark, source, ORDERS), database[ORDERS])


def delete_menu_items(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the requested menu item deletes, cascading to their recipes.

    A request is rejected if any of its items has been sold. Runs ``delete_rows`` on a working copy
    and returns each item's ``outcome`` with its recipe row counts before and after.
    """
    database = WorkingCopy(spark, source, [MENU_ITEMS, RECIPES])
    requests = split_requests_by_table(
        read(spark, source, CHANGE_REQUESTS), [MENU_ITEMS]
    )
    decisions = delete_rows(database, requests)[MENU_ITEMS]
    item_decisions = decisions.groupBy("item_id").agg(every("refused").alias("refused"))

    def count_recipe_rows(recipes: DataFrame, count_col: str) -> DataFrame:
        return recipes.groupBy("item_id").agg(F.count("*").alias(count_col))

    return (
        read(spark, source, MENU_ITEMS)
        .join(item_decisions, "item_id", "left")
        .join(
            count_recipe_rows(read(spark, source, RECIPES), "before"), "item_id", "left"
        )
        .join(count_recipe_rows(database[RECIPES], "after"), "item_id", "left")
        .selectExpr(
            "item_id",
            "CASE refused WHEN false THEN 'deleted' WHEN true THEN 'refused' ELSE 'untouched' END"
            " AS outcome",
            "coalesce(before, 0) AS recipe_rows_before",
            "coalesce(after, 0) AS recipe_rows_after",
        )
    )


def apply_delete_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run all pending delete requests under the restrict, cascade and set-null rules.

    Runs ``delete_rows`` on a working copy and returns deleted and updated row counts per table.
    """
    database = WorkingCopy(spark, source, TABLES)
    delete_rows(database, split_requests_by_table(read(spark, source, CHANGE_REQUESTS)))
    orders = _mark_detached(read(spark, source, ORDERS), database[ORDERS])
    before, after, detached = run_concurrently(
        spark,
        lambda: dict(table_row_counts(spark, source).collect()),
        lambda: dict(table_row_counts(spark, database).collect()),
        orders.filter("detached").count,
    )
    return create_summary_df(
        spark,
        (
            (
                name,
                count,
                count - after[name],
                detached if name == ORDERS.name else 0,
                after[name],
            )
            for name, count in before.items()
        ),
        "table_name string, rows_before bigint, rows_deleted bigint, rows_updated bigint,"
        " rows_after bigint",
    )


def _mark_detached(before: DataFrame, after: DataFrame) -> DataFrame:
    """Flag orders whose ``customer_id`` was set to null. Only orders without one need comparing."""
    null_before = before.filter(isnull("customer_id"))
    anonymous = flag_matches(
        after.filter(isnull("customer_id")), null_before, "order_id", "as_is"
    )
    with_customer = after.filter(isnotnull("customer_id")).withColumn(
        "detached", lit(False)
    )
    return with_customer.union(anonymous.selectExpr(*ORDERS.columns, "NOT as_is"))
