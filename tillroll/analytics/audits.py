"""Audits of stored data: rule violations, mismatched copies, and suspicious orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.functions.clock import exceeds_interval
from tillroll.functions.money import GRAND_TOTAL_TYPE
from tillroll.operators import union_all
from tillroll.operators.integrity import (
    ValidationRule,
    bad_rows,
    validate_table,
    with_reasons,
)
from tillroll.operators.ordering import with_running_totals
from tillroll.operators.skew import skew_join
from tillroll.operators.updates import with_line_totals
from tillroll.schema import ORDER_ITEMS, ORDERS, TABLES, Table
from tillroll.session import run_for_each
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, TableProvider, read, read_all_tables


def audit_table(tables: TableProvider, table: Table) -> DataFrame:
    """Return a stored table with ``reasons`` for schema violations and order total mismatches."""
    validated_df = validate_table(tables[table], table, tables)
    if table is not ORDERS:
        return validated_df
    total_rule = ValidationRule(
        "total_amount", "not_sum_of_lines", expr("total_amount != line_total")
    )
    totals_df = with_line_totals(validated_df, tables[ORDER_ITEMS])
    return with_reasons(totals_df, [total_rule]).select(*validated_df.columns)


def audit_database(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``bad_rows`` count and a sample id for each violated rule in the seven tables.

    Parquet directories don't enforce constraints on write, so they need periodic revalidation.
    """
    tables = read_all_tables(spark, source)

    def get_violations(table: Table) -> DataFrame:
        return bad_rows(audit_table(tables, table)).select(
            lit(table.name).alias("table_name"),
            explode(split("reasons", ",")).alias("reason"),
            col(table.key[0]).alias("id"),
        )

    return (
        union_all(run_for_each(spark, get_violations, TABLES).values())
        .groupBy("table_name", "reason")
        .agg(count("*").alias("bad_rows"), F.min("id").alias("first_id"))
    )


def table_checksum(df: DataFrame) -> Column:
    """Return a ``checksum`` aggregate that sums the hashes of all rows, including duplicates."""
    # xxhash64 skips nulls, so add null flags to capture their positions.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return zeroifnull(F.sum(row_hash.cast("decimal(38,0)"))).alias("checksum")


def table_checksums(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's row count and an order-independent ``checksum`` of its values.

    Row counts alone can't verify a copy. The checksum does, with one scan and no large shuffle.
    """

    def summarize_table(table: Table) -> DataFrame:
        df = read(spark, source, table).select(table.columns)
        table_name = lit(table.name)
        aggregates = count("*").alias("row_count"), table_checksum(df)
        return df.agg(table_name.alias("table_name"), *aggregates)

    return union_all(map(summarize_table, TABLES))


def find_mismatched_tables(
    spark: SparkSession, source: Source, replica: Source
) -> list[str]:
    """Return the names of the tables that differ between ``source`` and ``replica``."""
    mismatches = table_checksums(spark, source).subtract(
        table_checksums(spark, replica)
    )
    return sorted(row.table_name for row in mismatches.collect())


def reconcile_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose stored total doesn't match the sum of their lines.

    ``finding`` is ``no_lines``, ``placeholder`` for a total that was never populated, or
    ``mismatch``.
    """
    stored_total = col("total_amount")
    line_total = col("line_total")
    finding = when(line_total.isNull(), "no_lines").when(
        stored_total == 0, "placeholder"
    )
    return (
        with_line_totals(read(spark, source, ORDERS), read(spark, source, ORDER_ITEMS))
        .filter(~stored_total.eqNullSafe(line_total))
        .select(
            "order_id",
            stored_total.alias("stored_total"),
            "line_total",
            (stored_total - line_total).cast(GRAND_TOTAL_TYPE).alias("difference"),
            finding.otherwise("mismatch").alias("finding"),
        )
    )


def double_submitted_orders(
    spark: SparkSession, source: Source, within: timedelta = timedelta(seconds=120)
) -> DataFrame:
    """Find duplicate orders with the same customer, store and basket ``within`` a short interval.

    Few orders are that close together, so baskets are built only for those candidates. A basket
    lists an order's items with their total quantities, so its size is bounded by the menu.
    """
    group_keys = ["customer_id", "store_id"]
    orders = read(spark, source, ORDERS).filter(isnotnull("customer_id"))
    candidate_pairs = _consecutive_orders_within(
        orders.drop("total_amount"), group_keys, within
    )
    pair_order_ids = explode(array("order_id", "previous_order_id")).alias("order_id")
    candidate_ids = materialize(candidate_pairs.select(pair_order_ids))

    lines = read(spark, source, ORDER_ITEMS).select("order_id", "item_id", "quantity")
    baskets = (
        skew_join(lines, candidate_ids, "order_id", "semi")
        .groupBy("order_id", "item_id")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("order_id")
        .agg(collect_list(concat_ws("x", "item_id", "units")).alias("parts"))
        .select("order_id", array_join(sort_array("parts"), ",").alias("basket"))
    )
    candidate_orders = materialize(
        orders.join(candidate_ids, "order_id", "semi").join(baskets, "order_id")
    )
    duplicates = _consecutive_orders_within(
        candidate_orders, [*group_keys, "basket"], within
    )
    return duplicates.select(
        "order_id", "previous_order_id", *group_keys, "total_amount"
    )


def _consecutive_orders_within(
    orders: DataFrame, group_keys: Sequence[str], within: timedelta
) -> DataFrame:
    """Return orders placed at most ``within`` after the ``previous_order_id`` in their group."""
    lag_columns = {"previous_order_id": "order_id", "previous_time": "order_timestamp"}
    lagged_df = with_running_totals(
        orders, group_keys, ["order_timestamp", "order_id"], previous=lag_columns
    )
    return lagged_df.filter(
        ~exceeds_interval("order_timestamp", "previous_time", within)
    )
