"""The five standard business reports, plus row counts for auditing a load.

Each report aggregates the fact table before joining dimensions, so a hot key such as a busy store
or a house account is reduced to one row before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, hour, isnotnull

from tillroll.functions.money import mean_money, sum_money
from tillroll.operators import union_all
from tillroll.operators.ordering import top_k
from tillroll.schema import CUSTOMERS, MENU_ITEMS, ORDER_ITEMS, ORDERS, STORES, TABLES
from tillroll.sources.tables import Source, read


def revenue_per_store(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the stored order totals for each known store with orders, highest revenue first."""
    orders = read(spark, source, ORDERS)
    revenue = orders.groupBy("store_id").agg(sum_money().alias("total_revenue"))
    stores = read(spark, source, STORES).select("store_id", "city", "address")
    return stores.join(revenue, "store_id").orderBy(desc("total_revenue"), "store_id")


def lifetime_spend(orders: DataFrame) -> DataFrame:
    """Return the total spend for each non-null customer id in ``orders``."""
    customer_orders = orders.filter(isnotnull("customer_id"))
    return customer_orders.groupBy("customer_id").agg(
        sum_money().alias("lifetime_spend")
    )


def get_top_customers(spend: DataFrame, customers: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` known customers by ``lifetime_spend``, with their names."""
    customer_names = customers.select("customer_id", "first_name", "last_name")
    return top_k(
        customer_names.join(spend, "customer_id"), "lifetime_spend", "customer_id", k
    )


def top_customers(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by descending spend, breaking ties by lowest id."""
    spend = lifetime_spend(read(spark, source, ORDERS))
    return get_top_customers(spend, read(spark, source, CUSTOMERS), k)


def most_popular_item(spark: SparkSession, source: Source, k: int = 1) -> DataFrame:
    """Return the top ``k`` menu items by units sold in all stores, breaking ties by lowest id."""
    lines = read(spark, source, ORDER_ITEMS)
    units_sold = lines.groupBy("item_id").agg(
        F.sum("quantity").alias("total_quantity_sold")
    )
    item_sales = (
        read(spark, source, MENU_ITEMS)
        .select("item_id", "name")
        .join(units_sold, "item_id")
    )
    return top_k(item_sales, "total_quantity_sold", "item_id", k)


def average_order_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the mean stored total, rounded to cents; null if there are no orders."""
    mean = mean_money(sum_money(), count("*"))
    return read(spark, source, ORDERS).agg(mean.alias("average_order_value"))


def busiest_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by wall-clock hour of day across all dates, busiest first."""
    return (
        read(spark, source, ORDERS)
        .groupBy(hour("order_timestamp").alias("hour_of_day"))
        .agg(count("*").alias("number_of_orders"))
        .orderBy(desc("number_of_orders"), "hour_of_day")
    )


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each of the seven tables."""
    return union_all(
        read(spark, source, table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS count"
        )
        for table in TABLES
    )
