"""Sales by store: over time, by hour, by category, and each store's best items and customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    count_if,
    date_sub,
    desc,
    grouping,
    hour,
    lead,
    posexplode,
    rank,
    row_number,
    sequence,
    try_divide,
    weekday,
    when,
)

from tillroll.analytics.facts import join_lines_with_orders
from tillroll.functions.clock import day_of, month_of
from tillroll.functions.money import (
    GRAND_TOTAL_TYPE,
    TOTAL_TYPE,
    mean_money,
    sum_line_amounts,
    sum_money,
)
from tillroll.operators.ordering import top_k_per_group
from tillroll.operators.skew import skew_join
from tillroll.schema import CUSTOMERS, MENU_ITEMS, ORDER_ITEMS, ORDERS, STORES
from tillroll.sources.tables import Source, read

ROLLUP_LEVELS = {
    "store_category": ("city", "store_id", "category"),
    "store": ("city", "store_id"),
    "city": ("city",),
    "category": ("category",),
    "all": (),
}


def daily_sales(orders: DataFrame) -> DataFrame:
    """``order_count`` and ``revenue`` for each store and date with orders."""
    return orders.groupBy(
        "store_id", day_of("order_timestamp").alias("order_date")
    ).agg(count("*").alias("order_count"), sum_money().alias("revenue"))


def daily_store_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Each store's sales for every date from its first order to its last, without gaps.

    ``revenue_7d`` covers the date and the six before it, and ``revenue_to_date`` all so far. The
    windows see one row per date, so the calendar bounds them and not the number of orders.
    """
    by_date = Window.partitionBy("store_id").orderBy("order_date")
    last_quiet_day = coalesce(
        date_sub(lead("order_date").over(by_date), 1), "order_date"
    )
    spans = daily_sales(read(spark, source, ORDERS)).withColumn("until", last_quiet_day)
    days = spans.select(
        "store_id",
        "order_count",
        "revenue",
        posexplode(sequence("order_date", "until")).alias("days_on", "order_date"),
    ).selectExpr(
        "store_id",
        "order_date",
        "if(days_on = 0, order_count, 0) AS order_count",
        "if(days_on = 0, revenue, 0) AS revenue",
    )

    def revenue_since(first_row: int) -> Column:
        return (
            F.sum("revenue")
            .over(by_date.rowsBetween(first_row, Window.currentRow))
            .cast(TOTAL_TYPE)
        )

    return days.withColumns(
        {
            "revenue_7d": revenue_since(-6),
            "revenue_to_date": revenue_since(Window.unboundedPreceding),
        }
    )


def store_hour_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Orders and their mean value per store, weekday (Monday is 1) and hour, for staffing.

    ``busy_rank`` is 1 for the store's busiest hours of the week; equal counts share a rank.
    """
    busiest_first = Window.partitionBy("store_id").orderBy(desc("number_of_orders"))
    return (
        read(spark, source, ORDERS)
        .groupBy(
            "store_id",
            (weekday("order_timestamp") + 1).alias("weekday_no"),
            hour("order_timestamp").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("number_of_orders"),
            mean_money(sum_money(), count("*")).alias("average_order_value"),
        )
        .withColumn("busy_rank", rank().over(busiest_first))
    )


def sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Units, revenue and distinct orders by city, store and category, with subtotals.

    ``level_name`` is a key of ``ROLLUP_LEVELS``. An order belongs to one store, so once each order
    has one of its categories marked as its first, the distinct counts of all levels are plain sums.
    """
    lines = read(spark, source, ORDER_ITEMS).drop("order_item_id")
    categories = read(spark, source, MENU_ITEMS).select("item_id", "category")
    orders = read(spark, source, ORDERS).select("order_id", "store_id")
    cities = read(spark, source, STORES).select("store_id", "city")

    category_no = row_number().over(Window.partitionBy("order_id").orderBy("category"))
    cells = (
        skew_join(lines, categories, "item_id")
        .groupBy("order_id", "category")
        .agg(F.sum("quantity").alias("units"), sum_line_amounts().alias("revenue"))
        .withColumn("is_first", category_no == 1)
        .join(orders, "order_id")
        .groupBy("store_id", "category")
        .agg(
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
            count("*").alias("orders"),
            count_if("is_first").alias("first_orders"),
        )
        .join(cities, "store_id")
    )

    dimensions = ROLLUP_LEVELS["store_category"]
    grouped_by = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in dimensions)
    )
    level_name = coalesce(
        *(
            when(grouped_by == ",".join(level), name)
            for name, level in ROLLUP_LEVELS.items()
        )
    )
    by_category = grouping("category") == 0
    order_count = when(by_category, F.sum("orders")).otherwise(F.sum("first_orders"))
    return (
        cells.groupingSets(
            [list(level) for level in ROLLUP_LEVELS.values()], *dimensions
        )
        .agg(
            level_name.alias("level_name"),
            F.sum("units").alias("units"),
            F.sum("revenue").cast(GRAND_TOTAL_TYPE).alias("revenue"),
            order_count.alias("order_count"),
        )
        .select("level_name", *dimensions, "units", "revenue", "order_count")
    )


def top_items_per_store(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """The ``k`` menu items with the most units sold per store and month."""
    month = month_of("order_timestamp").alias("order_month")
    sold = (
        join_lines_with_orders(
            spark, source, ["item_id", "quantity"], ["store_id", month]
        )
        .groupBy("store_id", "order_month", "item_id")
        .agg(F.sum("quantity").alias("total_quantity_sold"))
        .join(read(spark, source, MENU_ITEMS).select("item_id", "name"), "item_id")
    )
    best = top_k_per_group(
        sold, ["store_id", "order_month"], "total_quantity_sold", "item_id", k
    )
    return best.select(
        "store_id", "order_month", "place", "item_id", "name", "total_quantity_sold"
    )


def top_customers_per_store(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Each store's ``k`` highest spenders, with their share of its whole revenue."""
    orders = read(spark, source, ORDERS)
    names = read(spark, source, CUSTOMERS).select(
        "customer_id", "first_name", "last_name"
    )
    spend = orders.groupBy("store_id", "customer_id").agg(sum_money().alias("spend"))
    revenue = orders.groupBy("store_id").agg(
        sum_money().cast("double").alias("revenue")
    )
    known = spend.join(names, "customer_id")
    best = top_k_per_group(known, ["store_id"], "spend", "customer_id", k)
    return best.join(revenue, "store_id").select(
        "store_id",
        "place",
        *names.columns,
        "spend",
        try_divide("spend", "revenue").alias("revenue_share"),
    )
