"""Generators for the seven tables. The same seed gives the same rows on any cluster."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from tillroll.functions import draws
from tillroll.functions.draws import random_bits
from tillroll.functions.money import placeholder_total
from tillroll.functions.text import display_name
from tillroll.operators.ordering import assign_keys, number_sorted_rows
from tillroll.operators.skew import skew_join
from tillroll.operators.updates import apply_defaults, compute_line_totals
from tillroll.schema import (
    CUSTOMERS,
    INGREDIENTS,
    INT,
    MENU_ITEMS,
    ORDER_ITEMS,
    ORDERS,
    RECIPES,
    STORES,
    Table,
)
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize
from tillroll.synthetic import text, words

DEFAULT_SEED = 0

# Inclusive ranges for generated values.
STOCK_RANGE = (Decimal("5.00"), Decimal("500.00"))
RECIPE_LENGTH_RANGE = (3, 6)
RECIPE_QUANTITY_RANGE = (Decimal("0.05"), Decimal("2.00"))
LINE_QUANTITY_RANGE = (1, 3)
MEAN_LINES_PER_ORDER = 3

_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class Sizes:
    """Row counts to generate. The defaults model a small restaurant chain for development."""

    stores: int = 4
    ingredients: int = 45
    menu_items: int = words.CATALOGUE_SIZE
    customers: int = 1200
    orders: int = 5500


@dataclass(frozen=True)
class SyntheticLines:
    """Generated order lines with their per-order ``line_count`` and ``line_total``."""

    lines: DataFrame
    totals: DataFrame


class _ParentSampler:
    """Sample parent rows by a contiguous index from 1 to ``size``, even if their ids have gaps."""

    def __init__(self, parents: DataFrame, key: str) -> None:
        self.size, min_key, max_key = parents.agg(
            F.count(key), F.min(key), F.max(key)
        ).first()
        self._key = key
        is_dense = (min_key, max_key) == (1, self.size)
        if is_dense and parents.columns == [key]:
            self._numbered = None
        elif is_dense:
            self._numbered = parents.withColumn("_number", col(key))
        else:
            self._numbered = assign_keys(parents, "_number", [key])

    def attach(self, df: DataFrame, index: Column) -> DataFrame:
        """Add the columns of the parent at ``index`` to each row."""
        if self._numbered is None:
            return df.withColumn(self._key, index)
        return skew_join(
            df.withColumn("_number", index), self._numbered, "_number"
        ).drop("_number")

    def draw(self, df: DataFrame, bits: Column) -> DataFrame:
        """Add the columns of a uniformly sampled parent to each row."""
        if not self.size and not df.isEmpty():
            raise ValueError(f"there is no {self._key} to draw from")
        return self.attach(df, draws.random_int(bits, 1, max(self.size, 1)))


def synthesize_stores(
    spark: SparkSession, count: int, seed: int, load_time: datetime
) -> DataFrame:
    """Generate stores with a street address, a city and a unique phone number."""
    columns = {
        "address": text.fake_street_address(seed, "store_id"),
        "city": text.city(seed, "store_id"),
        "phone_number": text.phone_number(seed, "store_id"),
    }
    return apply_defaults(
        _ids(spark, STORES, count).withColumns(columns), STORES, load_time
    )


def synthesize_customers(
    spark: SparkSession, count: int, seed: int, load_time: datetime
) -> DataFrame:
    """Generate customers with unique emails and phone numbers. Names may repeat."""
    customers = _ids(spark, CUSTOMERS, count).withColumns(
        text.fake_person(seed, "customer_id")
    )
    return apply_defaults(customers, CUSTOMERS, load_time)


def synthesize_ingredients(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate ingredients with a stock level and unit: staples first, then synthetic extracts."""
    key = "ingredient_id"
    staple = when(
        col(key) <= len(words.STAPLES), draws.word_at(words.STAPLES, col(key) - 1)
    )
    return _ids(spark, INGREDIENTS, count).withColumns(
        {
            "name": staple.otherwise(
                concat(text.encode_id_as_word(key), lit(" Extract"))
            ),
            "stock_quantity": draws.random_decimal(
                random_bits(seed, "stock", key), *STOCK_RANGE
            ),
            "unit": draws.random_choice(
                random_bits(seed, "unit", key), words.STOCK_UNITS
            ),
        }
    )


def synthesize_menu_items(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate menu items in one size each: catalogue dishes in order, then numbered variants."""
    dish_index = expr(f"pmod(item_id - 1, {words.CATALOGUE_SIZE})")
    variant = expr(f"(item_id - 1) div {words.CATALOGUE_SIZE} + 1")
    size_bits = random_bits(seed, "size", "item_id")
    price_bits = random_bits(seed, "price", "item_id")

    dishes, section_cases = [], []
    for section in words.CATALOGUE:
        dishes.extend(section.dishes)
        price = draws.random_decimal(
            price_bits, section.lowest_price, section.highest_price
        )
        attributes = struct(
            lit(section.category).alias("category"),
            draws.random_choice(size_bits, section.sizes).alias("size"),
            price.alias("price"),
        )
        section_cases.append(when(dish_index < len(dishes), attributes))

    base_name = concat_ws(
        " No. ", draws.word_at(dishes, dish_index), when(variant > 1, variant)
    )
    return (
        _ids(spark, MENU_ITEMS, count)
        .withColumn("offer", coalesce(*section_cases))
        .select(
            "item_id", display_name("offer.size", base_name).alias("name"), "offer.*"
        )
    )


def synthesize_recipes(
    menu_items: DataFrame, ingredients: DataFrame, seed: int
) -> DataFrame:
    """Sample three to six distinct ingredients per item. Raise ``ValueError`` if too few exist."""
    sampler = _ParentSampler(ingredients.select("ingredient_id"), "ingredient_id")
    length = draws.random_int(
        random_bits(seed, "recipe length", "item_id"), *RECIPE_LENGTH_RANGE
    )
    if (
        sampler.size < max(RECIPE_LENGTH_RANGE)
        and not menu_items.filter(length > sampler.size).isEmpty()
    ):
        raise ValueError(
            f"a recipe needs more than the {sampler.size} ingredients that exist"
        )
    indices = draws.random_distinct_ints(
        random_bits(seed, "recipe", "item_id"), length, sampler.size
    )
    bits = random_bits(seed, "recipe quantity", "item_id", "ingredient_id")
    return (
        sampler.attach(menu_items.select("item_id"), explode(indices))
        .withColumn(
            "quantity_required", draws.random_decimal(bits, *RECIPE_QUANTITY_RANGE)
        )
        .select(*RECIPES.columns)
    )


def synthesize_orders(
    count: int, customers: DataFrame, stores: DataFrame, seed: int, load_time: datetime
) -> DataFrame:
    """Generate orders for existing customers and stores, with placeholder totals.

    Timestamps fall before ``load_time``, within the same calendar year.
    """
    spark = customers.sparkSession
    customer_sampler, store_sampler = run_concurrently(
        spark,
        lambda: _ParentSampler(customers.select("customer_id"), "customer_id"),
        lambda: _ParentSampler(stores.select("store_id"), "store_id"),
    )
    orders = _ids(spark, ORDERS, count)
    orders = customer_sampler.draw(orders, random_bits(seed, "customer", "order_id"))
    orders = store_sampler.draw(orders, random_bits(seed, "store", "order_id"))
    year_start = datetime(load_time.year, 1, 1)
    timestamp = draws.random_timestamp(
        random_bits(seed, "time", "order_id"), year_start, load_time
    )
    columns = {"order_timestamp": timestamp, "total_amount": placeholder_total()}
    return orders.withColumns(columns).select(*ORDERS.columns)


def synthesize_order_items(
    orders: DataFrame, menu_items: DataFrame, seed: int
) -> SyntheticLines:
    """Generate about three lines per order (at least one) at menu prices. Items may repeat."""
    count = draws.random_normal_count(
        random_bits(seed, "lines", "order_id"), MEAN_LINES_PER_ORDER
    )
    sorted_orders = orders.select("order_id").orderBy("order_id")
    exploded = sorted_orders.withColumn("line_no", explode(sequence(lit(1), count)))
    line_key = ["order_id", "line_no"]
    sampler, numbered = run_concurrently(
        orders.sparkSession,
        lambda: _ParentSampler(
            menu_items.selectExpr("item_id", "price AS unit_price"), "item_id"
        ),
        lambda: number_sorted_rows(exploded, "order_item_id"),
    )
    quantity = draws.random_int(
        random_bits(seed, "quantity", *line_key), *LINE_QUANTITY_RANGE
    )
    lines = (
        sampler.draw(numbered, random_bits(seed, "item", *line_key))
        .withColumn("quantity", quantity.cast(INT))
        .select(*ORDER_ITEMS.columns)
    )
    return SyntheticLines(lines, compute_line_totals(lines))


def synthesize_dataset(
    spark: SparkSession, sizes: Sizes, seed: int, load_time: datetime
) -> dict[Table, DataFrame]:
    """Generate all seven tables with ids from 1. Order totals are placeholders until loaded."""
    stores = synthesize_stores(spark, sizes.stores, seed, load_time)
    customers = synthesize_customers(spark, sizes.customers, seed, load_time)
    ingredients = synthesize_ingredients(spark, sizes.ingredients, seed)
    menu_items = synthesize_menu_items(spark, sizes.menu_items, seed)
    order_ids = _ids(spark, ORDERS, sizes.orders)
    recipes, orders, lines = run_concurrently(
        spark,
        lambda: materialize(synthesize_recipes(menu_items, ingredients, seed)),
        lambda: synthesize_orders(sizes.orders, customers, stores, seed, load_time),
        lambda: materialize(synthesize_order_items(order_ids, menu_items, seed).lines),
    )
    return {
        STORES: stores,
        CUSTOMERS: customers,
        INGREDIENTS: ingredients,
        MENU_ITEMS: menu_items,
        RECIPES: recipes,
        ORDERS: orders,
        ORDER_ITEMS: lines,
    }


def _ids(spark: SparkSession, table: Table, count: int) -> DataFrame:
    num_partitions = max(
        spark.sparkContext.defaultParallelism, count // _MAX_ROWS_PER_TASK
    )
    num_partitions = min(num_partitions, count // _MIN_ROWS_PER_TASK + 1)
    return spark.range(1, count + 1, numPartitions=num_partitions).toDF(table.id)
