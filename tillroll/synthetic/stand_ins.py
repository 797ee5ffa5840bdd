"""Synthetic replacements for existing tables, matching their row counts or parent tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.clock import DEFAULT_LOAD_TIME
from tillroll.schema import CUSTOMERS, INGREDIENTS, MENU_ITEMS, ORDERS, STORES
from tillroll.sources.tables import Source, read
from tillroll.synthetic import tables
from tillroll.synthetic.tables import DEFAULT_SEED


def generate_stores(
    spark: SparkSession,
    source: Source,
    seed: int = DEFAULT_SEED,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Generate synthetic stores, matching the row count in ``source``."""
    return tables.synthesize_stores(
        spark, read(spark, source, STORES).count(), seed, load_time
    )


def generate_customers(
    spark: SparkSession,
    source: Source,
    seed: int = DEFAULT_SEED,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Generate synthetic customers, matching the row count in ``source``."""
    return tables.synthesize_customers(
        spark, read(spark, source, CUSTOMERS).count(), seed, load_time
    )


def generate_ingredients(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic ingredients, matching the row count in ``source``."""
    return tables.synthesize_ingredients(
        spark, read(spark, source, INGREDIENTS).count(), seed
    )


def generate_menu_items(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic menu items, matching the row count in ``source``."""
    return tables.synthesize_menu_items(
        spark, read(spark, source, MENU_ITEMS).count(), seed
    )


def generate_recipes(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a synthetic recipe for each menu item in ``source``, using existing ingredients."""
    menu_items = read(spark, source, MENU_ITEMS)
    ingredients = read(spark, source, INGREDIENTS)
    return tables.synthesize_recipes(menu_items, ingredients, seed)


def generate_orders(
    spark: SparkSession,
    source: Source,
    seed: int = DEFAULT_SEED,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Generate synthetic orders using the order count, customers and stores in ``source``."""
    customers = read(spark, source, CUSTOMERS)
    stores = read(spark, source, STORES)
    count = read(spark, source, ORDERS).count()
    return tables.synthesize_orders(count, customers, stores, seed, load_time)


def generate_order_items(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic lines for each order in ``source``, using existing menu items."""
    orders = read(spark, source, ORDERS)
    menu_items = read(spark, source, MENU_ITEMS)
    return tables.synthesize_order_items(orders, menu_items, seed).lines
