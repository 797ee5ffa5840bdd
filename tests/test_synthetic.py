"""Tests that synthetic data has the expected formats and distributions and is reproducible by seed."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from statistics import NormalDist

import pytest

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.datasets import CLEAN_DATA, create_df, load_rows
from tillroll.functions.clock import DEFAULT_LOAD_TIME
from tillroll.queries import SYNTHETIC_DATA_QUERIES
from tillroll.schema import CUSTOMERS, INGREDIENTS, MENU_ITEMS, ORDERS, STORES, TABLES
from tillroll.sources.tables import read, read_all_tables, create_summary_df
from tillroll.synthetic import stand_ins, tables, text


def assert_distribution(values: Iterable, probabilities: Mapping) -> None:
    """Assert that only expected values occur, with counts within about six standard deviations."""
    counts = Counter(values)
    assert set(counts) <= set(probabilities)
    for value, probability in probabilities.items():
        expected = probability * counts.total()
        assert abs(counts[value] - expected) <= 6 * math.sqrt(expected) + 6, value


def assert_uniform(values: Iterable, choices: Iterable) -> None:
    choices = set(choices)
    assert_distribution(values, dict.fromkeys(choices, 1 / len(choices)))


def load_ids(data_dir, table) -> list[int]:
    return [row[table.id] for row in load_rows(data_dir, table)]


def test_stores_have_unique_phone_numbers(spark, small_data):
    stores = stand_ins.generate_stores(spark, small_data).toPandas()
    assert list(stores.store_id) == list(
        range(1, len(load_ids(small_data, STORES)) + 1)
    )
    assert stores.phone_number.is_unique and stores.phone_number.str.len().max() <= 20
    assert (
        stores.address.str.fullmatch(r"\d+ \w+ \w+").all()
        and stores.city.str.isalpha().all()
    )
    assert (stores.opened_at == DEFAULT_LOAD_TIME).all()


def test_customers_have_duplicate_names_but_unique_contact_details(spark):
    customers = (
        tables.synthesize_customers(spark, 50_000, 1, DEFAULT_LOAD_TIME)
        .toArrow()
        .to_pandas()
    )
    assert customers.email.is_unique and customers.phone_number.is_unique
    assert customers.email.str.fullmatch(r"[^@]+@\w+\.example").all()
    assert customers.duplicated(["first_name", "last_name"]).any()


def test_phone_numbers_are_unique_and_within_max_length_for_boundary_ids(spark):
    ids = [-(2**63), -1, 0, 1, 10**15 - 1, 10**15, 10**15 + 1, 2**63 - 1]
    df = create_summary_df(spark, [(key,) for key in ids], "id bigint")
    phones = collect_sorted_values(
        df.select(text.phone_number(0, "id").alias("phone")), "phone"
    )
    assert len(set(phones)) == len(ids) and max(map(len, phones)) <= 20


def test_ingredient_names_fall_back_to_extracts_after_staples(spark):
    ingredients = tables.synthesize_ingredients(spark, 5000, 0).toPandas()
    assert ingredients.name.is_unique
    assert ingredients.name[25:].str.fullmatch("[A-Z][a-z]+ Extract").all()
    assert ingredients.stock_quantity.between(5, 500).all()
    assert_uniform(
        (int((stock - 5) / 55) % 9 for stock in ingredients.stock_quantity), range(9)
    )
    assert_uniform(ingredients.unit, ["kg", "liters", "units"])


def test_menu_items_match_catalogue(spark):
    items = tables.synthesize_menu_items(spark, 2100, 0).toPandas()
    catalogue = ["Pizza"] * 9 + ["Drink"] * 5 + ["Side"] * 4 + ["Dessert"] * 3
    assert list(items.category) == catalogue * 100
    is_pizza = items.category == "Pizza"
    is_drink = items.category == "Drink"
    assert_uniform(items["size"][is_pizza], ["Small", "Medium", "Large"])
    assert_uniform(items["size"][is_drink], ["330ml", "500ml", "1L"])
    assert set(items["size"][~is_pizza & ~is_drink]) == {"N/A"}
    assert (
        items.price[is_pizza].between(3, 22).all()
        and items.price[~is_pizza].between(1.5, 8).all()
    )
    base_names = {
        re.fullmatch("(.+)" if size == "N/A" else f"{size} (.+)", name)[1]
        for name, size in zip(items.name, items["size"], strict=True)
    }
    assert len(base_names) == len(items)


def test_recipes_sample_distinct_existing_ingredients(spark, small_data):
    menu = spark.range(3000).toDF("item_id")
    ingredients = read(spark, small_data, INGREDIENTS)
    recipes = tables.synthesize_recipes(menu, ingredients, 0).toPandas()
    assert not recipes.duplicated(["item_id", "ingredient_id"]).any()
    assert recipes.item_id.nunique() == 3000
    assert_uniform(recipes.item_id.value_counts(), range(3, 7))
    assert_uniform(recipes.ingredient_id, load_ids(small_data, INGREDIENTS))
    assert_uniform(
        recipes.quantity_required, (Decimal(cents) / 100 for cents in range(5, 201))
    )


def test_sampling_from_too_few_parent_rows_fails(spark):
    ingredients = create_df(spark, INGREDIENTS, CLEAN_DATA[INGREDIENTS])
    with pytest.raises(ValueError, match="3 ingredients"):
        tables.synthesize_recipes(spark.range(50).toDF("item_id"), ingredients, 0)
    with pytest.raises(ValueError, match="item_id"):
        tables.synthesize_order_items(
            spark.range(1).toDF("order_id"), create_df(spark, MENU_ITEMS, []), 0
        )


def test_orders_are_uniformly_distributed(spark, medium_data):
    orders = stand_ins.generate_orders(spark, medium_data).toPandas()
    assert sorted(orders.order_id) == list(
        range(1, len(load_ids(medium_data, ORDERS)) + 1)
    )
    assert_uniform(orders.customer_id, load_ids(medium_data, CUSTOMERS))
    assert_uniform(orders.store_id, load_ids(medium_data, STORES))
    assert_uniform(orders.order_timestamp.dt.hour, range(24))
    days = [datetime(2025, 1, 1) + timedelta(offset) for offset in range(90)]
    assert_uniform(orders.order_timestamp.dt.normalize(), days)
    assert set(orders.total_amount) == {0}


def test_order_items_have_expected_counts_prices_and_totals(spark, medium_data):
    orders = read(spark, medium_data, ORDERS)
    menu = read(spark, medium_data, MENU_ITEMS)
    generated = tables.synthesize_order_items(orders, menu, 0)
    lines = generated.lines.toPandas().sort_values("order_item_id")
    assert list(lines.order_item_id) == list(range(1, len(lines) + 1))
    assert lines.order_id.is_monotonic_increasing
    assert set(lines.order_id) == set(load_ids(medium_data, ORDERS))

    cdf = NormalDist(3, 1).cdf
    probabilities = {
        count: cdf(count + 0.5) - cdf(count - 0.5) for count in range(2, 10)
    }
    assert_distribution(lines.order_id.value_counts(), {1: cdf(1.5), **probabilities})
    assert_uniform(lines.quantity, [1, 2, 3])
    prices = dict(collect_sorted_rows(menu, "item_id", "price"))
    assert_uniform(lines.item_id, prices)
    assert (lines.unit_price == lines.item_id.map(prices)).all()
    totals = (lines.quantity * lines.unit_price).groupby(lines.order_id).sum()
    assert (
        dict(collect_sorted_rows(generated.totals, "order_id", "line_total"))
        == totals.to_dict()
    )


@pytest.mark.parametrize(
    "generate",
    [
        stand_ins.generate_recipes,
        stand_ins.generate_orders,
        stand_ins.generate_order_items,
    ],
)
def test_output_depends_on_seed_not_partitioning(
    spark, large_spark, awkward_data, generate
):
    repartitioned = {
        t: df.repartition(3)
        for t, df in read_all_tables(large_spark, awkward_data).items()
    }
    rows = collect_sorted_rows(generate(spark, awkward_data))
    assert collect_sorted_rows(generate(large_spark, repartitioned)) == rows
    assert collect_sorted_rows(generate(spark, awkward_data, seed=1)) != rows


@pytest.mark.parametrize(
    ("generate", "table"),
    [
        (stand_ins.generate_customers, CUSTOMERS),
        (stand_ins.generate_ingredients, INGREDIENTS),
        (stand_ins.generate_menu_items, MENU_ITEMS),
    ],
)
def test_synthetic_table_has_sequential_ids_and_source_row_count(
    spark, awkward_data, generate, table
):
    ids = collect_sorted_values(generate(spark, awkward_data).dropna(), table.id)
    assert ids == list(range(1, len(load_ids(awkward_data, table)) + 1))


@pytest.mark.parametrize("generate", SYNTHETIC_DATA_QUERIES)
def test_empty_source_generates_empty_table_with_valid_schema(
    spark, empty_data, generate
):
    df = generate(spark, empty_data)
    assert df.schema.simpleString() in {table.schema.simpleString() for table in TABLES}
    assert df.isEmpty()
