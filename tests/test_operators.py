"""Tests that operators match native Spark results and spread hot keys across tasks."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag

from tests.compare import (
    max_partition_fraction,
    collect_sorted_rows,
    collect_sorted_values,
)
from tillroll.operators.bitsets import count_members, to_singleton_bitsets, union_by
from tillroll.operators.components import connected_components
from tillroll.operators.ordering import (
    assign_keys,
    exact_quantiles,
    with_running_totals,
    top_k_per_group,
)
from tillroll.operators.skew import find_hot_keys, skew_join
from tillroll.operators.updates import apply_defaults, update_by_key
from tillroll.operators.versions import compute_version_deltas
from tillroll.schema import ORDER_ITEMS, ORDERS
from tillroll.sources.tables import create_summary_df


@pytest.fixture
def lopsided(large_spark) -> DataFrame:
    """A skewed DataFrame where a third of the rows have key 7 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key"
    return large_spark.range(30_000).selectExpr(
        "id", key_expr, "pmod(hash(id), 100) - 20 AS amount"
    )


def test_find_hot_keys_detects_only_frequent_keys(lopsided):
    hot_keys = find_hot_keys(lopsided, ["key"])
    assert collect_sorted_rows(
        lopsided.filter(hot_keys.matches).select("key").distinct()
    ) == [(None,), (7,)]
    assert find_hot_keys(lopsided, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_native_join_and_splits_hot_keys(large_spark, lopsided, how):
    lookup_df = large_spark.range(0, 5000, 7).selectExpr("id AS key", "-id AS label")
    joined_df = skew_join(lopsided, lookup_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lopsided.join(lookup_df, "key", how)
    )
    assert max_partition_fraction(joined_df) < 0.3


def test_running_totals_match_window_functions_and_split_hot_groups(lopsided):
    df = lopsided.dropna()
    window = Window.partitionBy("key").orderBy("id")
    actual = with_running_totals(
        df, ["key"], ["id"], totals={"sum": "amount"}, previous={"last": "id"}
    )
    expected = df.select("*", F.sum("amount").over(window), lag("id").over(window))
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    assert max_partition_fraction(actual) < 0.3


@pytest.mark.parametrize("partitions", [1, 5])
def test_assign_keys_follows_sort_order_regardless_of_partitioning(
    lopsided, partitions
):
    numbered_df = assign_keys(
        lopsided.repartition(partitions), "number", ["key", "id"], start=2**40
    )
    numbers = [
        number
        for _, _, number in collect_sorted_rows(numbered_df, "key", "id", "number")
    ]
    assert numbers == list(range(2**40, 2**40 + 30_000))


def test_exact_quantiles_handle_multiple_ranges_and_many_ties(lopsided):
    df = lopsided.selectExpr(
        "coalesce(key, -1) AS tied", "bigint(hash(id)) AS scattered"
    )
    expected = {
        name: collect_sorted_values(df, name)[5999:-1:6000] for name in df.columns
    }
    assert exact_quantiles(df, df.columns, 5) == expected


def test_top_k_per_group_breaks_ties_at_cutoff(spark):
    df = create_summary_df(
        spark, [(1, 3, 5), (1, 2, 5), (1, 1, 4), (2, 9, 0)], "g int, id int, n int"
    )
    assert collect_sorted_rows(top_k_per_group(df, ["g"], "n", "id", 1)) == [
        (1, 2, 5, 1),
        (2, 9, 0, 1),
    ]


def test_connected_components_handle_long_chains_and_large_hubs(large_spark):
    chain = random.Random(0).sample(range(300), 300)
    hub_edges = [(1000, spoke) for spoke in range(1001, 4000)]
    edges = create_summary_df(
        large_spark, [*pairwise(chain), *hub_edges, (-5, 2**60)], "a bigint, b bigint"
    )
    components = defaultdict(set)
    for vertex, component in connected_components(edges).collect():
        components[component].add(vertex)
    assert sorted(components.values(), key=min) == [
        {-5, 2**60},
        set(chain),
        set(range(1000, 4000)),
    ]


def test_bitsets_count_members_across_words_and_pages(spark):
    rng = random.Random(0)
    pairs = [(rng.randrange(40), rng.randrange(700)) for _ in range(3000)]
    bitsets = to_singleton_bitsets(
        create_summary_df(spark, pairs, "owner int, member bigint"), "member"
    )
    member_counts = count_members(union_by(bitsets, "owner"))
    assert dict(member_counts.collect()) == Counter(member for _, member in set(pairs))


def test_defaults_fill_omitted_columns_and_preserve_explicit_nulls(spark):
    now = datetime(2025, 1, 2, 3, 4, 5)
    omitted_df = create_summary_df(spark, [(1,)], "order_id bigint")
    explicit_null_df = create_summary_df(
        spark, [(1, None)], "order_id bigint, quantity int"
    )
    assert apply_defaults(omitted_df, ORDER_ITEMS, now).first().quantity == 1
    assert apply_defaults(explicit_null_df, ORDER_ITEMS, now).first().quantity is None
    assert apply_defaults(omitted_df, ORDERS, now).first().order_timestamp == now


def test_update_by_key_can_set_null_and_ignores_unmatched_keys(spark):
    target_df = create_summary_df(
        spark, [(1, "a"), (2, "b"), (3, "c")], "id int, text string"
    )
    updates_df = create_summary_df(
        spark, [(1, None), (2, "x"), (9, "y")], "id int, text string"
    )
    assert collect_sorted_rows(update_by_key(target_df, updates_df, "id")) == [
        (1, None),
        (2, "x"),
        (3, "c"),
    ]


def test_version_deltas_retract_only_superseded_versions(spark):
    schema = "key int, received_at int, row_id int, amount int"
    stored_df = create_summary_df(
        spark, [(1, 5, 1, 10), (2, 5, 2, 20), (3, 5, 3, 30)], schema
    )
    newer = (1, 5, 4, 11)
    older = (2, 4, 5, 21)
    duplicate = (3, 5, 3, 30)
    new = (4, 1, 6, 40)
    incoming_df = create_summary_df(spark, [newer, older, duplicate, new], schema)
    deltas = collect_sorted_rows(
        compute_version_deltas(stored_df, incoming_df, ["key"]), "key", "sign", "amount"
    )
    assert deltas == [(1, -1, 10), (1, 1, 11), (4, 1, 40)]
