"""Tests SimHash against a reference implementation and the index against an all-pairs search."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import expr, lit

from tests.compare import (
    max_partition_fraction,
    get_query_plan,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_keeps_extra_columns,
    load_rows,
    create_edge_case_documents,
    prose,
    documents_from_texts,
)
from tillroll.llm import gray_index
from tillroll.llm.queries import near_duplicate_groups
from tillroll.llm.simhash import drop_near_duplicates, group_near_duplicates
from tillroll.sources.tables import create_summary_df


def simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(vertices, edges) -> set[frozenset]:
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def find_pairs_within_distance(fingerprints: dict, max_distance: int) -> list[tuple]:
    keys = list(fingerprints)
    bits = np.array([fingerprints[key] % 2**64 for key in keys], np.uint64)
    pair_indices = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return [(keys[a], keys[b]) for a, b in pair_indices]


def test_report_matches_all_pairs_comparison(spark, medium_data, tmp_path):
    texts = [row["text"] for row in load_rows(medium_data, "documents")]
    texts += [
        f"{text} {prose(0, extra_words)}"
        for text in texts[:40]
        for extra_words in (1, 3, 9)
    ]
    documents_from_texts(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = dict(enumerate(map(simhash, texts)))
    groups = reference_components(expected, find_pairs_within_distance(expected, 3))
    assert any(len({expected[doc_id] for doc_id in group}) > 1 for group in groups)
    assert collect_sorted_rows(near_duplicate_groups(spark, tmp_path)) == sorted(
        (doc_id, f"{expected[doc_id]:016x}", min(group))
        for group in groups
        for doc_id in group
    )


@pytest.mark.parametrize(("distance", "block_size"), [(3, 70), (6, None)])
def test_index_preserves_connected_components_for_chains_and_dense_clusters(
    spark, distance, block_size
):
    rng = random.Random(0)
    fingerprints = {0, 2**63, 2**64 - 1}

    def flip_random_bits(value: int, bit_positions: range) -> int:
        return value ^ sum(
            1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 6))
        )

    for _ in range(120):
        value = rng.getrandbits(64)
        fingerprints.update(
            value := flip_random_bits(value, range(64)) for _ in range(8)
        )
    fingerprints.update(flip_random_bits(value, range(0, 64, 5)) for _ in range(700))
    signed = {value - 2**64 * (value >> 63) for value in fingerprints}
    fingerprints_df = create_summary_df(
        spark, ((value,) for value in signed), "fingerprint bigint"
    )

    edges = gray_index.link_fingerprints(
        fingerprints_df, distance, block_size
    ).collect()
    reference_edges = find_pairs_within_distance(
        {value: value for value in signed}, distance
    )
    assert reference_components(signed, edges) == reference_components(
        signed, reference_edges
    )
    assert len(edges) < len(reference_edges) / 4


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    fingerprints_df = spark.range(256).selectExpr("shiftleft(id, 56) AS fingerprint")
    ranked = collect_sorted_rows(
        gray_index.with_gray_rank(fingerprints_df), "rank", "fingerprint"
    )
    assert [value >> 56 & 255 for _, value in ranked] == [
        i ^ i >> 1 for i in range(256)
    ]


def test_internal_nodes_prune_exactly_the_blocks_beyond_max_distance(spark):
    blocks = spark.range(512).selectExpr(
        "id AS node", "id ^ (id >> 1) AS pattern", "511L AS mask"
    )
    # Each 9-bit pattern has nine neighbours at Hamming distance 1, and each pair is listed once.
    assert (
        gray_index.find_candidate_block_pairs(blocks, 512, 1).count()
        == 512 + 512 * 9 // 2
    )
    high_bit_blocks = blocks.selectExpr(
        "node", "pattern << 55 AS pattern", "mask << 55 AS mask"
    )
    assert (
        gray_index.find_candidate_block_pairs(high_bit_blocks, 512, 3).count()
        == 512 + 512 * 9 // 2
    )


def test_edge_case_rows_get_expected_fingerprints_and_groups(spark):
    ids_by_hash = defaultdict(list)
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids_by_hash[simhash(text)] += [] if doc_id is None else [doc_id]
    actual = group_near_duplicates(create_edge_case_documents(spark)).collect()
    assert sorted(
        map(
            str,
            (
                (doc_id, fingerprint % 2**64, group)
                for doc_id, fingerprint, group in actual
            ),
        )
    ) == sorted(
        str((doc_id, simhash(text), min(ids_by_hash[simhash(text)], default=None)))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_deduplication_keeps_one_row_per_group_for_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    overrides = {"doc_id": lit(60), "text": expr("upper(text) || ' and more'")}
    near_duplicate = docs.filter("doc_id = 6").withColumns(overrides)
    deduplicated = drop_near_duplicates(docs.union(near_duplicate))
    assert deduplicated.columns == docs.columns
    assert_keeps_extra_columns(deduplicated)
    assert collect_sorted_values(deduplicated, "doc_id") == [
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        7,
        2**63 - 1,
    ]


def test_texts_are_shuffled_only_once(large_spark):
    plan = get_query_plan(
        drop_near_duplicates(documents_from_texts(large_spark, ["one", "two"]))
    )
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", plan)) == 1


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents_from_texts(spark, [])).collect() == []


def test_large_duplicate_group_is_spread_across_partitions(large_spark):
    docs = documents_from_texts(
        large_spark, (prose(i if i % 3 else 0, 12) for i in range(12_000))
    )
    groups = group_near_duplicates(docs)
    assert groups.filter("component_id = 0").count() == 4000
    assert max_partition_fraction(groups) < 0.3
