"""Tests that shards are balanced and complete, and that rebalancing limits data movement."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.compare import max_partition_fraction, get_query_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_keeps_extra_columns,
    assert_no_python_udfs,
    load_rows,
    create_edge_case_documents,
    documents_from_texts,
)
from tillroll.llm.queries import document_shards
from tillroll.llm.sharding import load_slot_map, rebalance, shard_records, write_shards


def assert_contiguous_positions(shard_positions: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in shard_positions)
    expected = [
        (shard, position) for shard in counts for position in range(counts[shard])
    ]
    assert sorted(shard_positions) == sorted(expected)


def assert_shards_balanced(rows: list, num_shards: int) -> None:
    shard_bytes = Counter()
    for row in rows:
        shard_bytes[row.shard] += len(row.text.encode()) + 1
    assert shard_bytes == pytest.approx(
        dict.fromkeys(range(num_shards), shard_bytes.total() / num_shards), rel=0.011
    )


def test_report_lists_each_document_once_in_balanced_shards(spark, medium_data):
    text_by_id = {
        row["doc_id"]: row["text"].encode()
        for row in load_rows(medium_data, "documents")
    }
    result = document_shards(spark, medium_data)
    assert_no_python_udfs(result)
    assert collect_sorted_rows(result, "doc_id", "size", "text_crc32") == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in text_by_id.items()
    )
    assert_contiguous_positions(collect_sorted_rows(result, "shard", "slot"))
    shard_bytes = Counter()
    shards_by_text = defaultdict(set)
    for row in result.collect():
        shard_bytes[row.shard] += row.size
        shards_by_text[text_by_id[row.doc_id]].add(row.shard)
    assert sorted(shard_bytes) == list(range(8)) and max(
        shard_bytes.values()
    ) < 1.01 * min(shard_bytes.values())
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_adding_a_shard_moves_rows_only_to_the_new_shard(spark, tmp_path):
    docs = documents_from_texts(spark, (f"text {i}" * (i % 9) for i in range(4000)))
    map_dir = str(tmp_path)
    initial, repartitioned, expanded = (
        sorted(
            shard_records(
                docs.repartition(num_partitions), num_shards, map_dir
            ).collect()
        )
        for num_partitions, num_shards in ((2, 4), (5, 4), (2, 5))
    )
    assert initial == repartitioned and {row.map_version for row in expanded} == {2}
    assert_shards_balanced(expanded, 5)
    target_shards = [
        new.shard
        for old, new in zip(initial, expanded, strict=True)
        if old.shard != new.shard
    ]
    assert set(target_shards) == {4}
    initial_map = load_slot_map(spark, map_dir, version=1)
    assert all(initial_map.owners[row.virtual_slot] == row.shard for row in initial)


def test_removing_a_shard_reassigns_only_its_slots():
    rng = random.Random(0)
    slot_sizes = [rng.randrange(100) for _ in range(1024)]
    before = rebalance([-1] * len(slot_sizes), slot_sizes, 6, 0.01)
    after = rebalance(before, slot_sizes, 5, 0.01)
    assert {old for old, new in zip(before, after, strict=True) if old != new} == {5}


def test_duplicates_exceeding_shard_size_are_spread_across_shards(
    large_spark, tmp_path
):
    docs = documents_from_texts(
        large_spark, ("the same" if i % 3 == 0 else f"own {i}" for i in range(6000))
    )
    sharded = shard_records(docs, 8, str(tmp_path / "map"))
    assert_shards_balanced(sharded.collect(), 8)
    write_shards(sharded, str(tmp_path / "shards"))
    written = large_spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written, *sharded.columns) == collect_sorted_rows(
        sharded
    )


def test_parallel_row_numbering_of_skewed_slot_matches_single_partition(
    spark, tmp_path
):
    def run_sharding(num_partitions: int):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        text_expr = "if(id % 3 = 0, 'the same', concat('own ', id)) AS text"
        return shard_records(
            session.range(6000).selectExpr("id AS doc_id", text_expr), 2, str(tmp_path)
        )

    serial_df = run_sharding(1)
    parallel_df = run_sharding(16)
    assert get_query_plan(parallel_df).count("shufflepartitionidpassthrough") == 1
    assert "partitioning(" not in get_query_plan(parallel_df)
    assert (
        parallel_df.filter("text = 'the same'")
        .select("virtual_slot")
        .distinct()
        .count()
        == 1
    )
    assert max_partition_fraction(parallel_df) < 0.1
    assert collect_sorted_rows(parallel_df) == collect_sorted_rows(serial_df)
    assert_contiguous_positions(collect_sorted_rows(parallel_df, "shard", "position"))


def test_sharding_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    docs = create_edge_case_documents(spark).withColumnRenamed("lang", "shard")
    assert shard_records(docs.limit(0), 3, str(tmp_path)).collect() == []
    sharded = shard_records(docs, 3, str(tmp_path))
    assert_keeps_extra_columns(sharded)
    assert Counter(collect_sorted_rows(sharded, "doc_id", "text")) == Counter(
        row[:2] for row in EDGE_CASE_ROWS
    )
    assert_contiguous_positions(collect_sorted_rows(sharded, "shard", "position"))
