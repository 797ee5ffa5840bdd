"""Tests that source mixing meets its target proportions within the epoch and budget limits."""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate

import pytest

from tests.compare import max_partition_fraction, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_keeps_extra_columns,
    assert_no_python_udfs,
    create_documents,
    load_rows,
    create_edge_case_documents,
    prose,
)
from tillroll.llm.corpus import build_default_recipe
from tillroll.llm.mixing import MixConfig, mix_report, mix_sources
from tillroll.llm.queries import source_mix
from tillroll.sources.tables import create_summary_df


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_default_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def make_recipe(spark, weights: dict, **settings) -> MixConfig:
    return MixConfig(
        create_summary_df(spark, weights.items(), "source string, weight double"),
        **settings,
    )


def test_each_source_is_within_one_document_of_target(spark, medium_data):
    docs = {row["doc_id"]: row for row in load_rows(medium_data, "documents")}
    sizes, sampled_words = Counter(), Counter()
    for doc in docs.values():
        sizes[doc["source"]] += count_words(doc["text"])
    targets = expected_default_targets(sizes)
    result = source_mix(spark, medium_data)
    assert_no_python_udfs(result)
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        text = docs[row.doc_id]["text"]
        source = docs[row.doc_id]["source"]
        assert row[1:4] == (
            count_words(text),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in range(0, 3 * row.size + 1, row.size or 1)
        sampled_words[source] += row.taken
    max_doc_size = max(row.size for row in rows)
    assert sampled_words == pytest.approx(targets, abs=max_doc_size)
    assert sampled_words.total() == pytest.approx(sizes.total(), abs=max_doc_size / 2)


def test_every_prefix_has_target_proportions_regardless_of_partitioning(spark):
    docs = create_documents(
        spark,
        ((doc_id, prose(doc_id, 10), "en", "aab"[doc_id % 3]) for doc_id in range(90)),
    )
    mixed, repartitioned_mix = (
        mix_sources(df, make_recipe(spark, {"a": 1, "b": 2}), positions=True).collect()
        for df in (docs, docs.repartition(3))
    )
    assert mixed == repartitioned_mix
    assert [row.words_before for row in mixed] == list(range(0, 900, 10))
    running_b_counts = accumulate(row.source == "b" for row in mixed)
    assert all(
        abs(count - num_draws * 2 / 3) <= 1
        for num_draws, count in enumerate(running_b_counts, 1)
    )
    first_epoch, second_epoch = (
        [row.doc_id for row in mixed if (row.source, row.epoch) == ("b", epoch)]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(
        second_epoch
    ) == list(range(2, 90, 3))


def test_small_source_shortfall_is_redistributed_by_weight(spark):
    sources = ["tiny"] + ["small"] * 5 + ["large", "larger", "unnamed"] * 20
    docs = create_documents(
        spark,
        ((doc_id, "one two", "en", source) for doc_id, source in enumerate(sources)),
    )
    weights = {"tiny": 9, "small": 2, "large": 1, "larger": 2, "absent": 5}
    report = mix_report(
        docs, make_recipe(spark, weights, budget_share=0.5, max_epochs=2)
    )
    assert collect_sorted_rows(report.groupBy("source", "target").sum("taken")) == [
        ("large", 14, 14),
        ("larger", 28, 28),
        ("small", 20, 20),
        ("tiny", 4, 4),
        ("unnamed", 0, 0),
    ]


def test_report_covers_edge_case_rows_and_matches_mix(spark):
    docs = create_edge_case_documents(spark)
    sizes = Counter()
    for _, text, _, source in EDGE_CASE_ROWS:
        sizes[source] += count_words(text)
    default_recipe = build_default_recipe(docs)
    report = mix_report(docs, default_recipe).collect()
    mixed = mix_sources(docs, default_recipe)
    assert Counter(row.doc_id for row in report) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert {row.source: row.target for row in report} == pytest.approx(
        expected_default_targets(sizes)
    )
    assert mixed.columns == docs.columns
    assert_keeps_extra_columns(mixed)
    draws = Counter(
        (row.doc_id, row.source) for row in report for _ in range(row.draws)
    )
    assert (
        Counter(collect_sorted_rows(mixed, "doc_id", "source")) == draws
        and draws[7, "a"] == 6
    )


@pytest.mark.parametrize("rows", [[], [(1, " ", "en", "a")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = create_documents(spark, rows)
    assert mix_sources(docs, build_default_recipe(docs)).collect() == []


def test_skewed_source_is_spread_across_partitions(large_spark):
    source_expr = "if(id % 2 = 0, 'hot', string(id % 7)) AS source"
    docs = large_spark.range(20_000).selectExpr(
        "id AS doc_id", "'a b' AS text", source_expr
    )
    report = mix_report(docs, build_default_recipe(docs))
    assert max_partition_fraction(report) < 0.3
    for _, target, sampled_words in (
        report.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_words == pytest.approx(target, abs=2)
