"""Test scaled sketches: containment between texts of very different sizes, and lossless merging."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tests.compare import get_query_plan, collect_sorted_rows
from tests.llm.samples import (
    assert_keeps_extra_columns,
    assert_no_python_udfs,
    create_edge_case_documents,
    prose,
    documents_from_texts,
)
from tillroll.llm.fingerprints import (
    Sketcher,
    add_sketches,
    containment,
    containment_in_corpus,
    resemblance,
)
from tillroll.sources.tables import create_summary_df


def shingles(text: str) -> set[tuple]:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def compute_similarities(
    spark, pairs, sketcher=Sketcher()
) -> list[tuple[float, float]]:
    sketches_df = create_summary_df(spark, pairs, "a string, b string").select(
        sketcher.sketch("a").alias("a"), sketcher.sketch("b").alias("b")
    )
    return sketches_df.select(containment("a", "b"), resemblance("a", "b")).collect()


def test_unsampled_sketches_give_exact_containment_and_jaccard_similarity(spark):
    shared_text = prose(0, 40)
    pairs = [
        (f"{shared_text} {prose(1, 9)}", f"{prose(2, 70)}\n{shared_text.upper()}"),
        ("a b", "A\tb"),
    ]
    expected = [
        (len(a & b) / len(a), len(a & b) / len(a | b))
        for a, b in (map(shingles, pair) for pair in pairs)
    ]
    assert compute_similarities(spark, pairs, Sketcher(fraction=1)) == expected


def test_sketch_consists_of_all_hashes_below_threshold(spark):
    sketches = [Sketcher(fraction).sketch("text") for fraction in (1, 1 / 8)]
    all_hashes, sampled_hashes = (
        documents_from_texts(spark, [prose(0, 4000)]).select(sketches).first()
    )
    assert sampled_hashes == [value for value in all_hashes if value < 2**60]
    assert len(sampled_hashes) == pytest.approx(len(all_hashes) / 8, rel=0.15)


def test_containment_detects_excerpt_at_end_of_long_text(spark):
    excerpt, unrelated = prose(0, 800), prose(1, 800)
    long_text = f"{prose(2, 80_000)} {excerpt}"
    full_match, half_match, no_match = compute_similarities(
        spark,
        [
            (excerpt, long_text),
            (f"{excerpt} {unrelated}", long_text),
            (unrelated, long_text),
        ],
    )
    assert full_match[0] == 1 and full_match[1] < 0.02
    assert half_match[0] == pytest.approx(0.5, abs=0.1) and no_match == (0, 0)


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = prose(0, 600).split()
    sketcher = Sketcher()
    # The chunks overlap by four words so that together they cover every shingle.
    chunks = [
        " ".join(words[start:end])
        for start, end in ((0, 5), (1, 300), (296, 600), (0, 600))
    ]
    chunks_df = create_summary_df(
        spark, [chunks], "a string, b string, c string, whole string"
    )
    merge_expr = sketcher.merge(*map(sketcher.sketch, "abc"))
    merged_sketch, full_sketch = chunks_df.select(
        merge_expr, sketcher.sketch("whole")
    ).first()
    assert merged_sketch == full_sketch


def test_containment_in_corpus_estimates_overlap(large_spark):
    corpus_df = add_sketches(
        documents_from_texts(large_spark, (prose(i % 3, 500) for i in range(9)))
    )
    half_overlap_text = f"{prose(2, 500)} {prose(7, 500)}"
    query_docs = documents_from_texts(
        large_spark, [prose(1, 500), half_overlap_text, prose(8, 500), None]
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            containment_in_corpus(add_sketches(query_docs), corpus_df)
        )
    ]
    assert scores == [1, pytest.approx(0.5, abs=0.12), 0, 0]


def test_similarity_is_defined_for_short_and_empty_texts(spark):
    pairs = [(None, " "), ("one", "one"), ("one", "two"), ("", "one"), ("one", None)]
    assert compute_similarities(spark, pairs) == [
        (1, 1),
        (1, 1),
        (0, 0),
        (0, 0),
        (0, 0),
    ]


def test_add_sketches_handles_edge_case_rows_and_empty_input_without_shuffle(spark):
    sketches_df = add_sketches(
        create_edge_case_documents(spark).withColumn("sketch", lit("old"))
    )
    assert_no_python_udfs(sketches_df)
    assert_keeps_extra_columns(sketches_df)
    assert "Exchange" not in get_query_plan(sketches_df)
    assert all(
        bool(row.sketch) == bool((row.text or "").split())
        for row in sketches_df.collect()
    )
    assert add_sketches(documents_from_texts(spark, [])).collect() == []
