"""Tests that bit-sliced top-k search exactly matches a brute-force dot product search."""

from __future__ import annotations

import math
import random

import duckdb
import pytest
from pyspark.sql.functions import lit

from tests.compare import get_query_plan, collect_sorted_rows
from tillroll.llm import topk
from tillroll.llm.queries import nearest_embeddings
from tillroll.sources.tables import create_summary_df
from tillroll.statements import load_query_sql


def table(spark, rows):
    return create_summary_df(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_top_k(rows, queries, k):
    matches = []
    for query_id, query in queries:
        scores = [
            (
                sum(
                    math.floor(256 * a) * math.floor(256 * b)
                    for a, b in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_scores = sorted(scores, key=lambda entry: (-entry[0], entry[1]))[:k]
        matches += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_scores, 1)
        ]
    return sorted(matches)


def test_report_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{medium_data}/embeddings.parquet'"
        )
        expected = connection.execute(load_query_sql(nearest_embeddings)).fetchall()
    result = nearest_embeddings(spark, medium_data)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_sorted_rows(result) == sorted(expected)
    assert "Broadcast" not in get_query_plan(
        result
    ) and "Cartesian" not in get_query_plan(result)


def test_multi_band_search_handles_ties_and_mixed_magnitudes(spark, monkeypatch):
    monkeypatch.setattr(topk, "_QUERIES_PER_TASK", 16)
    monkeypatch.setattr(topk, "_BLOCKS_PER_TASK", 3)
    rng = random.Random(0)
    # A third of the rows share the same vector, so most top-k cutoffs fall among tied scores.
    rows = [
        (
            vec_id,
            (
                [0.5, -0.25, 3.0]
                if vec_id % 3 == 0
                else [rng.gauss(0, 10**n) for n in (-2, 0, 5)]
            ),
        )
        for vec_id in rng.sample(range(-500, 500), 600)
    ]
    queries = [*rows[:40], (9999, [0.0, 0.0, 0.0])]

    def quantise_rows(vector_rows):
        return topk.quantise(table(spark, vector_rows), 256, "vec_id", "embedding")

    index = topk.build_index(quantise_rows(rows), block_rows=70)
    assert collect_sorted_rows(
        topk.search(index, quantise_rows(queries), 7)
    ) == brute_force_top_k(rows, queries, 7)


def test_invalid_vectors_are_skipped_and_short_vectors_are_zero_padded(spark):
    valid_rows = [
        (1, [1.0, -2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, []),
        (2**63 - 1, [-0.001, 1.0, 5.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [1e300]),
    ]
    invalid_rows.append((None, [1.0]))
    vectors = table(spark, valid_rows + invalid_rows).withColumns(
        {"id": lit(0), "attributes": lit("x")}
    )
    expected = brute_force_top_k(valid_rows, dict(valid_rows).items(), 9)
    assert collect_sorted_rows(topk.top_k_search(vectors, vectors, 9)) == expected


@pytest.mark.parametrize(
    ("rows", "queries"), [([], []), ([], [(1, [1.0])]), ([(1, [1.0])],) * 2]
)
def test_returns_no_matches_without_other_vectors(spark, rows, queries):
    assert (
        topk.top_k_search(table(spark, rows), table(spark, queries), 5).collect() == []
    )


def test_score_exceeding_64_bits_raises_overflow_error(spark):
    vectors = table(spark, [(1, [1e9]), (2, [1e9])])
    with pytest.raises(Exception, match="OverflowError"):
        topk.top_k_search(vectors, vectors, 1).collect()
