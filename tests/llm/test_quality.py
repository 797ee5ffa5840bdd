"""Tests that the byte-level quality model trains only on its sample and scores the full text."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.compare import get_query_plan, collect_sorted_rows, collect_sorted_values
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_keeps_extra_columns,
    collect_holdout_predictions,
    create_edge_case_documents,
    prose,
    documents_from_texts,
)
from tillroll.llm import corpus, quality
from tillroll.llm.examples import sample_training_examples
from tillroll.llm.queries import quality_scores
from tillroll.sources.tables import create_summary_df


def junk(seed: int, words: int) -> str:
    """Generate deliberately corrupted text."""
    return prose(seed, words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model() -> quality.QualityModel:
    texts = [(prose if seed % 2 else junk)(seed, 40) for seed in range(40)]
    return quality.fit(pa.array(texts), np.arange(40) % 2 == 1, steps=100, seed=0)


def test_holdout_recall_is_high_for_both_classes(spark, medium_data):
    predictions = collect_holdout_predictions(
        quality_scores(spark, medium_data), medium_data, "quality"
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == actual
                    for actual, predicted in predictions
                    if actual == label
                ]
            )
            > 0.85
        )


def test_holdout_labels_are_excluded_from_training(spark, medium_data):
    hash_buckets = corpus.read_training_labels(spark, medium_data).selectExpr(
        "crc32(string(doc_id)) % 3"
    )
    assert collect_sorted_rows(hash_buckets.distinct()) == [(0,), (2,)]


def test_gradients_match_finite_differences(model, monkeypatch):
    monkeypatch.setattr(quality, "_DROPOUT", 0)
    rng = np.random.default_rng(0)
    texts = pa.array([prose(1, 60), junk(2, 9), ""])
    labels = np.array([0, 1, 1])
    model = replace(
        model, filters=model.filters.astype(float), output=model.output / 50
    )

    def compute_loss(name: str, step: np.ndarray) -> float:
        perturbed_model = replace(model, **{name: getattr(model, name) + step})
        scores = perturbed_model.score(texts)["quality_score"]
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, grad in zip(
        vars(model), model.gradients(texts, labels, rng), strict=True
    ):
        step = 1e-8 * rng.normal(size=grad.shape)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * (grad * step).sum(), 1e-3
        )


def test_long_text_score_includes_trailing_bytes_and_ignores_adjacent_rows(
    spark, model
):
    long_text = prose(0, 30_000)
    texts = [long_text, long_text + junk(1, 6), junk(2, 50), long_text]
    scored = quality.score_quality(
        documents_from_texts(spark, texts).coalesce(1), model
    )
    clean, corrupt_suffix, corrupt, duplicate = (
        row[1] for row in collect_sorted_rows(scored, "doc_id", "quality_score")
    )
    assert (
        corrupt < 0.5 < clean == pytest.approx(duplicate, abs=1e-12)
        and corrupt_suffix < clean
    )
    assert "Exchange" not in get_query_plan(scored)


def test_scoring_handles_edge_case_rows_and_empty_input(spark, model):
    docs = create_edge_case_documents(spark).withColumn("quality_score", lit("old"))
    scored = quality.score_quality(docs, model)
    assert_keeps_extra_columns(scored)
    scores = dict(scored.select("text", "quality_score").collect())
    assert scored.count() == len(EDGE_CASE_ROWS) and scores[None] == scores[""]
    assert all(0 <= score <= 1 for score in scores.values())
    assert quality.score_quality(documents_from_texts(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(4, 1), (4, 1), (5, None)], 2 / 3)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = create_edge_case_documents(spark)
    labels = create_summary_df(spark, labels, "doc_id bigint, quality int")
    scored = quality.score_quality(docs, quality.train_quality_model(docs, labels))
    assert collect_sorted_values(scored, "quality_score") == pytest.approx(
        [score] * len(EDGE_CASE_ROWS)
    )


def test_sample_respects_limits_without_truncation_regardless_of_partitioning(spark):
    texts = [prose(seed, 20) for seed in range(200)] + [prose(0, 9000)] * 50
    docs = documents_from_texts(spark, texts)
    labels = docs.select("doc_id", lit(True).alias("label"))
    first_sample, second_sample = (
        sample_training_examples(
            docs.repartition(num_partitions), labels, max_rows=60, max_bytes=3000
        )
        for num_partitions in (1, 7)
    )
    sampled_texts = first_sample["text"].to_pylist()
    assert first_sample == second_sample and set(sampled_texts) <= set(texts)
    assert len(sampled_texts) <= 60 and 2800 < sum(map(len, sampled_texts)) <= 3000
