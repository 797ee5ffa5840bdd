"""Test the corpus pipeline stages, individually and end to end."""

from __future__ import annotations

import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import (
    assert_keeps_extra_columns,
    load_rows,
    create_edge_case_documents,
    prose,
    documents_from_texts,
)
from tillroll.llm import batches, bpe, corpus


def test_each_stage_transforms_previous_output(spark, medium_data, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(session, docs, data_dir):
            stage_inputs[name] = docs.collect()
            return stage(session, docs, data_dir)

        return name, wrapper

    stages = [spy_on_stage(*entry) for entry in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded_df = corpus_pipeline.run(spark, str(medium_data))
    raw, non_toxic, deduplicated, masked, mixed = stage_inputs.values()
    assert all(
        rows[0].asDict().keys() == raw[0].asDict().keys()
        for rows in stage_inputs.values()
    )

    labels = load_rows(medium_data, "labels")
    retained_ids = {row.doc_id for row in non_toxic}
    retention_counts = Counter(
        (row["toxic"], row["doc_id"] in retained_ids) for row in labels
    )
    assert (
        retention_counts[1, False] > 4 * retention_counts[1, True]
        and retention_counts[0, False] < 0.01 * retention_counts[0, True]
    )

    assert set(deduplicated) < set(non_toxic) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)

    ids_with_secrets = {
        row.doc_id for row in deduplicated if re.search("[0-9a-fA-F]{32}", row.text)
    }
    assert (
        ids_with_secrets
        and {row.doc_id for row in set(masked) - set(deduplicated)} == ids_with_secrets
    )
    assert not any(re.search("[0-9a-fA-F]{32}", row.text) for row in masked)
    assert len(masked) == len(deduplicated) and all(
        row.n_chars == len(row.text) for row in masked
    )

    assert set(mixed) < set(masked) and max(Counter(mixed).values()) in (2, 3)

    assert encoded_df.filter("NOT lossless").isEmpty()
    decoded_df = bpe.decode(encoded_df, corpus.load_default_vocabulary()).select(
        "doc_id", "decoded"
    )
    assert sorted(decoded_df.collect()) == sorted(
        (row.doc_id, row.text.encode()) for row in mixed
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_data, stage):
    docs = create_edge_case_documents(spark)
    result_df, empty_result_df = (
        stage(spark, df, str(small_data)) for df in (docs, docs.limit(0))
    )
    assert_keeps_extra_columns(result_df)
    assert not result_df.isEmpty() and empty_result_df.collect() == []
    assert stage is corpus_pipeline.tokenize or result_df.dtypes == docs.dtypes


@pytest.mark.parametrize(
    "name", ["toxicity", "simhash_near_dedup", "secret_scan", "bpe_encoding"]
)
def test_stage_handles_long_texts_with_limited_worker_memory(
    spark, small_data, monkeypatch, name
):
    original_block_slices = batches.block_slices

    def slice_with_memory_limit(batch):
        if batch.nbytes > 6 * 2**20:
            raise MemoryError(f"a batch of {batch.nbytes:,} bytes")
        return original_block_slices(batch)

    monkeypatch.setattr(batches, "block_slices", slice_with_memory_limit)
    session = spark.newSession()
    # Synthetic texts of about 100 KB each.
    docs = documents_from_texts(
        session, (f"{prose(seed, 200)} " * 100 for seed in range(80))
    ).coalesce(1)
    result_df = dict(corpus_pipeline.STAGES)[name](session, docs, str(small_data))
    if name == "bpe_encoding":
        assert result_df.filter("lossless").count() == 80
    else:
        assert sorted(result_df.collect()) == sorted(docs.collect())


def test_run_respects_caller_buffer_sizes_and_restores_config(
    spark, small_data, monkeypatch
):
    session, stage_conf = spark.newSession(), {}
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1m")
    original_conf = session.conf.getAll

    def capture_conf(session, docs, data_dir):
        stage_conf.update(session.conf.getAll)
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("only", capture_conf)])
    corpus_pipeline.run(session, str(small_data))
    assert dict(stage_conf.items() - original_conf.items()) == {
        "spark.sql.parquet.columnarReaderBatchSize": "256",
        "parquet.hadoop.vectored.io.enabled": "false",
    }
    assert session.conf.getAll == original_conf
