"""Tests that every standard report handles edge-case rows and an empty corpus."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import EDGE_CASE_ROWS, create_edge_case_documents
from tillroll.llm.queries import REPORTS, nearest_embeddings


@pytest.mark.parametrize("count", [0, len(EDGE_CASE_ROWS)])
def test_each_report_returns_one_row_per_document(spark, tmp_path, count):
    docs = (
        create_edge_case_documents(spark)
        .limit(count)
        .withColumns({"score": lit(0), "held_out": lit(0)})
    )
    tables = {
        "documents": docs,
        "labels": docs.selectExpr(
            "doc_id", "if(n_chars > 0, 1, NULL) AS quality", "0 AS toxic"
        ),
        "embeddings": docs.selectExpr(
            "doc_id AS vec_id", "array(float(n_chars)) AS embedding"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with ThreadPoolExecutor(5) as pool:
        row_counts = pool.map(
            lambda report: len(report(spark, tmp_path).collect()), REPORTS
        )
        assert list(row_counts) == [
            0 if report is nearest_embeddings else count for report in REPORTS
        ]
