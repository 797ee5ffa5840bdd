"""Test the corpus report CLI using the shared Spark session."""

from __future__ import annotations

from tests.llm.samples import load_rows
from tillroll.llm import __main__ as command_line


def test_writes_one_report_row_per_document(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "start_session", lambda: spark)
    command_line.main(
        ["document_sketches", str(small_data), str(tmp_path / "sketches.parquet")]
    )
    sketches = load_rows(tmp_path, "sketches")
    assert len(sketches) == len(load_rows(small_data, "documents"))
    assert all(row["sketch"] == sorted(set(row["sketch"])) for row in sketches)
