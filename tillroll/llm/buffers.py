"""Tune Spark task buffers for full-length documents. The defaults assume small rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

TEXT_SETTINGS = {
    # A batch's texts are decoded into one array, which is copied each time its capacity doubles.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # A batch sent to Python has four copies: as queued rows, in Arrow, in transit and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # A vectored read loads an entire row group at once and keeps a second copy off-heap.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def configure_text_buffers(spark: SparkSession) -> list[str]:
    """Apply any ``TEXT_SETTINGS`` not already set on the session and return their keys.

    The settings only affect batching; no row is truncated or dropped. They are left set because
    Spark reads them when an action runs, not when the DataFrame is defined.
    """
    applied_keys = []
    for key, value in TEXT_SETTINGS.items():
        if not (
            spark.conf.get(key, None) or spark.conf.get(f"spark.hadoop.{key}", None)
        ):
            spark.conf.set(key, value)
            applied_keys.append(key)
    return applied_keys


@contextmanager
def text_buffers(spark: SparkSession) -> Iterator[None]:
    """Apply ``configure_text_buffers`` only for actions run inside the ``with`` block."""
    applied_keys = configure_text_buffers(spark)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
