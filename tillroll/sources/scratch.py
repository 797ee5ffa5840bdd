"""Scratch space that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import ConfigurationError
from tillroll.sources.files import ManagedFolder

_application_folders: dict[tuple[str, str], ManagedFolder] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on one machine falls back on a temporary folder if that setting is missing.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, cleaned up when the application exits."""
    return f"{_application_folder(spark)}/{prefix}-{uuid4().hex}"


def _application_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_folders:
        folder = ManagedFolder(spark, parent, "tillroll")
        folder.remove_on_exit()
        _application_folders[key] = folder
    return _application_folders[key].path


def write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space to compute them once and truncate their lineage.

    The result survives executor loss. Unlike a checkpoint, it supports column pruning and has
    accurate size statistics, so Spark can tell whether it is small enough to broadcast.
    """
    return write_and_read_back(rows, scratch_path(rows.sparkSession, "rows"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function for loop iterations, and delete its tables on exit."""
    folder = ManagedFolder(spark, _application_folder(spark), "steps")
    try:
        yield lambda rows: write_and_read_back(rows, f"{folder.path}/{uuid4().hex}")
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block and unpersist them on exit.

    Suitable for long-running jobs. Lineage is preserved, so lost partitions are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
