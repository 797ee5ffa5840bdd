"""Start a Spark session and run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of each expression takes longer than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches reuse the same few hundred plans, which should be compiled only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let AQE avoid the sort with a shuffled hash join when the smaller side fits in task memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session for the CLI and tests. The library works with any other session."""
    builder = SparkSession.builder.appName("tillroll")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before returning or raising. They share the caller's job group.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_for_each(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run ``action`` concurrently for each of a small number of keys, such as tables."""
    keys = list(keys)
    results = run_concurrently(spark, *(partial(action, key) for key in keys))
    return dict(zip(keys, results, strict=True))
