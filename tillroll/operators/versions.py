"""Deduplication and version resolution for feeds that redeliver and correct records."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

ARRIVAL_ORDER = ("received_at", "row_id")


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Drop redelivered records. Rows with the same ``row_id`` are duplicates."""
    return feed.dropDuplicates(["row_id"])


def build_version_struct(feed: DataFrame, key: Sequence[str]) -> Column:
    """Pack the non-key columns into a struct that sorts by arrival order."""
    payload_cols = [
        column for column in feed.columns if column not in (*key, *ARRIVAL_ORDER)
    ]
    return struct(*ARRIVAL_ORDER, *payload_cols)


def pick_version(
    feed: DataFrame, key: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per key: the latest arrival with ``F.max``, the earliest with ``F.min``.

    Uses an aggregate instead of a window, so each task shuffles only one version per key.
    """
    selected = feed.groupBy(*key).agg(
        agg_func(build_version_struct(feed, key)).alias("version")
    )
    return selected.select(
        [name if name in key else f"version.{name}" for name in feed.columns]
    )


def get_latest_versions(feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest version of each key by arrival order."""
    return pick_version(feed, key, F.max)


def compute_version_deltas(
    existing: DataFrame | None,
    incoming: DataFrame,
    key: Sequence[str],
    agg_func: Callable[[Column], Column] = F.max,
) -> DataFrame:
    """Return the version changes caused by ``incoming``, for updating sums incrementally.

    A newly selected version has ``sign`` 1, and the version it supersedes has -1. Duplicates and
    versions that don't supersede the existing one produce no rows.
    """
    if existing is None:
        return pick_version(incoming, key, agg_func).withColumn("sign", lit(1))
    combined = existing.withColumn("_stored", lit(True)).unionByName(
        incoming, allowMissingColumns=True
    )
    version = build_version_struct(incoming, key)
    changed = (
        combined.groupBy(*key)
        .agg(
            agg_func(version).alias("new"),
            agg_func(when(col("_stored"), version)).alias("old"),
        )
        .filter("NOT new <=> old")
    )
    deltas = changed.selectExpr(*key, "stack(2, 1, new, -1, old) AS (sign, version)")
    return deltas.filter(isnotnull("version")).select(*key, "version.*", "sign")
