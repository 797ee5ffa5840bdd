"""Hot key detection and skew-aware joins.

A house account, the orders without a customer or one oversized order can be a third of a table.
Spark's adaptive query execution handles such skew only in some plan shapes, so joins from a large
table to its parent tables use ``skew_join``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillroll.session import shuffle_partitions

_ROW_GROUP_BYTES = 128 * 2**20
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
# A hot key's salt buckets hash to arbitrary partitions, so they must be small to spread evenly.
_SPLITS_PER_PARTITION = 16


@dataclass(frozen=True)
class HotKeys:
    """A predicate for rows with hot keys (``matches``) and the salt bucket count (``pieces``)."""

    matches: Column
    pieces: int


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which tends to be too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a stored table before work that costs far more than a shuffle, such as parsing.

    Parquet splits only at row group boundaries, so this applies to tables with fewer row groups
    than half the cores: below half a terabyte on 8,000 cores. Other tables are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_files = len(df.inputFiles())
    num_row_groups = max(num_files, estimate_size_bytes(df) // _ROW_GROUP_BYTES)
    return (
        df.repartition(num_cores)
        if num_files and 2 * num_row_groups < num_cores
        else df
    )


def partial_merge_key(spark: SparkSession) -> Column:
    """Return an extra grouping key to merge large sketches in two stages instead of in one task."""
    return spark_partition_id() % math.isqrt(shuffle_partitions(spark))


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys | None:
    """Sample ``df`` to find keys with more rows than an average shuffle partition.

    This only selects the execution strategy. A bad estimate affects performance, not correctness.
    """
    key_hash = xxhash64(*key)
    sample = df.select(key_hash.alias("fingerprint")).sample(_SAMPLE_FRACTION, seed=0)
    counts_df = (
        sample.rollup("fingerprint").count().orderBy(desc("count"), "fingerprint")
    )
    # There are always fewer hot keys than partitions, so the limit has room for the rollup total.
    num_partitions = max(shuffle_partitions(df.sparkSession), 8)
    counts = dict(counts_df.limit(num_partitions).collect())
    rows_per_partition = counts.pop(None, 0) / num_partitions
    threshold = max(rows_per_partition, _MIN_SAMPLED_ROWS)
    hot_hashes = [value for value, count in counts.items() if count > threshold]
    if not hot_hashes:
        return None
    num_salts = math.ceil(
        _SPLITS_PER_PARTITION * max(counts.values()) / rows_per_partition
    )
    return HotKeys(key_hash.isin(hot_hashes), num_salts)


def skew_join(
    df: DataFrame,
    parents: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    base: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``parents``, which has few rows per key (inner, left, semi or anti join).

    Spark broadcasts a side that is small enough. Otherwise hot keys are salted across many tasks
    and only their parent rows are replicated, once per salt. If ``df`` is the result of other
    joins, pass the source table of its join keys as ``base`` so that only that table is sampled.
    """
    key = [on] if isinstance(on, str) else list(on)
    base = df if base is None else base
    hot = (
        None
        if is_broadcastable(parents) or is_broadcastable(base)
        else find_hot_keys(base, key)
    )
    if hot is None:
        return df.join(parents, key, how)
    # The salt must be deterministic across task retries, which rules out random numbers and
    # computed floats or arrays. The partition id is included so even identical rows spread out.
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    salt = pmod(F.hash(spark_partition_id(), *integer_cols), lit(hot.pieces))
    max_salt = when(hot.matches, hot.pieces - 1).otherwise(0)
    salted = df.withColumn("_salt", when(hot.matches, salt).otherwise(0))
    replicated = parents.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def flag_matches(
    df: DataFrame,
    keys: DataFrame,
    on: str | Sequence[str],
    flag_col: str,
    base: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows with a match in ``keys``, which is unique by key."""
    key = [on] if isinstance(on, str) else list(on)
    joined = skew_join(
        df, keys.select(*key, lit(True).alias(flag_col)), key, "left", base
    )
    return joined.select(*df.columns, isnotnull(flag_col).alias(flag_col))


def prefilter_by_batch(existing: DataFrame, batch: DataFrame, *key: str) -> DataFrame:
    """Filter ``existing`` to the keys of a small batch before any shuffle.

    This is only an optimization. If the batch is too large to broadcast, all rows are returned.
    """
    if is_broadcastable(existing) or not is_broadcastable(batch.select(*key)):
        return existing
    return existing.join(batch.select(*key), list(key), "semi")
