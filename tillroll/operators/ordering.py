"""Row numbering, running totals and rankings that avoid processing a large group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    floor,
    lag,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillroll.functions.ranges import array_literal
from tillroll.operators.skew import find_hot_keys
from tillroll.session import shuffle_partitions
from tillroll.sources.scratch import materialize


def next_id(df: DataFrame, key: str) -> int:
    """Return the maximum ``key`` plus one, or 1 if ``df`` is empty."""
    return (df.agg(F.max(key)).first()[0] or 0) + 1


def assign_keys(
    df: DataFrame, key: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Add ``key`` with consecutive ids from ``start``, in ascending ``order_by`` order.

    If ``order_by`` has no ties, the result doesn't depend on how ``df`` is partitioned.
    """
    return number_sorted_rows(df.orderBy(*order_by), key, start)


def number_sorted_rows(df: DataFrame, key: str, start: int = 1) -> DataFrame:
    """Add ``key`` with consecutive ids from ``start`` to a DataFrame sorted with ``orderBy``.

    Each partition is numbered independently, then offset using per-partition row counts. The rows
    are materialized before counting, so recomputation after an executor loss can't change them.
    """
    return close_gaps(materialize(number_by_partition(df, key)), key, start)


def number_by_partition(df: DataFrame, key: str) -> DataFrame:
    """Add increasing ids with gaps between partitions (step 1 of ``number_sorted_rows``)."""
    id_cols = {"_range": spark_partition_id(), key: monotonically_increasing_id()}
    return df.withColumns(id_cols)


def close_gaps(numbered: DataFrame, key: str, start: int) -> DataFrame:
    """Make materialized ``number_by_partition`` ids consecutive (``number_sorted_rows`` step 2)."""
    range_stats = sorted(
        numbered.groupBy("_range").agg(F.min(key), F.count("*")).collect()
    )
    offsets = [0] * (range_stats[-1]["_range"] + 1 if range_stats else 1)
    for partition_id, min_id, count in range_stats:
        offsets[partition_id] = start - min_id
        start += count
    offset = array_literal(offsets)[col("_range")]
    return numbered.withColumn(key, col(key) + offset).drop("_range")


def top_k(df: DataFrame, measure: str, tie_breaker: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by descending ``measure``, then ascending ``tie_breaker``."""
    return df.orderBy(desc(measure), tie_breaker).limit(k)


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], measure: str, tie_breaker: str, k: int
) -> DataFrame:
    """Return the ``top_k`` rows of each group, with their rank in ``place``.

    For ``k`` up to 1,000, Spark applies the per-group limit within each task before the shuffle.
    """
    rank_window = Window.partitionBy(*group_by).orderBy(desc(measure), tie_breaker)
    return df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= k
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], num_tiles: int
) -> dict[str, list[int]]:
    """Return the ``num_tiles - 1`` exact quantile cut points of each integer column.

    Cut point ``i`` is the smallest value with at least ``i / num_tiles`` of rows at or below it.
    Rows are first counted per value. Cumulative counts are then computed within buckets of 65,536
    values and across bucket totals, so no task sorts a whole column. Empty input gives empty lists.
    """
    values = df.unpivot([], list(columns), "name", "value")
    bucket = floor(col("value") / 2**16).alias("band")
    counts = values.groupBy("name", bucket, "value").count()
    column_window = Window.partitionBy("name")
    buckets = counts.groupBy("name", "band").agg(F.sum("count").alias("rows"))
    buckets = buckets.withColumns(
        {
            "below": F.sum("rows").over(column_window.orderBy("band")) - col("rows"),
            "total": F.sum("rows").over(column_window),
        }
    )
    cumsum = F.sum("count").over(Window.partitionBy("name", "band").orderBy("value"))
    ranked = counts.join(buckets, ["name", "band"]).withColumn(
        "reached", col("below") + cumsum
    )
    cut_points = [
        expr(f"min(value) FILTER (WHERE reached * {num_tiles} >= total * {i})")
        for i in range(1, num_tiles)
    ]
    quantiles = dict(ranked.groupBy("name").agg(array(*cut_points)).collect())
    return {column: quantiles.get(column, []) for column in columns}


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals and previous-row (lag) values within each ordered group.

    ``totals`` and ``previous`` map output columns to source columns. None of the referenced
    columns may contain nulls, and ``order_by`` must be unique within a group.

    Non-skewed groups use a plain window. Hot keys use ``with_running_totals_by_range``.
    """
    totals, previous = totals or {}, previous or {}
    hot = find_hot_keys(df, group_by)
    if hot is None:
        return _add_window_columns(df, group_by, order_by, totals, previous)

    non_skewed = _add_window_columns(
        df.filter(~hot.matches), group_by, order_by, totals, previous
    )
    skewed = with_running_totals_by_range(
        df.filter(hot.matches), group_by, order_by, totals=totals, previous=previous
    )
    return non_skewed.union(skewed.select(_cast_to_schema(non_skewed)))


def with_running_totals_by_range(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``with_running_totals`` for groups of any size, using range partitioning.

    Ranges are processed in parallel, then adjusted with the totals and last row of the preceding
    ranges. If ``group_by`` is empty, the whole table is treated as one group.
    """
    totals, previous = totals or {}, previous or {}
    partitioned = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *group_by, *order_by
    )
    ranges = materialize(partitioned.withColumn("_range", spark_partition_id()))
    keys = [*group_by, "_range"]
    offsets = _compute_range_offsets(ranges, group_by, order_by, totals, previous)
    adjusted_cols = {
        name: col(name) + zeroifnull(f"_carried.{name}") for name in totals
    }
    adjusted_cols |= {name: coalesce(name, f"_carried.{name}") for name in previous}
    windowed = _add_window_columns(ranges, keys, order_by, totals, previous).join(
        offsets, keys
    )
    return windowed.withColumns(adjusted_cols).drop("_range", "_carried")


def _add_window_columns(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    window_cols = {
        name: F.sum(column).over(running_window) for name, column in totals.items()
    }
    window_cols |= {name: lag(column).over(window) for name, column in previous.items()}
    return df.withColumns(window_cols)


def _compute_range_offsets(
    ranges: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Return the preceding ranges' totals and last values as ``_carried``, per group and range."""
    summaries = ranges.groupBy(*group_by, "_range").agg(
        *(F.sum(column).alias(name) for name, column in totals.items()),
        *(
            max_by(column, struct(*order_by)).alias(name)
            for name, column in previous.items()
        ),
    )
    window = Window.partitionBy(*group_by).orderBy("_range")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in totals),
        *(lag(name).over(window).alias(name) for name in previous),
    )
    return summaries.select(*group_by, "_range", offsets.alias("_carried"))


def _cast_to_schema(df: DataFrame) -> list:
    return [col(field.name).cast(field.dataType) for field in df.schema]
