"""Market basket analysis on orders represented as sets of menu items."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    collect_set,
    explode,
    sort_array,
)

from tillroll.operators import union_all
from tillroll.operators.skew import skew_join
from tillroll.sources.scratch import materialize, temporary_tables

# Arrow batches buffered per task: 100,000 baskets at Spark's default batch size.
_MAX_BUFFERED_BATCHES = 10


def filter_purchases(lines_df: DataFrame) -> DataFrame:
    """Keep order lines with a positive quantity, excluding cancellations and returns."""
    return lines_df.filter("quantity > 0")


def collect_item_sets(lines_df: DataFrame, group_col: str = "order_id") -> DataFrame:
    """Collect the distinct items for each ``group_col`` value into a sorted ``item_ids`` array.

    Items are deduplicated before the shuffle, so set size is bounded by the menu size regardless
    of the number of lines in the group.
    """
    return lines_df.groupBy(group_col).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def count_cooccurrences(baskets_df: DataFrame) -> DataFrame:
    """Count the sorted ``item_ids`` sets that contain both ``item_a`` and ``item_b``.

    Pairs satisfy ``item_a <= item_b``; when equal, ``together`` is that item's basket count.
    Baskets are never exploded into pairs. For one item at a time, each task counts the subsequent
    items across its baskets and emits only those counts: the "stripes" method of Lin and
    Dyer, "Data-Intensive Text Processing with MapReduce", 2010.
    """

    # Nested so it is serialized with the task and executors don't need this package installed.
    def count_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := [
            batch.column(0) for batch in islice(batches, _MAX_BUFFERED_BATCHES)
        ]:
            baskets = pa.concat_arrays(chunk)
            sizes = baskets.value_lengths().to_numpy()
            items, codes = np.unique(baskets.flatten().to_numpy(), return_inverse=True)
            basket_ends = np.repeat(np.cumsum(sizes), sizes)
            positions = np.split(
                np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))
            )
            for item, starts in zip(items, positions, strict=False):
                lengths = basket_ends[starts] - starts
                offsets = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
                stripe = np.bincount(codes[offsets + np.arange(len(offsets))])
                nonzero = np.flatnonzero(stripe)
                yield pa.RecordBatch.from_arrays(
                    [np.full(len(nonzero), item), items[nonzero], stripe[nonzero]],
                    ["item_a", "item_b", "together"],
                )

    schema = "item_a bigint, item_b bigint, together bigint"
    stripes_df = baskets_df.select("item_ids").mapInArrow(count_stripes, schema)
    return stripes_df.groupBy("item_a", "item_b").agg(
        F.sum("together").alias("together")
    )


def find_frequent_itemsets(baskets_df: DataFrame, min_count: int) -> DataFrame:
    """Return itemsets (``item_ids``) with a support count (``together``) of at least ``min_count``.

    Itemsets grow by one item per iteration. Each projected row represents the baskets that share a
    frequent ``prefix`` and the same frequent extensions (``later``), so the row count drops quickly
    (Agarwal, Aggarwal and Prasad, "A Tree Projection Algorithm for Generation of Frequent Item
    Sets", 2001). Spark's FP-growth would instead shuffle all baskets of a popular item to one task.
    """
    pairs_df = materialize(
        count_cooccurrences(baskets_df).filter(col("together") >= min_count)
    )
    results = [
        pairs_df.selectExpr(
            "array_distinct(array(item_a, item_b)) AS item_ids", "together"
        )
    ]
    level_df = pairs_df.filter("item_a < item_b").selectExpr(
        "array(item_a) AS prefix", "item_b AS item"
    )
    projected_df = baskets_df.selectExpr(
        "array()::array<bigint> AS prefix", "item_ids AS later", "1L AS sets"
    )
    with temporary_tables(baskets_df.sparkSession) as checkpoint:
        while True:
            extensions_df = level_df.groupBy("prefix").agg(
                collect_list("item").alias("partners")
            )
            extensions_df = extensions_df.filter("size(partners) > 1")
            if extensions_df.isEmpty():
                return union_all(results)
            projected_df = checkpoint(
                skew_join(_extend_prefixes(projected_df), extensions_df, "prefix")
                .withColumn("later", array_intersect("later", "partners"))
                .filter("size(later) > 1")
                .groupBy("prefix", "later")
                .agg(F.sum("sets").alias("sets"))
            )
            level_df = materialize(
                _extend_prefixes(projected_df)
                .withColumn("item", explode("later"))
                .groupBy("prefix", "item")
                .agg(F.sum("sets").alias("together"))
                .filter(col("together") >= min_count)
            )
            results.append(
                level_df.selectExpr(
                    "array_append(prefix, item) AS item_ids", "together"
                )
            )


def _extend_prefixes(df: DataFrame) -> DataFrame:
    """Emit one row per ``later`` item except the last, moving that item into ``prefix``."""
    exploded_df = df.selectExpr("*", "posexplode(later) AS (at, item)").filter(
        "at + 1 < size(later)"
    )
    return exploded_df.selectExpr(
        "array_append(prefix, item) AS prefix",
        "slice(later, at + 2, size(later)) AS later",
        "sets",
    )
