"""Connected components for graphs with arbitrarily long paths and high-degree vertices."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from tillroll.operators.skew import skew_join
from tillroll.sources.scratch import materialize, temporary_tables

# Arrow batches buffered per task: one million edges at Spark's default batch size.
_MAX_BUFFERED_BATCHES = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``vertex`` in the edge list (``a``, ``b``) with its ``component``.

    A component is identified by one of its vertices. Each iteration assigns new random ranks,
    merges each vertex into the minimum-rank vertex known to be connected to it, and continues on
    the contracted graph. The graph shrinks geometrically, so the number of iterations is
    logarithmic in component size (Bögeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020).
    """
    with temporary_tables(edges_df.sparkSession) as checkpoint:
        edges_df, mappings = checkpoint(edges_df.select("a", "b")), []
        for iteration in count():
            mappings.append(checkpoint(_merge_neighbours(edges_df, iteration)))
            edges_df = checkpoint(_contract_edges(edges_df, mappings[-1]))
            if edges_df.isEmpty():
                break

        labels_df = mappings.pop()
        for mapping_df in reversed(mappings):
            lookup_df = labels_df.selectExpr(
                "vertex AS component", "component AS merged_into"
            )
            joined_df = skew_join(mapping_df, lookup_df, "component", "left")
            component = coalesce("merged_into", "component").alias("component")
            labels_df = checkpoint(joined_df.select("vertex", component))
        return materialize(labels_df)


def _merge_neighbours(edges_df: DataFrame, iteration: int) -> DataFrame:
    # Nested so it is serialized with the task and executors don't need this package installed.
    def label_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            a, b, rank_a, rank_b = map(np.asarray, pa.Table.from_batches(chunk).columns)
            vertices, first_idx, inverse = np.unique(
                np.r_[a, b], return_index=True, return_inverse=True
            )
            ranks = np.r_[rank_a, rank_b][first_idx]
            rank_order = np.argsort(ranks, kind="stable")
            left, right = np.split(np.argsort(rank_order)[inverse], 2)
            roots = np.arange(len(vertices))
            while (roots[left] != roots[right]).any():
                edge_roots = roots[left], roots[right]
                np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
            vertices = vertices[rank_order]
            ranks = ranks[rank_order]
            columns = {
                "vertex": vertices,
                "component": vertices[roots],
                "rank": ranks[roots],
            }
            yield pa.RecordBatch.from_pydict(columns)

    # Keep the existing partitioning so a high-degree vertex's edges stay spread across tasks.
    ranked_df = edges_df.select(
        "a",
        "b",
        *(
            xxhash64(lit(iteration), endpoint).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ),
    )
    candidates_df = ranked_df.mapInArrow(
        label_local_components, "vertex bigint, component bigint, rank bigint"
    )
    return candidates_df.groupBy("vertex").agg(
        min_by("component", "rank").alias("component")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    labelled_df = edges_df
    for endpoint in "ab":
        labels_df = mapping_df.selectExpr(
            f"vertex AS {endpoint}", f"component AS new_{endpoint}"
        )
        labelled_df = skew_join(labelled_df, labels_df, endpoint, base=edges_df)
    cross_edges_df = labelled_df.filter("new_a != new_b")
    return cross_edges_df.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
