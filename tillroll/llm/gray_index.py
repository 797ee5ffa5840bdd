"""Link 64-bit fingerprints within a small Hamming distance using a hierarchical Gray-order index.

Neighbours in Gray order share many bits, even at boundaries where binary order flips them all.
The sorted fingerprints are therefore grouped into a tree of nodes. Each node stores a ``mask`` of
the bits shared by all its members and their ``pattern``. Masks only grow with depth, so the
distance between two nodes never decreases, and once it exceeds the threshold all their descendant
pairs are pruned together (Tang et al., "Efficient processing of Hamming-distance-based
similarity-search queries over MapReduce", EDBT 2015).

For any close pair, one 32-bit half differs by at most half the maximum distance. So there are two
indexes, each sorted by one half first and applying that tighter bound, which prunes far earlier.

Tree levels above the blocks are DataFrames that Spark traverses with joins. The levels within a
pair of blocks are traversed by a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
)

from tillroll.operators.ordering import assign_keys
from tillroll.session import run_concurrently, shuffle_partitions
from tillroll.sources.scratch import materialize

_SMALLEST_BLOCK, _LARGEST_BLOCK = 2**12, 2**20
_HALF_BITS = 32
_TABLE_FAN_OUT = 16
_TASK_FAN_OUT = 4
_NODE_PAIR_BATCH_SIZE = 2**12


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, block_size: int | None = None
) -> DataFrame:
    """Return edges ``a``, ``b`` spanning the connected components at ``max_distance`` bits.

    ``fingerprints_df`` must be materialized and unique on ``fingerprint``. Each task returns a
    spanning forest, so a dense cluster costs one edge per member rather than one per pair. Blocks
    are split by row count, which also splits dense clusters; block size does not affect components.
    """
    spark = fingerprints_df.sparkSession
    num_rows = fingerprints_df.count()
    if block_size is None:
        rows_per_core = math.ceil(num_rows / spark.sparkContext.defaultParallelism)
        block_size = min(max(rows_per_core, _SMALLEST_BLOCK), _LARGEST_BLOCK)

    def find_edges(fingerprint: Column) -> DataFrame:
        blocks_df = _split_into_blocks(
            fingerprints_df.select(fingerprint.alias("fingerprint")), block_size
        )
        return _link_blocks(
            materialize(blocks_df), math.ceil(num_rows / block_size), max_distance
        )

    high_edges_df, low_edges_df = run_concurrently(
        spark,
        lambda: find_edges(col("fingerprint")),
        lambda: find_edges(_swap_halves("fingerprint")),
    )
    return high_edges_df.union(
        low_edges_df.select(_swap_halves("a"), _swap_halves("b"))
    )


def with_gray_rank(fingerprints_df: DataFrame) -> DataFrame:
    """Add ``rank``, a sort key for each ``fingerprint``'s position in the reflected Gray code."""
    ranked_df = fingerprints_df.withColumn("rank", col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked_df = ranked_df.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return ranked_df.withColumn("rank", expr("rank ^ shiftleft(1L, 63)"))


def find_candidate_block_pairs(
    blocks_df: DataFrame, num_blocks: int, max_distance: int
) -> DataFrame:
    """Return the node pairs ``left`` <= ``right`` that are not pruned at this level or above."""
    nodes_df = blocks_df.select("node", "pattern", "mask")
    if num_blocks <= _TABLE_FAN_OUT:
        pairs_df = blocks_df.sparkSession.range(1, numPartitions=1).selectExpr(
            "id left", "id right"
        )
    else:
        parents_df = nodes_df.groupBy(
            expr(f"node DIV {_TABLE_FAN_OUT}").alias("node")
        ).agg(
            bit_and("pattern").alias("pattern"),
            expr("bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern))").alias("mask"),
        )
        pairs_df = find_candidate_block_pairs(
            parents_df, math.ceil(num_blocks / _TABLE_FAN_OUT), max_distance
        )

    for side in ("left", "right"):
        first_child = col(side) * _TABLE_FAN_OUT
        children_df = pairs_df.withColumn(
            side, explode(sequence(first_child, first_child + _TABLE_FAN_OUT - 1))
        )
        pairs_df = children_df.join(
            nodes_df.toDF(side, f"{side}_pattern", f"{side}_mask"), side
        )
    diff_bits = expr("(left_pattern ^ right_pattern) & left_mask & right_mask")
    return pairs_df.filter(
        (col("left") <= col("right"))
        & (bit_count(shiftrightunsigned(diff_bits, _HALF_BITS)) <= max_distance // 2)
        & (bit_count(diff_bits) <= max_distance)
    ).select("left", "right")


def _swap_halves(column: str) -> Column:
    return shiftleft(column, _HALF_BITS).bitwiseOR(
        shiftrightunsigned(column, _HALF_BITS)
    )


def _link_blocks(blocks_df: DataFrame, num_blocks: int, max_distance: int) -> DataFrame:
    def link_block_pair(pair: pa.Table) -> pa.Table:
        members = [block.values.to_numpy() for block in pair.sort_by("node")["members"]]
        return _spanning_forest(members, max_distance)

    return (
        find_candidate_block_pairs(blocks_df, num_blocks, max_distance)
        .withColumn("node", explode(array_distinct(array("left", "right"))))
        .join(blocks_df.select("node", "members"), "node")
        .repartition(shuffle_partitions(blocks_df.sparkSession), "left", "right")
        .groupBy("left", "right")
        .applyInArrow(link_block_pair, "a bigint, b bigint")
    )


def _split_into_blocks(fingerprints_df: DataFrame, block_size: int) -> DataFrame:
    ranked_df = with_gray_rank(fingerprints_df)
    numbered_df = assign_keys(ranked_df, "place", ["rank"], start=0)
    members = sort_array(collect_list(struct("place", "fingerprint")))["fingerprint"]
    return numbered_df.groupBy(expr(f"place DIV {block_size}").alias("node")).agg(
        bit_and("fingerprint").alias("pattern"),
        expr("~(bit_and(fingerprint) ^ bit_or(fingerprint))").alias("mask"),
        members.alias("members"),
    )


def _spanning_forest(blocks: list[np.ndarray], max_distance: int) -> pa.Table:
    """Return edges from each component's root to its other members, within one or two blocks."""
    fingerprints = np.concatenate(blocks)
    right_offset = len(fingerprints) - len(blocks[-1])
    roots = np.arange(len(fingerprints))
    edge_buffer = []
    num_buffered = 0
    for left, right in _find_close_pairs(blocks[0], blocks[-1], max_distance):
        edge_buffer.append(np.stack([left, right + right_offset]))
        num_buffered += len(left)
        if num_buffered > len(roots):
            roots = _union_sets(roots, np.hstack(edge_buffer))
            edge_buffer = []
            num_buffered = 0
    if edge_buffer:
        roots = _union_sets(roots, np.hstack(edge_buffer))
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table({"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]})


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of close pairs from two sorted blocks. A self-join yields each pair once.

    The traversal is depth-first, so few node pairs are held in memory however many pass pruning.
    """
    depth = 1
    while _TASK_FAN_OUT**depth < max(len(left), len(right)):
        depth += 1
    left_levels = _build_tree_levels(left, depth)
    right_levels = _build_tree_levels(right, depth)
    stack = [(depth - 1, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, left_nodes, right_nodes = stack.pop()
        left_count, left_patterns, left_masks = left_levels[level]
        right_count, right_patterns, right_masks = right_levels[level]
        diff_bits = left_patterns.take(left_nodes, 1)[:, None] ^ right_patterns.take(
            right_nodes, 1
        )
        if level:
            diff_bits &= left_masks.take(left_nodes, 1)[:, None]
            diff_bits &= right_masks.take(right_nodes, 1)
        candidates = np.flatnonzero(
            np.bitwise_count(diff_bits >> _HALF_BITS) <= max_distance // 2
        )
        candidates = candidates[
            np.bitwise_count(diff_bits.ravel()[candidates]) <= max_distance
        ]
        child_pairs, parent_idx = np.divmod(candidates, len(left_nodes))
        left_nodes = (
            left_nodes[parent_idx] * _TASK_FAN_OUT + child_pairs // _TASK_FAN_OUT
        )
        right_nodes = (
            right_nodes[parent_idx] * _TASK_FAN_OUT + child_pairs % _TASK_FAN_OUT
        )
        is_valid = (left_nodes < left_count) & (right_nodes < right_count)
        if left is right:
            is_valid &= left_nodes <= right_nodes if level else left_nodes < right_nodes
        left_nodes = left_nodes[is_valid]
        right_nodes = right_nodes[is_valid]
        for start in range(0, len(left_nodes), _NODE_PAIR_BATCH_SIZE):
            batch = slice(start, start + _NODE_PAIR_BATCH_SIZE)
            if level:
                stack.append((level - 1, left_nodes[batch], right_nodes[batch]))
            else:
                yield left_nodes[batch], right_nodes[batch]


def _build_tree_levels(
    fingerprints: np.ndarray, depth: int
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Build the levels bottom-up, each as a node count and patterns and masks grouped by parent."""
    patterns = fingerprints.view(np.uint64)
    masks, levels = ~np.zeros_like(patterns), []
    for _ in range(depth):
        num_nodes = len(patterns)
        patterns, masks = (
            np.pad(bits, (0, -num_nodes % _TASK_FAN_OUT), "edge")
            .reshape(-1, _TASK_FAN_OUT)
            .T.copy()
            for bits in (patterns, masks)
        )
        levels.append((num_nodes, patterns, masks))
        masks = np.bitwise_and.reduce(masks & ~(patterns ^ patterns[0]))
        patterns = patterns[0] & masks
    return levels


def _union_sets(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union the disjoint sets at the endpoints of each edge. A set's root is its smallest index."""
    while (endpoint_roots := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
