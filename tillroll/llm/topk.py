"""Exact top-k search by inner product on a bit-sliced index.

An index block stores each attribute of its rows as bitmaps, one per bit position. A query sums
shifted copies of these bitmaps, 64 rows per machine word, producing bit-sliced scores. The top
rows are then selected by scanning from the most significant bit downward (Rinfret, O'Neil and
O'Neil, "Bit-sliced index arithmetic", SIGMOD 2001).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
)

from tillroll.operators.ordering import number_sorted_rows, top_k_per_group
from tillroll.sources.scratch import materialize

_INDEX_SCHEMA = "ids array<bigint>, lowest array<bigint>, digits int, slices binary"
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
# Approximate number of index blocks and queries per task, regardless of input size.
_BLOCKS_PER_TASK = 16
_QUERIES_PER_TASK = 4096
# Queries are batched until their bitmaps total this many 64-bit words.
_WORD_BATCH_SIZE = 512


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    scale: float = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the inner product after ``quantise``, which also drops invalid rows. Ties are
    broken by the smaller id, and rows with the query's own id are excluded. Shorter vectors are
    zero-padded. Duplicate queries are deduplicated, while duplicate candidates each get a rank.
    Other columns are ignored, and empty input returns no rows. Raises an error if a returned
    score overflows 64 bits.
    """
    index = build_index(quantise(vectors, scale, id_column, vector_column))
    return search(index, quantise(queries, scale, id_column, vector_column), k)


def quantise(
    vectors: DataFrame, scale: float, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``id`` and ``attributes``, which holds floor(scale * x) for each vector component x.

    Rows are dropped if the id, the vector or any component is null, or if a scaled component is
    non-finite or overflows a 64-bit integer.
    """
    scaled = transform(vector_column, lambda x: x.cast("double") * scale)
    scaled_df = vectors.select(
        col(id_column).cast("bigint").alias("id"), scaled.alias("scaled")
    )
    is_valid = col("id").isNotNull() & forall("scaled", lambda x: F.abs(x) < 2.0**63)
    return scaled_df.filter(is_valid).select(
        "id", transform("scaled", lambda x: floor(x)).alias("attributes")
    )


def build_index(quantised_df: DataFrame, block_rows: int = 10_000) -> DataFrame:
    """Build a materialized index with a numbered row per block of up to ``block_rows`` vectors."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), block_rows):
                yield _index_block(batch.slice(offset, block_rows).sort_by("id"))

    return number_sorted_rows(
        quantised_df.mapInArrow(build_blocks, _INDEX_SCHEMA), "block_no", start=0
    )


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search a reusable index for the top ``k`` matches of each quantised query.

    Both sides are split into buckets of bounded size, and each pair of buckets is one task.
    Neither side is broadcast, and each task emits at most ``k`` rows per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(queries.distinct())
    num_blocks = index.count()
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    num_query_buckets = max(math.ceil(queries.count() / _QUERIES_PER_TASK), 1)
    num_index_buckets = max(
        math.ceil(num_blocks / _BLOCKS_PER_TASK),
        min(num_blocks, parallelism // num_query_buckets),
        1,
    )

    def replicate_to_tasks(
        df: DataFrame, first_task: Column, step: int, num_replicas: int
    ) -> DataFrame:
        task_ids = explode(
            sequence(first_task, first_task + step * (num_replicas - 1), lit(step))
        )
        replicated_df = df.withColumn("task", task_ids)
        return replicated_df.repartitionById(
            num_index_buckets * num_query_buckets, "task"
        ).groupBy("task")

    def search_cogroup(block_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        return _search_blocks(block_rows, query_rows, k)

    index_bucket = (col("block_no") % num_index_buckets).cast("int")
    query_bucket = pmod(F.hash("id"), lit(num_query_buckets))
    matches_df = (
        replicate_to_tasks(
            index, index_bucket * num_query_buckets, 1, num_query_buckets
        )
        .cogroup(
            replicate_to_tasks(
                queries, query_bucket, num_query_buckets, num_index_buckets
            )
        )
        .applyInArrow(search_cogroup, _MATCH_SCHEMA)
    )
    top_k_df = top_k_per_group(matches_df, ["query_id"], "score", "vec_id", k)
    return top_k_df.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _index_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Build one index block, offsetting each attribute by its minimum so slices are unsigned."""
    attributes = _to_matrix(rows["attributes"])
    min_values = attributes.min(axis=0)
    deltas = (attributes - min_values).view(np.uint64).T
    bit_width = int(deltas.max(initial=0)).bit_length()
    slices = b"".join(
        _pack_bitmaps(deltas >> bit & 1 == 1).tobytes() for bit in range(bit_width)
    )
    return pa.record_batch(
        {
            "ids": pa.array([rows["id"].to_numpy()], pa.list_(pa.int64())),
            "lowest": pa.array([min_values], pa.list_(pa.int64())),
            "digits": pa.array([bit_width], pa.int32()),
            "slices": pa.array([slices], pa.binary()),
        }
    )


def _search_blocks(blocks: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    query_ids = queries["id"].to_numpy()
    weights = _to_matrix(queries["attributes"])
    top_k = np.empty((3, 0), np.int64)
    for block_idx in range(len(blocks)):
        (block,) = blocks.slice(block_idx, 1).to_pylist()
        top_k = np.hstack([top_k, *_search_block(block, query_ids, weights, k)])
        top_k = top_k[:, np.lexsort([top_k[1], ~top_k[2], top_k[0]])]
        top_k = top_k[
            :, np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) < k
        ]
    return pa.table(list(top_k), names=["query_id", "vec_id", "score"])


def _search_block(
    block: dict, query_ids: np.ndarray, weights: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield the query ids, row ids and scores of each query's top ``k`` rows in one block."""
    ids = np.array(block["ids"])
    min_values = np.array(block["lowest"], object)
    bit_width = block["digits"]
    num_words = math.ceil(len(ids) / 64)
    shared_dims = min(len(min_values), weights.shape[1])
    slices = np.frombuffer(block["slices"], np.uint64).reshape(
        bit_width, len(min_values), num_words
    )
    slices = slices[:, :shared_dims]
    min_values = min_values[:shared_dims]
    weights = weights[:, :shared_dims]
    # Negative weights use the complemented slices; an all-zero attribute pads shorter sums.
    operands = np.concatenate(
        [slices, ~slices, np.zeros((bit_width, 1, num_words), np.uint64)], axis=1
    )

    batch_size = math.ceil(_WORD_BATCH_SIZE / num_words)
    for start in range(0, len(query_ids), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        batch_weights = weights[start : start + batch_size]
        total = _weighted_sum(operands, batch_weights)
        query_idx, row_idx = _select_top(
            total, _pack_bitmaps(ids != batch_ids[:, None]), k
        )
        base_values = np.where(
            batch_weights < 0, min_values + (2**bit_width - 1), min_values
        )
        scores = (base_values * batch_weights.astype(object)).sum(axis=1)[query_idx]
        for bit, bitmap in enumerate(total):
            score_bits = (
                bitmap.view(np.uint8)[query_idx, row_idx // 8] >> row_idx % 8 & 1
            )
            scores += score_bits.astype(object) << bit
        yield np.stack([batch_ids[query_idx], ids[row_idx], scores.astype(np.int64)])


def _weighted_sum(operands: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Compute each query's bit-sliced scores by shift-and-add, least significant bit first."""
    bit_width = len(operands)
    num_attributes = weights.shape[1]
    operand_idx = np.arange(num_attributes) + num_attributes * (weights < 0)
    magnitudes = np.abs(weights)
    terms = []
    for shift in range(int(magnitudes.max(initial=0)).bit_length()):
        is_set = magnitudes >> shift & 1 == 1
        sorted_idx = np.sort(np.where(is_set, operand_idx, 2 * num_attributes), axis=1)
        terms.append(sorted_idx[:, : is_set.sum(axis=1).max()].T)

    total, carries = [], []
    for bit in count():
        addends = carries + [
            operands[bit - shift].take(term, axis=0)
            for shift, term in enumerate(terms)
            if 0 <= bit - shift < bit_width
        ]
        if not addends:
            return total
        bitmap, carries = _sum_bitmaps(np.concatenate(addends))
        total.append(bitmap)


def _sum_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add one bit position's bitmaps in place with full adders; return the sum bit and carries."""
    carries = []
    while third := len(bitmaps) // 3:
        a = bitmaps[:third]
        b = bitmaps[third : 2 * third]
        c = bitmaps[2 * third : 3 * third]
        carry = a & b
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        c ^= a
        carries.append(carry)
        bitmaps = bitmaps[2 * third :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps, axis=0), carries


def _select_top(
    total: list[np.ndarray], eligible: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query and row indices of each query's top ``k`` eligible rows."""
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in reversed(total):
        candidates = selected | tied & bitmap
        within_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, candidates, selected)
        tied = tied & np.where(within_k, ~bitmap, bitmap)
    # The remaining rows have equal scores. They are sorted by id, so ties go to the smallest ids.
    selected = _unpack_bitmaps(selected)
    tied = _unpack_bitmaps(tied)
    num_remaining = k - selected.sum(axis=1, keepdims=True)
    return np.nonzero(
        selected | tied & (tied.cumsum(axis=1, dtype=np.int32) <= num_remaining)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(flags), 64 * math.ceil(flags.shape[1] / 64)), bool)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)
