"""Group and deduplicate near-duplicate texts using SimHash fingerprints.

Similar texts share most shingles, so the bitwise majority vote over their shingle hashes differs in
few bits (Charikar, "Similarity estimation techniques from rounding algorithms", STOC 2002). Texts
are read once; after that each document is represented by an id and an 8-byte fingerprint, and each
distinct fingerprint is searched only once.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, xxhash64

from tillroll.llm.batches import add_kernel_columns
from tillroll.llm.columns import (
    join_rows_by_key,
    null_safe_key,
    sanitize_text,
    unpack_columns,
)
from tillroll.llm.gray_index import link_fingerprints
from tillroll.operators.components import connected_components
from tillroll.operators.skew import skew_join
from tillroll.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def add_simhash(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, text_column: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` of each full text, without a shuffle.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes, counting duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle; null texts and texts without words hash to zero.
    """
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    return add_kernel_columns(
        docs, sanitize_text(text_column), lambda: kernel, "fingerprint bigint"
    )


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    forms a group. ``component_id`` is the group's smallest id, and is null only if all its ids are
    null. Texts without words are grouped like any other duplicates, and duplicate rows are
    preserved. Other columns are ignored, and empty input returns no rows.
    """
    keyed_df = docs.select(col(id_column).alias("key"), col(text_column).alias("text"))
    fingerprints_df, distinct_df = _group_by_fingerprint(
        keyed_df, shingle_words, max_distance
    )
    component_ids_df = distinct_df.select(
        "fingerprint", col("leader").alias("component_id")
    )
    grouped_df = skew_join(fingerprints_df, component_ids_df, "fingerprint")
    return grouped_df.select(col("key").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` group, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Exactly one row is kept even if
    it has exact duplicates, and singleton groups are always kept. Empty input returns no rows.
    """
    key = null_safe_key(isnull(id_column), id_column, xxhash64(text_column))
    keyed_df = docs.select(key.alias("key"), col(text_column).alias("text"))
    _, distinct_df = _group_by_fingerprint(keyed_df, shingle_words, max_distance)
    return unpack_columns(
        join_rows_by_key(docs, key, distinct_df.filter("key = leader").select("key"))
    )


def _group_by_fingerprint(
    keyed_df: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints and the distinct fingerprints.

    Each distinct fingerprint has its minimum ``key`` and its component's minimum key, ``leader``.
    """
    fingerprints_df = materialize(
        add_simhash(keyed_df, shingle_words=shingle_words).drop("text")
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components_df = connected_components(link_fingerprints(distinct_df, max_distance))
    linked_df = components_df.withColumnRenamed("vertex", "fingerprint")
    by_component = distinct_df.join(linked_df, "fingerprint").groupBy("component")
    canonical_keys_df = skew_join(
        linked_df, by_component.agg(F.min("key").alias("leader")), "component"
    )
    canonical_key = coalesce("leader", "key")
    return fingerprints_df, distinct_df.join(
        canonical_keys_df, "fingerprint", "left"
    ).withColumn("leader", canonical_key)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray]:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in zip(bits, texts.cast(pa.large_binary()).to_pylist(), strict=True):
        words = text.lower().split()
        shifted_words = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
            hash_bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            bit_counts += hash_bits.sum(axis=0, dtype=np.uint16)
            num_shingles += len(batch)
        row[:] = 2 * bit_counts > num_shingles
    return {"fingerprint": np.packbits(bits, bitorder="little").view("<i8")}
