"""Byte-level byte-pair encoding (BPE): encode texts to token ids and decode them back.

Texts are split into pieces by ``pretokenize``. Each task encodes a distinct piece once and caches
the result; cache misses are merged in a vectorized batch. No shuffle is needed, and the ids match
tiktoken's output for the same ranks without special tokens.
"""

from __future__ import annotations

import base64
import heapq
from dataclasses import dataclass
from os import PathLike
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.llm.batches import (
    add_kernel_columns,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    share,
    to_binary_array,
)
from tillroll.llm.columns import sanitize_text
from tillroll.llm.pretokenize import PreTokenizer, build_char_class_table

_NO_MERGE = np.iinfo(np.int32).max
_CACHED_PIECES = 2**18
# Vectorized merging takes one pass per merge, so longer pieces use a heap instead.
_MAX_SHORT_PIECE_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary in which token ``n`` is ``data[offsets[n]:offsets[n + 1]]``.

    ``pairs`` holds the packed id pair of every valid token split, and ``merged`` that token's id.
    """

    data: np.ndarray
    offsets: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    kinds: np.ndarray


def read_vocabulary(path: str | PathLike) -> Vocabulary:
    """Read a rank file with one Base64 token and its rank per line. Only the driver needs it."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{path} lacks single bytes, so it cannot encode every text")
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)]
    )
    merges = {
        ranks[token[:i]] << 32 | ranks[token[i:]]: rank
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    }
    pairs = np.array(list(merges), np.int64)
    merged = np.array(list(merges.values()), np.int32)
    return Vocabulary(*to_byte_buffer(tokens), pairs, merged, build_char_class_table())


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets`` for each text, without truncation.

    Offsets are in UTF-8 bytes and map any token span back to the source text. Null and empty
    texts have no tokens. All rows are preserved, and duplicate texts get the same ids. Existing
    output columns are replaced, other columns are preserved, and empty input gives empty output.
    """
    get_vocabulary = share(docs.sparkSession, vocabulary)
    output_schema = "token_ids array<int>, token_offsets array<int>"
    return add_kernel_columns(
        docs,
        sanitize_text(text_column),
        lambda: Codec(get_vocabulary()).with_offsets,
        output_schema,
    )


def decode(
    rows: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column. A null list decodes to empty bytes.

    The output is binary because a token span may end mid-character. A list containing a null or
    out-of-vocabulary id decodes to null.
    """
    get_vocabulary = share(rows.sparkSession, vocabulary)
    ids = col(ids_column)
    return add_kernel_columns(
        rows, ids, lambda: Codec(get_vocabulary()).decode, "decoded binary"
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and their round-trip ``decoded`` bytes in a single pass, for auditing."""
    get_vocabulary = share(docs.sparkSession, vocabulary)
    output_schema = "token_ids array<int>, decoded binary"
    return add_kernel_columns(
        docs,
        sanitize_text(text_column),
        lambda: Codec(get_vocabulary()).there_and_back,
        output_schema,
    )


class Codec:
    """A per-task BPE encoder and decoder with a bounded cache of encoded pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._split = PreTokenizer(vocabulary.kinds)
        self._tokens = to_binary_array(vocabulary.data, vocabulary.offsets)
        self._lengths = np.diff(vocabulary.offsets)
        self._pairs = pd.Index(vocabulary.pairs)
        self._merged = np.append(vocabulary.merged, _NO_MERGE)
        # Pieces already in the vocabulary skip merging. Ids are cached as packed 32-bit integers.
        ids = np.arange(len(self._tokens), dtype=np.int32)
        packed_ids = to_binary_array(ids, np.arange(len(ids) + 1))
        self._whole = dict(
            zip(_as_list(self._tokens), _as_list(packed_ids), strict=True)
        )
        self._cache = dict(self._whole)
        packed_byte_ids = b"".join(self._whole[bytes([value])] for value in range(256))
        self._byte_ids = np.frombuffer(packed_byte_ids, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces, text_offsets = self._split(texts)
        pieces = pieces.dictionary_encode()
        packed_ids, piece_offsets = to_byte_buffer(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        return to_list_array(
            packed_ids.view(np.int32), piece_offsets[text_offsets] // 4
        )

    def with_offsets(self, texts: pa.Array) -> dict[str, pa.Array]:
        ids = self.encode(texts)
        row_offsets = ids.offsets.to_numpy()
        byte_offsets = lengths_to_offsets(self._lengths[ids.values.to_numpy()])
        token_offsets = byte_offsets[:-1] - np.repeat(
            byte_offsets[row_offsets[:-1]], np.diff(row_offsets)
        )
        return {
            "token_ids": ids,
            "token_offsets": to_list_array(token_offsets.astype(np.int32), row_offsets),
        }

    def decode(self, id_lists: pa.Array) -> dict[str, pa.Array]:
        row_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        raw_ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = raw_ids.clip(0, len(self._tokens) - 1)
        invalid_indices = np.flatnonzero(
            (ids != raw_ids) | (self._lengths.take(ids) == 0)
        )
        data, token_offsets = to_byte_buffer(self._tokens.take(ids))
        decoded = to_binary_array(data, token_offsets[row_offsets]).cast(pa.binary())
        return {
            "decoded": pc.if_else(
                np.diff(np.searchsorted(invalid_indices, row_offsets)) == 0,
                decoded,
                None,
            )
        }

    def there_and_back(self, texts: pa.Array) -> dict[str, pa.Array]:
        ids = self.encode(texts)
        return {"token_ids": ids, **self.decode(ids)}

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up the packed ids of distinct pieces, encoding and caching any cache misses."""
        if len(self._cache) > len(self._whole) + _CACHED_PIECES:
            self._cache = dict(self._whole)
        keys = pieces.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(map(self._cache.get, keys), object, len(keys))
        is_miss = ~packed_ids.astype(bool)
        is_short_miss = is_miss & (
            pc.binary_length(pieces).to_numpy() <= _MAX_SHORT_PIECE_LENGTH
        )
        packed_ids[is_short_miss] = self._merge_short(
            pieces.filter(is_short_miss)
        ).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(is_miss & ~is_short_miss):
            packed_ids[i] = self._merge_long(keys[i])
        self._cache.update(zip(keys[is_miss], packed_ids[is_miss], strict=True))
        return pa.array(packed_ids, pa.large_binary())

    def _merge_short(self, pieces: pa.Array) -> pa.Array:
        """Apply vectorized BPE: merge each piece's leftmost lowest-rank pair until none remain."""
        data, offsets = to_byte_buffer(pieces)
        ids = self._byte_ids[data]
        is_token_start = np.ones(len(data), bool)
        # Rank of merging the token that starts at each byte with the next token.
        ranks = self._rank(ids, np.roll(ids, -1))
        ranks[offsets[1:] - 1] = _NO_MERGE
        active = np.arange(len(data))
        token_counts = np.diff(offsets)
        while len(token_counts):
            bounds = lengths_to_offsets(token_counts)
            best_pairs = np.minimum.reduceat(
                ranks[active] << 32 | np.arange(len(active)), bounds[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            merge_idx = best_pairs[can_merge] & 0xFFFFFFFF
            ids[active[merge_idx]], is_token_start[active[merge_idx + 1]] = (
                ranks[active[merge_idx]],
                False,
            )
            ranks[active[merge_idx]] = _NO_MERGE
            inner_idx = merge_idx[merge_idx + 2 < bounds[1:][can_merge]]
            ranks[active[inner_idx]] = self._rank(
                ids[active[inner_idx]], ids[active[inner_idx + 2]]
            )
            inner_idx = merge_idx[merge_idx > bounds[:-1][can_merge]]
            ranks[active[inner_idx - 1]] = self._rank(
                ids[active[inner_idx - 1]], ids[active[inner_idx]]
            )
            active = active[np.repeat(can_merge, token_counts) & is_token_start[active]]
            token_counts = token_counts[can_merge] - 1
        return to_binary_array(
            ids[is_token_start], lengths_to_offsets(is_token_start)[offsets]
        )

    def _merge_long(self, piece: bytes) -> bytes:
        """Apply the same merges to a single piece using a heap, in near-linear time."""
        token_ends = list(range(1, len(piece) + 1))
        prev_starts = list(range(-1, len(piece)))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and token_ends[start] < len(piece):
                end = token_ends[token_ends[start]]
                if packed_id := self._whole.get(piece[start:end]):
                    heapq.heappush(
                        heap, (int.from_bytes(packed_id, "little"), start, end)
                    )

        for start in range(len(piece)):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = token_ends[start]
            if 0 < middle < len(piece) and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_candidate(start)
                push_candidate(prev_starts[start])
        return b"".join(
            self._whole[piece[start:end]] for start, end in enumerate(token_ends) if end
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return self._merged[pair_indices].astype(np.int64)


def _as_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()
