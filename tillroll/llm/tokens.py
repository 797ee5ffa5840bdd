"""Tokenize texts into words and compute hashed word features for sequence tagging."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillroll.llm.batches import (
    to_byte_buffer,
    to_code_points,
    build_lowercase_table,
    lengths_to_offsets,
    to_binary_array,
)

# Features cover these prefixes and the full word, so learned weights generalize to inflected forms.
_PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)


@dataclass(frozen=True)
class Tokens:
    """The tokens of a block of texts, in order.

    ``offsets`` holds the index of each text's first token, and ``starts`` and ``ends`` hold each
    token's span within its text. ``word_no`` maps each token to its row in ``features``, which has
    one row per distinct word.
    """

    offsets: np.ndarray
    text_no: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_no: np.ndarray
    features: np.ndarray

    def first(self) -> np.ndarray:
        """Return a boolean mask marking the first token of each text."""
        return np.diff(self.text_no, prepend=-1) > 0

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text."""
        return np.bincount(self.text_no, values, len(self.offsets) - 1)


class Tokeniser:
    """Split texts into lowercase alphanumeric tokens."""

    def __init__(self) -> None:
        self._folding = build_lowercase_table(np.strings.isalnum)

    def __call__(self, texts: pa.Array) -> Tokens:
        code_points, text_starts = to_code_points(texts)
        lowercased = self._folding.take(code_points)
        in_word = lowercased > 0
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        words = to_binary_array(
            lowercased[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        offsets = np.searchsorted(starts, text_starts)
        text_no = np.repeat(np.arange(len(texts)), np.diff(offsets))
        return Tokens(
            offsets=offsets,
            text_no=text_no,
            starts=starts - text_starts[text_no],
            ends=ends - text_starts[text_no],
            word_no=words.indices.to_numpy(),
            features=_hash_features(words.dictionary),
        )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _hash_features(words: pa.Array) -> np.ndarray:
    """Hash each word and its prefixes.

    Each hash is a sum of (position, character) hashes, so one cumulative sum yields all of them.
    """
    data, offsets = to_byte_buffer(words)
    code_points = data.view(np.uint32)
    offsets = offsets // 4
    starts = offsets[:-1, None]
    lengths = np.diff(offsets)
    positions = np.arange(len(code_points)) - np.repeat(starts, lengths)
    prefix_sums = np.pad(
        mix_bits((positions << 21 | code_points).view(np.uint64)).cumsum(), (1, 0)
    )
    prefix_lengths = np.column_stack(
        [np.minimum(lengths[:, None], _PREFIX_LENGTHS), lengths]
    )
    return (
        prefix_sums[starts + prefix_lengths]
        - prefix_sums[starts]
        + np.arange(prefix_lengths.shape[1], dtype=np.uint64)
    )
