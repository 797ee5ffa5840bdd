"""Derive token-level labels from document-level labels.

A cue is a word or word prefix that is significantly overrepresented in flagged texts. A token is
labelled positive only if it matches a cue and belongs to a flagged text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from tillroll.llm.batches import block_slices
from tillroll.llm.tokens import Tokeniser, Tokens, mix_bits

# Minimum fraction of a cue's occurrences that must be in flagged texts.
_MIN_PRECISION = 0.75
# Per-text cap on a feature's count. A cue must exceed it, so a single text is never enough.
_MAX_OCCURRENCES_PER_TEXT = 3


def find_cues(texts: pa.Array, flagged: np.ndarray, tokenise: Tokeniser) -> np.ndarray:
    """Find the features that distinguish flagged texts from clean ones.

    Flagged texts that match no cue yet are retested on their own until no new cues are found.
    This recovers cues in rare languages, which the dominant language initially masks.
    """
    dedup_mask = _deduplicate_flagged_texts(texts, flagged, tokenise)
    unmatched_texts = texts.filter(dedup_mask & flagged)
    clean_texts = texts.filter(dedup_mask & ~flagged)
    cues = np.empty(0, np.uint64)
    if not (len(unmatched_texts) and len(clean_texts)):
        return cues
    flagged_counts = _count_features(unmatched_texts, tokenise)
    clean_counts = 0 * flagged_counts[flagged_counts > _MAX_OCCURRENCES_PER_TEXT]
    clean_total = 0
    for block_counts in _count_features_per_block(clean_texts, tokenise):
        clean_counts += block_counts.reindex(clean_counts.index, fill_value=0)
        clean_total += block_counts.sum()

    while len(
        new_cues := _select_significant_features(
            flagged_counts, clean_counts, clean_total
        )
    ):
        cues = np.append(cues, new_cues)
        unmatched_texts = unmatched_texts.filter(
            ~_text_cue_mask(unmatched_texts, new_cues, tokenise)
        )
        if not len(unmatched_texts):
            break
        flagged_counts = _count_features(unmatched_texts, tokenise)
    return cues


def mark_cues(tokens: Tokens, flagged: np.ndarray, cues: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that match a cue and belong to a flagged text."""
    return _token_cue_mask(tokens, cues) & flagged[tokens.text_no]


def _select_significant_features(
    flagged_counts: pd.Series, clean_counts: pd.Series, clean_total: int
) -> np.ndarray:
    """Return the features that pass a likelihood-ratio test, corrected for multiple comparisons."""
    base_rate = (flagged_counts.sum() + 1) / (flagged_counts.sum() + clean_total + 2)
    flagged_counts = flagged_counts[flagged_counts > _MAX_OCCURRENCES_PER_TEXT]
    clean_counts = clean_counts.reindex(flagged_counts.index)
    precision = flagged_counts / (flagged_counts + clean_counts)
    log_likelihood_ratio = flagged_counts * np.log(precision / base_rate)
    log_likelihood_ratio += clean_counts * np.log(
        np.maximum(1 - precision, 1e-9) / (1 - base_rate)
    )
    is_significant = (precision >= max(_MIN_PRECISION, base_rate)) & (
        log_likelihood_ratio > np.log(len(flagged_counts) + 1)
    )
    return flagged_counts.index[is_significant].to_numpy()


def _token_cue_mask(tokens: Tokens, cues: np.ndarray) -> np.ndarray:
    return np.isin(tokens.features, cues).any(axis=1)[tokens.word_no]


def _text_cue_mask(
    texts: pa.Array, cues: np.ndarray, tokenise: Tokeniser
) -> np.ndarray:
    token_blocks = (tokenise(texts[block]) for block in block_slices(texts))
    return np.concatenate(
        [tokens.per_text(_token_cue_mask(tokens, cues)) > 0 for tokens in token_blocks]
    )


def _count_features(texts: pa.Array, tokenise: Tokeniser) -> pd.Series:
    return pd.concat(_count_features_per_block(texts, tokenise)).groupby(level=0).sum()


def _count_features_per_block(
    texts: pa.Array, tokenise: Tokeniser
) -> Iterator[pd.Series]:
    """Yield feature counts for each block of texts, capping each text's contribution."""
    for block in block_slices(texts):
        tokens = tokenise(texts[block])
        text_word_keys, word_counts = np.unique(
            tokens.text_no << 32 | tokens.word_no, return_counts=True
        )
        feature_idx, features = pd.factorize(tokens.features.ravel())
        feature_idx = feature_idx.reshape(tokens.features.shape)[
            text_word_keys & 0xFFFFFFFF
        ]
        pair_idx, pairs = pd.factorize(
            (feature_idx << 32 | text_word_keys[:, None] >> 32).ravel()
        )
        counts_per_text = np.bincount(
            pair_idx, word_counts.repeat(feature_idx.shape[1])
        )
        capped_counts = np.minimum(counts_per_text, _MAX_OCCURRENCES_PER_TEXT)
        yield pd.Series(
            np.bincount(pairs >> 32, capped_counts, len(features)), features
        )


def _deduplicate_flagged_texts(
    texts: pa.Array, flagged: np.ndarray, tokenise: Tokeniser
) -> np.ndarray:
    """Return a mask keeping one text per label and trigram MinHash, to drop most near-duplicates.

    Otherwise, duplicates of one flagged text would turn all of its words into cues.
    """
    min_hashes = np.full(len(texts), np.iinfo(np.uint64).max, np.uint64)
    for block in block_slices(texts):
        tokens = tokenise(texts[block])
        word_hashes = shingles = tokens.features[tokens.word_no, -1]
        for _ in range(2):
            shingles = (
                mix_bits(np.where(tokens.first(), 0, np.roll(shingles, 1)))
                + word_hashes
            )
        np.minimum.at(min_hashes[block], tokens.text_no, mix_bits(shingles))
    return (
        ~pd.DataFrame({"family": min_hashes, "flagged": flagged})
        .duplicated()
        .to_numpy()
    )
