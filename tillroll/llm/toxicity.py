"""Tag toxic spans and score documents with a linear-chain conditional random field (CRF).

The CRF gives each token a marginal probability of being toxic, and consecutive likely tokens form
the toxic spans. The marginals sum to the expected number of toxic tokens, which is calibrated
against the document labels to produce the document score.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import cycle, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillroll.llm.batches import (
    Kernel,
    add_kernel_columns,
    block_slices,
    to_list_array,
    share,
)
from tillroll.llm.columns import pack_columns, sanitize_text, unpack_columns
from tillroll.llm.crf import ChainPosterior
from tillroll.llm.cues import find_cues, mark_cues
from tillroll.llm.examples import sample_training_examples
from tillroll.llm.fitting import Adam, fit_logistic_regression, sigmoid
from tillroll.llm.tokens import Tokeniser, Tokens

REJECT_THRESHOLD = 0.7

_OUTPUT_SCHEMA = (
    "toxicity_score double,"
    " toxic_spans array<struct<start: bigint, end: bigint, probability: double>>"
)
_TRAINING_BLOCK_BYTES = 2**18
_WEIGHT_PENALTY = 0.05
_MARGINAL_THRESHOLD = 0.05
# L2 penalties for the intercept, toxic token count and length. Length is strongly regularized so
# that padding a text barely lowers its score.
_CALIBRATION_RIDGE = np.array([0.01, 0.3, 30.0])


@dataclass(frozen=True)
class ToxicityModel:
    """CRF and calibration parameters.

    ``weights`` has one entry for each of ``features``, plus a trailing zero for unknown features.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray
    calibration: np.ndarray

    def tagger(self) -> Kernel:
        tokeniser = Tokeniser()
        vocabulary = pd.Index(self.features)

        def tag(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
            tokens = tokeniser(texts)
            posterior = self.chain(
                _lookup_feature_indices(vocabulary, tokens.features),
                tokens.word_no,
                tokens.first(),
            )
            marginals = posterior.marginals()
            doc_features = _calibration_features(
                tokens.per_text(_threshold_marginals(marginals)),
                np.diff(tokens.offsets),
            )
            return {
                "toxicity_score": sigmoid(doc_features @ self.calibration),
                "toxic_spans": _extract_toxic_spans(tokens, marginals),
            }

        return tag

    def chain(
        self, feature_idx: np.ndarray, word_idx: np.ndarray, is_first: np.ndarray
    ) -> ChainPosterior:
        emissions = self.weights[feature_idx].sum(axis=1) + self.bias
        return ChainPosterior(emissions[word_idx], self.transitions, is_first)


@dataclass(frozen=True)
class _TrainingBatch:
    """Precomputed training inputs and token tags for one block of texts."""

    feature_no: np.ndarray
    word_no: np.ndarray
    first: np.ndarray
    offsets: np.ndarray
    tags: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "toxic",
    spans_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = 6000,
    max_bytes: int = 24 * 2**20,
    steps: int = 240,
) -> ToxicityModel:
    """Train the CRF on a sample of full texts, capped at ``max_rows`` and ``max_bytes``.

    A label is 1 for a toxic document and 0 for a clean one; null labels are ignored. Token labels
    come from ``spans_column``, an array of ``start`` and ``end`` code point offsets. If it is not
    given, the words that distinguish toxic documents are labelled instead. With no labels at all,
    every text scores 0.5 and has no spans.
    """
    is_toxic = col(label_column).cast("boolean")
    label_fields = [
        is_toxic.alias("toxic"),
        *([col(spans_column).alias("spans")] if spans_column else []),
    ]
    examples = sample_training_examples(
        docs,
        labels.where(is_toxic.isNotNull()).select(
            id_column, struct(*label_fields).alias("label")
        ),
        max_rows=max_rows,
        max_bytes=max_bytes,
        id_column=id_column,
        text_column=text_column,
    ).flatten()
    spans = examples["label.spans"].to_pylist() if spans_column else None
    return fit(
        examples["text"].combine_chunks(),
        examples["label.toxic"].to_numpy(),
        spans,
        steps,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``toxicity_score``, from 0 to 1, and ``toxic_spans`` to every row without a shuffle.

    A span has ``start`` and ``end`` (code points, end exclusive) and the maximum ``probability``
    of its tokens. Scores depend only on the full text, so duplicate texts score the same. Null and
    empty texts have no spans and score like a text without toxic tokens. Existing result columns
    are overwritten and other columns are preserved. Empty input returns no rows.
    """
    get_model = share(docs.sparkSession, model)
    return add_kernel_columns(
        docs, sanitize_text(text_column), lambda: get_model().tagger(), _OUTPUT_SCHEMA
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    reject_at: float = REJECT_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the unmodified rows whose toxicity score is below ``reject_at``."""
    scored_df = score_toxicity(
        pack_columns(docs), model, text_column=f"row.{text_column}"
    )
    return unpack_columns(scored_df.where(col("toxicity_score") < reject_at))


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    spans: list[list[dict] | None] | None,
    steps: int,
) -> ToxicityModel:
    """Fit the CRF to the token tags by maximum likelihood, then calibrate on document labels."""
    tokeniser = Tokeniser()
    blocks = list(block_slices(texts, _TRAINING_BLOCK_BYTES))
    cues = find_cues(texts, labels, tokeniser) if spans is None else None
    # Learn weights only for features of toxic tokens, which keeps the model small.
    tags, toxic_word_features = [], []
    for block in blocks:
        tokens = tokeniser(texts[block])
        if spans is None:
            block_tags = mark_cues(tokens, labels[block], cues)
        else:
            block_tags = _label_tokens(tokens, spans[block])
        toxic_word_features.append(
            tokens.features[np.unique(tokens.word_no[block_tags])]
        )
        tags.append(block_tags)
    distinct_words = (
        np.unique(np.vstack(toxic_word_features), axis=0)
        if blocks
        else np.empty(0, np.uint64)
    )
    features, words_per_feature = np.unique(distinct_words, return_counts=True)
    vocabulary, batches = pd.Index(features), []
    for block, block_tags in zip(blocks, tags, strict=True):
        tokens = tokeniser(texts[block])
        feature_idx = _lookup_feature_indices(vocabulary, tokens.features).astype(
            np.int32
        )
        batches.append(
            _TrainingBatch(
                feature_idx, tokens.word_no, tokens.first(), tokens.offsets, block_tags
            )
        )

    model = ToxicityModel(
        features=features,
        weights=np.zeros(len(features) + 1),
        bias=np.array([-8.0]),
        transitions=np.zeros((2, 2)),
        calibration=np.zeros(len(_CALIBRATION_RIDGE)),
    )
    if not batches:
        return model
    # Allow larger weights for stems shared by many toxic words, to generalize to unseen forms.
    scale = np.append(np.sqrt(words_per_feature), 0)
    unscaled_weights = np.zeros_like(model.weights)
    optimiser = Adam(
        [unscaled_weights, model.bias, model.transitions], rate=0.2, steps=steps
    )
    for batch in islice(cycle(batches), steps):
        weight_grad, *other_grads = _compute_gradients(model, batch)
        optimiser.step(
            [
                scale * weight_grad + _WEIGHT_PENALTY / len(batches) * unscaled_weights,
                *other_grads,
            ]
        )
        model.weights[:] = scale * unscaled_weights
    return _calibrate(model, batches, labels)


def _compute_gradients(model: ToxicityModel, batch: _TrainingBatch) -> list[np.ndarray]:
    """Compute the negative log-likelihood gradients as expected minus observed counts."""
    posterior = model.chain(batch.feature_no, batch.word_no, batch.first)
    residuals = posterior.marginals() - batch.tags
    word_grad = np.bincount(batch.word_no, residuals, len(batch.feature_no))
    weight_grad = np.zeros_like(model.weights)
    np.add.at(
        weight_grad,
        batch.feature_no.ravel(),
        word_grad.repeat(batch.feature_no.shape[1]),
    )
    observed = np.bincount(
        (2 * np.roll(batch.tags, 1) + batch.tags)[~batch.first], minlength=4
    )
    transition_grad = (
        posterior.expected_transitions() - observed.reshape(2, 2) + model.transitions
    )
    return [weight_grad, residuals.sum(keepdims=True), transition_grad]


def _calibrate(
    model: ToxicityModel, batches: list[_TrainingBatch], labels: np.ndarray
) -> ToxicityModel:
    doc_features = []
    for batch in batches:
        marginals = model.chain(
            batch.feature_no, batch.word_no, batch.first
        ).marginals()
        expected_counts = np.diff(
            np.pad(_threshold_marginals(marginals).cumsum(), (1, 0))[batch.offsets]
        )
        doc_features.append(
            _calibration_features(expected_counts, np.diff(batch.offsets))
        )
    calibration = fit_logistic_regression(
        np.vstack(doc_features), labels, _CALIBRATION_RIDGE
    )
    return replace(model, calibration=calibration)


def _threshold_marginals(marginals: np.ndarray) -> np.ndarray:
    """Zero out small marginals, which would otherwise accumulate over a long, clean text."""
    return np.where(marginals > _MARGINAL_THRESHOLD, marginals, 0)


def _calibration_features(
    expected_counts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build per-text features: intercept, log expected toxic count and log1p of scaled length."""
    return np.column_stack(
        [np.ones(len(lengths)), np.log(expected_counts + 0.1), np.log1p(lengths / 500)]
    )


def _lookup_feature_indices(vocabulary: pd.Index, features: np.ndarray) -> np.ndarray:
    return vocabulary.get_indexer(features.ravel()).reshape(features.shape)


def _label_tokens(tokens: Tokens, spans: list[list[dict] | None]) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap a span in their text."""
    tags = np.zeros(len(tokens.word_no), bool)
    for start, end, text_spans in zip(
        tokens.offsets[:-1], tokens.offsets[1:], spans, strict=True
    ):
        for span in text_spans or ():
            start_token = np.searchsorted(
                tokens.ends[start:end], span["start"], side="right"
            )
            end_token = np.searchsorted(tokens.starts[start:end], span["end"])
            tags[start + start_token : start + end_token] = True
    return tags


def _extract_toxic_spans(tokens: Tokens, marginals: np.ndarray) -> pa.Array:
    """Return each text's spans of consecutive tokens with a toxicity probability above 0.5."""
    is_toxic = marginals > 0.5
    is_continuation = is_toxic & np.roll(is_toxic, 1) & ~tokens.first()
    first_idx = np.flatnonzero(is_toxic & ~is_continuation)
    last_idx = np.flatnonzero(is_toxic & ~np.roll(is_continuation, -1))
    spans = pa.StructArray.from_arrays(
        [
            tokens.starts[first_idx],
            tokens.ends[last_idx],
            np.maximum.reduceat(marginals, first_idx),
        ],
        ["start", "end", "probability"],
    )
    return to_list_array(spans, np.searchsorted(first_idx, tokens.offsets))
