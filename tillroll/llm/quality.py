"""Score text quality with a small byte-level convolutional network.

Each text is split into overlapping chunks. Convolution and max-pooling capture which patterns a
chunk contains and which it lacks, as in a run of one repeated word. A hidden layer encodes each
chunk, and mean and max pooling over all chunks feed a single output probability. Byte input needs
no tokenizer, so the network works for any writing system.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.llm.batches import (
    add_kernel_columns,
    to_byte_buffer,
    lengths_to_offsets,
    share,
)
from tillroll.llm.columns import sanitize_text
from tillroll.llm.examples import sample_training_examples
from tillroll.llm.fitting import Adam, sigmoid

CHUNK_BYTES = 96
CHUNK_STRIDE = 80
_FILTER_WIDTH = 4
_NUM_FILTERS = 32
_HIDDEN_UNITS = 16
_PADDING_ID = 256
_CHUNK_BATCH_SIZE = 32
_TEXTS_PER_CLASS_AND_STEP = 8
# Cap the chunks sampled per text in each step so that one huge text can't stall training.
_CHUNKS_PER_TEXT_AND_STEP = 128
_DROPOUT = 0.2


@dataclass(frozen=True)
class QualityModel:
    """Network weights. ``filters`` is indexed by kernel position, byte value and filter."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        chunks, offsets = _chunk_texts(texts)
        pooled = np.concatenate([batch.max(axis=0) for batch in self._convolve(chunks)])
        _, text_features = self._combine(pooled + self.filter_bias, offsets)
        return {
            "quality_score": sigmoid(text_features @ self.output + self.output_bias)
        }

    def gradients(
        self, texts: pa.Array, labels: np.ndarray, random: np.random.Generator
    ) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with dropout, in field order."""
        chunks, offsets = _chunk_texts(texts, random)
        batches = [
            (batch.max(axis=0), batch.argmax(axis=0))
            for batch in self._convolve(chunks)
        ]
        pooled, max_indices = map(np.concatenate, zip(*batches, strict=True))
        dropout_mask = (random.random(pooled.shape) >= _DROPOUT) / (1 - _DROPOUT)
        features = (pooled + self.filter_bias) * dropout_mask
        activations, text_features = self._combine(features, offsets)
        grad_logits = (
            sigmoid(text_features @ self.output + self.output_bias) - labels
        ) / len(labels)

        counts = np.diff(offsets)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        grad_mean, grad_max = np.split(np.outer(grad_logits, self.output), 2, axis=1)
        is_max = activations == text_features[text_idx, _HIDDEN_UNITS:]
        grad_max = grad_max / np.add.reduceat(is_max, offsets[:-1], dtype=np.int64)
        grad_hidden = (grad_mean / counts[:, None])[text_idx] + grad_max[
            text_idx
        ] * is_max
        grad_hidden *= activations > 0
        grad_pooled = grad_hidden @ self.hidden.T * dropout_mask
        # Max-pooling backpropagates only to the window with each filter's maximum response.
        grad_filters = np.zeros(self.filters.shape)
        for position, grad in enumerate(grad_filters):
            byte_ids = np.take_along_axis(chunks, max_indices + position, axis=1)
            np.add.at(grad, (byte_ids, np.arange(_NUM_FILTERS)), grad_pooled)
        return [
            grad_filters,
            grad_pooled.sum(axis=0),
            features.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ text_features,
            grad_logits.sum(keepdims=True),
        ]

    def _convolve(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield filter responses of shape (windows, chunks, filters) for each batch of chunks."""
        num_windows = CHUNK_BYTES - _FILTER_WIDTH + 1
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            byte_ids = np.ascontiguousarray(
                chunks[start : start + _CHUNK_BATCH_SIZE].T, np.intp
            )
            responses = self.filters[0].take(byte_ids[:num_windows], axis=0)
            for position in range(1, _FILTER_WIDTH):
                responses += self.filters[position].take(
                    byte_ids[position : position + num_windows], axis=0
                )
            yield responses

    def _combine(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's hidden activations, and their mean and maximum per text."""
        activations = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        mean = np.add.reduceat(activations, offsets[:-1]) / np.diff(offsets)[:, None]
        return activations, np.hstack(
            [mean, np.maximum.reduceat(activations, offsets[:-1])]
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = 6000,
    max_bytes: int = 24 * 2**20,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Fit the network on a sample of full texts, limited to ``max_rows`` and ``max_bytes``.

    Labels are 1 for high quality and 0 for low quality; null labels are ignored. Every batch is
    class-balanced, so the decision threshold is 0.5 regardless of class imbalance. If either class
    is missing, every text is scored at the smoothed positive rate, which is 0.5 without labels.
    """
    label = col(label_column).cast("boolean").alias("label")
    examples = sample_training_examples(
        docs,
        labels.select(id_column, label),
        max_rows=max_rows,
        max_bytes=max_bytes,
        id_column=id_column,
        text_column=text_column,
    )
    return fit(
        examples["text"].combine_chunks(), examples["label"].to_numpy(), steps, seed
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``quality_score``, from 0 to 1, to every row without a shuffle.

    The score depends only on the full text, so duplicate texts score the same. Null is treated as
    empty, and texts shorter than a chunk are padded. An existing score is overwritten and other
    columns are preserved. Empty input produces empty output.
    """
    get_model = share(docs.sparkSession, model)
    return add_kernel_columns(
        docs,
        sanitize_text(text_column),
        lambda: get_model().score,
        "quality_score double",
    )


def fit(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> QualityModel:
    """Train from random weights. The result is deterministic for the same examples and seed."""
    random = np.random.default_rng(seed)
    filters = random.normal(
        0, _FILTER_WIDTH**-0.5, (_FILTER_WIDTH, _PADDING_ID + 1, _NUM_FILTERS)
    )
    model = QualityModel(
        filters=filters.astype(np.float32),
        # Offset the expected maximum of a chunk's standard normal responses, roughly 2.2.
        filter_bias=np.full(_NUM_FILTERS, -2.2),
        hidden=random.normal(0, _NUM_FILTERS**-0.5, (_NUM_FILTERS, _HIDDEN_UNITS)),
        hidden_bias=np.zeros(_HIDDEN_UNITS),
        output=np.zeros(2 * _HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )
    class_indices = [np.flatnonzero(labels == label) for label in (False, True)]
    if not all(map(len, class_indices)):
        model.output_bias[:] = np.log(
            (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        )
        return model

    optimiser = Adam(list(vars(model).values()), rate=0.02, steps=steps)
    for _ in range(steps):
        batch_idx = np.concatenate(
            [random.choice(rows, _TEXTS_PER_CLASS_AND_STEP) for rows in class_indices]
        )
        optimiser.step(
            model.gradients(texts.take(batch_idx), labels[batch_idx], random)
        )
    return model


def _chunk_texts(
    texts: pa.Array, random: np.random.Generator | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks, or a training sample if ``random`` is set, and per-text chunk offsets.

    The last chunk is aligned to the end of its text, so only texts shorter than a chunk are padded.
    """
    data, byte_offsets = to_byte_buffer(texts)
    lengths = np.diff(byte_offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    full_counts = -(-last_starts // CHUNK_STRIDE) + 1
    counts = (
        full_counts
        if random is None
        else np.minimum(full_counts, _CHUNKS_PER_TEXT_AND_STEP)
    )
    offsets = lengths_to_offsets(counts)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    chunk_idx = np.arange(len(text_idx)) - offsets[text_idx]
    for i in np.flatnonzero(counts < full_counts):
        chunk_idx[text_idx == i] = random.choice(
            full_counts[i], counts[i], replace=False
        )
    starts = byte_offsets[text_idx] + np.minimum(
        chunk_idx * CHUNK_STRIDE, last_starts[text_idx]
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES
    )
    in_bounds = np.arange(CHUNK_BYTES) < lengths[text_idx, None]
    return np.where(in_bounds, windows[starts], np.int16(_PADDING_ID)), offsets
