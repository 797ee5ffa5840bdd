"""Identify languages with multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text. Feature hashing makes the model size independent
of the corpus size, so the model can be broadcast and scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct

from tillroll.llm.batches import (
    add_kernel_columns,
    block_slices,
    to_code_points,
    build_lowercase_table,
    lengths_to_offsets,
    validate_model_size,
    share,
)
from tillroll.llm.columns import sanitize_text

UNDETERMINED = "und"

# Odd constants with well-mixed bits: one for the rolling hash, the other for the final mixing step.
_FNV_PRIME = np.uint32(0x01000193)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Limits on the counts and gathered log probabilities that a task holds in memory at once.
_COUNT_BATCH_SIZE = 2**22
_GATHER_BATCH_SIZE = 2**17


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model. ``log_probabilities`` is indexed by hash bucket and language."""

    languages: tuple[str, ...]
    longest_gram: int
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def identify(
        self, lowercase_table: np.ndarray, texts: pa.Array
    ) -> dict[str, pa.Array | np.ndarray]:
        letters, offsets = _normalize_texts(texts, lowercase_table)
        log_joint = self.log_priors + self._log_likelihoods(letters, offsets)
        predicted = log_joint.argmax(axis=1)
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letters = np.diff(offsets) > 1
        labels = pa.array([*self.languages, UNDETERMINED], texts.type)
        return {
            "language": labels.take(
                np.where(has_letters, predicted, len(self.languages))
            ),
            "language_score": np.where(has_letters, posterior, 0.0),
        }

    def _log_likelihoods(self, letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Multiply the sparse n-gram count matrix (one row per text) by the log probabilities."""
        hash_bits = (len(self.log_probabilities) - 1).bit_length() - 1
        buckets = _hash_ngrams(letters, offsets, self.longest_gram, hash_bits)
        sums = np.zeros((len(offsets) - 1, len(self.languages)))
        batch_size = max(_GATHER_BATCH_SIZE // len(self.languages), 1)
        for start in range(0, len(letters), batch_size):
            log_probs = self.log_probabilities.take(
                buckets[:, start : start + batch_size], axis=0
            )
            first = np.searchsorted(offsets, start, side="right") - 1
            end = np.searchsorted(offsets[:-1], start + batch_size)
            row_starts = np.maximum(offsets[first:end] - start, 0)
            sums[first:end] += np.add.reduceat(
                log_probs.sum(axis=0).astype(float), row_starts
            )
        return sums


def train_language_model(
    docs: DataFrame,
    *,
    language_column: str = "lang",
    text_column: str = "text",
    longest_gram: int = 4,
    hash_bits: int = 18,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train the model on character n-grams of length 1 to ``longest_gram``.

    Texts are lowercased, and each run of non-letters becomes one separator. Rows with a null
    language or text are skipped; duplicate rows are each counted. ``smoothing`` is the fraction of
    each language's probability mass distributed uniformly over all buckets, so an unseen n-gram
    favours no language. Raises an error if there are too many languages for a model with
    ``2 ** hash_bits`` rows.
    """
    labelled = docs.filter(
        col(language_column).isNotNull() & col(text_column).isNotNull()
    )
    language = col(language_column).cast("string").alias("language")
    examples = labelled.select(language, sanitize_text(text_column).alias("text"))
    num_buckets = 2**hash_bits
    validate_model_size(
        4 * num_buckets * docs.select(language).dropna().distinct().count()
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_ngrams(batches, longest_gram, hash_bits)

    # Each language is collected as one row, at most twice the size of its column in the model.
    entry = struct(col("bucket").cast("int").alias("bucket"), "count")
    count_table = (
        examples.mapInArrow(
            count_partition, "language string, bucket bigint, count bigint"
        )
        .groupBy("language", "bucket")
        .agg(F.sum("count").cast("float").alias("count"))
        .groupBy("language")
        .agg(collect_list(entry).alias("entries"))
        .toArrow()
        .sort_by("language")
    )
    languages = count_table["language"]
    counts = np.zeros((num_buckets + 1, len(count_table)), np.float32)
    for column, entries in zip(counts.T, count_table["entries"], strict=True):
        bucket_ids, bucket_counts = entries.values.flatten()
        column[bucket_ids.to_numpy()] = bucket_counts.to_numpy()
    ngram_counts = counts[:num_buckets]
    doc_counts = counts[num_buckets]
    totals = np.maximum(ngram_counts.sum(axis=0, dtype=float), 1).astype(np.float32)
    probabilities = (1 - smoothing) * ngram_counts / totals + smoothing / num_buckets
    return LanguageModel(
        languages=tuple(languages.to_pylist()),
        longest_gram=longest_gram,
        log_priors=np.log(doc_counts / doc_counts.sum()),
        log_probabilities=np.pad(np.log(probabilities), [(0, 1), (0, 0)]),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add each full text's predicted ``language`` and its probability, ``language_score``.

    Ties go to the language that sorts first. The prediction is ``und`` with score 0 if the text is
    null or has no letters, or if the model has no languages. All rows, including duplicates, and
    all columns are preserved, except that existing predictions are overwritten. Empty input
    produces empty output.
    """
    if not model.languages:
        return docs.withColumns(
            {"language": lit(UNDETERMINED), "language_score": lit(0.0)}
        )
    get_model = share(docs.sparkSession, model)
    return add_kernel_columns(
        docs,
        sanitize_text(text_column),
        lambda: partial(
            get_model().identify, build_lowercase_table(np.strings.isalpha)
        ),
        "language string, language_score double",
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], longest_gram: int, hash_bits: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. An extra final bucket counts texts."""
    lowercase_table = build_lowercase_table(np.strings.isalpha)
    num_buckets = 2**hash_bits
    counts_by_language = {}

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts_by_language:
            language, counts = counts_by_language.popitem()
            nonzero = np.flatnonzero(counts)
            languages = pa.repeat(language, len(nonzero))
            yield pa.record_batch(
                {"language": languages, "bucket": nonzero, "count": counts[nonzero]}
            )

    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts = counts_by_language.setdefault(
                language, np.zeros(num_buckets + 1, np.int64)
            )
            counts[num_buckets] += len(texts)
            for block in block_slices(texts):
                buckets = _hash_ngrams(
                    *_normalize_texts(texts[block], lowercase_table),
                    longest_gram,
                    hash_bits,
                )
                counts[:num_buckets] += np.bincount(
                    buckets.ravel(), minlength=num_buckets
                )[:num_buckets]
            if len(counts_by_language) * num_buckets > _COUNT_BATCH_SIZE:
                yield from flush_counts()
    yield from flush_counts()


def _normalize_texts(
    texts: pa.Array, lowercase_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points, with one zero before, between and after words, and offsets."""
    code_points, offsets = to_code_points(texts)
    lowercased = lowercase_table.take(code_points)
    is_letter = lowercased > 0
    keep_mask = is_letter | np.roll(is_letter, 1)
    starts = lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )
    return np.insert(lowercased[keep_mask], starts[:-1], 0), starts + np.arange(
        len(starts)
    )


def _hash_ngrams(
    letters: np.ndarray, offsets: np.ndarray, longest_gram: int, hash_bits: int
) -> np.ndarray:
    """Return the hash bucket of each n-gram, indexed by length and end position.

    N-grams that cross a text boundary map to the extra final bucket, which does not affect scores.
    """
    buckets = np.empty((longest_gram, len(letters)), np.uint32)
    hashes = np.ones(len(letters), np.uint32)
    for lookback, row in enumerate(buckets):
        hashes = np.roll(hashes, 1) * _FNV_PRIME + letters
        np.right_shift(hashes * _HASH_MULTIPLIER, 32 - hash_bits, out=row)
        invalid_positions = (offsets[:-1, None] + np.arange(lookback)).ravel()
        row[invalid_positions[invalid_positions < len(letters)]] = 2**hash_bits
    return buckets
