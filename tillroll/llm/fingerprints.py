"""Fingerprint texts with FracMinHash sketches, which keep a fixed fraction of all shingle hashes.

All texts use the same hash threshold, so a shingle is kept either in all sketches or in none. A
sketch therefore grows with its text, the union of sketches is the sketch of the union, and, unlike
with fixed-size sketches, a short text can be detected inside a much longer one (Broder, "On the
resemblance and containment of documents", 1997; Irber et al., "Lightweight compositional analysis
of metagenomes with FracMinHash", 2022). Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillroll.llm.columns import WORD, sanitize_text
from tillroll.operators.skew import flag_matches
from tillroll.sources.scratch import materialize

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches as sorted hash arrays. Only sketches with equal settings are comparable."""

    fraction: float = 1 / 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the fraction must lie in (0, 1], and a shingle needs a word"
            )

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a full text, ignoring case and whitespace differences.

        Texts shorter than a shingle form one shingle. If no hash is below the threshold, the
        minimum is kept so short texts still differ. Null and wordless texts get an empty sketch.
        """
        words = regexp_extract_all(lower(sanitize_text(text)), lit(WORD), 0)
        word_hashes = transform(words, lambda word: xxhash64(word))
        return _let(_let(word_hashes, self._shingle_hashes), self._retain)

    def merge(self, *sketches: Column | str) -> Column:
        """Merge sketches into the sketch of the union of their texts' shingles."""
        return _let(concat(*sketches), self._retain)

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            parts = (
                get(word_hashes, start + offset) for offset in range(self.shingle_words)
            )
            return shiftrightunsigned(xxhash64(*parts), 1)

        starts = sequence(
            lit(0), greatest(size(word_hashes) - self.shingle_words, lit(0))
        )
        return when(size(word_hashes) > 0, transform(starts, hash_shingle)).otherwise(
            word_hashes
        )

    def _retain(self, hashes: Column) -> Column:
        threshold = lit(min(int(self.fraction * 2**63) - 1, _MAX_HASH))
        return _let(
            greatest(threshold, array_min(hashes)),
            lambda limit: sort_array(
                array_distinct(F.filter(hashes, lambda h: h <= limit))
            ),
        )


def add_sketches(
    docs: DataFrame,
    sketcher: Sketcher = Sketcher(),
    *,
    text_column: str = "text",
    sketch_column: str = "sketch",
) -> DataFrame:
    """Add the ``Sketcher.sketch`` of each full text, without a shuffle.

    Identical texts get identical sketches; null and empty texts get an empty sketch. All rows and
    columns are preserved, except an existing ``sketch_column``. Empty input gives empty output.
    """
    return docs.withColumn(sketch_column, sketcher.sketch(text_column))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate from two sketches the fraction of ``query`` shingles also found in ``reference``.

    Returns 1 for equal sketches, including empty ones, and 0 if exactly one is empty.
    """
    ratio = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(ratio, (size(reference) == size(query)).cast("double"))


def resemblance(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles; 1 if both sketches are empty."""
    union_size = size(array_union(left, right))
    return when(union_size == 0, 1.0).otherwise(
        size(array_intersect(left, right)) / union_size
    )


def sketch_to_hex(sketch: Column | str) -> Column:
    """Format a sketch as comma-separated hexadecimal numbers."""
    return array_join(transform(sketch, lambda value: F.hex(value)), ",")


def containment_in_corpus(
    sketches_df: DataFrame, corpus_df: DataFrame, *, id_column: str = "doc_id"
) -> DataFrame:
    """Compute the ``containment`` of each id's sketch in the merged sketch of ``corpus_df``.

    This estimates how much of a new document is already in the corpus. The merged sketch stays a
    DataFrame of hashes, so it scales to any size. Rows with the same id, including null, are
    treated as one text, and an empty sketch scores 0.
    """
    corpus_hashes_df = materialize(
        corpus_df.select(explode("sketch").alias("hash")).distinct()
    )
    hashes_df = sketches_df.select(
        col(id_column).alias("id"), explode_outer("sketch").alias("hash")
    )
    flagged_df = flag_matches(
        materialize(hashes_df.distinct()), corpus_hashes_df, "hash", "known"
    )
    containment_df = flagged_df.groupBy("id").agg(avg(col("known").cast("double")))
    return containment_df.toDF(id_column, "containment")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per referencing element."""
    return transform(array(value), lambda bound: func(bound))[0]
