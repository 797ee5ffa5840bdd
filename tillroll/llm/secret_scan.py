"""Detect credentials in texts, and use ownership counts to distinguish leaks from examples.

A tutorial key appears under many unrelated owners, while a live key appears only under the owner
who leaked it, however often it is repeated. Each candidate is therefore hashed, and the distinct
repositories and owners per hash are counted across the corpus.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tillroll.llm.batches import add_kernel_columns
from tillroll.llm.columns import (
    null_safe_key,
    pack_columns,
    sanitize_text,
    unpack_columns,
)
from tillroll.operators.skew import skew_join
from tillroll.sources.scratch import materialize

MASK = "[REDACTED]"

# Each pattern's only capture group is the secret. Base matches are reported regardless of status.
BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"(AKIA[A-Z0-9]{12,})",
    "hex": r"([0-9a-f]{32,})",
}
# These patterns also match documentation and identifiers, so only live matches are reported.
EXTENDED_PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s+([A-Za-z0-9+/=][A-Za-z0-9+/=\s]*)",
    "url_password": r"://[^\s/:@]+:([^\s/:@]+)@",
    "prefixed": r"\b((?:gh[opsu]_|glpat-|xox[abp]-|sk[-_]|AIza|eyJ)[A-Za-z0-9_.-]{19,}[A-Za-z0-9])",
    "random": r"([A-Za-z0-9+/_]{20,}={0,2})",
}
_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII)
    for kind, pattern in (BASE_PATTERNS | EXTENDED_PATTERNS).items()
}
# One pass of Arrow's linear-time matcher rules out most texts. Random strings must contain a digit.
_PREFILTER_PATTERN = "|".join(
    [
        *BASE_PATTERNS.values(),
        "PRIVATE KEY-----",
        r"://[^ /:@]+:[^ /:@]+@",
        EXTENDED_PATTERNS["prefixed"],
        r"[0-9][A-Za-z0-9+/_]{10}|[A-Za-z0-9+/_]{10}[0-9]",
    ]
)
_MIN_SECRET_LENGTH = 8
_MIN_ENTROPY_BITS = 2.5
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|change_?me|dummy|placeholder|your|xxxx|[$<{]\w", re.I
)
# Letter/digit and lower-to-upper transitions are common in keys but rare in words and identifiers.
_CHAR_TRANSITION_PATTERN = re.compile(
    r"[a-z](?=[A-Z])|[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"
)
_MIN_CHAR_TRANSITION_RATE = 0.3

_CANDIDATE_SCHEMA = "struct<start: bigint, kind_no: int, end: bigint, digest: binary, looks_live: boolean>"
_CANDIDATES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "kind_no": pa.int32(),
            "end": pa.int64(),
            "digest": pa.binary(),
            "looks_live": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class Ownership:
    """Repository and owner columns, and the thresholds for classifying a value as an example.

    Repository names are scoped to their owner. All nulls count as one owner or repository.
    """

    repository_column: str = "repository"
    owner_column: str = "owner"
    example_repositories: int = 5
    example_owners: int = 3


def scan_secrets(
    docs: DataFrame, ownership: Ownership, *, text_column: str = "text"
) -> DataFrame:
    """Add ``secrets``, the spans detected in each full text, ordered by start and then by kind.

    Each span has ``kind``, ``start`` and ``end`` (code points, end exclusive), the number of
    ``repositories`` and ``owners`` with its value, and a ``status``: ``example`` if it is widely
    copied, otherwise ``live`` or ``placeholder`` based on entropy and pattern heuristics.

    Null and empty texts have no spans. All rows are preserved, including duplicates, which don't
    inflate the counts. An existing ``secrets`` column is overwritten and other columns are
    preserved. Empty input produces empty output. Only texts containing a candidate are shuffled.
    """
    clean, flagged = _classify_candidates(docs, ownership, text_column)
    empty_spans = array().cast(flagged.schema["secrets"].dataType)
    clean = clean.withColumn("secrets", empty_spans)
    return unpack_columns(flagged, "secrets").union(unpack_columns(clean, "secrets"))


def redact_secrets(
    docs: DataFrame,
    ownership: Ownership,
    *,
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span found by ``scan_secrets`` with ``MASK``, merging overlapping spans.

    All rows and columns are preserved. Texts without spans, including nulls, are unchanged. If
    ``length_column`` exists, it is updated to each redacted text's length in code points.
    """
    clean, flagged = _classify_candidates(docs, ownership, text_column)
    text = col("row")[text_column]
    masked = arrow_udf(_redact_spans, "string")(sanitize_text(text), "secrets")
    row = col("row").withField(text_column, masked)
    if length_column in docs.columns:
        length = F.length(masked).cast(docs.schema[length_column].dataType)
        row = row.withField(length_column, length)
    redacted = when(size("secrets") > 0, row).otherwise(col("row"))
    return unpack_columns(flagged.withColumn("row", redacted)).union(
        unpack_columns(clean)
    )


def _classify_candidates(
    docs: DataFrame, ownership: Ownership, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the packed rows without candidates, and those with candidates plus ``secrets``."""
    text = sanitize_text(col("row")[text_column])
    scanned = add_kernel_columns(
        pack_columns(docs),
        text,
        lambda: _scan_batch,
        f"found array<{_CANDIDATE_SCHEMA}>",
    )
    text_key = unhex(sha2(text, 256)).alias("text_key")
    flagged = materialize(
        scanned.filter("size(found) > 0").select("row", "found", text_key)
    )

    owner, repository = (
        col("row")[column]
        for column in (ownership.owner_column, ownership.repository_column)
    )
    occurrences = flagged.select(
        "text_key",
        null_safe_key(owner).alias("owner"),
        repository.alias("repository"),
        inline("found"),
    )
    ownership_counts = (
        occurrences.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest")
        .agg(
            F.count("*").alias("repositories"), count_distinct("owner").alias("owners")
        )
    )
    # Duplicate texts have identical spans, so classify them once and join back to every row.
    spans = materialize(occurrences.drop("owner", "repository").distinct())
    classified = skew_join(spans, ownership_counts, "digest").withColumn(
        "status", _secret_status(ownership)
    )
    reported = classified.filter(f"kind_no < {len(BASE_PATTERNS)} OR status = 'live'")
    secrets_by_text = reported.groupBy("text_key").agg(
        _collect_sorted_spans().alias("secrets")
    )
    joined = skew_join(flagged.drop("found"), secrets_by_text, "text_key", "left")
    clean = scanned.filter("size(found) = 0").select("row")
    return clean, joined.select("row", coalesce("secrets", array()).alias("secrets"))


def _secret_status(ownership: Ownership) -> Column:
    is_example = (col("owners") >= ownership.example_owners) & (
        col("repositories") >= ownership.example_repositories
    )
    heuristic_status = when(col("looks_live"), "live").otherwise("placeholder")
    return when(is_example, "example").otherwise(heuristic_status)


def _collect_sorted_spans() -> Column:
    kinds = lit(list(_COMPILED_PATTERNS))
    detail_fields = ["end", "status", "repositories", "owners"]
    return transform(
        sort_array(collect_list(struct("start", "kind_no", *detail_fields))),
        lambda span: struct(
            kinds[span["kind_no"]].alias("kind"),
            *(span[name].alias(name) for name in ["start", *detail_fields]),
        ),
    )


def _scan_batch(texts: pa.Array) -> dict[str, pa.Array]:
    candidates = [[]] * len(texts)
    for i in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
        candidates[i] = _find_candidates(texts[i].as_py())
    return {"found": pa.array(candidates, _CANDIDATES_ARROW_TYPE)}


def _find_candidates(text: str) -> list[tuple]:
    """Return base matches, plus extended matches that look live and overlap no earlier match."""
    candidates = []
    covered = np.zeros(len(text), bool)
    for kind_no, (kind, pattern) in enumerate(_COMPILED_PATTERNS.items()):
        for match in pattern.finditer(text):
            value, (start, end) = match[1], match.span(1)
            if len(value) < _MIN_SECRET_LENGTH:
                continue
            looks_live = (kind != "random" or _looks_random(value)) and _looks_live(
                value
            )
            if kind in BASE_PATTERNS or looks_live and not covered[start:end].any():
                candidates.append(
                    (
                        start,
                        kind_no,
                        end,
                        hashlib.sha256(value.encode()).digest(),
                        looks_live,
                    )
                )
                covered[start:end] = True
    return candidates


def _looks_live(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= _MIN_ENTROPY_BITS and not _PLACEHOLDER_PATTERN.search(value)


def _looks_random(value: str) -> bool:
    transitions = len(_CHAR_TRANSITION_PATTERN.findall(value))
    return transitions >= _MIN_CHAR_TRANSITION_RATE * len(value) and any(
        map(str.isdigit, value)
    )


def _redact_spans(texts: pa.Array, secrets: pa.Array) -> pa.Array:
    masked = []
    for text, spans in zip(texts, secrets, strict=True):
        text, segments, cursor = text.as_py(), [], 0
        for span in spans.as_py():
            if span["start"] >= cursor:
                segments.append(text[cursor : span["start"]])
            cursor = max(cursor, span["end"])
        masked.append(MASK.join([*segments, text[cursor:]]))
    return pa.array(masked, texts.type)
