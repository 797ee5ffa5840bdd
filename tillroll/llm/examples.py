"""Draw a size-bounded sample of labelled texts for classifier training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tillroll.llm.columns import sanitize_text
from tillroll.sources.scratch import materialize


def sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int,
    max_bytes: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> pa.Table:
    """Sample up to ``max_rows`` full texts, at most ``max_bytes`` total, as ``text`` and ``label``.

    ``labels`` holds the id and ``label``. Ids are sampled by hash, so the sample and its order are
    independent of partitioning. Null ids and labels are dropped, rows are deduplicated, and
    conflicting labels for an id resolve to the maximum. The corpus is scanned once, with no shuffle.
    """
    valid_labels_df = labels.select(col(id_column).alias("id"), "label").dropna()
    texts_df = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    sampled_labels_df = (
        valid_labels_df.groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_rows)
    )
    labelled_df = texts_df.join(broadcast(sampled_labels_df), "id")
    examples_df = materialize(
        labelled_df.select(xxhash64("id", "text").alias("lot"), "text", "label")
    )

    sizes_df = examples_df.select("lot", octet_length("text")).distinct()
    hash_literals = ["NULL"]
    remaining_bytes = max_bytes
    for row_hash, size in sizes_df.orderBy("lot").limit(max_rows).collect():
        if size <= remaining_bytes:
            hash_literals.append(f"{row_hash}L")
            remaining_bytes -= size
    sample_df = examples_df.filter(
        f"lot IN ({', '.join(hash_literals)})"
    ).dropDuplicates(["lot"])
    return sample_df.toArrow().sort_by("lot").drop_columns("lot")
