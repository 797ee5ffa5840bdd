"""Corpus readers and default settings for the standard reports and the pipeline.

A corpus directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic) and ``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from os import PathLike, fspath
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32

from tillroll.errors import ConfigurationError
from tillroll.llm.bpe import Vocabulary, read_vocabulary
from tillroll.llm.mixing import MixConfig
from tillroll.llm.secret_scan import Ownership
from tillroll.llm.toxicity import ToxicityModel, train_toxicity_model
from tillroll.operators.ordering import number_sorted_rows
from tillroll.operators.skew import repartition_for_parallelism

Folder = str | PathLike

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Documents have no repository column, so each is its own repository, with its source as the owner.
OWNERSHIP = Ownership(repository_column="doc_id", owner_column="source")


def read_table(spark: SparkSession, corpus_dir: Folder, name: str) -> DataFrame:
    """Read one Parquet table from the corpus directory."""
    return spark.read.parquet(f"{fspath(corpus_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: Folder) -> DataFrame:
    """Read documents for expensive per-row work, repartitioning if cores would be left idle."""
    return repartition_for_parallelism(read_table(spark, corpus_dir, "documents"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id``, as a string, hashes to ``fold`` under CRC-32; false for null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_holdout() -> Column:
    """Return whether a row is in the third of the labels held out for classifier evaluation."""
    return in_fold(1, 3)


def read_training_labels(spark: SparkSession, corpus_dir: Folder) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, corpus_dir, "labels").filter(~is_holdout())


def train_default_toxicity_model(
    spark: SparkSession, corpus_dir: Folder
) -> ToxicityModel:
    """Train the toxicity tagger on the corpus's training labels."""
    docs = read_table(spark, corpus_dir, "documents")
    return train_toxicity_model(docs, read_training_labels(spark, corpus_dir))


def build_default_recipe(docs: DataFrame) -> MixConfig:
    """Build a corpus-sized mix with sources weighted 1, 2, 3, 1, ... in name order, nulls last."""
    sources_df = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    numbered_df = number_sorted_rows(sources_df, "place", start=0)
    weights_df = numbered_df.select("source", (col("place") % 3 + 1).alias("weight"))
    return MixConfig(weights_df, budget_share=1.0, max_epochs=3)


def load_default_vocabulary(tokenizer_dir: Folder | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, defaulting to ``TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}"
        )
    return read_vocabulary(Path(tokenizer_dir, RANK_FILE))
