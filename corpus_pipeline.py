"""Build a tokenized training mix from raw documents.

The pipeline filters toxic documents, removes near duplicates, redacts credentials, samples sources
by weight and tokenizes the result. Each stage takes a session, the previous stage's output, and
the corpus directory (see ``tillroll.llm.corpus``).

Every stage processes full texts of any length, preserves extra columns regardless of their names,
and returns empty output for empty input. Each configures the session's buffers for full texts
(see ``tillroll.llm.buffers``) so it can run standalone; ``run`` restores the original settings.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tillroll.llm import corpus
from tillroll.llm.bpe import encode_and_decode
from tillroll.llm.buffers import configure_text_buffers, text_buffers
from tillroll.llm.columns import sanitize_text
from tillroll.llm.mixing import mix_sources
from tillroll.llm.secret_scan import redact_secrets
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.llm.toxicity import drop_toxic
from tillroll.session import start_session
from tillroll.sources.scratch import materialize, temporary_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels.

    Only the full text is scored, so duplicates get the same result. Null and empty texts are kept.
    """
    configure_text_buffers(spark)
    return drop_toxic(docs, corpus.train_default_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance of at most 3), keeping each group's smallest id.

    Duplicate rows collapse to one, as do all null, empty and wordless texts. Null ids sort last.
    """
    configure_text_buffers(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. All rows are kept; clean rows are unchanged."""
    configure_text_buffers(spark)
    return redact_secrets(docs, corpus.OWNERSHIP, length_column="n_chars")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, up to three times each, and return them in mix order.

    Copies keep their id. Null counts as its own source; texts without words are never sampled.
    """
    configure_text_buffers(spark)
    return mix_sources(docs, corpus.build_default_recipe(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    All rows are kept, including duplicates. Null and empty texts have no tokens. Existing columns
    with the output names are overwritten, and any ``decoded`` column is dropped.
    """
    configure_text_buffers(spark)
    encoded_df = encode_and_decode(docs, corpus.load_default_vocabulary())
    derived_columns = {
        "n_tokens": size("token_ids").cast("bigint"),
        "lossless": col("decoded") == sanitize_text("text").cast("binary"),
    }
    return encoded_df.withColumns(derived_columns).drop("text", "decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents.

    Each stage's output is written to shared storage and read back by the next, so losing an
    executor requires recomputing at most part of one stage.
    """
    docs = corpus.read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with text_buffers(spark), temporary_tables(spark) as write_and_reread:
        for _, stage in upstream_stages:
            docs = write_and_reread(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(start_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
