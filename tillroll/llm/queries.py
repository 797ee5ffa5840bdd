"""Standard reports, each applying one operator to a full table in a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillroll.llm import corpus
from tillroll.llm.bpe import encode_and_decode
from tillroll.llm.corpus import Folder, read_documents, read_table
from tillroll.llm.fingerprints import add_sketches
from tillroll.llm.language import identify_language, train_language_model
from tillroll.llm.mixing import mix_report
from tillroll.llm.quality import score_quality, train_quality_model
from tillroll.llm.secret_scan import BASE_PATTERNS, scan_secrets
from tillroll.llm.sharding import record_size, shard_records
from tillroll.llm.simhash import group_near_duplicates
from tillroll.llm.topk import top_k_search
from tillroll.llm.toxicity import REJECT_THRESHOLD, score_toxicity
from tillroll.sources.scratch import scratch_path


def nearest_embeddings(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find the top five other vectors by quantised inner product for every fiftieth id."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k_search(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5, scale=256
    )


def secret_findings(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report each document's base-pattern counts and digest, all spans, and counts by status."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(*BASE_PATTERNS))
    return scan_secrets(docs, corpus.OWNERSHIP).select(
        "doc_id",
        *(_count_secrets("kind", kind) for kind in BASE_PATTERNS),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
        *(
            _count_secrets("status", status)
            for status in ("live", "example", "placeholder")
        ),
    )


def quality_scores(spark: SparkSession, folder: Folder) -> DataFrame:
    """Score each document's quality with a network trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(docs, corpus.read_training_labels(spark, folder))
    scored = score_quality(read_documents(spark, folder), model)
    return scored.select(*_prediction_columns("quality_score", 0.5))


def document_languages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_documents(spark, folder)
    is_holdout = corpus.in_fold(2, 4)
    return identify_language(
        docs, train_language_model(docs.filter(~is_holdout))
    ).select(
        "doc_id",
        is_holdout.alias("held_out"),
        col("language").alias("lang_pred"),
        col("language_score").alias("score"),
    )


def document_shards(spark: SparkSession, folder: Folder) -> DataFrame:
    """Assign documents to eight shards balanced by bytes; ``slot`` is the position in the shard."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return shard_records(docs, 8, scratch_path(spark, "slot-map")).select(
        "doc_id",
        record_size(col("text")).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def near_duplicate_groups(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    groups = group_near_duplicates(read_documents(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_sketches(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's sketch: a one-in-eight sample of its five-word shingle hashes."""
    return add_sketches(read_documents(spark, folder)).select("doc_id", "sketch")


def toxicity_scores(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return toxicity scores and spans from a tagger trained without the held-out labels."""
    scored = score_toxicity(
        read_documents(spark, folder),
        corpus.train_default_toxicity_model(spark, folder),
    )
    return scored.select(
        *_prediction_columns("toxicity_score", REJECT_THRESHOLD), "toxic_spans"
    )


def source_mix(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report how many words the default mix samples from each document, and its source's target."""
    docs = read_table(spark, folder, "documents")
    report = mix_report(docs, corpus.build_default_recipe(docs))
    return report.select("doc_id", "size", "source_size", "target", "taken", "draws")


def token_digests(
    spark: SparkSession, folder: Folder, tokenizer_folder: Folder | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, folder)
    ids = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_and_decode(
        docs, corpus.load_default_vocabulary(tokenizer_folder)
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


REPORTS = (
    nearest_embeddings,
    secret_findings,
    quality_scores,
    document_languages,
    document_shards,
    near_duplicate_groups,
    document_sketches,
    toxicity_scores,
    source_mix,
    token_digests,
)


def _prediction_columns(score_column: str, threshold: float) -> list[Column]:
    return [
        col("doc_id"),
        corpus.is_holdout().alias("held_out"),
        col(score_column).alias("score"),
        (col(score_column) >= threshold).cast("int").alias("predicted"),
    ]


def _count_secrets(field: str, value: str) -> Column:
    matching = F.filter("secrets", lambda span: span[field] == value)
    return size(matching).cast("bigint").alias(f"n_{value}")


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
